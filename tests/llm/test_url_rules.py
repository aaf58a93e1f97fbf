"""The rules that the URL job applies.  All addresses are made up for the test."""

from hemoflow.llm import jobs


def test_every_rule_gives_its_verdict(spark, scratch):
    expected = {"http://lib.org/x": ("org/", "allow"), "http://www.example.org/es/2": ("example.org/es/", "block"),
                "http://example.org/en/17": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
                "http://shop.com/fr/": ("com/fr/", "allow"), "http://shop.com/de/a?b=1": ("com/de/", "block")}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    got = {list(expected)[r["page_id"]]: (r["rule"], r["verdict"]) for r in jobs.judge_urls(spark, scratch).collect()}
    assert got == expected
