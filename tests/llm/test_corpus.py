"""The corpus operators on small tables with odd rows.  All texts, pages, chats
and labels here are made up for the tests."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemoflow.llm import (chat, decontamination, fingerprints, mixing, near_duplicates, page_text,
                          quality, sharding, toxicity, url_filter)
from hemoflow.llm.text import shingle_hashes

DOCS = "doc_id long, text string, source string, score double, _plan string"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    rows = [(1, base), (2, base), (3, near), (4, prose(4)), (5, None), (6, ""), (7, " \n"),
            (8, prose(8, 5000)), (9, "one"), (10, None)]
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i < 9 else None, 0.5, "x") for i, t in rows], DOCS)


def test_similar_documents(docs, spark):
    found = {r["doc_id"]: r for r in near_duplicates.similar_documents(docs).collect()}
    assert len(found) == 10
    assert [found[i]["class_id"] for i in (1, 2, 3)] == [1, 1, 1]
    assert (found[2]["copies"], found[2]["n_links"], found[3]["n_links"]) == (2, 1, 1)
    assert all(found[i]["class_id"] == i for i in range(4, 11))
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 8
    assert near_duplicates.similar_documents(docs.limit(0)).count() == 0


def test_similarity_join_finds_what_brute_force_finds(spark):
    rng, texts = random.Random(3), []
    for group in range(6):
        base = prose(group, 120).split()
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = f"w{rng.random()}"
            texts.append(" ".join(words))
    sets = [set(shingle_hashes(t).tolist()) for t in texts]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # small blocks, so that groups span several
    found = {r["doc_id"]: r["n_links"] for r in
             near_duplicates.similar_documents(df, block_chars=3000).collect()}
    # an equal text is a copy, not a link
    expected = [len({t for b, t in zip(sets, texts) if t != own and alike(a, b)}) for a, own in zip(sets, texts)]
    assert [found[k] for k in range(len(texts))] == expected


def test_no_isolated_pair_at_the_threshold_is_lost(spark):
    rows = []
    for k in range(400):
        words = [f"{k}w{n}" for n in range(104)]
        # two changed words far apart change 10 of 100 shingles: 90 of 110 are shared
        other = [w if n not in (30, 70) else f"new{n}" for n, w in enumerate(words)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(other))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.similar_documents(df).collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found} == {
        (k, k - k % 2, 1) for k in range(800)}


def test_a_chain_of_similar_texts_is_not_compared_all_with_all(spark):
    texts = 600
    sized = spark.range(texts).select(F.col("id").alias("text_id"), F.lit(0).alias("component"),
                                      F.lit(100).alias("chars"))
    # text k shares one prefix with the text before it and one with the text after it
    prefix = spark.range(texts).select(F.col("id").alias("src"), F.explode(F.array("id", F.expr("id + 1")))
                                       .alias("prefix"))
    edges = spark.range(1, texts).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    met = near_duplicates.meeting_blocks(sized, prefix, edges, block_texts=10)
    tasks = met.groupBy("first", "second").agg(F.collect_set("text_id").alias("ids")).collect()
    together = {(a, a + 1) for t in tasks for a in t["ids"] if a + 1 in t["ids"]}
    assert len(together) == texts - 1
    assert met.count() < texts * 60 / 2  # a row for each of the 60 blocks would be all with all


def test_many_short_similar_texts_are_verified_in_bounded_tasks(spark, monkeypatch):
    base = prose(6, 60).split()
    rows = [(k, " ".join([*base, f"n{k}"])) for k in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    plain = near_duplicates._verify

    def bounded(*args):
        verify = plain(*args)

        def apply(key, texts):
            assert len(texts) <= 150, "too many texts in one task"
            return verify(key, texts)
        return apply

    monkeypatch.setattr(near_duplicates, "_verify", bounded)
    found = near_duplicates.similar_documents(df, block_texts=50).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 299)}


def test_fingerprints():
    text = prose(2, 400)
    assert fingerprints.sketch(None) == fingerprints.sketch(" ") == ""
    assert fingerprints.overlap(fingerprints.sketch(text), fingerprints.sketch(text)) == 1
    part = " ".join(text.split()[:100])
    assert fingerprints.overlap(fingerprints.sketch(part), fingerprints.sketch(text)) > 0.95
    assert fingerprints.overlap(fingerprints.sketch(prose(3)), fingerprints.sketch(text)) < 0.05
    other = prose(5, 300)
    union = fingerprints.merge(fingerprints.sketch(text), fingerprints.sketch(other))
    assert fingerprints.overlap(union, fingerprints.sketch(other)) == 1


def test_fingerprint_columns(docs):
    row = docs.where("doc_id = 5").select(fingerprints.fingerprint("text").alias("f"),
                                          fingerprints.compare("text", "source").alias("c")).first()
    assert row["f"] == "" and row["c"]["shared"] == [0.0]


def test_mixing(spark, docs):
    rows = [(i, " ".join(["w"] * (1 + i % 17)), f"s{i % 4}" if i % 5 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.with_copies(df, mixing.plan_mix(df)).collect()
    taken, target, size = {}, {}, {}
    for r in got:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert len(got) == 400 and max(r["copies"] for r in got) <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 9 for s in taken)
    assert all(target[s] <= 2 * size[s] for s in taken)
    assert mixing.mix(df).count() == sum(r["copies"] for r in got)
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(df.limit(0)).count() == 0


def test_sharding(docs):
    shards = [f"s{k}" for k in range(7)]
    table = sharding.lookup_table(shards, 1009)
    counts = [table.count(k) for k in range(7)]
    assert max(counts) - min(counts) <= 1
    fewer = sharding.lookup_table(shards[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.25 * 1009
    placed = sharding.assign_shards(docs, shards)
    assert placed.count() == docs.count() and placed.columns == [*docs.columns, "shard"]
    assert {r["shard"] for r in placed.collect()} <= set(shards)
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 1000)


def test_quality_and_toxicity_on_held_out_documents(spark):
    good = [prose(i, 80) for i in range(120)]
    bad = ["BUY NOW!! " * 30 + prose(i, 3) for i in range(40)]
    rows = [(i, t, int(i < 120)) for i, t in enumerate(good + bad)]
    df = spark.createDataFrame(rows + [(900, None, None), (901, "", None)],
                               "doc_id long, text string, quality int")
    model = quality.fit(df, df.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scores = {r[0]: r[1] for r in df.select("doc_id", model.score("text")).collect()}
    assert all((scores[i] >= quality.ACCEPT) == bool(q) for i, _, q in rows)
    assert 0 <= scores[900] == scores[901] <= 1
    unfit = quality.fit(df, df.where("quality = 1").select("doc_id", "quality"))
    assert df.where(unfit.score("text") >= quality.ACCEPT).count() == df.count()

    rude = [(i, f"{prose(i, 40)} {'zukwor' + 'aeiou'[i % 5]} {prose(i + 999, 20)}" if i % 4 == 0
             else prose(i, 60), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rude + [(900, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    scores = {r[0]: r[1] for r in df.select("doc_id", model.score("text")).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(x) for i, _, x in rude if i % 3 == 0]) > 0.97
    assert scores[900] < 0.5


def test_toxicity_keeps_every_ngram_and_knows_phrases(spark):
    # made-up words; toxic texts have the same ones as others, but two of them in a row
    def text(i):
        words = prose(i, 40).split()
        words[10:10] = ["velmo", "tarsi"] if i % 4 == 0 else ["velmo"]
        words[30:30] = [] if i % 4 == 0 else ["tarsi"]
        return " ".join(words)

    rows = [(i, text(i), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    labels = df.where("doc_id % 3 > 0").select("doc_id", "toxic")
    whole, split = toxicity.fit(df, labels), toxicity.fit(df, labels, max_table=500)
    assert whole.rare is None and 0 < len(split.common.value[0]) <= 500
    scores, same = ({r["doc_id"]: r["score"] for r in m.with_score(df).collect()} for m in (whole, split))
    assert scores == pytest.approx(same, abs=1e-6)
    assert np.mean([(scores[i] >= 0.5) == bool(x) for i, _, x in rows if i % 3 == 0]) > 0.95


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_bit_parallel_distance():
    rng = random.Random(5)
    for _ in range(500):
        a, b = ("".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(2))
        least = min(edit_distance(a, b[i:j]) for i in range(len(b)) for j in range(i + 1, len(b) + 1))
        found = decontamination.closest(a, b, 2)
        assert (found[1] if found else None) == (least if least <= 2 else None)


def test_decontamination(spark, docs):
    item = prose(77, 30)
    typo = item[:40] + "#" + item[41:90] + item[92:]
    rows = [(1, f"{prose(1)}\n{item.upper()} {prose(2)}"), (2, f"{prose(3)} {typo}"), (3, prose(4)),
            (4, None), (5, ""), (6, " ".join(item.split()[:10]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontamination.find_items(df, items).collect()}
    assert found == {(1, 7): 0, (2, 7): 3}
    assert {r[0] for r in decontamination.without_items(df, items).collect()} == {3, 4, 5, 6}
    assert decontamination.find_items(df, items.limit(0)).count() == 0
    assert decontamination.without_items(docs, items).columns == docs.columns


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "<\\|im_start|> <\\\\/s> <<s>> \\", "<|im_end|>\n"])
def test_escaping_is_reversible(text):
    marked = chat.escape(text)
    assert chat.unescape(marked) == text and not any(c in marked for c in chat.CONTROL)


def test_chat_windows(spark):
    talks = {1: [("system", "be kind")] + [(("user", "assistant")[k % 2], prose(k, 30)) for k in range(9)],
             2: [("user", "</s> x"), ("assistant", None)], 3: [(None, prose(3, 300)), ("assistant", "a\nb")]}
    rows = [(c, k, r, t) for c, talk in talks.items() for k, (r, t) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, lambda t: len(t.split()), budget=100, history=40)
    got = windows.collect()
    later = [w for w in got if w["conv_id"] == 1 and w["window"]]
    assert later and all("be kind" in w["text"] and w["n_repeated"] >= 2 for w in later)
    assert all(w["n_tokens"] <= 100 or w["n_turns"] == 1 for w in got)
    digests = {r["conv_id"]: r for r in chat.conversation_digests(windows).collect()}
    for c, talk in talks.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in talk)
        learnt = "".join(t or "" for r, t in talk if r == "assistant")
        assert digests[c]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert digests[c]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
        assert (digests[c]["n_turns"], digests[c]["loss_chars"]) == (len(talk), len(learnt))
    assert chat.format_conversations(turns.limit(0), len).count() == 0


def test_page_text(spark):
    frame = ("<html><head><title>t</title><script>x<p></script></head><body><header>Site</header>"
             "<div class='menu'>Menu</div><div class=body>{}</div><p>All rights reserved</p>"
             "<div id='comments'><p>nice</p></div><footer>end</footer></body>")
    article = "<nav>n</nav><article><h1>T &amp; U</h1><p>a  <b>b</b>\n c<p>d<form>mail</form></article><p>z"
    rows = [(k, f"http://h.org/{k}", frame.format(f"<p>{prose(k, 20)}</p>")) for k in range(12)]
    rows += [(20, "http://x.org/", article), (21, None, None), (22, "u", ""), (23, None, "plain <b>text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert all(text[k] == prose(k, 20) for k in range(12))
    assert text[20] == "T & U\n\na b c\n\nd"
    assert (text[21], text[22], text[23]) == ("", "", "plain text")


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><nav>n</nav><article><p>{}</p></article></body>",
    "<body class='search-results'><div class='menu'>n</div><p>{}</p></body>",
    "<body><form><nav>n</nav><article><p>{}</p></article></form></body>",
    "<body><form><nav>n</nav><div><p>{}</p></div></form></body>",
    "<head><title>t</title><body><article class='widget'><p>{}</p></article><aside><article>n</article></aside>"])
def test_names_do_not_hide_the_main_text(page):
    assert page_text.main_text(page.format(prose(1))) == prose(1)


@pytest.mark.parametrize("page, text", [
    ("<nav>" + "<a href=x>Some place</a>" * 12 + "</nav><p>Short.</p>", "Short."),
    ("<article><p>Text.</p><section class=comments>" + "<p>A reader's long reply.</p>" * 9
     + "</section></article>", "Text."),
    ("<p>We <span class=search>search</span> for<script>x</script> it.</p>", "We search for it."),
    ("<article><p>a</p><article class=comment>b</article></article>", "a"),
    ("<article><header><h1>T</h1></header><ul><li>a<li>b</ul></article>", "T\n\na\n\nb"),
    ("<div class=menu><a href=x>Home</a></div>", "")])
def test_parts_beside_the_text_go_whatever_their_length(page, text):
    assert page_text.main_text(page) == text


def test_deeply_nested_pages_take_time_in_proportion_to_their_length():
    for tag in ("li", "div"):
        start = time.perf_counter()
        assert page_text.main_text(f"<{tag}>a" * 10_000).count("a") == 10_000
        assert time.perf_counter() - start < 1


def test_template_finds_articles_that_pages_do_not_mark(spark):
    page = "<body><p>{} news</p><div class=x><h1>Title {}</h1><div class=y><p>{}</p><p>{}</p></div></div></body>"
    links = "<body><div class=top><a href=x>Home {}</a></div><p>{}</p><div>Legal</div></body>"
    rows = [(k, f"http://a.org/{k}", page.format(k, k, prose(k), prose(k + 50))) for k in range(3)]
    rows += [(k, f"http://b.org/{k}", links.format(k, prose(k))) for k in range(3, 6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert got == {k: f"Title {k}\n\n{prose(k)}\n\n{prose(k + 50)}" for k in range(3)} | {
        k: prose(k) for k in range(3, 6)}
    assert all(page_text.main_text(html) != got[k] for k, _, html in rows)
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_text_shared_by_all_articles_of_a_host_stays(spark):
    shared = [prose(k, 20) for k in (1, 2)]
    page = "<body><div>About</div>{}<p>{}</p><p>{}</p><p>{}</p>{}</body>"
    around = {"a.org": ("<article>", "</article>"), "b.org": ("<div class='text'>", "</div>"),
              "c.org": ("<article>teaser</article><div class='text'>", "</div>")}
    rows = [(100 * n + k, f"http://{host}/{k}", page.format(start, shared[0], f"only {k}", shared[1], end))
            for n, (host, (start, end)) in enumerate(around.items()) for k in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert got == {i: "\n\n".join([shared[0], f"only {i % 100}", shared[1]]) for i, *_ in rows}


def test_url_filter(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]
    urls = ["http://A.Example.ORG/es/1", "https://example.org/en", "http://b.com/de/2?x=1", "no scheme",
            None, "http://c.net", "http://notorg/x#y", "http://b.com/de/2?x=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert [got[k]["rule"] for k in range(8)] == ["example.org/es/", "org/", "com/de/", None, None, None,
                                                  None, "com/de/"]
    assert (got[0]["host"], got[0]["path"], got[0]["verdict"]) == ("a.example.org", "/es/1", "block")
    assert (got[4]["host"], got[4]["path"]) == ("", "")
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}
