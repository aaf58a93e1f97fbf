"""Jobs over the corpus tables: each takes the session and the folder that
holds them and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemoflow.llm import (decontamination, mixing, near_duplicates, page_text, quality, sharding,
                          toxicity, url_filter, vector_links)
from hemoflow.llm.text import fold
from hemoflow.session import work_dir

#: (verdict, host, path) rules of the URL filter.
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"),
             ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))
SHARDS = tuple(f"shard-{k:03d}" for k in range(64))


def read(spark: SparkSession, path: str, name: str) -> DataFrame:
    work_dir(spark)
    return spark.read.parquet(f"{path}/{name}.parquet")


def extract_pages(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    texts = page_text.extract_main_text(read(spark, path, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def judge_urls(spark: SparkSession, path: str) -> DataFrame:
    """Whether to allow or block every page by its address."""
    return url_filter.filter_urls(read(spark, path, "pages"), URL_RULES)


def score_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out of training."""
    docs, held_out = read(spark, path, "documents"), fold("doc_id", 4) == 2
    model = quality.fit(docs, read(spark, path, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def mix_sources(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read(spark, path, "documents")
    taken = mixing.with_copies(docs, mixing.plan_mix(docs))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def score_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs, held_out = read(spark, path, "documents"), fold("doc_id", 5) == 0
    model = toxicity.fit(docs, read(spark, path, "labels").where(~held_out))
    scored = model.with_score(docs.select("doc_id", held_out.alias("held_out"), "text")).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def join_similar(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its class of similar documents and its number of links."""
    return near_duplicates.similar_documents(read(spark, path, "documents"))


def place_on_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read(spark, path, "documents"), list(SHARDS)).select("doc_id", "shard")


def find_benchmark_items(spark: SparkSession, path: str) -> DataFrame:
    """Where benchmark items occur in documents, with the edits between them."""
    return decontamination.find_items(read(spark, path, "documents"), read(spark, path, "benchmark"))


def link_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Every embedding with its links to near-equal ones of its label."""
    return vector_links.link_vectors(read(spark, path, "embeddings"))
