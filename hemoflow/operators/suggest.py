"""Suggesting catalog types for lab wordings nothing resolves yet.

The curated vocabulary is every verified mapping's raw name plus each
catalog type's display name and aliases, each labelled with its type.
Names and vocabulary entries are normalised (full-width forms folded to
ASCII, lower-cased, punctuation to spaces, spacing collapsed) and cut into
character trigrams.  A name's similarity to an entry is the cosine of their
IDF-weighted trigram sets; the suggestion is the type of the most similar
entry, its similarity the confidence.

Candidates come from an equi-join on trigrams, so only entries sharing a
trigram with a name are scored; the vocabulary is bounded by the curated
tables, which caps the candidates per name without dropping any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.operators.lookups import catalog_aliases, extracted_names, name_candidates
from hemoflow.session import work_dir
from hemoflow.sources.tables import Tables

# Full-width ASCII forms U+FF01..U+FF5E and their ASCII counterparts U+0021..U+007E.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F))
VOCABULARY_BROADCAST_ROWS = 2_000_000


def normalize_name(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    folded = F.lower(F.translate(col, FULL_WIDTH, HALF_WIDTH))
    return F.trim(F.regexp_replace(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " "), r"\s+", " "))


def trigrams(df: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct (key, gram) pairs of the space-padded text."""
    padded = F.concat(F.lit(" "), F.col(text), F.lit(" "))
    grams = F.expr("transform(sequence(1, greatest(length(_p) - 2, 1)), i -> substring(_p, i, 3))")
    return (df.where(F.length(text) > 0).withColumn("_p", padded)
            .select(key, F.explode(grams).alias("gram")).distinct())


def vocabulary(t: Tables) -> DataFrame:
    """(ref_text, biomarker_type_id, source, only_name) of the curated names;
    ``only_name`` is the one raw name whose verified mapping is all that an
    entry is known from, if there is just one."""
    verified = (t.biomarker_mappings.where(F.col("user_verified") == F.lit(True))
                .select(F.col("raw_name").alias("_raw"), "biomarker_type_id",
                        F.lit("verified_mapping").alias("source")))
    display = t.biomarker_types.select(F.col("display_name").alias("_raw"), "biomarker_type_id",
                                       F.lit("display_name").alias("source"))
    aliases = catalog_aliases(t).select(F.col("alias").alias("_raw"), "biomarker_type_id",
                                        F.lit("alias").alias("source"))
    vocab = verified.unionByName(display).unionByName(aliases)
    single = (F.min("source") == "verified_mapping") & (F.min("_raw") == F.max("_raw"))
    return (vocab.withColumn("ref_text", normalize_name("_raw"))
            .where(F.length("ref_text") > 0)
            .groupBy("ref_text", "biomarker_type_id")
            .agg(F.min("source").alias("source"), F.when(single, F.min("_raw")).alias("only_name")))


def suggest_types(t: Tables, names: DataFrame, vocab: DataFrame | None = None,
                  held_out: bool = False) -> DataFrame:
    """Best catalog type for each name in ``names`` (column raw_name):
    raw_name, biomarker_type_id, confidence, matched_reference, source,
    runner_up_type_id and margin (confidence minus the best other type's).
    With ``held_out`` a name is never matched to an entry known only from its
    own mapping."""
    work_dir(t.spark)
    vocab = vocab if vocab is not None else vocabulary(t)
    refs = vocab.withColumn("ref_id", F.xxhash64("ref_text", "biomarker_type_id")).checkpoint()
    ref_grams = trigrams(refs.select("ref_id", "ref_text"), "ref_id", "ref_text")
    n_refs = F.lit(refs.count())
    idf = (ref_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
           .withColumn("idf", F.log((n_refs + 1) / (F.col("_df") + 1)) + 1).drop("_df"))
    small = ref_grams.limit(VOCABULARY_BROADCAST_ROWS + 1).count() <= VOCABULARY_BROADCAST_ROWS
    weighted_refs = ref_grams.join(idf, "gram")
    if small:
        weighted_refs = F.broadcast(weighted_refs)
    ref_norm = weighted_refs.groupBy("ref_id").agg(
        F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("ref_norm"))
    unseen_idf = F.log(n_refs + 1) + 1
    named = names.select("raw_name").distinct().withColumn("_text", normalize_name("raw_name"))
    name_grams = (trigrams(named, "raw_name", "_text")
                  .join(F.broadcast(idf) if small else idf, "gram", "left")
                  .withColumn("idf", F.coalesce("idf", unseen_idf)))
    name_norm = name_grams.groupBy("raw_name").agg(
        F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("name_norm"))
    shared = (name_grams.join(weighted_refs.select("ref_id", "gram"), "gram")
              .groupBy("raw_name", "ref_id").agg(F.sum(F.col("idf") * F.col("idf")).alias("dot")))
    if held_out:
        own = refs.where("only_name is not null").select("ref_id", F.col("only_name").alias("raw_name"))
        shared = shared.join(own, ["raw_name", "ref_id"], "left_anti")
    scored = (shared.join(name_norm, "raw_name").join(F.broadcast(ref_norm) if small else ref_norm,
                                                      "ref_id")
              .withColumn("score", F.col("dot") / (F.col("name_norm") * F.col("ref_norm")))
              .join(refs.select("ref_id", "ref_text", "biomarker_type_id", "source"), "ref_id"))
    per_type = (scored.groupBy("raw_name", "biomarker_type_id")
                .agg(F.max(F.struct("score", "ref_text", "source")).alias("_b")))
    ranked = per_type.groupBy("raw_name").agg(
        F.max(F.struct(F.col("_b.score").alias("score"),
                       (-F.col("biomarker_type_id")).alias("neg_type"),
                       F.col("_b.ref_text").alias("ref_text"),
                       F.col("_b.source").alias("source"))).alias("best"),
        F.collect_list(F.struct(F.col("_b.score").alias("score"),
                                F.col("biomarker_type_id").alias("type"))).alias("_all"))
    # the runner-up is the best score among the other types of the same name;
    # per name there are at most as many entries as catalog types
    runner = F.expr("array_max(transform(filter(_all, x -> x.type <> -best.neg_type), "
                    "x -> struct(x.score AS score, -x.type AS neg_type)))")
    return (ranked.withColumn("_runner", runner)
            .select("raw_name", (-F.col("best.neg_type")).alias("biomarker_type_id"),
                    F.round("best.score", 6).alias("confidence"),
                    F.col("best.ref_text").alias("matched_reference"),
                    F.col("best.source").alias("source"),
                    (-F.col("_runner.neg_type")).alias("runner_up_type_id"),
                    F.round(F.col("best.score") - F.coalesce("_runner.score", F.lit(0.0)), 6)
                    .alias("margin")))


def unresolved_names(t: Tables) -> DataFrame:
    """Distinct extracted names that no mapping and no alias resolves."""
    names = extracted_names(t)
    resolved = (name_candidates(t, names).where(F.col("tier_rank").isin(1, 2, 4))
                .select("raw_name").distinct())
    return names.join(resolved, "raw_name", "left_anti")


def suggest_mappings(t: Tables) -> DataFrame:
    """The review queue of proposed mappings: every unresolved extracted
    name with its best-matching type, the type's display name and a
    confidence; names sharing no trigram with the vocabulary get no type."""
    work_dir(t.spark)
    names = unresolved_names(t).checkpoint()
    suggestions = suggest_types(t, names)
    display = t.catalog("biomarker_type_id", "display_name")
    return (names.join(suggestions, "raw_name", "left")
            .join(display, "biomarker_type_id", "left")
            .select("raw_name", "biomarker_type_id", "display_name", "confidence",
                    "matched_reference", "source", "runner_up_type_id", "margin"))


def mapping_suggestion_accuracy(t: Tables) -> DataFrame:
    """How often the suggested type of a verified name is right when the name's own
    mappings are held out, per source of the matched reference (``none`` where
    nothing was suggested).

    Names that the catalog itself lists are left out.  Trigram weights are those of
    the whole vocabulary; only the entries to match are held out.
    """
    verified = (t.biomarker_mappings.where("user_verified and raw_name is not null")
                .select("raw_name", "biomarker_type_id").distinct())
    listed = (catalog_aliases(t).select(F.col("alias").alias("raw_name"))
              .unionByName(t.biomarker_types.select(F.col("display_name").alias("raw_name"))))
    names = verified.select("raw_name").distinct().join(listed, "raw_name", "left_anti")
    suggested = suggest_types(t, names, held_out=True).select("raw_name", "biomarker_type_id", "source")
    right = verified.withColumn("_right", F.lit(1))
    counts = (names.join(suggested, "raw_name", "left")
              .join(right, ["raw_name", "biomarker_type_id"], "left")
              .groupBy(F.coalesce("source", F.lit("none")).alias("source"))
              .agg(F.count(F.lit(1)).alias("_n"), F.count("_right").alias("_c")))
    sources = F.array(*map(F.lit, ("verified_mapping", "alias", "display_name", "none")))
    held_out, correct = F.coalesce("_n", F.lit(0)), F.coalesce("_c", F.lit(0))
    return (t.spark.range(1).select(F.explode(sources).alias("source")).join(counts, "source", "left")
            .select("source", held_out.alias("held_out"), correct.alias("correct"),
                    F.when(held_out > 0, correct / held_out).alias("accuracy")))
