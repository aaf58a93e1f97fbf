"""Mapping suggestions: scores equal a direct computation, and held-out
verified wordings are mostly given back their own type."""

import math
import re

from pyspark.sql import functions as F

from hemoflow.operators import suggest
from hemoflow.sources.tables import read_tables
from tests.fixtures import golden_tables


def grams(text):
    text = re.sub(r"\s+", " ", re.sub(r"[^0-9a-z]+", " ", text.lower())).strip()
    padded = f" {text} "
    return {padded[i:i + 3] for i in range(max(len(padded) - 2, 1))}


def brute_force(vocab, names):
    ref_grams = {(text, tid): grams(text) for text, tid in vocab}
    n = len(ref_grams)
    df = {}
    for gs in ref_grams.values():
        for g in gs:
            df[g] = df.get(g, 0) + 1
    idf = {g: math.log((n + 1) / (c + 1)) + 1 for g, c in df.items()}
    unseen = math.log(n + 1) + 1
    best = {}
    for name in names:
        ng = grams(name)
        nn = math.sqrt(sum(idf.get(g, unseen) ** 2 for g in ng))
        scores = []
        for (text, tid), rg in ref_grams.items():
            shared = ng & rg
            if shared:
                rn = math.sqrt(sum(idf[g] ** 2 for g in rg))
                scores.append((sum(idf[g] ** 2 for g in shared) / (nn * rn), -tid))
        if scores:
            s, neg = max(scores)
            best[name] = (-neg, round(s, 6))
    return best


def test_scores_match_direct_computation(spark, data_root):
    t = read_tables(spark, str(data_root / "sf0.001"))
    # made-up wordings and vocabulary entries for the test
    vocab = [("glucose fasting", 15), ("blood sugar", 15), ("haemoglobin", 1), ("hgb total", 1),
             ("ldl cholesterol", 19), ("cholesterol ldl direct", 19), ("triglycerides", 17)]
    names = ["Glucose (fasting)", "HAEMOGLOBIN ", "LDL-C direct", "trig", "zzz"]
    v = spark.createDataFrame(vocab, "ref_text string, biomarker_type_id bigint") \
        .withColumn("source", F.lit("verified_mapping"))
    got = {r.raw_name: (r.biomarker_type_id, r.confidence)
           for r in suggest.suggest_types(t, spark.createDataFrame([(n,) for n in names],
                                                                   "raw_name string"),
                                          v).collect()}
    expected = brute_force(vocab, names)
    assert set(got) == set(expected)
    for name, (tid, score) in expected.items():
        assert got[name][0] == tid
        assert abs(got[name][1] - score) < 1e-6


def test_held_out_verified_wordings(spark, data_root):
    t = read_tables(spark, str(data_root / "sf0.01"))
    verified = t.biomarker_mappings.where(F.col("user_verified") == F.lit(True))
    held = verified.where(F.xxhash64("mapping_id") % 4 == 0)
    kept = verified.join(held, "mapping_id", "left_anti")
    vocab = suggest.vocabulary(t.replace(biomarker_mappings=kept))
    names = held.select("raw_name").distinct()
    got = suggest.suggest_types(t, names, vocab)
    truth = held.groupBy("raw_name").agg(F.collect_set("biomarker_type_id").alias("types"))
    right = F.coalesce(F.array_contains("types", F.col("biomarker_type_id")), F.lit(False))
    accuracy = truth.join(got, "raw_name", "left").select(F.avg(right.cast("double"))).first()[0]
    assert names.count() >= 50
    assert accuracy >= 0.9


def test_unresolved_names_have_no_mapping_or_alias(spark, data_root):
    t = read_tables(spark, str(data_root / "sf0.01"))
    out = suggest.suggest_mappings(t)
    names = {r.raw_name for r in out.select("raw_name").collect()}
    mapped = {r.raw_name for r in t.biomarker_mappings.select("raw_name").collect()}
    aliases = {a for r in t.biomarker_types.select("common_aliases").collect()
               for a in (r.common_aliases or []) if a is not None}
    assert names and not names & mapped and not names & aliases
    assert out.count() == len(names)


def test_accuracy_on_unseen_names(spark, data_root):
    t = read_tables(spark, str(data_root / "sf0.001"))
    rows = {r.source: r for r in suggest.mapping_suggestion_accuracy(t).collect()}
    assert set(rows) == {"verified_mapping", "alias", "display_name", "none"}
    listed = {r[0] for r in t.biomarker_types.select("display_name").collect()}
    for r in t.biomarker_types.select("common_aliases").collect():
        listed |= set(r[0] or ())
    names = {r[0] for r in t.biomarker_mappings.where("user_verified").select("raw_name").collect()}
    assert sum(r.held_out for r in rows.values()) == len(names - listed)
    assert rows["none"].correct == 0
    assert sum(r.correct for r in rows.values()) > 0.7 * len(names - listed)


def test_a_held_out_name_is_not_matched_to_its_own_mapping(spark):
    t = golden_tables(spark)
    names = spark.createDataFrame([("Glucose, fasting",)], "raw_name string")
    seen = suggest.suggest_types(t, names).first()
    unseen = suggest.suggest_types(t, names, held_out=True).first()
    assert (seen.source, unseen.source) == ("verified_mapping", "display_name")
