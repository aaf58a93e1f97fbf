"""Bulk lookups and name standardisation.

Each access path the relational schema indexes (email, standard code,
category, type, report, user and type, raw name, the unverified review
queue) is served here as a set operation over a DataFrame of keys: a semi
join, a broadcast join to the bounded catalog, or an equi-join on an
exploded alias array (never a join on ``array_contains``, which would be a
nested loop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.operators.marts import TRENDS_COLUMNS, with_trend_columns
from hemoflow.operators.results import (BIOMARKER_TRENDS_COLUMNS, biomarker_trends,
                                       enriched_results, recent_uploads)
from hemoflow.operators.staging import distinct_results
from hemoflow.sources.tables import Tables


def users_by_email(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Accounts whose email equals a request's email exactly, soft-deleted
    ones included; the password hash is never selected."""
    keys = requests.select("request_id", F.col("email").alias("_email"))
    return (users.select("user_id", "email", "first_name", "last_name", "deleted_at")
            .join(keys, F.col("email") == F.col("_email"))
            .select("request_id", "user_id", "email", "first_name", "last_name", "deleted_at"))


def attach_loinc(t: Tables, rows: DataFrame | None = None) -> DataFrame:
    """Catalog details for lines carrying a printed standard code, matched
    exactly; the details are NULL when no catalog code matches."""
    lines = (rows if rows is not None else t.extracted_results)
    lines = lines.where(F.col("raw_code").isNotNull()).select("line_id", "raw_code").distinct()
    catalog = t.catalog(F.col("loinc_code").alias("_code"), "biomarker_type_id", "display_name",
                        "category", "typical_unit").where(F.col("_code").isNotNull())
    return (lines.join(catalog, F.col("raw_code") == F.col("_code"), "left")
            .select("line_id", "raw_code", "biomarker_type_id", "display_name", "category",
                    "typical_unit"))


def results_in_category(t: Tables, category: str) -> DataFrame:
    """Distinct results whose type belongs to ``category`` (exact), with the
    type's display name; no visibility filter."""
    types = t.catalog("biomarker_type_id", "display_name", "category").where(
        F.col("category") == category).drop("category")
    in_panel = t.biomarkers.join(types.select("biomarker_type_id"), "biomarker_type_id",
                                 "left_semi")
    return (distinct_results(in_panel).join(types, "biomarker_type_id")
            .select("biomarker_id", "test_id", "biomarker_type_id", "display_name",
                    "value_numeric", "value_text", "unit", "flag"))


def biomarker_series(t: Tables, type_ids: list[int]) -> DataFrame:
    """Charting rows (live accounts, live reports of any status) for the
    given types; the type filter reaches the results scan."""
    only = t.biomarkers.where(F.col("biomarker_type_id").isin([int(i) for i in type_ids]))
    return biomarker_trends(t.replace(biomarkers=only)).select(*BIOMARKER_TRENDS_COLUMNS)


def results_for_tests(t: Tables, tests: DataFrame) -> DataFrame:
    """Every distinct result on the given reports (``test_id`` plus any
    carried columns), with the catalog's display name."""
    names = t.catalog("biomarker_type_id", "display_name")
    res = distinct_results(t.biomarkers.join(tests.select("test_id"), "test_id", "left_semi"))
    return (res.join(tests, "test_id").join(names, "biomarker_type_id", "left"))


def results_of_recent_uploads(t: Tables, k: int = 100) -> DataFrame:
    """Results on the ``k`` most recently uploaded reports."""
    top = recent_uploads(t.blood_tests, k).select("upload_rank", "test_id")
    return (results_for_tests(t, F.broadcast(top))
            .select("upload_rank", "test_id", "biomarker_id", "biomarker_type_id",
                    "display_name", "value_numeric", "value_operator", "value_text", "unit",
                    "flag"))


def catalog_aliases(t: Tables) -> DataFrame:
    """(alias, biomarker_type_id) for each distinct non-NULL alias entry."""
    return (t.biomarker_types
            .select("biomarker_type_id",
                    F.explode(F.array_distinct("common_aliases")).alias("alias"))
            .where(F.col("alias").isNotNull()))


def extracted_names(t: Tables) -> DataFrame:
    return t.extracted_results.select("raw_name").distinct()


def match_aliases(t: Tables, names: DataFrame | None = None) -> DataFrame:
    """Each name paired with every type listing it exactly as an alias."""
    names = names if names is not None else extracted_names(t)
    aliases = catalog_aliases(t)
    display = t.catalog("biomarker_type_id", "display_name")
    return (names.join(aliases, F.col("raw_name") == F.col("alias"))
            .select("raw_name", "biomarker_type_id")
            .join(display, "biomarker_type_id")
            .select("raw_name", "biomarker_type_id", "display_name"))


def match_mappings(t: Tables, names: DataFrame | None = None) -> DataFrame:
    """Every learned mapping whose raw name equals a name exactly."""
    names = names if names is not None else extracted_names(t)
    return (t.biomarker_mappings.join(names, "raw_name", "left_semi")
            .select("raw_name", "mapping_id", "biomarker_type_id", "loinc_code",
                    "confidence_score", "user_verified"))


def unverified_mappings(t: Tables) -> DataFrame:
    """The review queue: mappings with ``user_verified`` false (not NULL)."""
    return t.biomarker_mappings.where(F.col("user_verified") == F.lit(False))


TIERS = ("verified_mapping", "alias", "display_name", "mapping")


def name_candidates(t: Tables, names: DataFrame) -> DataFrame:
    """All standardisation candidates per name: (raw_name, tier, tier_rank,
    confidence, biomarker_type_id)."""
    mappings = t.biomarker_mappings.join(names, "raw_name", "left_semi")
    verified = F.coalesce(F.col("user_verified"), F.lit(False))
    by_mapping = mappings.select(
        "raw_name", F.when(verified, 1).otherwise(4).alias("tier_rank"),
        F.col("confidence_score").alias("confidence"), "biomarker_type_id")
    by_alias = (names.join(catalog_aliases(t), F.col("raw_name") == F.col("alias"))
                .select("raw_name", F.lit(2).alias("tier_rank"),
                        F.lit(None).cast("decimal(3,2)").alias("confidence"),
                        "biomarker_type_id"))
    display = t.catalog("biomarker_type_id", "display_name")
    by_display = (names.join(display, F.col("raw_name") == F.col("display_name"))
                  .select("raw_name", F.lit(3).alias("tier_rank"),
                          F.lit(None).cast("decimal(3,2)").alias("confidence"),
                          "biomarker_type_id"))
    return by_mapping.unionByName(by_alias).unionByName(by_display)


def standardize_names(t: Tables, names: DataFrame | None = None) -> DataFrame:
    """One catalog type per distinct name, or NULL.

    Tiers, by exact equality: a verified mapping, an alias, a display name,
    then any other mapping.  The lowest tier wins, then the highest
    confidence (NULL last), then the lowest type id.  The code comes from
    the catalog, never from the mapping's own copy.
    """
    names = (names if names is not None else extracted_names(t)).distinct()
    cands = name_candidates(t, names)
    best = (cands.groupBy("raw_name")
            .agg(F.min(F.struct(
                "tier_rank",
                F.when(F.col("confidence").isNull(), 1).otherwise(0).alias("_null_conf"),
                (-F.col("confidence")).alias("_neg_conf"),
                "biomarker_type_id")).alias("_best"))
            .select("raw_name", F.col("_best.tier_rank").alias("tier_rank"),
                    F.col("_best.biomarker_type_id").alias("biomarker_type_id")))
    kinds = F.lit(None).cast("string")
    for rank, kind in reversed(list(enumerate(TIERS, start=1))):
        kinds = F.when(F.col("tier_rank") == rank, F.lit(kind)).otherwise(kinds)
    codes = t.catalog("biomarker_type_id", "loinc_code")
    return (names.join(best, "raw_name", "left")
            .join(codes, "biomarker_type_id", "left")
            .select("raw_name", "biomarker_type_id", "loinc_code", kinds.alias("match_kind")))


def user_biomarker_series(t: Tables, tests: DataFrame) -> DataFrame:
    """Whole trend series (user, type) that contain a visible result on one
    of the given reports.

    The pairs come from the named reports' visible results (text results
    included), found by joining only those reports' results.  Then only reports of
    the accounts found are joined, and a semi join on the pairs keeps whole series
    before the trend window runs, so only affected series are sorted.
    """
    named = tests.select("test_id").distinct()
    on_named = t.biomarkers.join(named, "test_id", "left_semi")
    pairs = (enriched_results(t, results=on_named)
             .select("user_id", "biomarker_type_id").distinct())
    theirs = t.blood_tests.join(pairs.select("user_id").distinct(), "user_id", "left_semi")
    numeric = enriched_results(t, numeric_only=True, tests=theirs).join(
        pairs, ["user_id", "biomarker_type_id"], "left_semi")
    return with_trend_columns(numeric).select(*TRENDS_COLUMNS)
