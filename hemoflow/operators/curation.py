"""Curation reports over the name vocabulary: ambiguous wordings, mapping
codes that disagree with the catalog, and aliases claimed by several types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.operators.lookups import catalog_aliases
from hemoflow.sources.tables import Tables


def ambiguous_raw_names(t: Tables) -> DataFrame:
    """Raw names that mappings send to two or more distinct types."""
    m = t.biomarker_mappings
    return (m.groupBy("raw_name")
            .agg(F.count_distinct("biomarker_type_id").alias("type_count"),
                 F.array_sort(F.collect_set("biomarker_type_id")).alias("type_ids"),
                 F.count(F.when(F.col("user_verified"), True)).alias("verified_count"),
                 F.min(F.struct(
                     F.when(F.col("confidence_score").isNull(), 1).otherwise(0).alias("_null"),
                     (-F.col("confidence_score")).alias("_neg"),
                     "biomarker_type_id")).alias("_top"))
            .where(F.col("type_count") >= 2)
            .select("raw_name", "type_count", "type_ids", "verified_count",
                    F.col("_top.biomarker_type_id").alias("top_type_id")))


def mapping_code_mismatches(t: Tables) -> DataFrame:
    """Mappings whose copied code is set and differs from their type's
    catalog code (a NULL catalog code or a missing type also differ)."""
    codes = t.catalog("biomarker_type_id", F.col("loinc_code").alias("catalog_code"))
    return (t.biomarker_mappings.where(F.col("loinc_code").isNotNull())
            .join(codes, "biomarker_type_id", "left")
            .where(~F.col("loinc_code").eqNullSafe(F.col("catalog_code")))
            .select("mapping_id", "raw_name", "biomarker_type_id",
                    F.col("loinc_code").alias("mapping_code"), "catalog_code"))


def alias_collisions(t: Tables) -> DataFrame:
    """Alias strings listed by two or more distinct catalog types."""
    return (catalog_aliases(t).groupBy("alias")
            .agg(F.count_distinct("biomarker_type_id").alias("type_count"),
                 F.array_sort(F.collect_set("biomarker_type_id")).alias("type_ids"))
            .where(F.col("type_count") >= 2))
