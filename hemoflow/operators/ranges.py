"""Readings set against what they can be compared with: published normal
ranges, the catalog's unit, and people of the same gender and age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.functions.expressions import unit_key
from hemoflow.operators.marts import SERIES, with_trend_columns
from hemoflow.operators.results import enriched_results
from hemoflow.sources.tables import Tables


def results_against_ranges(t: Tables) -> DataFrame:
    """Numeric visible results with the status that a published range gives them.

    A range for the user's own gender goes before one for everybody, and of
    several the one published last counts.  Ranges are first reduced to one per
    type, unit and gender, so a result meets at most two and rows never multiply.
    Results without a range have a NULL status.
    """
    ranges = (t.reference_ranges.groupBy("biomarker_type_id", unit_key("unit").alias("_unit"), "gender")
              .agg(F.max(F.struct("range_id", "low_value", "high_value")).alias("_range")))
    own = ranges.where("gender is not null").withColumnRenamed("_range", "_own")
    general = ranges.where("gender is null").drop("gender").withColumnRenamed("_range", "_general")
    rows = (enriched_results(t, numeric_only=True, user_cols=("gender",))
            .withColumn("_unit", unit_key("unit"))
            .join(own, ["biomarker_type_id", "_unit", "gender"], "left")
            .join(general, ["biomarker_type_id", "_unit"], "left")
            .withColumn("_range", F.coalesce("_own", "_general")))
    value = F.col("value_numeric")
    status = (F.when(F.col("_range").isNull(), None)
              .when(value < F.col("_range.low_value"), "Below Normal")
              .when(value > F.col("_range.high_value"), "Above Normal").otherwise("Normal"))
    return rows.select("biomarker_id", "user_id", "biomarker_type_id", "test_date", "value_numeric",
                       "unit", "_range.range_id", status.alias("range_status"),
                       F.col("result_status").alias("lab_status"))


def in_standard_units(t: Tables) -> DataFrame:
    """Numeric visible results with ``value_numeric`` in the catalog's unit.

    A value in another unit needs a direct conversion to it; results that have
    none, such as those without a unit, are set aside."""
    conversions = (t.unit_conversions
                   .groupBy("biomarker_type_id", unit_key("from_unit").alias("_unit"),
                            unit_key("to_unit").alias("_standard"))
                   .agg(F.min(F.struct("conversion_id", "factor", "shift")).alias("_by")))
    rows = (enriched_results(t, numeric_only=True, catalog_cols=("typical_unit",))
            .withColumn("_unit", unit_key("unit")).withColumn("_standard", unit_key("typical_unit"))
            .join(conversions, ["biomarker_type_id", "_unit", "_standard"], "left"))
    converted = F.round(F.col("value_numeric") * F.col("_by.factor") + F.col("_by.shift"), 2)
    value = F.when(F.col("_unit") == F.col("_standard"), F.col("value_numeric")).otherwise(converted)
    return (rows.withColumn("value_numeric", value.cast("decimal(18,2)"))
            .where(F.col("value_numeric").isNotNull()))


def trends_in_standard_units(t: Tables) -> DataFrame:
    """The trends of :func:`in_standard_units`: each reading with the previous one
    of its series, the change since then and its position from the newest."""
    return with_trend_columns(in_standard_units(t)).select(
        "user_id", "biomarker_type_id", "biomarker_name", "test_date",
        F.col("value_numeric").alias("standard_value"), F.col("typical_unit").alias("standard_unit"),
        "previous_value", "change_from_previous", "test_sequence")


def peer_percentiles(t: Tables) -> DataFrame:
    """Each series' newest reading with its percentile among peers: newest readings
    of the same type and unit by people of the same gender and ten-year age group.

    A reading's percentile is the share of peers below it plus half of those
    equal to it, itself included.  Peers are counted by value, so a group's
    readings are never gathered; users without gender or birth date have none.
    """
    newest = (enriched_results(t, numeric_only=True, user_cols=("gender", "date_of_birth"))
              .groupBy(*SERIES)
              .agg(F.max_by(F.struct("gender", "date_of_birth", "test_date", "unit", "value_numeric"),
                            F.struct("test_date", "test_id", "biomarker_id")).alias("_r"))
              .select(*SERIES, "_r.*").where("gender is not null and test_date >= date_of_birth"))
    day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    age = (F.year("test_date") - F.year("date_of_birth")
           - (day("test_date") < day("date_of_birth")).cast("int"))
    readings = newest.withColumn("age_group", (age - age % 10).cast("int"))
    group = ["biomarker_type_id", "unit", "gender", "age_group"]
    peers = Window.partitionBy(*group)
    below = peers.orderBy("value_numeric").rowsBetween(Window.unboundedPreceding, -1)
    values = (readings.groupBy(*group, "value_numeric").agg(F.count(F.lit(1)).alias("_equal"))
              .withColumn("_below", F.coalesce(F.sum("_equal").over(below), F.lit(0)))
              .withColumn("peers", F.sum("_equal").over(peers))
              .withColumn("percentile", 100.0 * (F.col("_below") + F.col("_equal") / 2) / F.col("peers")))
    r, v = readings.alias("r"), values.alias("v")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"v.{c}")) for c in (*group, "value_numeric")]
    return r.join(v, same).select("r.user_id", "r.biomarker_type_id", "r.gender", "r.age_group",
                                  "r.unit", "r.value_numeric", "v.peers", "v.percentile")
