"""Rebuilding the analytics marts.

``refresh_marts`` computes the joined visible results once and persists
them (memory, spilling to disk; a lost block is recomputed from lineage).  They meet
the catalog afterwards, so that its texts aren't shuffled with every result.
Adaptive execution may split the account join while it fills the cache, so an
account with a large share of all results isn't one task; statistics and
summary then combine rows before they shuffle them.  Each mart is written as a new committed version;
readers switch to it only once it is complete.

``incremental_trends_refresh`` keeps a fingerprint of every series (row
count and a sum of row hashes over everything a trend row depends on).  A
run recomputes the trend window only for series whose fingerprint changed,
appeared or vanished, and rewrites only the hash buckets holding them.  The first
run deals the joined readings out by series once, one bucket to a partition, for the
trend window and for the buckets' files.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hemoflow.functions.expressions import result_status
from hemoflow.operators.marts import (ACCOUNT, STATISTICS_COLUMNS, SUMMARY_COLUMNS, TRENDS_COLUMNS,
                                      statistics_of, summary_of, with_trend_columns)
from hemoflow.operators.results import RESULT_COLUMNS, single_results
from hemoflow.operators.staging import live_users, visible_tests
from hemoflow.session import work_dir
from hemoflow.sources.store import BucketedTable, TableStore
from hemoflow.sources.tables import Tables

MARTS = ("mart_biomarker_trends", "mart_biomarker_statistics", "mart_user_health_summary")


def marts_from(enriched: DataFrame) -> dict[str, DataFrame]:
    """The three marts derived from joined visible results."""
    numeric = enriched.where(F.col("value_numeric").isNotNull())
    return {
        "mart_biomarker_trends": with_trend_columns(numeric).select(*TRENDS_COLUMNS),
        "mart_biomarker_statistics": statistics_of(numeric).select(*STATISTICS_COLUMNS),
        "mart_user_health_summary": summary_of(enriched).select(*SUMMARY_COLUMNS),
    }


def account_results(t: Tables) -> DataFrame:
    """Distinct results on visible reports of live accounts, with what the marts need
    of both."""
    reports = visible_tests(t.blood_tests).select("test_id", "user_id", "test_date")
    return (t.biomarkers.select(*RESULT_COLUMNS).distinct().drop("value_operator", "value_text")
            .join(reports, "test_id").join(live_users(t.users).select(*ACCOUNT), "user_id"))


@contextmanager
def shared_join(t: Tables):
    """The joined visible results, computed once and cached for the duration of
    the block; the catalog joins what is cached."""
    cached = account_results(t).persist(StorageLevel.MEMORY_AND_DISK)
    types = t.catalog("biomarker_type_id", "loinc_code", F.col("display_name").alias("biomarker_name"), "category")
    try:
        cached.count()
        yield cached.join(types, "biomarker_type_id").withColumn("result_status", result_status())
    finally:
        cached.unpersist()


def refresh_marts(t: Tables, store: TableStore) -> DataFrame:
    """Replace the three marts in full and report the rows each received."""
    counts = []
    with shared_join(t) as enriched:
        for name, df in marts_from(enriched).items():
            written = store.write(name, df)
            counts.append((name, written.count()))
    return t.spark.createDataFrame(counts, "mart string, row_count bigint")


SERIES_KEYS = ["user_id", "biomarker_type_id"]
#: What a trend row is computed from.
READING_COLUMNS = [*SERIES_KEYS, "test_id", "biomarker_id", "test_date", "value_numeric", "unit", "flag",
                   "biomarker_name", "loinc_code", "category", "result_status"]
FINGERPRINT_SCHEMA = StructType([StructField("user_id", LongType()),
                                 StructField("biomarker_type_id", LongType()),
                                 StructField("rows", LongType()),
                                 StructField("digest", LongType())])


def series_fingerprints(numeric: DataFrame) -> DataFrame:
    """(user_id, biomarker_type_id, rows, digest) for every series.

    The digest sums a 64-bit hash of each reading over every column a trend
    row is computed from, so any change, addition or removal of a reading,
    its report or its account details changes the series' digest.
    """
    hashed = ["test_id", "biomarker_id", "test_date", "value_numeric", "unit", "flag",
              "biomarker_name", "loinc_code", "category"]
    # a hash skips NULLs, so where they are is hashed as well
    row_hash = F.xxhash64(*hashed, *[F.col(c).isNull() for c in hashed])
    return (numeric.groupBy(*SERIES_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(row_hash.cast("decimal(38,0)")).alias("_sum"))
            .select(*SERIES_KEYS, "rows",
                    F.xxhash64("_sum").alias("digest")))


def incremental_trends_refresh(t: Tables, store: TableStore, buckets: int = 32) -> DataFrame:
    """Bring the stored trends mart up to date, rewriting only the hash
    buckets that hold affected series; the result always equals the mart
    computed in full.

    The mart and the series fingerprints are bucketed tables
    (:class:`BucketedTable`): a run compares fingerprints, recomputes the
    trend window only for affected series, and writes new versions of just
    their buckets (the other series of those buckets are carried over), then
    records the new fingerprints of the same buckets.  A run stopped before
    the fingerprints are recorded is simply redone by the next one.  Another
    number of ``buckets`` starts a new table, which is computed in full.
    """
    spark = t.spark
    work_dir(spark)
    mart = BucketedTable(store, f"incremental_trends_{buckets}", buckets)
    prints = BucketedTable(store, f"incremental_trends_{buckets}_fingerprints", buckets)
    bucket = mart.bucket_of(*SERIES_KEYS)
    readings = single_results(t, numeric_only=True, details=()).select(*READING_COLUMNS)
    trend_schema = with_trend_columns(readings).select(*TRENDS_COLUMNS).schema
    begun = mart.exists() and prints.exists()
    numeric = (readings if begun else with_trend_columns(mart.clustered(readings, *SERIES_KEYS))).checkpoint()
    now_prints = series_fingerprints(numeric).withColumn("_bucket", bucket).checkpoint()
    if begun:
        cur = now_prints.alias("c")
        prev = prints.read(FINGERPRINT_SCHEMA).withColumn("_bucket", bucket).alias("p")
        affected = (cur.join(prev, SERIES_KEYS, "full_outer")
                    .where(~F.col("c.rows").eqNullSafe(F.col("p.rows"))
                           | ~F.col("c.digest").eqNullSafe(F.col("p.digest")))
                    .select(*SERIES_KEYS, F.coalesce("c._bucket", "p._bucket").alias("_bucket"))
                    .checkpoint())
        covered = {r[0] for r in affected.select("_bucket").distinct().collect()}
        if not covered:
            return mart.read(trend_schema)
        kept = mart.read(trend_schema, covered).join(affected, SERIES_KEYS, "left_anti")
        fresh = with_trend_columns(numeric.join(affected.drop("_bucket"), SERIES_KEYS,
                                                "left_semi")).select(*TRENDS_COLUMNS)
        rows = kept.select(*TRENDS_COLUMNS).unionByName(fresh)
    else:
        covered = set(range(buckets))
        rows = numeric.select(*TRENDS_COLUMNS)
    mart.write(rows.withColumn("_bucket", bucket), "_bucket", covered, clustered=not begun)
    prints.write(now_prints.where(F.col("_bucket").isin(sorted(covered))), "_bucket", covered)
    return mart.read(trend_schema)
