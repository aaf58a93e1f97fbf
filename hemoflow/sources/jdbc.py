"""Relational database connector.

Raw tables are read in parallel: the key's range is read first, then Spark
issues ``num_partitions`` range queries on the key, each a task.  Marts are
written back with batched inserts from every partition.  Any JDBC driver on
the classpath works; the operational store is typically PostgreSQL.  The array
column ``common_aliases`` needs a driver that maps SQL arrays (PostgreSQL's
does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemoflow.plans.refresh import marts_from, shared_join
from hemoflow.schema import SPECS
from hemoflow.sources.tables import Tables

RAW_TABLES = ("users", "blood_tests", "biomarkers", "biomarker_types", "biomarker_mappings")


def partition_options(lower: int, upper: int, num_partitions: int) -> dict[str, str]:
    """Options for a key-range partitioned read covering [lower, upper]."""
    parts = max(1, min(num_partitions, upper - lower + 1))
    return {"lowerBound": str(lower), "upperBound": str(upper + 1),
            "numPartitions": str(parts)}


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    num_partitions: int = 64, fetch_rows: int = 10_000) -> DataFrame:
    """One raw table, read in ``num_partitions`` key ranges and cast to its
    fixed schema.  Each range arrives in batches of ``fetch_rows``, so it is
    never whole in memory."""
    spec = SPECS[table]
    key = spec.key
    bounds = (spark.read.format("jdbc").options(**properties)
              .option("url", url)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
              .load().first())
    reader = spark.read.format("jdbc").options(**properties).option("url", url) \
        .option("dbtable", table).option("fetchsize", fetch_rows)
    if bounds is not None and bounds["lo"] is not None:
        reader = reader.option("partitionColumn", key).options(
            **partition_options(int(bounds["lo"]), int(bounds["hi"]), num_partitions))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def read_sources_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                      num_partitions: int = 64) -> Tables:
    frames = {name: read_table_jdbc(spark, url, name, properties, num_partitions)
              for name in RAW_TABLES}
    return Tables.of(spark, **frames)


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                     batch_size: int = 10_000) -> None:
    """Replace a table's rows, keeping its definition (truncate, then
    insert from every partition in batches)."""
    (df.write.format("jdbc").options(**properties).option("url", url)
     .option("dbtable", table).option("truncate", "true").option("batchsize", batch_size)
     .mode("overwrite").save())


def jdbc_sync(spark: SparkSession, url: str, properties: dict[str, str],
              num_partitions: int = 64) -> DataFrame:
    """Read the raw tables from the database, rebuild the marts and write
    them back; returns (mart, row_count)."""
    counts = []
    with shared_join(read_sources_jdbc(spark, url, properties, num_partitions)) as enriched:
        for name, df in marts_from(enriched).items():
            write_table_jdbc(df, url, name, properties)
            counts.append((name, df.count()))
    return spark.createDataFrame(counts, "mart string, row_count bigint")
