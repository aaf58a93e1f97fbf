"""Reading the raw tables.

``Tables`` is the bundle every job takes: one lazily read DataFrame per raw
table, each read with its fixed schema so a drifted file fails loudly instead
of silently changing types.  Only the columns a query selects are read, and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemoflow.schema import SPECS

# The catalog is a dimension bounded by the size of the coding standard it
# follows (about 100,000 codes); above this many rows it is joined by shuffle.
CATALOG_BROADCAST_ROWS = 200_000
# Result of the catalog size check per catalog file, so jobs over the same
# dataset check it once per process.
_CATALOG_CHECKED: dict[str, bool] = {}
# Lets adaptive execution split a skewed join whose partitioning a later window
# or grouping would reuse.  Only a join that is skewed pays the extra shuffle.
SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# Rows of these tables take about ten times their stored size in a task that sorts or
# combines them, so tasks get less to read than by Spark's defaults.
TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "32m",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


class Tables:
    """The raw tables of one dataset, read on first use.

    ``Tables(spark, path)`` reads ``<path>/<table>.parquet`` for each table;
    ``Tables.of(spark, name=df, ...)`` wraps DataFrames that are already built
    (in tests, or when a job derives its input from other tables).
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._frames_given = set(self._frames)
        self._catalog_small: bool | None = None

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name} was not given")
            spec = SPECS[name]
            self._frames[name] = (self.spark.read.schema(spec.schema)
                                  .parquet(f"{self.path}/{name}.parquet"))
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for other DataFrames."""
        merged = {n: self.table(n) for n in self._frames}
        merged.update(frames)
        out = Tables(self.spark, self.path, merged)
        return out

    users = property(lambda self: self.table("users"))
    blood_tests = property(lambda self: self.table("blood_tests"))
    biomarker_types = property(lambda self: self.table("biomarker_types"))
    biomarkers = property(lambda self: self.table("biomarkers"))
    biomarker_mappings = property(lambda self: self.table("biomarker_mappings"))
    extracted_results = property(lambda self: self.table("extracted_results"))
    test_updates = property(lambda self: self.table("test_updates"))
    erasure_requests = property(lambda self: self.table("erasure_requests"))
    reference_ranges = property(lambda self: self.table("reference_ranges"))
    unit_conversions = property(lambda self: self.table("unit_conversions"))

    def catalog(self, *cols: str) -> DataFrame:
        """The catalog projected to ``cols``, marked for broadcast when its
        row count is within the checked bound."""
        df = self.biomarker_types.select(*cols) if cols else self.biomarker_types
        if self._catalog_small is None:
            key = (f"{self.path}/biomarker_types.parquet"
                   if self.path and "biomarker_types" not in self._frames_given else None)
            if key in _CATALOG_CHECKED:
                self._catalog_small = _CATALOG_CHECKED[key]
            else:
                self._catalog_small = (
                    self.biomarker_types.limit(CATALOG_BROADCAST_ROWS + 1).count()
                    <= CATALOG_BROADCAST_ROWS)
                if key:
                    _CATALOG_CHECKED[key] = self._catalog_small
        return F.broadcast(df) if self._catalog_small else df


def read_tables(spark: SparkSession, path: str) -> Tables:
    """Bundle of the raw tables stored as Parquet under ``path``.

    The session is told to split skewed joins, so that an account with a large
    share of all results isn't one task, and to keep tasks small, unless it has
    sizes of its own."""
    spark.conf.set(SPLIT_SKEWED_JOINS, "true")
    chosen = spark.conf.getAll
    for name, size in TASK_SIZES.items():
        if name not in chosen:
            spark.conf.set(name, size)
    return Tables(spark, path)
