"""Versioned Parquet tables in a shared folder.

Plain Parquet cannot be overwritten while it is read and has no atomic
replace, so a table here is a folder of versions ``<root>/<name>/v=<n>``.
A writer always writes a fresh version number above every existing one and
Spark's job commit leaves ``_SUCCESS`` in it only once all files are in
place; readers take the highest version that has ``_SUCCESS``.  So a reader
never sees a half-written table, a stopped writer leaves only an unused
folder, and a rerun simply writes the next version.

Old versions are kept; removing them is a retention decision for the
operator, not something a job does behind a reader's back.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from hemoflow.session import work_dir

_VERSION = re.compile(r"^v=(\d+)$")
_RUN = re.compile(r"^run=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class TableStore:
    """Versioned tables under ``root`` (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str, pattern: re.Pattern = _VERSION) -> list[tuple[int, bool]]:
        fs, path, jvm = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            m = pattern.match(status.getPath().getName())
            if m and status.isDirectory():
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                out.append((int(m.group(1)), done))
        return sorted(out)

    def latest_version(self, name: str) -> int | None:
        done = [v for v, ok in self._versions(name) if ok]
        return done[-1] if done else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def path_of(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version}"

    def read(self, name: str) -> DataFrame:
        version = self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        return self.spark.read.parquet(self.path_of(name, version))

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        return self.read(name) if self.exists(name) else default

    def write(self, name: str, df: DataFrame, sort_within: list[str] | None = None,
              options: dict | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read
        back from storage (so later steps do not recompute its lineage)."""
        versions = self._versions(name)
        version = (versions[-1][0] + 1) if versions else 1
        path = self.path_of(name, version)
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.mode("errorifexists").options(**options or {}).parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, *names: str) -> None:
        """Make the newest versions of several tables current at once: one small
        table, written last, names them all."""
        rows = [(name, self.latest_version(name)) for name in names]
        self.write("published", self.spark.createDataFrame(rows, "name string, version long").coalesce(1))

    def read_published(self, name: str) -> DataFrame:
        """``name`` as it was when tables were last published together."""
        versions = {r["name"]: r["version"] for r in self.read("published").collect()}
        return self.spark.read.parquet(self.path_of(name, versions[name]))

    def append(self, name: str, df: DataFrame) -> None:
        """Add ``df`` as one more committed run of the append-only table
        ``name`` (folder ``run=<n>``); a stopped run never becomes visible."""
        runs = self._versions(name, _RUN)
        run = (runs[-1][0] + 1) if runs else 1
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/run={run}")

    def read_appended(self, name: str, schema) -> DataFrame:
        """Union of all committed runs of ``name`` (empty with ``schema`` if
        there are none)."""
        runs = [f"{self.root}/{name}/run={r}" for r, ok in self._versions(name, _RUN) if ok]
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*runs)


# Bump when the layout or meaning of stored job state changes, so state
# written by an older release is never read back by a newer one.
STATE_FORMAT = 8


def dataset_store(spark: SparkSession, dataset_path: str, job: str,
                  root: str | None = None) -> TableStore:
    """The store holding one job's outputs and state for the dataset read
    from ``dataset_path``.

    It lives under ``root`` (default: the session's shared work folder), in a
    folder named after the dataset path and the job, so separate jobs never
    see each other's state, and a run finds the state of the one before it
    whatever files have arrived since.
    """
    base = (root or work_dir(spark)).rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9._-]+", "_", dataset_path.strip("/")) or "dataset"
    return TableStore(spark, f"{base}/hemoflow/{tag}/{job}/format-{STATE_FORMAT}")


class BucketedTable:
    """A table split into hash buckets whose runs rewrite only some buckets.

    Run ``n`` writes its rows under ``<root>/<name>/run=<n>/bucket=<b>`` and
    then a manifest ``<root>/<name>/manifest/run=<n>`` listing the buckets it
    covers (a covered bucket with no rows is empty).  Readers take, for
    every bucket, the newest run whose manifest is committed; a run that
    stopped before its manifest is never read.  A refresh that touches a few
    buckets therefore leaves every other bucket's files untouched.  Choose
    ``buckets`` so a bucket holds a few hundred megabytes of the table.
    """

    def __init__(self, store: TableStore, name: str, buckets: int = 32):
        self.spark = store.spark
        self.buckets = buckets
        self.path = f"{store.root}/{name}"
        self._dirs = TableStore(store.spark, self.path)

    def bucket_of(self, *cols: str):
        """The bucket of a row, from the given key columns."""
        from pyspark.sql import functions as F
        return F.pmod(F.hash(*cols), F.lit(self.buckets)).cast("int")

    def clustered(self, df: DataFrame, *cols: str) -> DataFrame:
        """``df`` dealt out by the key columns, with one bucket in each partition.

        ``repartition`` places a row by the hash that ``bucket_of`` takes, so with a
        multiple of ``buckets`` partitions none holds rows of two buckets."""
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(self.buckets * -(-partitions // self.buckets), *cols)

    def _latest_runs(self) -> dict[int, int]:
        """bucket -> newest committed run covering it (at most one entry per
        bucket, so this stays small)."""
        latest: dict[int, int] = {}
        for run, ok in self._dirs._versions("manifest", _RUN):
            if not ok:
                continue
            for row in self.spark.read.parquet(f"{self.path}/manifest/run={run}").collect():
                latest[row["bucket"]] = max(latest.get(row["bucket"], 0), run)
        return latest

    def exists(self) -> bool:
        return bool(self._latest_runs())

    def read(self, schema, buckets: set[int] | None = None) -> DataFrame:
        """The current rows (of ``buckets`` only, when given)."""
        fs, _, jvm = _fs(self.spark, self.path)
        paths = []
        for bucket, run in sorted(self._latest_runs().items()):
            if buckets is not None and bucket not in buckets:
                continue
            p = f"{self.path}/run={run}/bucket={bucket}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p)):
                paths.append(p)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, df: DataFrame, bucket_col: str, covered: set[int], clustered: bool = False) -> None:
        """Write ``df`` (its bucket in ``bucket_col``) as the next run, covering
        the ``covered`` buckets.  Rows that are ``clustered`` already aren't
        shuffled again."""
        fs, path, _ = _fs(self.spark, self.path)
        names = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
        taken = [int(m.group(1)) for m in (_RUN.match(n) for n in names) if m]
        taken += [r for r, _ in self._dirs._versions("manifest", _RUN)]
        run = max(taken + [0]) + 1
        rows = df.withColumnRenamed(bucket_col, "bucket")
        ((rows if clustered else rows.repartition("bucket"))
         .write.partitionBy("bucket").mode("errorifexists").parquet(f"{self.path}/run={run}"))
        (self.spark.createDataFrame([(int(b),) for b in sorted(covered)], "bucket int")
         .coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/manifest/run={run}"))
