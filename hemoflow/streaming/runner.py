"""Running a streaming job to completion and keeping its output exactly once.

``BatchLog`` is an append-only table with one committed folder per
micro-batch id.  ``foreachBatch`` handlers write their batch's rows there;
a batch id that is already committed is skipped, so when Spark replays a
batch after a failure (the checkpoint says it was not finished) nothing is
delivered twice, and a batch stopped half-way never becomes visible.
Readers merge the committed batches: by maximum per key for
latest-wins state, by sum for counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemoflow.schema import SPECS
from hemoflow.sources.store import TableStore, _fs


class BatchLog:
    def __init__(self, store: TableStore, name: str, schema: StructType):
        self.store = store
        self.spark = store.spark
        self.path = f"{store.root}/{name}"
        self.schema = schema

    def _committed(self) -> dict[int, str]:
        fs, path, jvm = _fs(self.spark, self.path)
        out: dict[int, str] = {}
        if not fs.exists(path):
            return out
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if not name.startswith("batch="):
                continue
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            batch = int(name.split("=", 1)[1].split("-", 1)[0])
            if done and (batch not in out or name < out[batch].rsplit("/", 1)[-1]):
                out[batch] = f"{self.path}/{name}"
        return out

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is committed."""
        if batch_id in self._committed():
            return False
        df.select(*self.schema.fieldNames()).write.parquet(
            f"{self.path}/batch={batch_id}-{uuid.uuid4().hex[:12]}")
        return True

    def read(self) -> DataFrame:
        paths = list(self._committed().values())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def stream_table(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as an append-only stream of Parquet files.

    ``<path>/<table>`` (or ``<path>/<table>.parquet``) as a folder is
    streamed as is; a single file ``<path>/<table>.parquet`` is picked out
    of ``path`` by name.
    """
    reader = spark.readStream.schema(SPECS[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, _, jvm = _fs(spark, path)
    for candidate in (f"{path}/{table}", f"{path}/{table}.parquet"):
        p = jvm.org.apache.hadoop.fs.Path(candidate)
        if fs.exists(p) and fs.getFileStatus(p).isDirectory():
            return reader.parquet(candidate)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(path)


def run_until_caught_up(stream: DataFrame, store: TableStore, name: str, handler,
                        output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress is kept in the
    query's checkpoint so the next run continues where this one ended."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{store.root}/{name}/_checkpoint")
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row that is greatest by ``order`` (a max-merge)."""
    values = [c for c in df.columns if c not in keys]
    ordered = order + [c for c in values if c not in order]
    return (df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_m"))
            .select(*keys, *[F.col(f"_m.{c}").alias(c) for c in values]))
