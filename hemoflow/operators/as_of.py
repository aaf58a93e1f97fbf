"""As-of join: the state that held when something happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a time before all others.
BEGINNING = "0001-01-01 00:00:00"


def _time(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(BEGINNING).cast("timestamp_ntz"))


def as_of_join(rows: DataFrame, states: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """``rows`` with a struct column ``state``: the row of ``states`` with the same
    ``key`` that started last, at or before the time ``at``.  NULL in ``since`` means
    from the beginning; NULL in ``at`` is taken as the beginning.  Rows without a
    state are left out.

    Rows and states are put in one order of time instead of being paired.  Each month
    of a key is ordered by itself and starts with the state that the months before
    it left, so a busy key is spread over as many tasks as it has months.
    """
    state = F.struct(*[F.col(f"`{c}`") for c in states.columns])
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    starts = states.select(F.col(key).alias("_key"), _time(since).alias("_time"), state.alias("state"))
    events = starts.withColumn("_row", F.lit(None).cast(rows.select(row.alias("r")).schema["r"].dataType)
                               ).unionByName(rows.select(
        F.col(key).alias("_key"), _time(at).alias("_time"), row.alias("_row")), allowMissingColumns=True)
    month = F.trunc("_time", "month").alias("_month")

    left = events.groupBy("_key", month).agg(
        F.max_by("state", F.when(F.col("state").isNotNull(), F.col("_time"))).alias("_left"))
    before = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("_key", "_month", F.last("_left", ignorenulls=True).over(before).alias("_carried"))

    so_far = (Window.partitionBy("_key", "_month").orderBy("_time", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (events.withColumn("_month", F.trunc("_time", "month"))
             .withColumn("state", F.last("state", ignorenulls=True).over(so_far))
             .where("_row is not null").join(carried, ["_key", "_month"]))
    return (found.withColumn("state", F.coalesce("state", "_carried")).where("state is not null")
            .select("_row.*", "state"))
