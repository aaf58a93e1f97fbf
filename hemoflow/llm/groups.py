"""Work on whole groups of rows in bounded tasks, shared by the corpus operators.

Rows are sorted by a key and read as a stream, so a task never holds more than
one group beyond the batch it works on, and many small groups cost one call."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.llm.text import broadcast_within


def in_blocks(df: DataFrame, key: list[str], row_id: str, limit: int) -> DataFrame:
    """``df`` with columns block, first and second.  A group of more than ``limit``
    rows is dealt to blocks, and every two of its blocks, (first, second), meet in a
    group of their own; so all its pairs of rows are met, in bounded groups."""
    large = (df.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("_blocks"))
             .where("_blocks > 1").checkpoint())
    blocks, block = F.coalesce("_blocks", F.lit(1)), F.col("block")
    return (df.join(broadcast_within(large, 100_000), key, "left")
            .withColumn("block", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"first": F.least(block, "_other"), "second": F.greatest(block, "_other")})
            .drop("_blocks", "_other"))


def map_groups(df: DataFrame, key: list[str], work: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
               schema: str) -> DataFrame:
    """Applies ``work`` to frames of whole groups; it is also given where each group
    starts in the frame, and the frame's length."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            starts = _starts(held, key)
            if len(starts) > 2:
                last = starts[-2]
                yield work(held.iloc[:last], starts[:-1])
                held = held.iloc[last:].reset_index(drop=True)
        if held is not None and len(held):
            yield work(held, _starts(held, key))

    return df.repartition(*key).sortWithinPartitions(*key).mapInPandas(apply, schema)


def _starts(rows: pd.DataFrame, key: list[str]) -> np.ndarray:
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for column in key:
        values = rows[column].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), len(rows))


def hubs(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For items 0 to size - 1 with links from ``first`` to ``second``, the smallest
    item that each is linked to, directly or through others, or the item itself."""
    label = np.arange(size)
    while len(first):
        new, low = label.copy(), np.minimum(label[first], label[second])
        np.minimum.at(new, first, low)
        np.minimum.at(new, second, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label
