"""Document fingerprints as threshold-scaled sketches.

A sketch keeps every shingle hash that lies below a fixed fraction of the
hash range.  Whether a hash is kept depends on nothing but itself, so the
sketch of a union is the union of the sketches, and the overlap of two
sketches estimates how much of one document another contains even when one
is thousands of times longer.

A fingerprint is the base64 text of the sorted hashes, 32 bits each.  A text
with no hash below the threshold keeps its smallest one, so that only texts
without words have the empty fingerprint.  Equal texts have equal
fingerprints; null and blank texts have the empty one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hemoflow.llm.text import SHINGLE_WORDS, shingle_hashes

#: One hash in this many is kept.
SCALE = 4


def sketch(text: str | None, scale: int = SCALE, width: int = SHINGLE_WORDS) -> str:
    """The fingerprint of one text."""
    hashes = (shingle_hashes(text, width) >> np.uint64(32)).astype(np.uint32)
    if not len(hashes):
        return ""
    kept = hashes[hashes < 2**32 // scale]
    kept = np.unique(kept) if len(kept) else hashes.min(keepdims=True)
    return base64.b64encode(kept.astype("<u4").tobytes()).decode("ascii")


def _hashes(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u4")


def merge(first: str, second: str, scale: int = SCALE) -> str:
    """The fingerprint of two documents taken together."""
    both = np.union1d(_hashes(first), _hashes(second))
    kept = both[both < 2**32 // scale]
    return base64.b64encode((kept if len(kept) else both[:1]).astype("<u4").tobytes()).decode("ascii")


def overlap(first: str | None, second: str | None) -> float:
    """Estimated share of the smaller document that the other contains."""
    if first == second:
        return 1.0
    a, b = _hashes(first), _hashes(second)
    if not len(a) or not len(b):
        return 0.0
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def fingerprint(text: Column | str, scale: int = SCALE, width: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column; never null."""
    @F.pandas_udf("string")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sketch(t, scale, width) for t in texts], dtype=object)
    return apply(text)


def compare(text: Column | str, *others: Column | str, scale: int = SCALE,
            width: int = SHINGLE_WORDS) -> Column:
    """``prints``, the fingerprints of a text column and of the others, and
    ``shared``, how much of the smaller document the other one contains (0 to 1)
    for the text and each of the others.  A null counts as an empty text, and two
    empty texts are alike."""
    @F.pandas_udf("struct<prints:array<string>,shared:array<double>>")
    def apply(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            prints = [[sketch(t, scale, width) for t in row] for row in zip(*columns)]
            yield pd.DataFrame({"prints": prints,
                                "shared": [[overlap(p[0], x) for x in p[1:]] for p in prints]})
    return apply(text, *others)
