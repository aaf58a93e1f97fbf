"""Hashing of words and word shingles, shared by the corpus operators.

All functions work on one whole text and return 64-bit hashes that are the
same on every machine and in every run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per white-space separated word; none for a null or blank text."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``width`` words, repeats included.  A text with
    fewer words is one shingle; a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = (out ^ words[k:k + count]) * _ODD
        out ^= out >> np.uint64(31)
    return out


def fold(id_column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, from its id alone."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; a
    larger one is returned as it is and joins by shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
