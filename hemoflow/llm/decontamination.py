"""Removal of benchmark passages by pigeonhole edit matching.

A benchmark item that occurs in a document with at most e edits, cut into
e + 1 pieces, has a piece without an edit.  So all pieces are looked up in
every document in one pass of an Aho-Corasick automaton, and where one is
found, Myers' bit-parallel distance tells whether the item lies there within
its error budget.

Case and white space don't count: both sides are lower-cased and runs of white
space become one space.  The items are a query set against all documents.
They are taken in blocks of at most ``block_chars`` characters, each of which
is sent to all tasks, so the memory that a task needs doesn't depend on the
number of items; documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed for each character of an item.
ERROR_RATE = 0.08
BLOCK_CHARS = 4_000_000
MATCHES = "array<struct<item_id:bigint,start:int,end:int,distance:int>>"


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``item`` cut into budget + 1 pieces of nearly equal length, with their offsets."""
    cuts = [k * len(item) // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def closest(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """(end, distance) of the occurrence of ``pattern`` in ``text`` with the
    fewest edits, the first of equals, or None if all exceed ``budget``.

    Bit i of ``up`` and ``down`` tells whether the edit distance rises or falls
    from row i to row i + 1 of the current column.
    """
    size, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    at: dict[str, int] = {}
    for k, char in enumerate(pattern):
        at[char] = at.get(char, 0) | 1 << k
    up, down, distance, best = size, 0, len(pattern), None
    for end, char in enumerate(text, 1):
        same = at.get(char, 0)
        level = (((same & up) + up) ^ up) | same | down
        rises = down | (size & ~(level | up))
        falls = up & level
        if rises & last:
            distance += 1
        elif falls & last:
            distance -= 1
        rises, falls = rises << 1 & size, falls << 1 & size
        up = falls | (size & ~((same | down) | rises))
        down = rises & (same | down)
        if distance <= budget and (best is None or distance < best[1]):
            best = end, distance
            if not distance:
                break
    return best


class Matcher:
    """Finds the given (item_id, text) items in texts."""

    def __init__(self, items: Iterable[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items = [(k, x, int(len(x) * error_rate)) for k, t in items if (x := normalise(t))]
        where: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item, budget) in enumerate(self.items):
            for offset, piece in pieces(item, budget):
                where.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        if where:
            self.automaton.make_automaton()
        else:
            self.automaton = None

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, start, end, distance) for each item and each place where it
        lies within its budget, in the normalised text; start is exact up to
        the number of edits."""
        text, found, checked = normalise(text), [], {}
        if self.automaton is None:
            return found
        for end, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                item_id, item, budget = self.items[number]
                start = end + 1 - length - offset
                # pieces of one occurrence point at starts a few edits apart
                if start <= checked.get(number, -len(text) - len(item)):
                    continue
                if text.startswith(item, max(start, 0)) and start >= 0:
                    found.append((item_id, start, start + len(item), 0))
                    checked[number] = start + budget
                    continue
                low = max(start - budget, 0)
                hit = closest(item, text[low:start + len(item) + budget], budget)
                if hit:
                    stop = low + hit[0]
                    found.append((item_id, max(stop - len(item), 0), stop, hit[1]))
                    checked[number] = start + budget
        return found


def blocks_of(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The items that have a text, in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def matches(text: Column | str, items: list[tuple[int, str]],
            error_rate: float = ERROR_RATE) -> Column:
    """Where one block of items occurs in a text column; an empty array for
    null, empty and clean texts."""
    @F.pandas_udf(MATCHES)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(items, error_rate)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "start", "end", "distance"), m))
                              for m in matcher.find(t)] for t in texts], dtype=object)
    return apply(text)


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and occurrence: doc_id, item_id, start, end and
    distance.  Items and texts that are null or blank match nothing."""
    found = None
    for block in blocks_of(items):
        part = (docs.select("doc_id", F.explode(matches("text", block, error_rate)).alias("m"))
                .select("doc_id", "m.*"))
        found = part if found is None else found.unionByName(part)
    return found


def without_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The rows of ``docs`` that contain no item, all columns kept."""
    for block in blocks_of(items):
        docs = docs.where(F.size(matches("text", block, error_rate)) == 0)
    return docs
