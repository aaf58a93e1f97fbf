"""Groups spelling variants of a vocabulary: words that differ by one character.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  A word that has a near word of far higher count is taken for a
variant of it, and so on up to the root of the group.

Near words share at least half of their characters at the start or at the end.
So the vocabulary is dealt by half words, and a list of words with a common half
is sorted and scanned: for a word, the rows of its edit matrix are kept for as
long as the next word begins like the one before, and once a prefix is more than
one edit away, all words with that prefix are skipped.  A half that very many
words share is divided again by half of what remains, so no list is long.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.session import work_dir

MIN_LENGTH = 6
MIN_COUNT = 5
#: A near word this many times as frequent is the form that a word is a variant of.
DOMINANCE = 5
#: Words in a list, at most, unless they have all but one character in common.
LIST_WORDS = 1_000
#: Pairs that a task hands over together, about.
PAIRS_AT_ONCE = 10_000


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its occurrences in column text of ``docs``, of every run of
    letters (A to Z and U+00C0 to U+00FF) that is long and frequent enough.  Only
    A to Z are lower-cased.  Null texts have no words."""
    runs = F.regexp_extract_all(F.translate("text", ascii_uppercase, ascii_lowercase),
                                F.lit("[a-z\u00c0-\u00ff]{%d,}" % min_length), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def near_in_list(words: list[str]) -> list[tuple[str, str]]:
    """All pairs of different ``words`` that are one edit apart."""
    words, found = sorted(words), []
    shared = [0] + [len(commonprefix(pair)) for pair in zip(words, words[1:])]
    for i, word in enumerate(words):
        size = len(word)
        # rows[d]: edits between the first d characters of the other word and the
        # first d - 1, d and d + 1 of this one; at first the other is this one
        rows, alive = [(1, 0, 1)] * (size + 1), size
        keep = size
        for j in range(i + 1, len(words)):
            keep = min(keep, shared[j])
            if keep > alive:
                continue
            other, alive = words[j], len(words[j])
            del rows[keep + 1:]
            for d in range(keep, len(other)):
                before, same, after = rows[d]
                c = other[d]
                low = min(before + (d < 1 or d > size or word[d - 1] != c), same + 1)
                mid = min(same + (d >= size or word[d] != c), after + 1, low + 1)
                high = min(after + (d + 1 >= size or word[d + 1] != c), mid + 1)
                rows.append((low, mid, high))
                if low > 1 and mid > 1 and high > 1:
                    alive = d
                    break
            else:
                gap = size - len(other)
                if abs(gap) < 2 and rows[-1][gap + 1] == 1:
                    found.append((word, other))
            keep = len(rows) - 1
    return found


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """Every pair (word, other) of different words in column word of ``words``
    that are one edit apart, in both directions."""
    key = ["size", "left", "right", "head", "tail"]

    def divided(rows: DataFrame) -> DataFrame:
        """Of what is not yet known to be common, half at the start or at the end."""
        half = ((F.col("size") - F.col("left") - F.col("right")) / 2).cast("int")
        cut = F.explode(F.array(F.struct((F.col("left") + half).alias("left"), "right"),
                                F.struct("left", (F.col("right") + half).alias("right"))))
        return (rows.select("word", "size", cut.alias("cut")).select("word", "size", "cut.*")
                .withColumn("head", F.substring("word", F.lit(1), F.col("left")))
                .withColumn("tail", F.right("word", F.col("right"))).distinct())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in batches:
            for listed, end in zip(batch["words"], batch["from_end"]):
                turn = slice(None, None, -1 if end else 1)
                found += [(a[turn], b[turn]) for a, b in near_in_list([w[turn] for w in listed])]
                if len(found) >= PAIRS_AT_ONCE:
                    yield pd.DataFrame(found, columns=["word", "other"])
                    found = []
        if found:
            yield pd.DataFrame(found, columns=["word", "other"])

    # lists are small but take long to scan, so they stay spread over all tasks
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # size is the length of the shorter word of a pair
    length, none = F.length("word"), F.lit(0)
    rows = divided(words.where(length > 0).select(
        "word", F.explode(F.array(length, length - 1)).alias("size"), none.alias("left"), none.alias("right")))
    pairs = None
    while True:
        sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("words"))
        long = (F.col("words") > list_words) & (F.col("size") - F.col("left") - F.col("right") > 1)
        many = sizes.where(long).drop("words").checkpoint()
        short = (rows.join(many, key, "left_anti").repartition(tasks, *key)
                 .groupBy(*key).agg(F.collect_list("word").alias("words")))
        found = (short.where(F.size("words") > 1).select("words", (F.col("right") > F.col("left")).alias("from_end"))
                 .mapInPandas(scan, "word string, other string"))
        pairs = found if pairs is None else pairs.unionByName(found)
        if many.isEmpty():
            break
        rows = divided(rows.join(many, key, "left_semi")).checkpoint()
    return (pairs.select(F.explode(F.array(F.struct("word", "other"),
                                           F.struct(F.col("other").alias("word"), F.col("word").alias("other"))))
                         .alias("p")).select("p.*").distinct())


def group_variants(words: DataFrame, dominance: int = DOMINANCE, list_words: int = LIST_WORDS) -> DataFrame:
    """One row per row of ``words`` (different words, n): word; form, its most
    frequent near word (of equal ones the first in code-point order) if that is at
    least ``dominance`` times as frequent, else null; root, the end of the chain of
    forms; n; n_near, the number of near words; form_n, the form's n."""
    work_dir(words.sparkSession)
    words = words.where("word is not null").select("word", "n").checkpoint()
    near = near_words(words, list_words).join(
        words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(
        F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    has_form = -F.col("best.less") >= dominance * F.col("n")
    rows = (words.join(best, "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.when(has_form, F.col("best.other")).alias("form"),
                    F.when(has_form, -F.col("best.less")).alias("form_n")).checkpoint())
    # each step doubles how far a word sees; counts grow along a chain, so it ends
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        seen = roots.join(ahead, "root", "left").checkpoint()
        roots = seen.select("word", F.coalesce("next", "root").alias("root"))
        if seen.where("next is not null").isEmpty():
            break
    return (rows.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
