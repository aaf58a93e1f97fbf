"""Spelling variants against brute force.  All words are made up for the tests."""

import random

import pytest

from hemoflow.llm.spelling import count_words, group_variants, near_in_list


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def vocabulary(seed, letters, size, longest):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(size)})


@pytest.mark.parametrize("seed", range(200))
def test_list_scan_finds_all_pairs(seed):
    words = vocabulary(seed, "abc"[:1 + seed % 3], 40, 8)
    found = near_in_list(words)
    assert len(found) == len({frozenset(p) for p in found})
    assert {frozenset(p) for p in found} == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


@pytest.mark.parametrize("list_words", [4, 1000])
def test_groups_equal_brute_force(spark, list_words):
    words = vocabulary(1, "abé", 400, 7) + ["a" * k for k in (30, 31, 33)]
    n = {w: random.Random(w).choice([1, 5, 25, 125]) for w in words}
    df = spark.createDataFrame([*n.items(), (None, 9)], "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in group_variants(df, list_words=list_words).collect()}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-n[o], o)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in words}


def test_counting(spark):
    rows = [(1, "Étalon étalon ÉTALON short x-ray planets", 0), (2, None, 0), (3, "", 0), (4, "PLANETS,planets日planets", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, word int")
    got = {r["word"]: r["n"] for r in count_words(df, min_count=1).collect()}
    assert got == {"Étalon": 2, "étalon": 1, "planets": 4}
    assert group_variants(count_words(df.limit(0))).count() == 0


def test_words_are_counted_without_python_workers(spark, capsys):
    count_words(spark.createDataFrame([("planets",)], "text string")).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Python" not in plan and "Pandas" not in plan
