"""Printed-value parsing agrees with Python's decimal arithmetic on many
random values, including ones at the edge of the two-decimal range."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from hemoflow.functions.parsing import (exceeds_two_place_range, is_plain_decimal,
                                        two_place_value, value_operator, value_rest)

LIMIT = Decimal("99999999.99")


def random_values(n, seed=11):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        kind = rng.random()
        digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 12)))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 25)))
        if kind < 0.15:
            digits = "99999999"
            frac = rng.choice(["99", "994", "995", "9949999999999999999999", "5", ""])
        number = ("-" if rng.random() < 0.2 else "") + digits + (f".{frac}" if frac else "")
        op = rng.choice(["", "", "<", ">", "<=", ">=", "< ", ">=  "])
        pad = rng.choice(["", " ", "\t"])
        out.append(f"{pad}{op}{number}{pad}")
    return out


def expected(raw):
    text = raw.strip()
    op = None
    for candidate in ("<=", ">=", "<", ">"):
        if text.startswith(candidate):
            op, text = candidate, text[len(candidate):].lstrip()
            break
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return op, abs(value) > LIMIT, value


def test_parsing_matches_decimal_arithmetic(spark):
    values = random_values(3000)
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    rest = value_rest("raw")
    rows = df.select("raw", value_operator("raw").alias("op"), is_plain_decimal(rest).alias("ok"),
                     exceeds_two_place_range(rest).alias("big"),
                     F.when(~exceeds_two_place_range(rest), two_place_value(rest)).alias("v")
                     ).collect()
    for r in rows:
        op, big, value = expected(r.raw)
        assert r.ok, r.raw
        assert r.op == op, r.raw
        assert r.big == big, r.raw
        if not big:
            assert r.v == value, r.raw
