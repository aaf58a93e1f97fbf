"""Parsing of result values as printed on reports.

A printed value is trimmed, then may start with a threshold operator
(``<``, ``>``, ``<=``, ``>=``) and spaces.  What follows is a number only when
it is a plain decimal: an optional minus, digits, and optionally a point and
more digits.  Anything starting with a digit, minus or point that is not such
a decimal (``7,2``, ``1,250``, ``1e3``) cannot be stored as a number.
All rules are regular expressions evaluated by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemoflow.functions.expressions import strip_ws

OPERATOR_PATTERN = r"^(<=|>=|<|>)\s*"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
NUMERIC_START = r"^[0-9.\-]"


def trimmed(raw: Column | str) -> Column:
    return strip_ws(raw)


def value_operator(raw: Column | str) -> Column:
    """The leading operator of a trimmed value, or NULL."""
    op = F.regexp_extract(trimmed(raw), OPERATOR_PATTERN, 1)
    return F.when(op != "", op)


def value_rest(raw: Column | str) -> Column:
    """The trimmed value without its operator and the spaces after it."""
    return F.regexp_replace(trimmed(raw), OPERATOR_PATTERN, "")


def looks_numeric(rest: Column) -> Column:
    return rest.rlike(NUMERIC_START)


def is_plain_decimal(rest: Column) -> Column:
    return rest.rlike(PLAIN_DECIMAL)


def exceeds_two_place_range(rest: Column) -> Column:
    """For a plain decimal, whether rounding half away from zero to two
    places gives a magnitude above 99999999.99.

    Decided on the digits themselves, so no precision limit applies: the
    integer part has more than eight significant digits, or is 99999999 with
    a fraction of .995 or more.
    """
    integer = F.regexp_replace(F.regexp_extract(rest, r"^-?([0-9]+)", 1), r"^0+", "")
    fraction = F.rpad(F.regexp_extract(rest, r"\.([0-9]+)$", 1), 3, "0")
    return ((F.length(integer) > 8)
            | ((integer == "99999999") & (F.substring(fraction, 1, 3) >= "995")))


def two_place_value(rest: Column) -> Column:
    """A plain decimal rounded half away from zero to two places, as
    decimal(10,2); callers check the range first.

    Rounding half away from zero at two places depends only on the first
    three fractional digits, so the value is rebuilt from its sign, its
    integer digits without leading zeros and those three digits before the
    one rounding step: exact for any number of digits, with no intermediate
    rounding that could push a value over the range.
    """
    sign = F.when(rest.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    integer = F.regexp_replace(F.regexp_extract(rest, r"^-?([0-9]+)", 1), r"^0+", "")
    fraction = F.rpad(F.regexp_extract(rest, r"\.([0-9]+)$", 1), 3, "0")
    exact = F.concat(sign, F.when(integer == "", F.lit("0")).otherwise(integer), F.lit("."),
                     fraction)
    return F.round(exact.cast("decimal(12,3)"), 2).cast("decimal(10,2)")
