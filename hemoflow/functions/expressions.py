"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemoflow.schema import HIGH_FLAGS, LOW_FLAGS


def value_display(operator: Column | str = "value_operator",
                  numeric: Column | str = "value_numeric",
                  text: Column | str = "value_text",
                  text_fallback: bool = False) -> Column:
    """The result as shown on a report: the threshold operator followed by the
    number written with two decimals, such as ``<13.50``.

    A NULL operator contributes nothing; with no number the display is the
    operator alone or the empty string.  The text result is never shown
    unless ``text_fallback`` is set, in which case a result without a number
    shows its text when it has one.
    """
    op, num, txt = (F.col(c) if isinstance(c, str) else c for c in (operator, numeric, text))
    shown = F.concat_ws("", op, num.cast("string"))
    if text_fallback:
        return F.when(num.isNull() & txt.isNotNull(), txt).otherwise(shown)
    return shown


def result_status(flag: Column | str = "flag") -> Column:
    """Three-way label from the lab flag, matched exactly.

    ``Low``/``L`` give ``Below Normal``, ``High``/``H`` give ``Above Normal``
    and anything else, NULL, ``Abnormal`` and lower-case spellings included,
    gives ``Normal``.  A clinical reader should not take ``Normal`` to mean the
    value was checked against a range: the catalog holds none.
    """
    f = F.col(flag) if isinstance(flag, str) else flag
    return (F.when(f.isin(*LOW_FLAGS), F.lit("Below Normal"))
            .when(f.isin(*HIGH_FLAGS), F.lit("Above Normal"))
            .otherwise(F.lit("Normal")))


def is_flagged(flag: Column | str = "flag") -> Column:
    """True when the flag is exactly one of the high or low spellings."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(f.isin(*LOW_FLAGS, *HIGH_FLAGS), F.lit(False))


def normalize_text(c: Column | str) -> Column:
    """Trim surrounding white space, collapse inner runs to one space and
    lower-case (Unicode rules)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def unit_key(c: Column | str) -> Column:
    """A unit's spelling without spaces and in lower case, for comparing units."""
    return F.lower(F.replace(F.col(c) if isinstance(c, str) else c, F.lit(" "), F.lit("")))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def trim_lower(c: Column | str) -> Column:
    """Surrounding white space removed and lower-cased (Unicode rules); inner
    spacing is kept."""
    return F.lower(strip_ws(c))
