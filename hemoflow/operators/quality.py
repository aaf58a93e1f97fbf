"""Data-quality checks for the rules the relational schema declares.

Parquet enforces none of them, so each check returns the offending keys or
rows and an empty result is a pass.  Every check is a filter, an aggregate
or an anti join over whole tables; results from many tables are combined
with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.functions.parsing import (exceeds_two_place_range, is_plain_decimal,
                                        looks_numeric, value_rest)
from hemoflow.schema import FLAGS, GENDERS, OPERATORS, SPECS, STATUSES
from hemoflow.sources.tables import Tables

# Keys the schema declares unique, in table order.
UNIQUE_KEYS = [("users", ("user_id",)), ("users", ("email",)), ("blood_tests", ("test_id",)),
               ("biomarkers", ("biomarker_id",)), ("biomarker_types", ("biomarker_type_id",)),
               ("biomarker_types", ("loinc_code",)), ("biomarker_mappings", ("mapping_id",)),
               ("biomarker_mappings", ("raw_name", "biomarker_type_id"))]
# Foreign keys: child table, child column, parent table, parent column.
RELATIONSHIPS = [("blood_tests", "user_id", "users", "user_id"),
                 ("biomarkers", "test_id", "blood_tests", "test_id"),
                 ("biomarkers", "biomarker_type_id", "biomarker_types", "biomarker_type_id"),
                 ("biomarker_mappings", "biomarker_type_id", "biomarker_types",
                  "biomarker_type_id")]
CHECKED_TABLES = ["users", "blood_tests", "biomarker_types", "biomarkers", "biomarker_mappings"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Values of ``cols`` occurring in two or more rows; NULL-bearing values
    are exempt.  Returns the key columns and ``occurrences``."""
    return (df.select(*cols).dropna(subset=list(cols)).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_unique_keys(t: Tables) -> DataFrame:
    """Values of the declared unique keys that occur in two or more rows,
    exact repeated rows included; NULL-bearing values are exempt."""
    frames = []
    for table, cols in UNIQUE_KEYS:
        dup = check_unique(t.table(table), cols)
        frames.append(dup.select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            F.concat_ws(" | ", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
            "occurrences"))
    return union_all(frames)


def check_nulls(df: DataFrame, key: str, cols: tuple[str, ...]) -> DataFrame:
    """(column_name, row_key) for each NULL among ``cols``, in one scan."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))
            .select(F.explode(names).alias("column_name"), F.col(key).alias("row_key"))
            .where(F.col("column_name").isNotNull()))


def check_not_null(t: Tables) -> DataFrame:
    """(table, column, row key) for each NULL in a required column."""
    frames = [check_nulls(t.table(table), SPECS[table].key, SPECS[table].required)
              .select(F.lit(table).alias("table_name"), "column_name", "row_key")
              for table in CHECKED_TABLES]
    return union_all(frames).distinct()


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent row (soft-deleted
    parents count as present)."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return (child.where(F.col(fk).isNotNull())
            .join(keys, F.col(fk) == F.col("_pk"), "left_anti"))


def check_relationships(t: Tables) -> DataFrame:
    """References to reports, accounts or catalog types that do not exist,
    one row per reference and child row key."""
    frames = []
    for child, fk, parent, pk in RELATIONSHIPS:
        key = SPECS[child].key
        frames.append(check_relationship(t.table(child).select(key, fk), fk, t.table(parent), pk)
                      .select(F.lit(child).alias("child_table"), F.lit(fk).alias("child_column"),
                              F.col(key).alias("row_key"), F.col(fk).alias("missing_value")))
    return union_all(frames).distinct()


def check_accepted_values(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
    """Rows whose non-NULL ``col`` is not exactly one of ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_accepted(t: Tables) -> DataFrame:
    """Genders and report statuses outside their declared lists (exact,
    case-sensitive; NULL passes)."""
    frames = []
    for table, col, values in (("users", "gender", GENDERS), ("blood_tests", "status", STATUSES)):
        key = SPECS[table].key
        frames.append(check_accepted_values(t.table(table), col, values).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(key).alias("row_key"), F.col(col).alias("bad_value")))
    return union_all(frames)


def check_result_codes(results: DataFrame, strict: bool = False) -> DataFrame:
    """Result operators and flags outside their intended lists.

    The schema's own checks list NULL among the allowed values, which makes
    every code pass; that is the default here (an empty result).  With
    ``strict`` the lists are enforced exactly, NULL still passing.
    """
    frames = []
    for col, values in (("value_operator", OPERATORS), ("flag", FLAGS)):
        bad = check_accepted_values(results, col, values)
        if not strict:
            bad = bad.where(F.lit(False))
        frames.append(bad.select("biomarker_id", F.lit(col).alias("column_name"),
                                 F.col(col).alias("bad_value")))
    return union_all(frames).distinct()


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside [lo, hi]."""
    return df.where(~F.coalesce(F.col(col).between(lo, hi), F.lit(True)))


def check_confidence_range(t: Tables) -> DataFrame:
    """Mappings whose confidence lies outside 0 to 1 (bounds and NULL pass)."""
    return (check_range(t.biomarker_mappings, "confidence_score", 0, 1)
            .select("mapping_id", "raw_name", "confidence_score"))


def check_value_present(t: Tables) -> DataFrame:
    """Results with neither a number nor a text (blank text counts as one)."""
    return (t.biomarkers.where(F.col("value_numeric").isNull() & F.col("value_text").isNull())
            .select("biomarker_id", "test_id", "biomarker_type_id").distinct())


def check_lengths(t: Tables) -> DataFrame:
    """Text longer than its declared width once trailing spaces are cut;
    length counts Unicode code points."""
    frames = []
    for table in CHECKED_TABLES:
        spec = SPECS[table]
        lengths = [F.when(F.length(F.rtrim(F.col(c))) > w,
                          F.struct(F.lit(c).alias("c"), F.length(F.rtrim(F.col(c))).alias("n")))
                   for c, w in spec.widths.items()]
        frames.append(
            t.table(table).select(F.col(spec.key).alias("row_key"),
                                  F.explode(F.array(*lengths)).alias("_v"))
            .where(F.col("_v").isNotNull())
            .select(F.lit(table).alias("table_name"), F.col("_v.c").alias("column_name"),
                    "row_key", F.col("_v.n").alias("length")))
    return union_all(frames).distinct()


def decimal_fit_reason(raw: str = "raw_value") -> F.Column:
    """``unparsable`` or ``too_large`` for a printed value that looks numeric
    but cannot be stored with two decimals; NULL otherwise."""
    rest = value_rest(raw)
    return (F.when(~looks_numeric(rest), F.lit(None))
            .when(~is_plain_decimal(rest), F.lit("unparsable"))
            .when(exceeds_two_place_range(rest), F.lit("too_large")))


def check_decimal_fit(t: Tables) -> DataFrame:
    """Extracted values that look numeric but cannot be stored as a number
    with two decimals, with the reason."""
    lines = t.extracted_results.select("line_id", "raw_value").distinct()
    return (lines.withColumn("reason", decimal_fit_reason("raw_value"))
            .where(F.col("reason").isNotNull()))


# The declared source tests: (table, column, test, parent table, parent column).
SOURCE_TESTS = [
    ("users", "user_id", "unique"), ("users", "user_id", "not_null"),
    ("users", "email", "unique"), ("users", "email", "not_null"),
    ("blood_tests", "test_id", "unique"), ("blood_tests", "test_id", "not_null"),
    ("blood_tests", "user_id", "not_null"), ("blood_tests", "user_id", "relationships"),
    ("biomarkers", "biomarker_id", "unique"), ("biomarkers", "biomarker_id", "not_null"),
    ("biomarkers", "test_id", "not_null"), ("biomarkers", "test_id", "relationships"),
    ("biomarker_types", "biomarker_type_id", "unique"),
    ("biomarker_types", "biomarker_type_id", "not_null"),
    ("biomarker_types", "loinc_code", "unique"),
]
SOURCE_PARENTS = {("blood_tests", "user_id"): ("users", "user_id"),
                  ("biomarkers", "test_id"): ("blood_tests", "test_id")}


def source_test_report(t: Tables) -> DataFrame:
    """Runs every declared source test and reports failures per test.

    The not-null tests of a table share one aggregate (one scan); unique
    tests are map-side combined groupings and relationship tests anti
    joins.  Each test is its own row, so a failing test never hides the
    others."""
    frames = []
    not_null: dict[str, list[str]] = {}
    for table, col, test in SOURCE_TESTS:
        if test == "not_null":
            not_null.setdefault(table, []).append(col)
    for table, cols in not_null.items():
        counts = t.table(table).agg(*[F.count(F.when(F.col(c).isNull(), True)).alias(c)
                                      for c in cols])
        frames.append(counts.unpivot([], cols, "column_name", "failures")
                      .select(F.lit(table).alias("table_name"), "column_name",
                              F.lit("not_null").alias("test"), "failures"))
    for table, col, test in SOURCE_TESTS:
        df = t.table(table)
        if test == "unique":
            failures = check_unique(df, (col,)).agg(F.count(F.lit(1)).alias("failures"))
        elif test == "relationships":
            parent, pk = SOURCE_PARENTS[(table, col)]
            failures = (check_relationship(df.select(col), col, t.table(parent), pk)
                        .agg(F.count(F.lit(1)).alias("failures")))
        else:
            continue
        frames.append(failures.select(F.lit(table).alias("table_name"),
                                      F.lit(col).alias("column_name"), F.lit(test).alias("test"),
                                      "failures"))
    return union_all(frames).withColumn("passed", F.col("failures") == 0)
