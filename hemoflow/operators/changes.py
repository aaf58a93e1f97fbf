"""Bulk inserts, updates and deletes that keep the tables consistent.

Each operation takes a batch as a DataFrame and returns the new table state
as DataFrames; nothing is changed in place.  Defaults, key assignment and
the declared rules are applied set-wise, with one ``now`` per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.operators.quality import RELATIONSHIPS, check_relationship, check_unique
from hemoflow.schema import GENDERS, SPECS, STATUSES, TableSpec
from hemoflow.session import work_dir

# Column defaults the schema declares; "now" means the batch timestamp.
DEFAULTS = {
    "users": {"created_at": "now", "updated_at": "now"},
    "blood_tests": {"uploaded_at": "now", "status": "processed", "created_at": "now",
                    "updated_at": "now"},
    "biomarker_types": {"created_at": "now", "updated_at": "now"},
    "biomarkers": {"created_at": "now"},
    "biomarker_mappings": {"user_verified": False, "created_at": "now"},
}
# Tables whose updated_at is stamped on every update, changed or not.
STAMPED = ("users", "blood_tests", "biomarker_types")


class ConstraintViolation(ValueError):
    """A batch broke a declared rule; ``rows`` holds the offending rows."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def _now(now: str | Column) -> Column:
    return (F.lit(now).cast("timestamp_ntz") if isinstance(now, str) else now)


def apply_defaults(batch: DataFrame, spec: TableSpec, now: str | Column) -> DataFrame:
    """Fill columns the batch omits with their declared defaults; an explicit
    NULL stays NULL.  Returns the table's columns in order."""
    fill = {}
    for name, value in DEFAULTS.get(spec.name, {}).items():
        if name not in batch.columns:
            fill[name] = _now(now) if value == "now" else F.lit(value)
    out = batch.withColumns(fill) if fill else batch
    return out.select(*[F.col(f.name).cast(f.dataType) if f.name in out.columns
                        else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in spec.schema.fields])


def assign_ids(batch: DataFrame, order_by: list[str], last_id: int | Column,
               id_col: str) -> DataFrame:
    """Give rows consecutive ids ``last_id + 1 ...`` in ``order_by`` order.

    The rows are range-partitioned and sorted on the order, numbered within their
    partition and checkpointed, so those numbers are fixed; an offset per partition
    (one small row per partition) makes them global.  No step gathers the rows in
    one task, and they are shuffled once.
    """
    spark = batch.sparkSession
    work_dir(spark)
    # Spark's increasing ids hold the partition above the lowest 33 bits and the row in them
    ordered = (batch.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
               .withColumn("_id", F.monotonically_increasing_id()).checkpoint()
               .withColumn("_part", F.shiftright("_id", 33))
               .withColumn("_local", F.col("_id").bitwiseAND((1 << 33) - 1) + 1).drop("_id"))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_before"))
    start = F.lit(last_id) if isinstance(last_id, int) else last_id
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start + F.coalesce("_before", F.lit(0)) + F.col("_local"))
                        .cast("long"))
            .drop("_part", "_local", "_before"))


def cut_spaces(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Trailing spaces beyond a column's declared width are cut, as the schema does
    on storing; text that is too long without them stays as it is."""
    return rows.withColumns({c: F.when((F.length(c) > w) & (F.length(F.rtrim(F.col(c))) <= w),
                                       F.substring(c, 1, w)).otherwise(F.col(c))
                             for c, w in spec.widths.items()})


def rules_by_reason(spec: TableSpec) -> dict[str, dict[str, Column]]:
    """For every declared rule on one row, what is true of rows that break it, by
    reason: ``missing``, ``too_long`` or ``bad_value``."""
    bad = {f"{c} is not an accepted value": ~F.col(c).isin(*values)
           for table, c, values in (("users", "gender", GENDERS), ("blood_tests", "status", STATUSES))
           if table == spec.name}
    if spec.name == "biomarkers":
        bad["value_numeric or value_text is required"] = (F.col("value_numeric").isNull()
                                                    & F.col("value_text").isNull())
    if spec.name == "biomarker_mappings":
        bad["confidence_score is outside 0 to 1"] = ~F.col("confidence_score").between(0, 1)
    return {"missing": {f"{c} is required": F.col(c).isNull() for c in spec.required},
            "too_long": {f"{c} is longer than {w}": F.length(F.rtrim(F.col(c))) > w
                         for c, w in spec.widths.items()},
            "bad_value": bad}


def broken_rules(spec: TableSpec) -> dict[str, Column]:
    """The rules of all reasons together."""
    return {rule: broken for rules in rules_by_reason(spec).values() for rule, broken in rules.items()}


def validate(table: str, rows: DataFrame, tables: dict[str, DataFrame],
             changed: list[str] | None = None) -> None:
    """Raise ``ConstraintViolation`` when ``rows``, new to ``table``, break a
    declared rule, repeat a unique key among themselves or one of
    ``tables[table]``, or refer to rows that don't exist.  What was in the table
    before isn't judged, nor are rules on columns other than the ``changed`` ones."""
    spec = SPECS[table]
    judged = set(spec.columns if changed is None else changed)
    # a rule's text names its columns
    rules = {rule: bad for rule, bad in broken_rules(spec).items() if judged & set(rule.split())}
    broken = rules and rows.select(F.explode(F.array_compact(F.array(*[
        F.when(bad, F.lit(rule)) for rule, bad in rules.items()]))).alias("rule")).first()
    if broken:
        raise ConstraintViolation(f"{table}: {broken['rule']}", rows.where(rules[broken["rule"]]))
    for cols in [cols for cols in spec.unique if judged & set(cols)]:
        bad = check_unique(rows, cols)
        if table in tables:
            bad = bad.select(*cols).unionByName(
                rows.select(*cols).join(tables[table].select(*cols), list(cols), "left_semi"))
        if bad.limit(1).count():
            raise ConstraintViolation(f"{table}{cols} must be unique", bad)
    for child, fk, parent, pk in references_of(table):
        if parent in tables and fk in judged:
            bad = check_relationship(rows, fk, tables[parent], pk)
            if bad.limit(1).count():
                raise ConstraintViolation(f"{child}.{fk} has no {parent} row", bad)


def references_of(table: str) -> list[tuple[str, str, str, str]]:
    """(child, column, parent, column) of every reference from ``table``."""
    return [r for r in RELATIONSHIPS if r[0] == table]


def insert_rows(tables: dict[str, DataFrame], table: str, batch: DataFrame,
                now: str | Column, last_id: int | None = None,
                order_by: list[str] | None = None) -> dict[str, DataFrame]:
    """Append a batch after defaults, new keys (when ``last_id`` is given,
    numbered in ``order_by`` order) and checks; one violation rejects the
    whole batch."""
    spec = SPECS[table]
    rows = cut_spaces(apply_defaults(batch, spec, now), spec)
    if last_id is not None:
        if not order_by:
            raise ValueError("order_by is needed to number new rows")
        rows = assign_ids(rows.drop(spec.key), order_by, last_id, spec.key).select(*spec.columns)
    validate(table, rows, tables)
    return {**tables, table: tables[table].unionByName(rows)}


def update_rows(tables: dict[str, DataFrame], table: str, changes: DataFrame,
                now: str | Column) -> dict[str, DataFrame]:
    """Apply keyed changes: every column of the table present in ``changes``
    replaces the old value (NULL included).  ``updated_at`` is stamped on every
    matched row of tables that carry it, even when nothing differs; ``now`` may be
    an expression over ``changes``.  The changed rows are checked like inserted
    ones; exact copies of a row count once and are all changed."""
    spec = SPECS[table]
    key = spec.key
    repeated = check_unique(changes, (key,))
    if repeated.limit(1).count():
        raise ConstraintViolation(f"changes repeat a {key}", repeated)
    changed = [c for c in changes.columns if c != key and c in spec.columns]
    incoming = cut_spaces(changes, TableSpec(spec.name, spec.schema, key, widths={
        c: w for c, w in spec.widths.items() if c in changed})).select(
        key, *[F.col(c).alias(f"_new_{c}") for c in changed], _now(now).alias("_now"),
        F.lit(True).alias("_matched"))
    joined = tables[table].join(incoming, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    cols = []
    for c in spec.columns:
        if c == "updated_at" and table in STAMPED:
            cols.append(F.when(matched, F.col("_now")).otherwise(F.col(c)).alias(c))
        elif c in changed:
            cols.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    others = tables[table].join(changes.select(key), key, "left_anti")
    validate(table, joined.where(matched).select(*cols).distinct(), {**tables, table: others}, changed)
    return {**tables, table: joined.select(*cols)}


def soft_delete(tables: dict[str, DataFrame], table: str, keys: DataFrame,
                now: str | Column) -> dict[str, DataFrame]:
    """Mark users or reports deleted (and so updated); children stay."""
    key = SPECS[table].key
    return update_rows(tables, table, keys.select(key).distinct()
                       .withColumn("deleted_at", _now(now)), now)


def cascade_delete(tables: dict[str, DataFrame], table: str, keys: DataFrame,
                   tests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Remove users with their reports and results, or reports with their
    results (soft-deleted reports included).  ``tests`` are the reports of the users, if
    the caller has stored them: Spark then knows their size, and when they are few it
    doesn't shuffle the results."""
    out = dict(tables)
    if table == "users":
        ids = keys.select("user_id").distinct()
        if tests is None:
            tests = out["blood_tests"].join(ids, "user_id", "left_semi")
        tests = tests.select("test_id")
        out["users"] = out["users"].join(ids, "user_id", "left_anti")
        out["blood_tests"] = out["blood_tests"].join(ids, "user_id", "left_anti")
    elif table == "blood_tests":
        tests = keys.select("test_id").distinct()
        out["blood_tests"] = out["blood_tests"].join(tests, "test_id", "left_anti")
    else:
        raise ValueError(f"no cascading delete from {table}")
    out["biomarkers"] = out["biomarkers"].join(tests, "test_id", "left_anti")
    return out


def restrict_delete(tables: dict[str, DataFrame], type_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove catalog types; refuse when a result or mapping still uses one."""
    ids = type_ids.select("biomarker_type_id").distinct()
    for child in ("biomarkers", "biomarker_mappings"):
        blockers = tables[child].join(ids, "biomarker_type_id", "left_semi")
        if blockers.limit(1).count():
            raise ConstraintViolation(f"{child} still refer to the types", blockers)
    return {**tables,
            "biomarker_types": tables["biomarker_types"].join(ids, "biomarker_type_id",
                                                              "left_anti")}
