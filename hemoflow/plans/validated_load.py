"""Loading raw exports into tables that keep every rule the schema declares.

Rows are judged by their keys and the columns that rules read, parents before
children: a refused account refuses its reports, and those their results.  Refused
rows are set aside with the first reason that applies; all others are stored as
they are, without exact copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.operators.changes import cut_spaces, references_of, rules_by_reason
from hemoflow.operators.quality import check_unique, union_all
from hemoflow.schema import SPECS
from hemoflow.session import work_dir
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import Tables

PARENTS_FIRST = ("users", "biomarker_types", "blood_tests", "biomarkers", "biomarker_mappings")


def refused_rows(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """row_key and reason of every row of ``table`` that must not be loaded, where
    ``parents`` holds the keys of the accepted rows of other tables."""
    spec, references = SPECS[table], references_of(table)
    repeated = [cols for cols in spec.unique if cols != (spec.key,)]
    broken = {reason: reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for rule in rules.values()])
              for reason, rules in rules_by_reason(spec).items() if rules}
    needed = sorted({c for cols in repeated for c in cols} | {fk for _, fk, *_ in references})
    judged = rows.select(F.col(spec.key).alias("row_key"), *[F.col(c).alias(f"_{c}") for c in needed], F.coalesce(
        *[F.when(rule, F.lit(reason)) for reason, rule in broken.items()]).alias("reason")).distinct().checkpoint()
    refused = [judged.where("reason is not null").select("row_key", "reason")]
    sound = judged.where("reason is null").drop("reason")
    for cols in repeated:
        # NULL equals nothing, so the join leaves rows with one alone
        value = [f"_{c}" for c in cols]
        first = sound.groupBy(*value).agg(F.min("row_key").alias("_first"))
        later = sound.join(first, value).where("row_key > _first").select("row_key").distinct().checkpoint()
        refused.append(later.withColumn("reason", F.lit("duplicate")))
        sound = sound.join(later, "row_key", "left_anti")
    orphans = [sound.join(parents[parent].select(F.col(pk).alias(f"_{fk}")), f"_{fk}", "left_anti").select("row_key")
               for _, fk, parent, pk in references]
    if orphans:
        refused.append(union_all(orphans).withColumn("reason", F.lit("no_parent")))
    return union_all(refused).distinct()


def load_validated_tables(t: Tables, store: TableStore) -> DataFrame:
    """Write the five tables of accepted rows and ``refused_rows``, which it returns:
    table_name, row_key and reason.

    Reasons, in order: ``missing`` a required column, ``too_long``, ``bad_value``,
    ``duplicate`` of a sound row with a smaller key in a column that must be unique,
    and ``no_parent``: a row it refers to is absent or refused.  All tables become
    current together, and each run replaces them, so a rerun loads nothing twice."""
    work_dir(t.spark)
    accepted, refused = {}, []
    for table in PARENTS_FIRST:
        spec = SPECS[table]
        rows = cut_spaces(t.table(table), spec)
        bad = refused_rows(table, rows, accepted).checkpoint()
        refused.append(bad.select(F.lit(table).alias("table_name"), "row_key", "reason"))
        good = rows.where(F.col(spec.key).isNotNull()).join(
            bad.select(F.col("row_key").alias(spec.key)), spec.key, "left_anti").select(*spec.columns)
        if not check_unique(t.table(table), (spec.key,)).isEmpty():
            good = good.distinct()
        accepted[table] = store.write(table, good)
    store.write("refused_rows", union_all(refused))
    store.publish(*PARENTS_FIRST, "refused_rows")
    return store.read_published("refused_rows")
