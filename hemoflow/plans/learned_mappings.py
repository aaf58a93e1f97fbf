"""Learning name mappings from report lines that print a standard code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.operators.changes import assign_ids, insert_rows, update_rows
from hemoflow.schema import SPECS
from hemoflow.session import work_dir
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import Tables

NAME_WIDTH = SPECS["biomarker_mappings"].widths["raw_name"]
INSERTED = "raw_name string, biomarker_type_id long, mapping_id long, created_at timestamp_ntz"


def coded_names(t: Tables) -> DataFrame:
    """The type that each name's coded lines speak for most often (ties to the lowest
    id): raw_name, biomarker_type_id, loinc_code, evidence_lines and score, their
    share of the name's coded lines, rounded half up to two decimals.

    Lines are counted map-side, so a name on very many lines costs a row per task."""
    lines = (t.extracted_results.where("raw_code is not null").select("line_id", "raw_name", "raw_code").distinct()
             .where(F.length(F.rtrim(F.col("raw_name"))) <= NAME_WIDTH))
    per_code = lines.groupBy("raw_name", "raw_code").agg(F.count(F.lit(1)).alias("lines"))
    codes = t.catalog("biomarker_type_id", "loinc_code")
    votes = (per_code.join(codes, F.col("raw_code") == F.col("loinc_code"))
             .groupBy("raw_name", "biomarker_type_id", "loinc_code").agg(F.sum("lines").alias("lines")))
    best = votes.groupBy("raw_name").agg(
        F.sum("lines").alias("total"),
        F.max(F.struct("lines", (-F.col("biomarker_type_id")).alias("less"), "loinc_code")).alias("best"))
    hundredths = F.floor((200 * F.col("best.lines") + F.col("total")) / (2 * F.col("total")))
    return best.select("raw_name", (-F.col("best.less")).alias("biomarker_type_id"), "best.loinc_code",
                       F.col("best.lines").alias("evidence_lines"),
                       (hundredths.cast("decimal(5,0)") / 100).cast("decimal(3,2)").alias("score"))


def learn_mappings(t: Tables, store: TableStore, now: str) -> DataFrame:
    """Insert learned mappings, rescore those that no user has confirmed, and leave
    confirmed and all other ones alone; one row per learned name with what happened.

    Ids given to inserted mappings are kept, so a rerun inserts nothing twice.  The
    new ``biomarker_mappings`` are checked like any insert or update."""
    work_dir(t.spark)
    pair = ["raw_name", "biomarker_type_id"]
    mappings = t.biomarker_mappings
    known = mappings.select(*pair, F.col("mapping_id").alias("known_id"), "confidence_score", "user_verified")
    learned = coded_names(t).join(known, pair, "left").checkpoint()
    given = store.read_or("inserted_mappings", t.spark.createDataFrame([], INSERTED))
    new = learned.where("known_id is null").join(given, pair, "left_anti").select(*pair)
    top = mappings.select("mapping_id").unionByName(given.select("mapping_id")).agg(F.max("mapping_id")).first()[0]
    given = store.write("inserted_mappings", given.unionByName(
        assign_ids(new, ["raw_name"], int(top or 0), "mapping_id")
        .withColumn("created_at", F.lit(now).cast("timestamp_ntz"))))

    action = (F.when(F.col("known_id").isNull(), "inserted").when(F.col("user_verified"), "kept").otherwise("updated"))
    rows = (learned.join(given, pair, "left").withColumn("action", action)
            .withColumn("mapping_id", F.coalesce("known_id", "mapping_id"))
            .withColumn("confidence_score", F.when(F.col("action") == "kept", F.col("confidence_score"))
                        .otherwise(F.col("score"))).checkpoint())
    tables = {name: t.table(name) for name in ("biomarker_mappings", "biomarker_types")}
    tables = update_rows(tables, "biomarker_mappings",
                         rows.where("action = 'updated'").select("mapping_id", "confidence_score"), now)
    tables = insert_rows(tables, "biomarker_mappings", rows.where("action = 'inserted'").select(
        "mapping_id", *pair, "loinc_code", "confidence_score", "created_at"), now)
    store.write("biomarker_mappings", tables["biomarker_mappings"])
    return rows.select(*pair, "mapping_id", "confidence_score", "evidence_lines", "action")
