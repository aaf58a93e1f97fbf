"""Named SQL views for SQL users.

Views are registered from SQL text over the Parquet folders, so Spark
analyses them afresh at every query: they copy no data and always reflect
the files as they are, without registering again.  Their definitions
state the same rules as the DataFrame functions of the same names.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

VIEW_NAMES = ("stg_users", "stg_blood_tests", "stg_biomarkers", "stg_biomarker_types",
              "int_biomarker_results", "biomarker_trends", "user_latest_tests")


def _src(path: str, table: str, columns: str) -> str:
    return f"(SELECT {columns} FROM parquet.`{path}/{table}.parquet`)"


def view_definitions(path: str) -> dict[str, str]:
    """Spark SQL text of each view over the raw tables under ``path``."""
    path = path.rstrip("/")
    users = _src(path, "users",
                 "CAST(user_id AS BIGINT) AS user_id, email, first_name, last_name, "
                 "CAST(date_of_birth AS DATE) AS date_of_birth, gender, "
                 "CAST(created_at AS TIMESTAMP_NTZ) AS created_at, "
                 "CAST(updated_at AS TIMESTAMP_NTZ) AS updated_at, "
                 "CAST(deleted_at AS TIMESTAMP_NTZ) AS deleted_at")
    tests = _src(path, "blood_tests",
                 "CAST(test_id AS BIGINT) AS test_id, CAST(user_id AS BIGINT) AS user_id, "
                 "CAST(test_date AS DATE) AS test_date, lab_name, "
                 "CAST(uploaded_at AS TIMESTAMP_NTZ) AS uploaded_at, pdf_filename, status, "
                 "CAST(deleted_at AS TIMESTAMP_NTZ) AS deleted_at")
    results = _src(path, "biomarkers",
                   "DISTINCT CAST(biomarker_id AS BIGINT) AS biomarker_id, "
                   "CAST(test_id AS BIGINT) AS test_id, "
                   "CAST(biomarker_type_id AS BIGINT) AS biomarker_type_id, "
                   "CAST(value_numeric AS DECIMAL(10,2)) AS value_numeric, value_operator, "
                   "value_text, unit, flag, CAST(created_at AS TIMESTAMP_NTZ) AS created_at")
    types = _src(path, "biomarker_types",
                 "CAST(biomarker_type_id AS BIGINT) AS biomarker_type_id, loinc_code, "
                 "loinc_long_name, display_name, category, typical_unit, common_aliases, "
                 "description")
    status = ("CASE WHEN b.flag IN ('Low', 'L') THEN 'Below Normal' "
              "WHEN b.flag IN ('High', 'H') THEN 'Above Normal' ELSE 'Normal' END")
    return {
        "stg_users": f"SELECT user_id, email, first_name, last_name, date_of_birth, gender, "
                     f"created_at, updated_at FROM {users} WHERE deleted_at IS NULL",
        "stg_blood_tests": f"SELECT test_id, user_id, test_date, lab_name, uploaded_at, "
                           f"pdf_filename, status FROM {tests} "
                           f"WHERE deleted_at IS NULL AND status = 'processed'",
        "stg_biomarkers": f"SELECT biomarker_id, test_id, biomarker_type_id, "
                          f"concat_ws('', value_operator, CAST(value_numeric AS STRING)) "
                          f"AS value_display, value_numeric, value_operator, value_text, unit, "
                          f"flag, created_at FROM {results}",
        "stg_biomarker_types": f"SELECT * FROM {types}",
        "int_biomarker_results":
            f"SELECT u.user_id, u.email, u.first_name, u.last_name, t.test_id, t.test_date, "
            f"t.lab_name, b.biomarker_type_id, bt.loinc_code, bt.display_name AS biomarker_name, "
            f"bt.category, b.value_numeric, b.value_operator, b.value_text, b.unit, b.flag, "
            f"{status} AS result_status "
            f"FROM {results} b JOIN stg_blood_tests t ON b.test_id = t.test_id "
            f"JOIN stg_users u ON t.user_id = u.user_id "
            f"JOIN stg_biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id",
        "biomarker_trends":
            f"SELECT u.user_id, u.email, t.test_id, t.test_date, t.lab_name, "
            f"b.biomarker_type_id, bt.loinc_code, bt.display_name, bt.category, "
            f"b.value_numeric, b.value_operator, b.value_text, b.unit, b.flag "
            f"FROM {results} b JOIN {tests} t ON b.test_id = t.test_id AND t.deleted_at IS NULL "
            f"JOIN {users} u ON t.user_id = u.user_id AND u.deleted_at IS NULL "
            f"JOIN {types} bt ON b.biomarker_type_id = bt.biomarker_type_id",
        "user_latest_tests":
            f"SELECT user_id, test_id, test_date, lab_name, uploaded_at FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY user_id "
            f"ORDER BY test_date DESC, test_id DESC) AS _rank FROM {tests} "
            f"WHERE deleted_at IS NULL) WHERE _rank = 1",
    }


def publish_views(spark: SparkSession, path: str) -> DataFrame:
    """Register the seven views and report the rows each yields now (the
    seven counts run as concurrent Spark jobs)."""
    for name, sql in view_definitions(path).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    with ThreadPoolExecutor(max_workers=len(VIEW_NAMES)) as pool:
        counts = list(pool.map(lambda name: (name, spark.table(name).count()), VIEW_NAMES))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")
