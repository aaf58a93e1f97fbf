"""Table specifications for the raw lab tables.

Each spec carries the fixed Spark schema used to read the table plus the
rules the relational schema declares but Parquet cannot enforce: required
columns, unique keys, declared text widths, decimal columns and accepted
value lists.  The quality checks and the bulk-change jobs read these rules
from here, so one table of facts drives both.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

LONG = LongType()
STR = StringType()
TS = TimestampNTZType()
DATE = DateType()
VALUE = DecimalType(10, 2)
CONFIDENCE = DecimalType(3, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: str
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    description: str = ""

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


USERS = TableSpec(
    "users",
    _struct(("user_id", LONG), ("email", STR), ("password_hash", STR), ("first_name", STR),
            ("last_name", STR), ("date_of_birth", DATE), ("gender", STR), ("created_at", TS),
            ("updated_at", TS), ("deleted_at", TS)),
    key="user_id",
    required=("user_id", "email", "password_hash"),
    unique=(("user_id",), ("email",)),
    widths={"email": 255, "password_hash": 255, "first_name": 100, "last_name": 100,
            "gender": 20},
    description="One row per account; deleted_at set means soft-deleted.",
)

BLOOD_TESTS = TableSpec(
    "blood_tests",
    _struct(("test_id", LONG), ("user_id", LONG), ("test_date", DATE), ("lab_name", STR),
            ("uploaded_at", TS), ("pdf_filename", STR), ("pdf_storage_path", STR),
            ("raw_text", STR), ("status", STR), ("created_at", TS), ("updated_at", TS),
            ("deleted_at", TS)),
    key="test_id",
    required=("test_id", "user_id", "test_date"),
    unique=(("test_id",),),
    widths={"lab_name": 200, "pdf_filename": 255, "pdf_storage_path": 500, "status": 20},
    description="One row per uploaded lab report; test_date is the day blood was drawn.",
)

BIOMARKER_TYPES = TableSpec(
    "biomarker_types",
    _struct(("biomarker_type_id", LONG), ("loinc_code", STR), ("loinc_long_name", STR),
            ("display_name", STR), ("category", STR), ("typical_unit", STR),
            ("common_aliases", ArrayType(STR, True)), ("description", STR),
            ("created_at", TS), ("updated_at", TS)),
    key="biomarker_type_id",
    required=("biomarker_type_id", "display_name"),
    unique=(("biomarker_type_id",), ("loinc_code",)),
    widths={"loinc_code": 10, "loinc_long_name": 255, "display_name": 100, "category": 100,
            "typical_unit": 20},
    description="Catalog of measurable quantities and their standard (LOINC) codes.",
)

BIOMARKERS = TableSpec(
    "biomarkers",
    _struct(("biomarker_id", LONG), ("test_id", LONG), ("biomarker_type_id", LONG),
            ("value_numeric", VALUE), ("value_operator", STR), ("value_text", STR),
            ("unit", STR), ("flag", STR), ("created_at", TS)),
    key="biomarker_id",
    required=("biomarker_id", "test_id", "biomarker_type_id"),
    unique=(("biomarker_id",),),
    widths={"value_operator": 2, "value_text": 100, "unit": 20, "flag": 20},
    description="One row per result on a report; a number, a text or both.",
)

BIOMARKER_MAPPINGS = TableSpec(
    "biomarker_mappings",
    _struct(("mapping_id", LONG), ("raw_name", STR), ("biomarker_type_id", LONG),
            ("loinc_code", STR), ("confidence_score", CONFIDENCE), ("user_verified", BooleanType()),
            ("created_at", TS)),
    key="mapping_id",
    required=("mapping_id", "raw_name", "biomarker_type_id"),
    unique=(("mapping_id",), ("raw_name", "biomarker_type_id")),
    widths={"raw_name": 200, "loinc_code": 10},
    description="Learned links from a lab's wording to a catalog type, with a confidence.",
)

EXTRACTED_RESULTS = TableSpec(
    "extracted_results",
    _struct(("line_id", LONG), ("test_id", LONG), ("line_no", IntegerType()), ("raw_name", STR),
            ("raw_value", STR), ("raw_unit", STR), ("raw_flag", STR), ("raw_code", STR),
            ("extracted_at", TS)),
    key="line_id",
    description="Raw result lines read from report text, awaiting loading.",
)

TEST_UPDATES = TableSpec(
    "test_updates",
    _struct(("update_id", LONG), ("test_id", LONG), ("changed_at", TS), ("status", STR),
            ("lab_name", STR), ("deleted_at", TS), ("changed_by", STR), ("received_at", TS)),
    key="update_id",
    description="Change feed for reports; each row carries the new status, lab and deletion.",
)

ERASURE_REQUESTS = TableSpec(
    "erasure_requests",
    _struct(("request_id", LONG), ("email", STR), ("requested_at", TS), ("channel", STR)),
    key="request_id",
    description="Requests to remove an account and all of its data.",
)

REFERENCE_RANGES = TableSpec(
    "reference_ranges",
    _struct(("range_id", LONG), ("biomarker_type_id", LONG), ("unit", STR), ("gender", STR),
            ("low_value", VALUE), ("high_value", VALUE)),
    key="range_id",
    description="Published normal ranges per type and unit; a NULL bound is open.",
)

UNIT_CONVERSIONS = TableSpec(
    "unit_conversions",
    _struct(("conversion_id", LONG), ("biomarker_type_id", LONG), ("from_unit", STR),
            ("to_unit", STR), ("factor", DecimalType(12, 6)), ("shift", DecimalType(12, 6))),
    key="conversion_id",
    description="A value in from_unit times factor plus shift is the value in to_unit.",
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (
    USERS, BLOOD_TESTS, BIOMARKER_TYPES, BIOMARKERS, BIOMARKER_MAPPINGS, EXTRACTED_RESULTS,
    TEST_UPDATES, ERASURE_REQUESTS, REFERENCE_RANGES, UNIT_CONVERSIONS)}

# Declared value lists for the two checked text columns.
GENDERS = ("Male", "Female", "Other", "Prefer not to say")
STATUSES = ("pending", "processed", "failed", "archived")
# Result codes the schema evidently intends (its checks, as written, accept anything).
OPERATORS = ("<", ">", "<=", ">=")
FLAGS = ("Low", "High", "Normal", "Abnormal", "H", "L")
# Flags the marts read as below and above normal; matched exactly.
LOW_FLAGS = ("Low", "L")
HIGH_FLAGS = ("High", "H")
# Largest magnitude a decimal(10,2) value can hold.
MAX_VALUE = "99999999.99"
