"""Admission field definitions and table schemas for each pipeline stage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
ID = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
TOTAL_AMOUNT = DecimalType(22, 2)


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Field:
    name: str
    header: str
    data_type: DataType
    max_length: int | None = None


# Required fields: column name, CSV header, data type after cleaning and maximum length in the warehouse.
FIELDS = (
    Field("patient_name", "Name", TEXT, 100),
    Field("age", "Age", INT),
    Field("gender", "Gender", TEXT, 50),
    Field("blood_type", "Blood Type", TEXT, 10),
    Field("medical_condition", "Medical Condition", TEXT, 100),
    Field("date_of_admission", "Date of Admission", DATE),
    Field("doctor", "Doctor", TEXT, 100),
    Field("hospital", "Hospital", TEXT, 100),
    Field("insurance_provider", "Insurance Provider", TEXT, 100),
    Field("billing_amount", "Billing Amount", DOUBLE),
    Field("room_number", "Room Number", INT),
    Field("admission_type", "Admission Type", TEXT, 50),
    Field("discharge_date", "Discharge Date", DATE),
    Field("medication", "Medication", TEXT, 100),
    Field("test_results", "Test Results", TEXT, 50),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)
HEADERS = {field.name: field.header for field in FIELDS}
MAX_LENGTHS = {field.name: field.max_length for field in FIELDS if field.max_length}
PERSON_FIELDS = ("patient_name", "doctor")
DATE_FIELDS = ("date_of_admission", "discharge_date")
NUMERIC_FIELDS = ("age", "billing_amount", "room_number")
PATIENT_KEY = ("patient_name", "age", "gender", "blood_type")

# Maps a file's extra column names to their string values; null if the file has none.
EXTRA_COLUMNS = "extra_columns"

# The only test_results value that reports count as abnormal.
ABNORMAL = "Abnormal"

# Ages outside this range, such as -1 and 999, are sentinel values for "unknown".
PLAUSIBLE_AGES = (0, 120)

STAGED_TYPES = {field.name: field.data_type for field in FIELDS}
RAW_TYPES = STAGED_TYPES | dict.fromkeys(DATE_FIELDS, TEXT)


@dataclass(frozen=True)
class Dimension:
    """A dimension with a surrogate key; `columns` maps its natural key fields to dimension columns.

    `grows` marks a dimension that scales with the number of admissions and may be too large to broadcast.
    """

    table: str
    id_column: str
    columns: Mapping[str, str]
    grows: bool = False

    @property
    def fields(self) -> list[str]:
        return list(self.columns)

    @property
    def name_field(self) -> str:
        return self.fields[0]

    @property
    def name_column(self) -> str:
        return self.columns[self.name_field]

    @property
    def schema(self) -> StructType:
        key_types = {
            column: STAGED_TYPES[field] for field, column in self.columns.items()
        }
        return struct_of(**{self.id_column: ID}, **key_types)


PATIENT = Dimension(
    "dim_patient", "patient_id", {field: field for field in PATIENT_KEY}, grows=True
)
DOCTOR = Dimension("dim_doctor", "doctor_id", {"doctor": "doctor_name"}, grows=True)
HOSPITAL = Dimension("dim_hospital", "hospital_id", {"hospital": "hospital_name"})
INSURER = Dimension(
    "dim_insurance", "insurance_id", {"insurance_provider": "provider_name"}
)
CONDITION = Dimension(
    "dim_condition", "condition_id", {"medical_condition": "condition_name"}
)
MEDICATION = Dimension(
    "dim_medication", "medication_id", {"medication": "medication_name"}
)
NAME_DIMENSIONS = (DOCTOR, HOSPITAL, INSURER, CONDITION, MEDICATION)
DIMENSIONS = (PATIENT, *NAME_DIMENSIONS)

UPLOADS = "upload_files"
REGIONAL_UPLOADS = "regional_uploads"
RAW = "admissions_raw"
STAGING = "stg_admissions"
FACTS = "fact_admission"
CALENDAR = "dim_date"

# The calendar is a role-playing dimension: each date field has its own foreign key in the fact table.
DATE_IDS = {
    "date_of_admission": "admission_date_id",
    "discharge_date": "discharge_date_id",
}
FOREIGN_KEYS = {
    dimension.id_column: dimension.table for dimension in DIMENSIONS
} | dict.fromkeys(DATE_IDS.values(), CALENDAR)
FACT_FIELDS = ("room_number", "admission_type", "test_results", "billing_amount")

WAREHOUSE_SCHEMAS = {
    FACTS: struct_of(
        admission_id=ID,
        **dict.fromkeys(FOREIGN_KEYS, ID),
        room_number=INT,
        admission_type=TEXT,
        test_results=TEXT,
        billing_amount=AMOUNT,
    ),
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    CALENDAR: struct_of(
        date_id=ID,
        full_date=DATE,
        cal_year=INT,
        cal_month=INT,
        cal_day=INT,
        cal_quarter=INT,
    ),
}
ID_COLUMNS = {table: schema.names[0] for table, schema in WAREHOUSE_SCHEMAS.items()}

# Tables that a branch site maintains locally. It shares the other dimensions with the warehouse.
BRANCH_TABLES = {
    table: f"branch_{table}" for table in (FACTS, PATIENT.table, DOCTOR.table, CALENDAR)
}

_UPLOAD_SCHEMA = struct_of(
    upload_id=ID, file_name=TEXT, received_at=TIMESTAMP, csv_text=TEXT
)
SCHEMAS = {
    UPLOADS: _UPLOAD_SCHEMA,
    REGIONAL_UPLOADS: _UPLOAD_SCHEMA,
    RAW: struct_of(row_no=ID, batch_id=ID, received_at=TIMESTAMP, **RAW_TYPES),
    STAGING: struct_of(**STAGED_TYPES),
    **WAREHOUSE_SCHEMAS,
    **{name: WAREHOUSE_SCHEMAS[table] for table, name in BRANCH_TABLES.items()},
}
