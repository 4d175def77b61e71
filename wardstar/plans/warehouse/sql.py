"""DuckDB reference queries for the warehouse jobs. New surrogate keys are omitted where any assignment is valid."""

from wardstar.functions import sql
from wardstar.functions.sql import (
    VIOLATES_ANY_RULE,
    CENTS,
    FIELD_LIST,
    TOTAL_BILLING,
    DENORMALIZED_FACTS,
)
from wardstar.plans.cleaning.sql import cleaned
from wardstar.schema import (
    BRANCH_TABLES,
    CALENDAR,
    DIMENSIONS,
    FACT_FIELDS,
    FACTS,
    FOREIGN_KEYS,
    ID_COLUMNS,
    MAX_LENGTHS,
    NAME_DIMENSIONS,
    WAREHOUSE_SCHEMAS,
)

_PATIENT_KEY = "patient_name, age, gender, blood_type"

WIDE_ADMISSIONS = f"""
SELECT admission_id, patient_name, age, gender, blood_type, condition_name AS medical_condition, date_of_admission,
       doctor_name AS doctor, hospital_name AS hospital, provider_name AS insurance_provider, billing_amount,
       room_number, admission_type, discharge_date, medication_name AS medication, test_results, stay_days
FROM {DENORMALIZED_FACTS}
"""

ACCEPTED_ADMISSIONS = f"SELECT * REPLACE ({CENTS} AS billing_amount) FROM stg_admissions WHERE NOT {VIOLATES_ANY_RULE}"

NEW_ADMISSIONS = (
    f"{ACCEPTED_ADMISSIONS} EXCEPT SELECT {FIELD_LIST} FROM ({WIDE_ADMISSIONS})"
)


def _distinct_dates_sql(relation: str) -> str:
    return f"""SELECT DISTINCT {sql.date_id("day")} AS date_id, day
        FROM (SELECT unnest([date_of_admission, discharge_date]) AS day FROM {relation}) WHERE day IS NOT NULL"""


# Two queries per dimension: the incoming keys in the `accepted` CTE, and the dimension's existing keys.
_KEYS = {
    dim.table: (
        f"SELECT DISTINCT {', '.join(dim.fields)} FROM accepted WHERE {dim.name_field} IS NOT NULL",
        f"SELECT {', '.join(dim.columns.values())} FROM {dim.table}",
    )
    for dim in DIMENSIONS
} | {
    CALENDAR: (
        f"SELECT date_id FROM ({_distinct_dates_sql('accepted')})",
        "SELECT date_id FROM dim_date",
    )
}

_GROWTH = f"""
accepted AS ({ACCEPTED_ADMISSIONS}),
growth AS (
    SELECT 'fact_admission' AS table_name, (SELECT count(*) FROM fact_admission) AS held, count(*) AS added,
           {TOTAL_BILLING} AS total_billing
    FROM accepted
    {" ".join(
        f"UNION ALL SELECT '{table}', (SELECT count(*) FROM {table}), count(*), NULL FROM ({staged_keys} EXCEPT {existing_keys})"
        for table, (staged_keys, existing_keys) in _KEYS.items()
    )}
)"""

EXPECTED_GROWTH = f"""
WITH {_GROWTH}
SELECT table_name, held AS row_count, added AS new_rows, 100 * added / nullif(held, 0) AS growth_pct FROM growth
"""

SIZES_AFTER_REPLACING = f"""
WITH {_GROWTH}
SELECT unnest([1, 2]) AS run_no, table_name, added + if(table_name = 'fact_admission', 0, held) AS row_count,
       total_billing
FROM growth
"""

STRICT_LOAD_ATTEMPTS = f"""
WITH {_GROWTH}, broken AS (FROM stg_admissions WHERE {VIOLATES_ANY_RULE})
SELECT 1 AS attempt, table_name, 'rolled_back' AS status, held AS rows_before, held AS rows_after
FROM growth WHERE EXISTS (FROM broken)
UNION ALL SELECT if(EXISTS (FROM broken), 2, 1), table_name, 'committed', held, held + added FROM growth
"""

SIZES_AFTER_FIRST_LOAD = f"""
WITH accepted AS (
    FROM ({ACCEPTED_ADMISSIONS})
    WHERE doctor || hospital || insurance_provider || medical_condition || medication IS NOT NULL
      AND date_of_admission IS NOT NULL AND discharge_date IS NOT NULL
)
SELECT 'fact_admission' AS table_name, count(*) AS row_count, min(1)::BIGINT AS min_id, nullif(count(*), 0) AS max_id,
       {TOTAL_BILLING} AS total_billing
FROM accepted
UNION ALL SELECT 'dim_date', count(*), min(date_id), max(date_id), NULL FROM ({_distinct_dates_sql("accepted")})
{" ".join(
    f"UNION ALL SELECT '{dim.table}', count(*), min(1), nullif(count(*), 0), NULL FROM ({_KEYS[dim.table][0]})"
    for dim in DIMENSIONS
)}
"""

HOSPITAL_MONTHS_AFTER_LOADING_RAW = f"""
SELECT hospital AS hospital_name, strftime(date_of_admission, '%Y-%m') AS year_month, count(*) AS admissions,
       count(DISTINCT patient_name) AS patient_names, count(DISTINCT doctor) AS doctors,
       {TOTAL_BILLING} AS total_billing
FROM (
    SELECT hospital, date_of_admission, patient_name, doctor, billing_amount FROM ({WIDE_ADMISSIONS})
    UNION ALL
    SELECT hospital, date_of_admission, patient_name, doctor, {CENTS}
    FROM {cleaned("admissions_raw", "row_no")} WHERE NOT bad_date AND NOT {VIOLATES_ANY_RULE}
)
GROUP BY ALL
"""

LOAD_LOG = f"""
SELECT batch_id, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (bad_date) AS bad_dates, count(*) FILTER (NOT bad_date AND broken) AS refused,
       count(*) FILTER (NOT bad_date AND NOT broken) AS facts_loaded,
       coalesce(sum({CENTS}) FILTER (NOT bad_date AND NOT broken), 0)::DECIMAL(22, 2) AS billing_loaded
FROM (SELECT *, {VIOLATES_ANY_RULE} AS broken FROM {cleaned("admissions_raw", "row_no", "batch_id")})
GROUP BY batch_id
"""

MERGED_PATIENTS = f"""
SELECT *, false AS is_new FROM dim_patient
UNION ALL SELECT NULL, *, true FROM (
    SELECT {_PATIENT_KEY} FROM stg_admissions
    WHERE length(patient_name) <= 100 AND coalesce(length(gender), 0) <= 50 AND coalesce(length(blood_type), 0) <= 10
    EXCEPT SELECT {_PATIENT_KEY} FROM dim_patient
)
"""

MERGED_NAME_DIMENSIONS = " UNION ALL ".join(
    f"""SELECT '{dim.table}' AS table_name, {dim.name_column} AS member_name, {dim.id_column} AS member_id,
        false AS is_new FROM {dim.table}
    UNION ALL SELECT DISTINCT '{dim.table}', {dim.name_field}, NULL, true FROM stg_admissions
    WHERE length({dim.name_field}) <= 100 AND {dim.name_field} NOT IN (SELECT {dim.name_column} FROM {dim.table})"""
    for dim in NAME_DIMENSIONS
)

MERGED_CALENDAR = f"""
SELECT *, false AS is_new FROM dim_date
UNION ALL SELECT date_id, day, year(day)::INT, month(day)::INT, day(day)::INT, quarter(day)::INT, true
FROM ({_distinct_dates_sql("stg_admissions")}) WHERE date_id NOT IN (SELECT date_id FROM dim_date)
"""

_MEMBER_IDS = ", ".join(
    f"""(SELECT min({dim.id_column}) FROM {dim.table} m WHERE {" AND ".join(
        f"m.{column} IS NOT DISTINCT FROM s.{field}" for field, column in dim.columns.items()
    )}) AS {dim.id_column}""" for dim in DIMENSIONS
)
STAGED_FACTS = f"""
SELECT {_MEMBER_IDS}, {sql.date_id("date_of_admission")} AS admission_date_id,
       {sql.date_id("discharge_date")} AS discharge_date_id, room_number, admission_type, test_results,
       {CENTS} AS billing_amount
FROM stg_admissions s
"""

TABLE_STATUS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, max({id_column}) AS max_id, count(*) > 0 AS has_data
    FROM {table}"""
    for table, id_column in ID_COLUMNS.items()
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(m.id) AS resolved, count(*) - count(f.{column}) AS null_ids,
        count(f.{column}) - count(m.id) AS dangling_ids,
        coalesce(sum(billing_amount) FILTER (m.id IS NULL), 0)::DECIMAL(22, 2) AS unresolved_billing,
        (SELECT count(*) FROM {table}) - count(DISTINCT m.id) AS unused_members
    FROM fact_admission f LEFT JOIN (SELECT {ID_COLUMNS[table]} AS id FROM {table}) m ON m.id = f.{column}"""
    for column, table in FOREIGN_KEYS.items()
)

DUPLICATE_FACTS = f"""
SELECT admission_id, min(admission_id) OVER (PARTITION BY {", ".join(WAREHOUSE_SCHEMAS[FACTS].names[1:])}) AS kept_id,
       billing_amount
FROM fact_admission QUALIFY admission_id > kept_id
"""

DUPLICATE_PATIENTS = f"""
SELECT patient_id, min(patient_id) OVER (PARTITION BY {_PATIENT_KEY}) AS kept_id,
       (SELECT count(*) FROM fact_admission f WHERE f.patient_id = p.patient_id) AS facts_moved
FROM dim_patient p QUALIFY patient_id > kept_id
"""

_DERIVED_FROM_DATE = {
    "date_id": sql.date_id("full_date"),
    **{
        f"cal_{part}": f"{part}(full_date)"
        for part in ("year", "month", "day", "quarter")
    },
}
_REQUIRED_COLUMNS = [
    *ID_COLUMNS.items(),
    (FACTS, "billing_amount"),
    (CALENDAR, "full_date"),
]
_REQUIRED_COLUMNS += [(dim.table, dim.name_column) for dim in DIMENSIONS]
_UNIQUE_KEYS = [
    *ID_COLUMNS.items(),
    *((dim.table, ",".join(dim.columns.values())) for dim in DIMENSIONS),
]
_CONSTRAINTS = [
    *(
        (table, "unique", key, f"count(*) - count(DISTINCT row({key}))")
        for table, key in _UNIQUE_KEYS
    ),
    *(
        (table, "not_null", column, f"count(*) - count({column})")
        for table, column in _REQUIRED_COLUMNS
    ),
    *(
        (
            dim.table,
            "too_long",
            column,
            f"count(*) FILTER (length({column}) > {MAX_LENGTHS[field]})",
        )
        for dim in DIMENSIONS
        for field, column in dim.columns.items()
        if field in MAX_LENGTHS
    ),
    *(
        (
            FACTS,
            "too_long",
            column,
            f"count(*) FILTER (length({column}) > {MAX_LENGTHS[column]})",
        )
        for column in FACT_FIELDS
        if column in MAX_LENGTHS
    ),
    *(
        (
            CALENDAR,
            "matches_date",
            column,
            f"count(*) FILTER ({column} IS DISTINCT FROM {expected_expr})",
        )
        for column, expected_expr in _DERIVED_FROM_DATE.items()
    ),
]


def _violations_sql(sources: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{column}' AS column_name, {count_expr} AS violations
        FROM {sources[table]}"""
        for table, rule, column, count_expr in _CONSTRAINTS
        if table in sources
    )


CONSTRAINT_VIOLATIONS = _violations_sql({table: table for table in ID_COLUMNS})

BRANCH_CONSTRAINT_VIOLATIONS = _violations_sql(BRANCH_TABLES)

FACTS_WITH_MONTHS = """
SELECT f.*, strftime(full_date, '%Y-%m') AS year_month
FROM fact_admission f LEFT JOIN dim_date ON date_id = admission_date_id
"""
