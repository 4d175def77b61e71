"""DuckDB SQL equivalents of the cleaning jobs."""

from wardstar.functions import sql
from wardstar.functions.sql import (
    AMOUNT,
    ANY_UNPARSEABLE_DATE,
    VIOLATES_ANY_RULE,
    VIOLATION_CONDITIONS,
    FIELD_LIST,
)
from wardstar.schema import FIELDS, TEXT


def cleaned(raw_table: str, position: str, within: str = "") -> str:
    """Build a subquery of cleaned, deduplicated rows with a `copies` count and a `bad_date` flag."""
    return f"""(
    SELECT * REPLACE (
        abs(billing_amount) AS billing_amount, {sql.hospital_name("hospital")} AS hospital,
        {sql.iso_date("date_of_admission")} AS date_of_admission, {sql.iso_date("discharge_date")} AS discharge_date
    )
    FROM (
        SELECT *, {ANY_UNPARSEABLE_DATE} AS bad_date, count(*) OVER same AS copies
        FROM (
            SELECT * REPLACE (
                {sql.normalize_person_name("patient_name")} AS patient_name, {sql.normalize_person_name("doctor")} AS doctor,
                {AMOUNT} AS billing_amount
            ) FROM {raw_table}
        )
        WINDOW same AS (PARTITION BY {within and f"{within},"} {FIELD_LIST})
        QUALIFY {position} = min({position}) OVER same
    ))"""


PERSON_NAMES = f"SELECT row_no, patient_name, doctor FROM {sql.RAW_WITH_CLEAN_NAMES}"

HOSPITAL_NAMES = (
    f"SELECT row_no, {sql.hospital_name('hospital')} AS hospital FROM admissions_raw"
)

PARSED_DATES = f"""
SELECT row_no, admitted AS date_of_admission, discharged AS discharge_date, (discharged - admitted)::INT AS stay_days,
       CASE WHEN bad_date THEN 'unreadable' WHEN admitted IS NULL OR discharged IS NULL THEN 'missing'
            WHEN discharged < admitted THEN 'reversed' ELSE 'ok' END AS status
FROM (
    SELECT row_no, {sql.iso_date("date_of_admission")} AS admitted, {sql.iso_date("discharge_date")} AS discharged,
           {ANY_UNPARSEABLE_DATE} AS bad_date
    FROM admissions_raw
)
"""

CLEANED_ADMISSIONS = f"SELECT row_no, {FIELD_LIST} FROM {cleaned('admissions_raw', 'row_no')} WHERE NOT bad_date"

_EMPTY_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in FIELDS
    if field.data_type == TEXT
)
STAGING_AFTER_CSV = f"SELECT * REPLACE ({_EMPTY_AS_NULL}, {AMOUNT} AS billing_amount) FROM stg_admissions"

RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, '{column}' AS column_name, count(*) AS violations
    FROM stg_admissions WHERE {condition}"""
    for (rule, column), condition in (
        VIOLATION_CONDITIONS | {("any", "all"): VIOLATES_ANY_RULE}
    ).items()
)

SIGN_CORRECTION = f"""
SELECT insurance_provider, count(x) AS amounts, count(*) FILTER (x < 0) AS negatives,
       coalesce(sum(x), 0) AS raw_total, coalesce(sum(abs(x)), 0) AS corrected_total,
       coalesce(sum(-x) FILTER (x < 0), 0) AS negative_total
FROM (SELECT insurance_provider, {AMOUNT} AS x FROM admissions_raw) GROUP BY insurance_provider
"""

IMPACT_BY_COLUMN = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (given <> cleaned) AS changed_rows,
        count(*) FILTER (cleaned::VARCHAR = '') AS emptied_rows,
        count(DISTINCT given) AS distinct_before, count(DISTINCT cleaned) AS distinct_after
    FROM (SELECT {raw_expr} AS given, {cleaned_expr} AS cleaned FROM admissions_raw)"""
    for name, raw_expr, cleaned_expr in [
        ("patient_name", "patient_name", sql.normalize_person_name("patient_name")),
        ("doctor", "doctor", sql.normalize_person_name("doctor")),
        ("hospital", "hospital", sql.hospital_name("hospital")),
        ("billing_amount", AMOUNT, f"abs({AMOUNT})"),
    ]
)


def _normalized_words(column: str) -> str:
    return f"[w FOR w IN string_split(lower({column}), ' ') IF w NOT IN ('and', '')]"


HOSPITAL_SPELLINGS = f"""
SELECT hospital, row_count, spellings,
       (SELECT min(hospital_id) FROM dim_hospital WHERE hospital_name = hospital) AS hospital_id,
       (SELECT min(hospital_id) FROM dim_hospital
        WHERE hospital_name <> hospital AND {_normalized_words("hospital_name")} = loose AND len(loose) > 0) AS similar_id
FROM (
    SELECT hospital, {_normalized_words("hospital")} AS loose, count(*) AS row_count, count(DISTINCT given) AS spellings
    FROM (SELECT r.hospital AS given, {sql.hospital_name("r.hospital")} AS hospital FROM admissions_raw r)
    WHERE hospital IS NOT NULL GROUP BY hospital
)
"""
