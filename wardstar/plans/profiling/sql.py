"""DuckDB SQL equivalents of the profiling jobs."""

from wardstar.functions import sql
from wardstar.functions.sql import AMOUNT, FIELD_LIST, RAW_WITH_CLEAN_NAMES
from wardstar.schema import (
    DATE_FIELDS,
    FIELD_NAMES,
    NUMERIC_FIELDS,
    PERSON_FIELDS,
    RAW_TYPES,
)

_RAW = f"(SELECT * REPLACE ({AMOUNT} AS billing_amount) FROM admissions_raw)"
_PEOPLE = "(UNPIVOT (SELECT patient_name, doctor FROM admissions_raw) ON * INTO NAME column_name VALUE person)"

FIRST_RECORDS = (
    f"SELECT row_no, {FIELD_LIST} FROM admissions_raw ORDER BY row_no LIMIT 25"
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS field_no, '{RAW_TYPES[name].simpleString()}' AS data_type,
        count(*) AS row_count, count({name}) AS non_null, count(*) - count({name}) AS missing FROM {_RAW}"""
    for position, name in enumerate(FIELD_NAMES, start=1)
)

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
        quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
        max(x) AS max_value FROM (SELECT {name}::DOUBLE AS x FROM {_RAW})"""
    for name in NUMERIC_FIELDS
)

CATEGORY_SPELLINGS = f"""
SELECT column_name, raw_value, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM admissions_raw) AS share_pct,
       first_value(raw_value) OVER (
           PARTITION BY column_name, {sql.trim_whitespace("lower(raw_value)")} ORDER BY count(*) DESC, raw_value
       ) AS usual_spelling
FROM admissions_raw UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (gender, blood_type, admission_type, test_results, insurance_provider)
)
GROUP BY column_name, raw_value
"""

_FINDINGS = [
    ("row_count", "all", "count(*)"),
    ("duplicate", "all", f"count(*) - count(DISTINCT ({FIELD_LIST}))"),
    *(("missing", name, f"count(*) - count({name})") for name in FIELD_NAMES),
    *(
        ("title_prefix", name, f"count({sql.extract_leading_title(name)})")
        for name in PERSON_FIELDS
    ),
    *(
        ("suffix", name, f"sum(len({sql.extract_suffixes(name)}))")
        for name in PERSON_FIELDS
    ),
    ("negative", "billing_amount", "count_if(billing_amount < 0)"),
    ("comma", "hospital", "count_if(hospital LIKE '%,%')"),
    ("edge_and", "hospital", f"count_if({sql.has_dangling_and('hospital')})"),
    *(
        ("unreadable_date", name, f"count_if({sql.unreadable(name)})")
        for name in DATE_FIELDS
    ),
]
QUALITY_FINDINGS = " UNION ALL ".join(
    f"SELECT '{finding}' AS finding, '{column}' AS column_name, coalesce({count_expr}, 0)::BIGINT AS n FROM {_RAW}"
    for finding, column, count_expr in _FINDINGS
)

TITLE_FREQUENCIES = f"""
SELECT column_name, title, count(*) AS n, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS column_total
FROM (SELECT column_name, {sql.extract_leading_title("person")} AS title FROM {_PEOPLE})
WHERE title IS NOT NULL GROUP BY column_name, title
"""

SUFFIX_FREQUENCIES = f"""
SELECT column_name, suffix, count(*) AS n, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS column_total
FROM (SELECT column_name, unnest({sql.extract_suffixes("person")}) AS suffix FROM {_PEOPLE})
GROUP BY column_name, suffix
"""

EXACT_DUPLICATES = f"""
SELECT row_no, first_row_no, row_number() OVER (ORDER BY patient_name NULLS LAST, row_no) AS place, {FIELD_LIST}
FROM (SELECT *, min(row_no) OVER (PARTITION BY {FIELD_LIST}) AS first_row_no FROM {_RAW})
WHERE row_no > first_row_no
"""

_NON_KEY_FIELDS = [
    name
    for name in FIELD_NAMES
    if name not in ("patient_name", "hospital", "date_of_admission")
]
_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _NON_KEY_FIELDS
)
CONFLICTING_VERSIONS = f"""
SELECT patient_name, hospital, date_of_admission, min(row_no) AS first_row_no, count(*) AS row_count,
       count(DISTINCT ({", ".join(_NON_KEY_FIELDS)})) AS versions, concat_ws(',', {_DIFFERING_FIELDS}) AS differing
FROM (SELECT * REPLACE ({sql.hospital_name("hospital")} AS hospital) FROM {RAW_WITH_CLEAN_NAMES})
WHERE patient_name IS NOT NULL AND hospital IS NOT NULL AND date_of_admission IS NOT NULL
GROUP BY patient_name, hospital, date_of_admission HAVING versions > 1
"""

CROSS_BATCH_DUPLICATES = f"""
SELECT batch_id, first_batch_id, count(*) AS records, coalesce(sum(abs(billing_amount)), 0) AS billing_at_risk
FROM (
    SELECT DISTINCT {FIELD_LIST}, batch_id,
           first_value(batch_id) OVER (PARTITION BY {FIELD_LIST} ORDER BY received_at, row_no) AS first_batch_id
    FROM {RAW_WITH_CLEAN_NAMES}
)
WHERE batch_id <> first_batch_id GROUP BY batch_id, first_batch_id
"""

EXACT_DIMENSION_SIZES = f"""
UNPIVOT (
    SELECT count(DISTINCT (patient_name, age, gender, blood_type)) FILTER (patient_name IS NOT NULL) AS dim_patient,
           count(DISTINCT doctor) AS dim_doctor, count(DISTINCT {sql.hospital_name("hospital")}) AS dim_hospital,
           count(DISTINCT insurance_provider) AS dim_insurance, count(DISTINCT medical_condition) AS dim_condition,
           count(DISTINCT medication) AS dim_medication,
           coalesce(list_unique(flatten(list([{", ".join(map(sql.iso_date, DATE_FIELDS))}]))), 0)::BIGINT AS dim_date
    FROM {RAW_WITH_CLEAN_NAMES}
) ON * INTO NAME table_name VALUE members
"""
