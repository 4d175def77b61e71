"""DuckDB equivalents of the column functions, shared by the reference queries used to test the jobs.

DuckDB's regex whitespace classes and word boundaries are ASCII-only, so Unicode versions are defined explicitly.
"""

from wardstar.schema import FIELD_NAMES, FIELDS

FIELD_LIST = ", ".join(FIELD_NAMES)

SPACE_CHARS = r"\t-\r\x{85}\p{Z}"
WORD_CHARS = r"\p{L}\p{M}\p{Nd}_"
SPACE = f"[{SPACE_CHARS}]"
WORD = f"[{WORD_CHARS}]"

_DOTTED_SUFFIX = r"(?:Jr\.|Sr\.)"
_PLAIN_SUFFIX = "(?:II|III|IV|DDS|MD|PhD|DVM)"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def normalize_person_name(name: str) -> str:
    without_title = (
        rf"regexp_replace({name}, '(?i)^(Mr\.|Mrs\.|Ms\.|Dr\.){SPACE}+', '')"
    )
    words = f"regexp_extract_all({without_title}, '{SPACE}*[^{SPACE_CHARS}]+')"
    suffix_pattern = (
        f"(?i)^{SPACE}+(?:{_DOTTED_SUFFIX}({WORD})|{_PLAIN_SUFFIX}([^{WORD_CHARS}]|$))"
    )
    stripped_name = trim_whitespace(
        rf"array_to_string([regexp_replace(w, '{suffix_pattern}', '\1\2') FOR w IN {words}], '')"
    )
    segments = rf"regexp_extract_all({stripped_name}, '\pL+|\PL+')"
    return f"array_to_string([upper(r[1]) || lower(r[2:]) FOR r IN {segments}], '')"


def extract_suffixes(name: str) -> str:
    tokens = (
        f"regexp_extract_all({name}, '(?i){_DOTTED_SUFFIX}|{WORD}+|[^{WORD_CHARS}]')"
    )
    return f"""list_filter({tokens}, lambda t, i: regexp_full_match(t, '(?i){_PLAIN_SUFFIX}')
        OR regexp_full_match(t, '(?i){_DOTTED_SUFFIX}') AND regexp_matches({tokens}[i + 1], '^{WORD}'))"""


def extract_leading_title(name: str) -> str:
    return rf"nullif(regexp_extract({name}, '^({WORD}+\.){SPACE}', 1), '')"


def has_dangling_and(name: str) -> str:
    return rf"regexp_matches({name}, '(?i)^and{SPACE}|{SPACE}and\n?$')"


def hospital_name(name: str) -> str:
    stripped_name = rf"regexp_replace(replace({name}, ',', ''), '(?i)^and{SPACE}+|{SPACE}+and\n?$', '', 'g')"
    return f"trim(regexp_replace({stripped_name}, '{SPACE}+', ' ', 'g'), ' ')"


def iso_date(text: str) -> str:
    is_iso_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {is_iso_format} THEN try_cast({text} AS DATE) END"


def unreadable(text: str) -> str:
    return f"({text} IS NOT NULL AND {iso_date(text)} IS NULL)"


def date_id(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y%m%d')::BIGINT"


AMOUNT = "CASE WHEN NOT isnan(billing_amount) THEN billing_amount END"
CENTS = f"try_cast(({AMOUNT})::VARCHAR AS DECIMAL(12, 2))"
ANY_UNPARSEABLE_DATE = (
    f"({unreadable('date_of_admission')} OR {unreadable('discharge_date')})"
)

VIOLATION_CONDITIONS = {
    ("not_null", "patient_name"): "patient_name IS NULL",
    ("not_null", "billing_amount"): f"{AMOUNT} IS NULL",
    **{
        ("too_long", field.name): f"length({field.name}) > {field.max_length}"
        for field in FIELDS
        if field.max_length
    },
    ("out_of_range", "billing_amount"): f"{AMOUNT} IS NOT NULL AND {CENTS} IS NULL",
}
VIOLATES_ANY_RULE = f"coalesce({' OR '.join(VIOLATION_CONDITIONS.values())}, false)"

# Raw rows with patient and doctor names normalized and NaN amounts replaced with null.
RAW_WITH_CLEAN_NAMES = f"""(SELECT * REPLACE (
    {normalize_person_name("patient_name")} AS patient_name, {normalize_person_name("doctor")} AS doctor, {AMOUNT} AS billing_amount
) FROM admissions_raw)"""

# The fact table left-joined to every dimension; columns from unmatched dimensions are null.
DENORMALIZED_FACTS = """(
    SELECT f.*, patient_name, age, gender, blood_type, doctor_name, hospital_name, provider_name,
           condition_name, medication_name, a.cal_year, a.cal_quarter, a.cal_month,
           a.full_date AS date_of_admission, d.full_date AS discharge_date,
           (d.full_date - a.full_date)::INT AS stay_days
    FROM fact_admission f
    LEFT JOIN dim_patient USING (patient_id)
    LEFT JOIN dim_doctor USING (doctor_id)
    LEFT JOIN dim_hospital USING (hospital_id)
    LEFT JOIN dim_insurance USING (insurance_id)
    LEFT JOIN dim_condition USING (condition_id)
    LEFT JOIN dim_medication USING (medication_id)
    LEFT JOIN dim_date a ON a.date_id = f.admission_date_id
    LEFT JOIN dim_date d ON d.date_id = f.discharge_date_id
)"""

TOTAL_BILLING = "sum(billing_amount)::DECIMAL(22, 2)"
ABNORMAL_COUNT = "count(*) FILTER (test_results = 'Abnormal')"
ABNORMAL_PCT = f"100 * {ABNORMAL_COUNT} / nullif(count(*), 0)"
