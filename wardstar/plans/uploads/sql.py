"""DuckDB SQL equivalents of the upload jobs."""

from wardstar.functions import sql
from wardstar.functions.csv_text import NULL_TOKENS
from wardstar.functions.sql import (
    ANY_UNPARSEABLE_DATE,
    VIOLATION_CONDITIONS,
    FIELD_LIST,
)
from wardstar.schema import FIELD_NAMES, HEADERS

_REQUIRED_HEADERS = list(HEADERS.values())
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NUMERIC_FIELDS = {
    "age": (_INTEGER_PATTERN, "INT"),
    "billing_amount": (_DECIMAL_PATTERN, "DOUBLE"),
    "room_number": (_INTEGER_PATTERN, "INT"),
}

_QUOTED_PATTERN = '"((?:[^"]|"")*)("?)'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?[^,\n]*"

# Split each distinct upload into records with unquoted fields. The header is record 0.
_RECORD_CTES = rf"""
uploads AS (SELECT DISTINCT * FROM upload_files),
lines AS (
    SELECT upload_id, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS record_no
    FROM (
        SELECT upload_id, [
            regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\n?')
            IF NOT regexp_full_match(line, '(\r?\n)?')
        ] AS found FROM uploads
    )
),
records AS (
    SELECT upload_id, record_no::INT AS record_no,
           parts[-1] LIKE ',"%' AND regexp_extract(parts[-1], '{_QUOTED_PATTERN}', 2) = '' AS unclosed,
           [replace(regexp_extract(part, '^,{_QUOTED_PATTERN}', 1), '""', '"')
                || regexp_replace(part, '^,(?:{_QUOTED_PATTERN})?', '') FOR part IN parts] AS fields
    FROM (SELECT *, regexp_extract_all(',' || line, ',{_FIELD_PATTERN}') AS parts FROM lines)
),
verdicts AS (
    SELECT u.upload_id, received_at, coalesce(r.fields, []) AS names,
           [name FOR name IN {_REQUIRED_HEADERS} IF NOT list_contains(coalesce(r.fields, []), name)] AS absent,
           CASE WHEN NOT coalesce(file_name LIKE '%.csv', false) THEN 'wrong_type'
                WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'accepted' END AS status
    FROM uploads u LEFT JOIN records r ON r.upload_id = u.upload_id AND record_no = 0
),
bodies AS (
    SELECT upload_id, record_no, names, unclosed OR len(fields) > len(names) AS broken,
           [CASE WHEN NOT list_contains({list(NULL_TOKENS)}, field) THEN field END FOR field IN fields] AS cells
    FROM records JOIN verdicts USING (upload_id) WHERE status = 'accepted' AND record_no > 0
)"""


def _cast_field(name: str) -> str:
    if name not in _NUMERIC_FIELDS:
        return name
    pattern, data_type = _NUMERIC_FIELDS[name]
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') THEN try_cast({name} AS {data_type}) END"


_RAW_COLUMNS = ", ".join(
    f"cells[list_position(names, '{header}')] AS {name}"
    for name, header in HEADERS.items()
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"{name} IS NOT NULL AND {_cast_field(name)} IS NULL" for name in _NUMERIC_FIELDS
)
_TYPED_COLUMNS = ", ".join(
    f"CASE WHEN NOT malformed THEN {_cast_field(name)} END AS {name}"
    for name in FIELD_NAMES
)

PARSING_CTES = f"""{_RECORD_CTES},
texts AS (
    SELECT upload_id, record_no, broken, {_RAW_COLUMNS}, [
        cells[i] FOR i IN range(1, len(names) + 1)
        IF NOT (list_contains({_REQUIRED_HEADERS}, names[i]) AND list_position(names, names[i]) = i)
    ] AS extras FROM bodies
),
parsed AS (
    SELECT upload_id, record_no, malformed, {_TYPED_COLUMNS}, extras
    FROM (SELECT *, broken OR {_HAS_INVALID_NUMBER} AS malformed FROM texts)
)"""

HEADER_STATUSES = f"""
WITH {_RECORD_CTES}
SELECT upload_id, status, CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ', ') END AS missing
FROM verdicts
"""

PARSED_RECORDS = f"WITH {PARSING_CTES} SELECT upload_id, record_no, malformed, {FIELD_LIST} FROM parsed"

COLUMN_TYPES = f"""
WITH {_RECORD_CTES},
heads AS (
    SELECT upload_id, generate_subscripts(names, 1)::INT AS field_no, unnest(names) AS header_name
    FROM verdicts WHERE status = 'accepted'
)
SELECT upload_id, field_no, header_name, list_contains({_REQUIRED_HEADERS}, header_name) AS required, count(cell) AS non_null,
       CASE WHEN count(cell) = 0 THEN 'empty' WHEN bool_and(regexp_full_match(cell, '{_INTEGER_PATTERN}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) THEN 'double' ELSE 'string' END AS inferred_type
FROM (SELECT h.*, cells[field_no] AS cell FROM heads h LEFT JOIN (FROM bodies WHERE NOT broken) USING (upload_id))
GROUP BY upload_id, field_no, header_name
"""

_FIRST_BROKEN_RULE = " ".join(
    f"WHEN {condition} THEN '{rule}'"
    for (rule, _), condition in VIOLATION_CONDITIONS.items()
)
INVALID_RECORDS = f"""
WITH {PARSING_CTES}
SELECT upload_id, record_no,
       CASE WHEN malformed THEN 'malformed' WHEN {ANY_UNPARSEABLE_DATE} THEN 'unreadable_date'
            {_FIRST_BROKEN_RULE} END AS reason
FROM (
    SELECT * REPLACE (
        {sql.normalize_person_name("patient_name")} AS patient_name, {sql.normalize_person_name("doctor")} AS doctor,
        {sql.hospital_name("hospital")} AS hospital
    ) FROM parsed
)
WHERE reason IS NOT NULL
"""

DUPLICATE_UPLOADS = """
SELECT upload_id, first_value(upload_id) OVER copies AS first_upload_id, (row_number() OVER copies)::INT AS copy_no,
       file_name IS NOT DISTINCT FROM first_value(file_name) OVER copies AS same_name
FROM (SELECT DISTINCT * FROM upload_files)
WINDOW copies AS (PARTITION BY csv_text ORDER BY received_at, upload_id)
QUALIFY copy_no > 1
"""
