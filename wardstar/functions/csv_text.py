"""Parse a column of CSV text into records and typed fields.

Parsing uses regular expressions because `from_csv` requires one schema for the whole column, while column
order and count vary per upload, and it cannot report why a record is malformed. Repeated groups use
possessive quantifiers, which keeps matching time linear and stack depth constant for input of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.schema import DOUBLE, FIELD_NAMES, HEADERS, INT, RAW_TYPES

# Tokens that spreadsheet and dataframe exports use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
NUMERIC_PATTERNS = {INT: INTEGER_PATTERN, DOUBLE: DECIMAL_PATTERN}

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A quote is special only at the start of a field, and a carriage return only before a line feed.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_UNQUOTED = r"(?:[^,\r\n]+|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
_NEXT_RECORD = rf"\G(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_records(text: Column | str) -> Column:
    """Split CSV text into non-empty records, header first. An unclosed quote consumes the rest of the text."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)


def extract_first_record(text: Column | str) -> Column:
    return F.regexp_extract(text, _NEXT_RECORD, 1)


def has_unclosed_quote(record: Column) -> Column:
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records contain no quotes and need only a plain split."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def missing_headers(header: Column | str) -> Column:
    """Return the required column names missing from a header, in schema order."""
    return F.array_except(F.lit(list(HEADERS.values())), header)


def _column_positions(header: str) -> Column:
    """Return the zero-based column positions of a complete header: the 15 required fields, then extra columns.

    If a name is duplicated, its first occurrence is the required field and the rest are treated as extra columns.
    """
    required = F.transform(
        F.lit(list(HEADERS.values())),
        lambda name: (F.array_position(header, name) - 1).cast(INT),
    )
    return F.array_union(required, F.transform(header, lambda _, position: position))


def _fill_blank_name(name: Column, position: Column) -> Column:
    return F.when(name == "", F.concat(F.lit("Unnamed: "), position)).otherwise(name)


def _deduplicate_name(names: Column, position: Column) -> Column:
    """Return the name at `position`, suffixing duplicates with .1, .2, etc. and skipping names already in use."""
    name = names[position]
    prior_count = F.size(
        F.filter(F.slice(names, 1, position), lambda prior_name: prior_name == name)
    )
    suffixed = F.transform(
        names, lambda _, index: F.concat(name, F.lit("."), index + 1)
    )
    return F.when(prior_count == 0, name).otherwise(
        F.get(F.array_except(suffixed, names), prior_count - 1)
    )


def with_column_layout(files_df: DataFrame) -> DataFrame:
    """Add the column `positions` of each `header`, and unique `extra_names` for its extra columns."""
    names = F.transform(
        _extra_positions("positions"),
        lambda position: _deduplicate_name(F.col("all_names"), position),
    )
    header_columns = {
        "positions": _column_positions("header"),
        "all_names": F.transform("header", _fill_blank_name),
    }
    return (
        files_df.withColumns(header_columns)
        .withColumn("extra_names", names)
        .drop("all_names")
    )


def _extra_positions(positions: str) -> Column:
    return F.slice(positions, len(FIELD_NAMES) + 1, F.array_size(positions))


def extract_field_values(values: str, positions: str) -> dict[str, Column]:
    """Extract the 15 required fields from a record's values as strings. Fields past the record's end are null."""
    return {
        name: F.get(values, F.col(positions)[index])
        for index, name in enumerate(FIELD_NAMES)
    }


def extract_extra_values(values: str, positions: str, names: str) -> Column:
    """Return a map of extra column names to values, or null if the file has no extra columns."""
    extra_values = F.transform(
        _extra_positions(positions), lambda position: F.get(values, position)
    )
    return F.when(F.array_size(names) > 0, F.map_from_arrays(names, extra_values))


def parse_number(column: str) -> Column:
    """Cast a string field to its numeric type, returning null unless the entire string is a number of that type."""
    data_type = RAW_TYPES[column]
    return F.when(
        F.col(column).rlike(NUMERIC_PATTERNS[data_type]),
        F.col(column).try_cast(data_type),
    )
