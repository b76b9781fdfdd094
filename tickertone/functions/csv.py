"""CSV parsing for string columns in which each value is a whole file with its own header or column order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    transform,
    when,
)

# Quoted fields may contain commas, doubled quotes and line breaks. Backslash is not an escape character. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD_PREFIX = r'^"((?:[^"]++|"")*+)"?'
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD}[,\r\n])*+"(?:[^"]++|"")*+\z'


def split_records(lines: Column | str) -> Column:
    """Split complete CSV lines into an array of unparsed records, skipping empty lines."""
    return regexp_extract_all(lines, lit(_RECORD), 0)


def count_records(lines: Column | str) -> Column:
    """Count the records that ``split_records`` would return."""
    return regexp_count(lines, lit(_RECORD))


def has_unclosed_quote(lines: Column | str) -> Column:
    """Check whether the last CSV record has an unclosed quoted field."""
    return rlike(lines, lit(_UNCLOSED_QUOTE))


def split_csv_file(content: Column | str) -> Column:
    """Split a whole CSV file into records, stripping any leading byte order mark."""
    return split_records(regexp_replace(content, r"^\uFEFF", ""))


def parse_csv_fields(record: Column | str) -> Column:
    """Parse one CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, _QUOTED_FIELD_PREFIX, "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1), unquote
    )
