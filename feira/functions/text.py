"""Normalization and strict parsing of text fields.

Spark's casts accept many formats. These parsers accept exactly one and return null otherwise, so
callers can distinguish a missing value (null input) from a malformed one (only the output is null).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

from feira.functions.columns import to_column

# Accepted input formats.
_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_OFFSET_PATTERN = r"[+-]([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")

# A CSV field is either quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_WRAPPED, _PLAIN = r'(?:[^"]++|"")*+', r'[^,"]*+'
_CSV_FIELD_PATTERN = f'(?:"{_WRAPPED}"|{_PLAIN})'
_CSV_CONTENT_PATTERN = f'"?+((?<="){_WRAPPED}|{_PLAIN})"?,'

# Unicode ranges of precomposed Latin letters, and their unaccented equivalents.
_ACCENTED = "".join(map(chr, [*range(0xE0, 0x250), *range(0x1E00, 0x1F00)]))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(to_column(text)), lit(""))


def normalize_key(key: Column | str) -> Column:
    """Trim and lowercase a key to get its canonical form."""
    return lower(trim(to_column(key)))


def folded(text: Column | str) -> Column:
    """Collapse whitespace, apply ``normalize_key``, and strip precomposed and combining accents."""
    normalized = normalize_key(regexp_replace(to_column(text), r"[\s\p{Z}]+", " "))
    return regexp_replace(translate(normalized, _ACCENTED, _UNACCENTED), r"\p{M}", "")


def to_moment(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return when(
        _matches_pattern(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def to_utc_moment(text: Column) -> Column:
    """Parse a timestamp followed by an offset such as ``-03:00`` and convert it to UTC."""
    local_ts = text.substr(1, _TIMESTAMP_LENGTH).try_cast("timestamp_ntz")
    offset = text.substr(_TIMESTAMP_LENGTH + 1, len("+HH:MM")).try_cast(
        "interval hour to minute"
    )
    return when(
        _matches_pattern(text, _TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN),
        local_ts - offset,
    )


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional minus sign as ``data_type``; null on overflow."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast(data_type))


def to_amount(text: Column) -> Column:
    """Parse a number in plain decimal notation as a finite double."""
    amount = text.try_cast("double")
    return when(
        _matches_pattern(text, _DECIMAL_PATTERN) & (F.abs(amount) < float("inf")),
        amount,
    )


def to_nearest_int(text: Column) -> Column:
    """Parse a decimal number as a 32-bit integer, rounding half to even."""
    # After the first decimal place, rounding only depends on whether any digit is nonzero.
    shortened = regexp_replace(text, r"(?<=\.[0-9])0*[1-9][0-9]*", "1").try_cast(
        "decimal(18,2)"
    )
    return when(
        _matches_pattern(text, _DECIMAL_PATTERN), bround(shortened).try_cast("int")
    )


def split_csv_record(record: Column) -> Column:
    """Split one CSV record for ``csv_value``; null if the record is null or its quoting is broken.

    ``from_csv`` repairs broken quoting and pads or cuts the field list, which hides the very
    faults that a load has to set aside.
    """
    has_valid_quoting = _matches_pattern(
        record, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
    )
    fields = regexp_extract_all(concat(record, lit(",")), lit(_CSV_CONTENT_PATTERN), 1)
    return when(~record.contains('"'), split(record, ",")).when(
        has_valid_quoting, fields
    )


def get_csv_field(fields: str, index: int) -> Column:
    """Return an unescaped, trimmed field from a ``split_csv_record`` column.

    ``index`` is zero-based. The result is null if it is out of bounds or the field is empty.
    """
    return trim_to_null(f"""replace(get({fields}, {index:d}), '""', '"')""")


def _matches_pattern(text: Column, pattern: str) -> Column:
    # Anchor with \z because "$" would allow a trailing newline.
    return text.rlike(rf"\A{pattern}\z")
