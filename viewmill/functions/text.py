"""Text cleaning, tokenisation, pattern matching and strict parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, as_column, is_finite, fill_null

ASCII_WHITESPACE = " \t\n\v\f\r"

# The characters with the Unicode White_Space property.
UNICODE_WHITESPACE = ASCII_WHITESPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

_ASCII_WORD_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip(text: ColumnOrName, characters: str = UNICODE_WHITESPACE) -> Column:
    """Remove leading and trailing whitespace. Unlike `trim`, this also removes tabs and line breaks."""
    return F.btrim(as_column(text), F.lit(characters))


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Strip the text and collapse consecutive whitespace to a single space. Null becomes an empty string."""
    return F.trim(F.regexp_replace(fill_null(text, ""), r"(?U)\s+", " "))


def find_all(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of the pattern, or an empty array for null text."""
    return F.regexp_extract_all(fill_null(text, ""), F.lit(pattern), 0)


def find_first(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words on Unicode whitespace."""
    return find_all(text, r"(?U)\S+")


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of cased letters, giving O'Neil-Tan where `initcap` gives O'neil-tan."""
    cased = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
    runs = find_all(text, f"[{cased}]+|[^{cased}]+")
    capitalised = F.transform(
        runs,
        lambda run: F.concat(
            F.upper(F.left(run, F.lit(1))), F.lower(F.substr(run, F.lit(2)))
        ),
    )
    return F.array_join(capitalised, "")


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Format a number as a string, left-padded with zeros to at least `width` characters without truncation."""
    digits = as_column(number).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def sha256_prefix(text: ColumnOrName, length: int) -> Column:
    """Return the first `length` characters of the text's SHA-256 hex digest."""
    return F.substring(F.sha2(as_column(text), 256), 1, length)


def to_ascii_pattern(pattern: str) -> str:
    """Rewrite a regex to use ASCII rules for word boundaries and `.`, since Java's defaults vary by runtime version."""
    return "(?d)" + pattern.replace(r"\b", _ASCII_WORD_BOUNDARY)


def cast_strict(text: ColumnOrName, data_type: str) -> Column:
    """Strip the text and cast it to `data_type`, returning null for invalid values.

    A plain cast also accepts values such as '12d', '0x1p3' and 'NaN', which indicate corrupt source data.
    """
    stripped = strip(text, ASCII_WHITESPACE)
    value = stripped.try_cast(data_type)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return F.when(stripped.rlike(_INTEGER_PATTERN), value)
    if data_type in ("float", "double"):
        return F.when(stripped.rlike(_DECIMAL_PATTERN) & is_finite(value), value)
    return value


def extract_first_date(
    text: ColumnOrName, formats: Sequence[tuple[str, str]]
) -> Column:
    """Parse the first match of each (pattern, date format) pair in order and return the first valid date."""
    parsed = [
        F.try_to_date(find_first(text, pattern), date_format)
        for pattern, date_format in formats
    ]
    return F.get(
        F.filter(F.array(*parsed), lambda parsed_date: F.year(parsed_date) >= 1), 0
    )
