"""Clean and parse vendor strings: whitespace, numbers, dates and tickers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    contains,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    when,
)

from panelmill.functions.numeric import finite_or_null

# The code points with the Unicode property White_Space, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)
# Placeholder that vendors use for missing values.
MISSING_MARKER = "-"

_PADDING = r"\p{IsWhite_Space}*+"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Trimming a set of characters is slow, so skip it when both ends are visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or contains only whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def has_content(cells: Column | str) -> Column:
    """Return whether any cell in the array is neither null nor blank."""
    return ~is_blank(concat_ws("", cells))


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace. Return null for invalid input."""
    # A plain cast accepts 'NaN', '1d', hexadecimal floats and surrounding control characters, but rejects Unicode
    # whitespace. Three cheap checks rule these cases out for most cells, so only the rest fall back to the regex.
    starts_like_number = (cell >= "+") & (cell < ":")
    ends_in_digit = contains(lit("0123456789"), substring(cell, -1, 1))
    safe_to_cast = (
        starts_like_number & ends_in_digit & ~(cell.contains("x") | cell.contains("X"))
    )
    cleaned = (
        when(cell == MISSING_MARKER, None)
        .when(safe_to_cast, cell)
        .otherwise(_extract_trimmed_match(cell, _DECIMAL))
    )
    return finite_or_null(cleaned.try_cast("double"))


def parse_date(cell: Column) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding whitespace. Return null for invalid input."""
    return _extract_trimmed_match(cell, _ISO_DATE).try_cast("date")


def extract_base_ticker(ticker: Column, pattern: str) -> Column:
    """Return the base ticker common to a company's share classes, or the full ticker if `pattern` does not match."""
    return coalesce(regexp_substr(ticker, lit(pattern)), ticker)


def extract_share_class(ticker: Column) -> Column:
    """Return a ticker's trailing digits, or an empty string if there are none."""
    return regexp_extract(ticker, r"[0-9]+\z", 0)


def sanitize_path_segment(text: Column) -> Column:
    """Convert `text` to a portable directory name."""
    return substring(regexp_replace(text, r"[^A-Za-z0-9_]|\A\z", "_"), 1, 100)


def _extract_trimmed_match(cell: Column, pattern: str) -> Column:
    """Return the trimmed cell if it fully matches `pattern`, otherwise null."""
    return nullif(
        regexp_extract(cell, rf"\A{_PADDING}({pattern}){_PADDING}\z", 1), lit("")
    )
