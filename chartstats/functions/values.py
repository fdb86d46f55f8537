"""SQL expression builders for strict string parsing and value validation.

Each conversion validates the format before casting, because Spark's casts also accept ``inf``,
``nan``, ``yes`` and ``2024-1``. Surrounding whitespace is ignored and invalid input yields null,
regardless of ANSI mode.
"""

from collections.abc import Iterable

from chartstats.functions.text import equals_ignore_case, trim

# Accepted formats for numbers, integers, dates and booleans.
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_HEXADECIMAL = (
    r"0[xX](?:[0-9a-fA-F]++\.?+[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?+[0-9]++"
)
NUMBER = rf"[+-]?+(?:(?:{_DECIMAL}|{_HEXADECIMAL})[fFdD]?+|NaN|Infinity)"
INTEGER = r"[+-]?+[0-9]++"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
BOOLEAN = r"(?i:true|false)"


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches ``pattern``, ignoring padding. False for null."""
    return (
        rf"coalesce({text} RLIKE r'\A[\x00-\x20]*+(?:{pattern})[\x00-\x20]*+\z', false)"
    )


def to_number(text: str) -> str:
    """Parse ``text`` as the nearest double. Accepts ``NaN``, ``-Infinity``, ``1.5d`` and ``0x1p3``.

    If the text starts with a digit or decimal point, optionally after a minus sign, the cast is as
    strict as the pattern, so typical values skip the more expensive regex match.
    """
    starts_numeric = (
        f"{text} >= '.' AND {text} < ':' OR {text} >= '-.' AND {text} < '-:'"
    )
    return f"if({starts_numeric} OR {matches_pattern(text, NUMBER)}, try_cast({text} AS DOUBLE), NULL)"


def is_number(text: str) -> str:
    """Check whether ``text`` parses as a double. False for null."""
    return f"({to_number(text)} IS NOT NULL)"


def to_integer(text: str, sql_type: str = "BIGINT", pattern: str = INTEGER) -> str:
    """Parse ``text`` as an integer, returning null if it overflows ``sql_type``."""
    return f"if({matches_pattern(text, pattern)}, try_cast({trim(text)} AS {sql_type}), NULL)"


def to_date(text: str) -> str:
    """Parse ``text`` as a date in yyyy-mm-dd format."""
    return f"if({matches_pattern(text, DATE)}, try_cast({trim(text)} AS DATE), NULL)"


def to_boolean(text: str) -> str:
    """Parse ``text`` as a boolean, accepting true or false case-insensitively."""
    return f"if({matches_pattern(text, BOOLEAN)}, {equals_ignore_case(text, 'true', padded=True)}, NULL)"


def to_type(text: str, sql_type: str) -> str:
    """Convert ``text`` to an export field's SQL type. Empty strings become null."""
    return {
        "STRING": f"if({text} = '', NULL, {text})",
        "INT": to_integer(text, "INT"),
        "BIGINT": to_integer(text, "BIGINT"),
        "DOUBLE": to_number(text),
        "DATE": to_date(text),
        "BOOLEAN": to_boolean(text),
    }[sql_type]


def is_finite(number: str) -> str:
    """Check that ``number`` is not null, infinite or NaN. Spark orders NaN above infinity."""
    return f"({number} IS NOT NULL AND abs({number}) < double('Infinity'))"


def all_finite(numbers: Iterable[str]) -> str:
    """Check whether all ``numbers`` are finite."""
    return f"({' AND '.join(map(is_finite, numbers))})"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from ``timestamp``, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
