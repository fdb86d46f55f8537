"""SQL expression builders for trimming and case handling in the exports.

Whitespace is defined as U+0000 to U+0020, so tabs and CR are trimmed but non-breaking spaces are
preserved. Spark's default ``trim`` removes only spaces.
"""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE = "'" + "".join(f"\\u{code:04x}" for code in range(0x21)) + "'"


def trim(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``."""
    return f"trim(BOTH {_WHITESPACE} FROM {text})"


def trim_left(text: str) -> str:
    """Strip leading whitespace from ``text``."""
    return f"trim(LEADING {_WHITESPACE} FROM {text})"


def trim_right(text: str) -> str:
    """Strip trailing whitespace from ``text``."""
    return f"trim(TRAILING {_WHITESPACE} FROM {text})"


def is_blank(text: str) -> str:
    """Check whether ``text`` is empty or whitespace. Most values short-circuit before the trim."""
    return f"({text} < '!' AND {trim_left(text)} = '')"


def strip_trailing_cr(line: str) -> str:
    """Strip the CR left by a CRLF line ending from ``line``."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def delete_quotes(text: str) -> str:
    """Remove all double quotes from ``text``."""
    return f"""replace({text}, '"', '')"""


def ascii_upper(text: str) -> str:
    """Uppercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def equals_ignore_case(text: str, word: str, padded: bool = False) -> str:
    """Compare ``text`` to ``word``, ignoring ASCII case and optionally padding. False for null."""
    padding = r"[\x00-\x20]*+" if padded else ""
    return rf"coalesce({text} RLIKE r'\A{padding}(?i:\Q{word}\E){padding}\z', false)"


def digest(text: str) -> str:
    """Compute the 32-byte SHA-256 digest of ``text``, used to avoid shuffling long strings."""
    return f"unhex(sha2({text}, 256))"
