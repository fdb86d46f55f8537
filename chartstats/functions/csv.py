r"""SQL expression builders for the CSV dialect used by the exports.

Producers escape quotes by doubling them or with a backslash, sometimes within the same delivery,
but Spark's CSV reader supports only one style per read. The dialect is therefore defined with
regular expressions:

* A quote is *unescaped* unless it is immediately preceded by an odd number of backslashes.
* Unescaped quotes alternately open and close quoted sections. Text that ends outside a quoted
  section is *balanced*.
* Outside quoted sections, commas delimit fields and line feeds delimit records.

All quantifiers are possessive, which keeps matching linear and avoids recursion in Java's regex
engine regardless of field length.
"""

_BACKSLASH = r'\\[\\"]?+'
_OPEN_QUOTED_SECTION = rf'"[^"\\]*+(?:{_BACKSLASH}[^"\\]*+)*+'
_FIELD = rf'[^,"\\]*+(?:(?:{_BACKSLASH}|{_OPEN_QUOTED_SECTION}")[^,"\\]*+)*+'
_RECORD = rf'(?:[^\n"\\]++|{_BACKSLASH}|{_OPEN_QUOTED_SECTION}"?+)++'
_WELL_QUOTED = rf'(?:"(?:[^"\\]++|{_BACKSLASH}|"")*+"|(?:[^,"\\]++|{_BACKSLASH})*+)'

# Unquoting uses one match per quote. The first requires an unescaped quote at both ends of the
# field, and each later match is anchored to the previous one, so other fields are left unchanged.
_WRAPPING_QUOTE = r'\A"(?=(?s:.*)(?<!\\)(?:\\\\)*+"\z)'
_UP_TO_QUOTE = r'(?:[^"\\]++|\\\\|\\(?!"))*+'
_UNWRAP = rf'(?:{_WRAPPING_QUOTE}|\G(?!\A))({_UP_TO_QUOTE})(?:["\\]?(")(?!\z)|"\z)'


def is_unbalanced(text: str) -> str:
    """Check whether ``text`` has an odd number of unescaped quotes."""

    def has_odd_quotes(value: str) -> str:
        return f"""(octet_length({value}) - octet_length(replace({value}, '"', ''))) % 2 = 1"""

    without_escapes = f"regexp_replace({text}, r'{_BACKSLASH}', '')"
    return rf"""CASE
        WHEN NOT contains({text}, '"') THEN false
        WHEN contains({text}, r'\"') THEN {has_odd_quotes(without_escapes)}
        ELSE {has_odd_quotes(text)} END"""


def is_well_quoted(text: str) -> str:
    """Check that each field with unescaped quotes is enclosed in a pair, with the rest doubled."""
    return rf"({text} RLIKE r'\A{_WELL_QUOTED}(?:,{_WELL_QUOTED})*+\z')"


def quote_if_needed(value: str) -> str:
    """Quote ``value``, doubling embedded quotes, if it contains a quote, comma or line break."""
    quoted = f"""concat('"', replace({value}, '"', '""'), '"')"""
    return rf"""if({value} RLIKE r'[,"\r\n]', {quoted}, {value})"""


def split_at_commas(text: str) -> str:
    """Split ``text`` into raw fields, preserving quotes. See also ``ends_inside_quotes``."""
    field_pattern = f"({_FIELD}(?=,)|(?s:.+)),?"
    return f"""if(contains({text}, '"'),
        regexp_extract_all(concat({text}, ','), r'{field_pattern}'),
        split({text}, ','))"""


def ends_inside_quotes(fields: str) -> str:
    """Check whether a ``split_at_commas`` result came from unbalanced text.

    In that case the last element retains the comma appended for splitting, whereas a complete
    field never ends with a comma.
    """
    return f"endswith(element_at({fields}, -1), ',')"


def unquote(field: str) -> str:
    """If ``field`` is enclosed in unescaped quotes, strip them and unescape embedded quotes."""
    unquoted = f"regexp_replace({field}, r'{_UNWRAP}', '$1$2')"
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""


def get_raw_field(text: str, position: int) -> str:
    """Extract a raw field from balanced text, or '' if missing, without parsing later fields."""
    return rf"regexp_extract({text}, r'\A(?:{_FIELD},){{{position}}}({_FIELD})')"


def unquote_all(fields: str) -> str:
    """Unquote every field in an array."""
    return f"transform({fields}, field -> {unquote('field')})"


def split_records(text: str) -> str:
    """Split a file's full contents into non-empty records. Only the last can be unbalanced."""
    return f"regexp_extract_all({_normalize_line_endings(text)}, r'{_RECORD}', 0)"


def first_record(text: str) -> str:
    """Extract the first record as defined by ``split_records``, or '' if there is none."""
    return f"regexp_extract({_normalize_line_endings(text)}, r'{_RECORD}', 0)"


def _normalize_line_endings(text: str) -> str:
    return rf"replace(concat({text}, '\n'), '\r\n', '\n')"
