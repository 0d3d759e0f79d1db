"""Strict CSV and JSON parsing that runs entirely in the JVM.

The functions take and return SQL expressions.
"""

from __future__ import annotations

# A CSV field is either fully quoted, with quotes escaped as "", or contains no quotes or commas.
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'

_LONG_FRACTION_PATTERN = r"(\.0*+[0-9]{12})[0-9]++"
# Matches each digit after roughly the first twelve of a number in scientific notation.
_EXCESS_DIGIT_PATTERN = r"(\G(?!\A)\.?|[1-9][0-9.]{12}\.?(?=[0-9.]{1,1000}+[eE]))[0-9]"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+(?:"|\z)'

# Limits of Spark's JSON parser. The wrapper array uses one of its 1,000 nesting levels.
_MAX_DIGITS = 1000
_MAX_DEPTH = 999
_MAX_KEY_LENGTH = 50_000
_MAX_TEXT_LENGTH = 20_000_000


def split_csv_line(line: str) -> str:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN transform(
            regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),', 1),
            field -> if(
                startswith(field, '"'),
                replace(substring(field, 2, char_length(field) - 2), '""', '"'),
                field
            )
        )
    END"""


def opens_quoted_field(line: str) -> str:
    """Check whether a line is a well-formed start of a record and ends inside a quoted field."""
    return rf"""{line} RLIKE r'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'"""


def continues_quoted_field(line: str) -> str:
    """Check whether a line starting inside a quoted field is well-formed and also ends in one."""
    return rf"""{line} RLIKE r'\A{_QUOTED_TEXT_PATTERN}(?:",(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN})?\z'"""


def closes_quoted_field(line: str) -> str:
    """Check whether a line starting inside a quoted field is a well-formed end of a record."""
    return rf"""{line} RLIKE r'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'"""


def parse_wrapped_json(body: str) -> str:
    """Parse a JSON string into a variant for ``get_wrapped_json_value``.

    Spark's parser ignores anything after the first value, so the body is wrapped in an array
    between two copies of its hash. These sentinels only line up if there is no trailing content.
    Numbers are truncated after the twelfth digit. This cannot change how they round to two decimal
    places, whereas parsing a longer number as a double can. Integers are unchanged.
    """
    trimmed = f"regexp_replace({body}, r'{_LONG_FRACTION_PATTERN}', '$1')"
    truncated = f"regexp_replace({trimmed}, r'{_EXCESS_DIGIT_PATTERN}', '$10')"
    sanitized = f"if({body} RLIKE '[0-9.]{{13}}', {truncated}, {body})"
    return f"try_parse_json(concat('[', xxhash64({body}), ',', {sanitized}, ',', xxhash64({body}), ']'))"


def get_wrapped_json_value(wrapped: str, key: str, value_type: str = "variant") -> str:
    """Extract ``key``; return null unless the body is a single JSON object with such a value."""
    start_hash, end_hash = (
        f"try_variant_get({wrapped}, '$[{i}]', 'bigint')" for i in (0, 2)
    )
    value = f"try_variant_get({wrapped}, '$[1].{key}', '{value_type}')"
    return f"if({start_hash} = {end_hash}, {value}, NULL)"


def exceeds_json_limits(body: str) -> str:
    """Check whether JSON exceeds Spark's limits on text, number or key length, or nesting depth."""
    without_strings = f"regexp_replace({body}, r'{_JSON_STRING_PATTERN}', '')"
    depth = f"""aggregate(
        regexp_extract_all({without_strings}, r'[\\[\\]{{}}]', 0), 0,
        (depth, mark) -> if(depth > {_MAX_DEPTH}, depth, depth + if(mark IN ('[', '{{'), 1, -1))
    )"""
    has_long_key = rf"""exists(
        regexp_extract_all({body}, r'{_JSON_STRING_PATTERN}\s*+:?', 0),
        token -> endswith(token, ':') AND char_length(token) > {_MAX_KEY_LENGTH}
    )"""
    return f"""(
        char_length({body}) > {_MAX_TEXT_LENGTH} OR {without_strings} RLIKE '[0-9]{{{_MAX_DIGITS + 1}}}'
        OR {depth} > {_MAX_DEPTH} OR {has_long_key}
    )"""
