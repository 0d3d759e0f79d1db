"""Strict conversion of CSV text and JSON values to a field's declared type.

Spark's casts are too permissive for the loader: they accept ``2024`` as a date, ``1e3`` as a price
and ``true`` as a number. Each conversion therefore validates the format first, and returns null
for malformed or out-of-range values. The functions take and return SQL expressions.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType

from tillworks.schema import TEXT, Field

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_TYPE_PATTERNS = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def from_text(text: str, field: Field) -> str:
    """Cast a CSV value to the field's type, rounding extra decimal places half away from zero."""
    if field.type == TEXT:
        return f"CASE WHEN char_length({text}) <= {field.max_length} THEN {text} END"
    value = f"try_cast({text} AS {field.type.simpleString()})"
    is_valid = f"{text} RLIKE r'{_TYPE_PATTERNS[type(field.type)]}'"
    if field.bounds:
        is_valid += (
            f" AND {value} >= {field.bounds[0]} AND {value} <= {field.bounds[1]}"
        )
    return f"CASE WHEN {is_valid} THEN {value} END"


def from_json_number(variant: str, field: Field) -> str:
    """Cast a JSON number stored as a variant to the field's type.

    A missing value takes the field's default, whereas an explicit JSON null is invalid. Integer
    fields reject fractions and exponents, including ``5.0``.
    """
    sql_type = field.type.simpleString()
    if isinstance(field.type, DecimalType):
        # Strings keep their quotes when serialized back to JSON, so only numbers pass the cast.
        number = f"to_json({variant})"
    else:
        number = f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"
    default = "NULL" if field.default is None else field.default
    return f"if({variant} IS NULL, CAST({default} AS {sql_type}), try_cast({number} AS {sql_type}))"
