"""Strict parsing of complete JSON responses.

Spark's parsers stop after the first complete value and ignore trailing content. To detect it, each
document is parsed as the first field of a two-field envelope. The field names are random, so the
input cannot inject a field or close the envelope undetected.

For duplicate keys, the last value is used.
"""

from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, to_json
from pyspark.sql.types import DataType, MapType, StructType

_OPENING, _CLOSING = (f"m{uuid4().hex}" for _ in range(2))
_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '{_CLOSING}')"""


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure a session, including an externally created one, to accept duplicate JSON keys."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrap_in_envelope(text: str) -> str:
    return f"""concat('{{"{_OPENING}":', {text}, ',"{_CLOSING}":null}}')"""


def _is_envelope_intact(envelope: str) -> str:
    return f"size({envelope}) = 2 AND map_contains_key({envelope}, '{_CLOSING}')"


def _null_unless(value: str, condition: str) -> str:
    # The one-element array binds the value to a lambda variable, so the text is parsed only once.
    return f"get(filter(array({value}), e -> {condition}), 0)"


def json_object(text: str, schema: str) -> str:
    """Build SQL that parses ``text`` as ``schema``; null unless it is exactly one valid JSON object.

    Fields that do not match the schema become null without affecting the other fields.
    """
    envelope = (
        f"try_cast(try_parse_json({_wrap_in_envelope(text)}) AS MAP<STRING, {schema}>)"
    )
    return f"{_null_unless(envelope, _is_envelope_intact('e'))}['{_OPENING}']"


def large_json_object(text: str, schema: str) -> str:
    """Like :func:`json_object`, but about three times faster for documents matching the schema."""
    wrapped = f"""concat('{{"{_OPENING}":', {_wrap_in_envelope(text)}, '}}')"""
    wrapper_schema = f"{_OPENING} MAP<STRING, {schema}>, {_CLOSING} STRING"
    document_path = f"{_OPENING}['{_OPENING}']"
    conditions = (
        f"e.{_CLOSING} IS NULL",
        _is_envelope_intact(f"e.{_OPENING}"),
        *_unique_key_conditions(f"e.{document_path}", DataType.fromDDL(schema)),
    )
    parsed = _null_unless(
        f"from_json({wrapped}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})",
        " AND ".join(conditions),
    )
    return f"coalesce({parsed}.{document_path}, {json_object(text, schema)})"


def _unique_key_conditions(value: str, data_type: DataType) -> list[str]:
    """Build SQL conditions that reject duplicate map keys at any depth; ``from_json`` allows them."""
    if isinstance(data_type, StructType):
        field_conditions = (
            _unique_key_conditions(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return [
            condition for conditions in field_conditions for condition in conditions
        ]
    if not isinstance(data_type, MapType):
        return []
    conditions = [f"size(array_distinct(map_keys({value}))) = size({value})"] + [
        f"forall(map_values({value}), member -> {condition})"
        for condition in _unique_key_conditions("member", data_type.valueType)
    ]
    return [f"({value} IS NULL OR {' AND '.join(conditions)})"]


def is_json_object(column: str) -> Column:
    """Check whether the named column contains exactly one valid JSON object."""
    return expr(large_json_object(column, "STRUCT<success: STRING>")).isNotNull()


def json_number(variant: Column) -> Column:
    """Return a numeric variant as a double; null for anything else, including quoted numbers."""
    return to_json(variant).try_cast("double")


def is_truthy(variant: Column) -> Column:
    """Return false for a variant that is missing, null, false, zero or empty; otherwise true."""
    is_not_falsy_literal = ~to_json(variant).isin("null", "false", '""', "[]", "{}")
    return (
        variant.isNotNull() & is_not_falsy_literal & ~json_number(variant).eqNullSafe(0)
    )
