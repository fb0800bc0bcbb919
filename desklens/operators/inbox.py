"""Strict decoding of tickets received as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    is_variant_null,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)
from pyspark.sql.types import IntegerType, StructField, TimestampType

from desklens.schema import TICKET

OK = "ok"
MALFORMED = "malformed"
NO_TICKET_ID = "no_ticket_id"
BAD_VALUE = "bad_value"

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` and, if it is :data:`OK`, populate the nine ticket columns.

    Nothing is coerced or cleaned: a quoted score or an unquoted id is a bad value. Unknown
    fields are ignored and missing ones are null. Supports streaming.
    """
    # Fields are parsed as variants, which preserve each value's JSON type. Variants reject some
    # valid values, such as objects with duplicate keys. Those match no field type anyway, so the
    # fallback parse as strings only has to check whether the message is valid and has an id.
    parse_failed = col("_json.corrupt").isNotNull()
    parsed = messages.withColumn(
        "_json", _parse_payload_fields(TICKET.names, "variant")
    )
    parsed = parsed.withColumn(
        "_text", when(parse_failed, _parse_payload_fields(["ticket_id"], "string"))
    )

    # Spark stops parsing after one value. Trailing content cannot be valid both inside the braces
    # used by the parses above and inside these brackets, so one of the two checks rejects it.
    is_single_value = json_array_length(concat(lit("["), "payload", lit("]"))) == 1
    is_object = (_is_json_object("_json") | _is_json_object("_text")) & is_single_value

    raw = {field.name: col("_json.fields")[field.name] for field in TICKET}
    typed = parsed.withColumns(
        {field.name: _cast_variant(raw[field.name], field) for field in TICKET}
    )
    cast_failed = greatest(
        *(_is_present(raw[name]) & col(name).isNull() for name in TICKET.names)
    )
    verdict = (
        when(~coalesce(is_object, lit(False)), MALFORMED)
        .when(
            ~_is_present(raw["ticket_id"]) & col("_text.fields.ticket_id").isNull(),
            NO_TICKET_ID,
        )
        .when(parse_failed | cast_failed, BAD_VALUE)
        .otherwise(OK)
    )
    ticket_cols = (
        when(col("verdict") == OK, col(name)).alias(name) for name in TICKET.names
    )
    return typed.withColumn("verdict", verdict).select(
        *messages.columns, "verdict", *ticket_cols
    )


def _parse_payload_fields(names: Sequence[str], data_type: str) -> Column:
    """Parse the payload into ``fields``, setting ``corrupt`` if any of them cannot be parsed."""
    fields = ", ".join(f"{name} {data_type}" for name in names)
    wrapped = concat(lit('{"fields":'), "payload", lit("}"))
    return from_json(
        wrapped, f"fields struct<{fields}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _is_json_object(parsed_col: str) -> Column:
    return col(parsed_col)["fields"].isNotNull() & col(parsed_col)["corrupt"].isNull()


def _is_present(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value)


def _cast_variant(value: Column, field: StructField) -> Column:
    """Cast a variant to the field's type, returning null if it is null or incompatible."""
    json_type = schema_of_variant(value)
    if isinstance(field.dataType, IntegerType):
        return when(json_type == "BIGINT", value.try_cast("int"))
    text = when(json_type == "STRING", value.try_cast("string"))
    if isinstance(field.dataType, TimestampType):
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    return text
