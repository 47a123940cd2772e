"""Trigger message serialization. The wire format is a base64-encoded UTF-8 JSON object with a type and an id."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.ids import request_error
from adtally.functions.strict_json import parse_object, get_string_field
from adtally.schemas import ID, ID_TYPE

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def encode_message() -> Column:
    """Encode a row's type and id as a single-line base64 message."""
    payload = F.to_json(F.struct(ID_TYPE, ID))
    return F.regexp_replace(F.base64(payload.cast("binary")), r"\s+", "")


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode ``data`` and add type, id and ``error`` columns. Invalid messages get a null type and id and never raise.

    Spark's parser rejects valid JSON with very long keys or numbers or very deep nesting, so the few
    payloads it rejects are retried with a fallback parser that has no such limits.
    """

    def parse_with_spark(text: Column) -> Column:
        return _evaluate_once(
            _evaluate_once(_parse_json_variants(text), _extract_fields),
            lambda fields: F.struct(
                fields.alias("_fields"), F.when(fields.isNull(), text).alias("_refused")
            ),
        )

    parsed = records.select(
        "*",
        F.inline(
            F.array(
                _evaluate_once(_decode_base64_text(F.col("data")), parse_with_spark)
            )
        ),
    )
    with_fallback = parsed.withColumn(
        "_fields", F.coalesce("_fields", _parse_json_fallback(F.col("_refused")))
    )
    return with_fallback.select(*records.columns, *_validated_columns(F.col("_fields")))


def _parse_json_fallback(text: Column) -> Column:
    def parse_fields(payload: str | None) -> dict | None:
        obj = parse_object(payload) if payload else None
        return (
            None
            if obj is None
            else {name: get_string_field(obj, name) for name in (ID_TYPE, ID)}
        )

    @F.arrow_udf(f"struct<{ID_TYPE}: string, {ID}: string>")
    def parse(payloads: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_fields, payloads.to_pylist()),
            pa.struct({ID_TYPE: pa.string(), ID: pa.string()}),
        )

    return parse(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return F.transform(F.array(value), func)[0]


def _decode_base64_text(data: Column) -> Column:
    """Decode a message to text, returning null unless it is padded base64 containing valid UTF-8."""

    def null_if_malformed(stripped: Column) -> Column:
        return F.when(
            (F.length(stripped) % 4 == 0) & stripped.rlike(_BASE64_PATTERN), stripped
        )

    encoded = _evaluate_once(F.regexp_replace(data, r"\s+", ""), null_if_malformed)
    return F.try_validate_utf8(F.unbase64(encoded).cast("string"))


def _parse_json_variants(text: Column) -> Column:
    """Parse the text in two ways to detect invalid input that ``from_json`` would accept.

    ``from_json`` ignores content after the first value, so the text is parsed once as an object field
    and once as an array element. No trailing content is valid in both contexts.

    It also coerces any value to a string, so the second parse inserts a space after each quote.
    Only actual JSON strings then start with a space.
    """
    plain = F.concat(F.lit('{"value":'), text, F.lit("}"))
    spaced = F.concat(
        F.lit('{"value":['), F.replace(text, F.lit('"'), F.lit('" ')), F.lit("]}")
    )
    plain_schema = f"value struct<{ID_TYPE}: string, {ID}: string>, corrupt string"
    spaced_schema = (
        f"value array<struct<` {ID_TYPE}`: string, ` {ID}`: string>>, corrupt string"
    )
    return F.struct(
        F.from_json(plain, plain_schema, _STRICT_JSON_OPTIONS).alias("plain"),
        F.from_json(spaced, spaced_schema, _STRICT_JSON_OPTIONS).alias("spaced"),
    )


def _extract_fields(readings: Column) -> Column:
    """Extract the type and id, nulling non-string values. Return null unless the payload is a single JSON object."""
    plain = readings["plain"]
    spaced = readings["spaced"]
    is_object = (
        plain["corrupt"].isNull()
        & spaced["corrupt"].isNull()
        & plain["value"].isNotNull()
    )
    string_fields = [
        F.when(
            F.get(spaced["value"], 0)[f" {name}"].startswith(" "), plain["value"][name]
        ).alias(name)
        for name in (ID_TYPE, ID)
    ]
    return F.when(is_object, F.struct(*string_fields))


def _validated_columns(fields: Column) -> list[Column]:
    error = F.when(fields.isNull(), "undecodable").otherwise(
        request_error(fields[ID_TYPE], fields[ID])
    )
    return [
        *(F.when(error.isNull(), fields[name]).alias(name) for name in (ID_TYPE, ID)),
        error.alias("error"),
    ]
