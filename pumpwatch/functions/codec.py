"""JSON codec for published records.

Publishers send either one record object or a JSON array of records.  Only
standard JSON is accepted, with a bare ``NaN`` allowed as a number (the feed's
own encoder writes it).  Single quotes, truncated or otherwise invalid text,
bare scalars and arrays holding anything but objects are rejected whole.

Validation runs in the JVM: ``try_parse_json`` is a strict parser, and the
variant's shape tells objects, arrays and scalars apart.  Valid texts that it
gives up on are taken apart with ``from_json`` instead.  The record fields are
then read with ``from_json``, which wraps a lone object in a one-element array,
so one expression decodes both payload shapes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MESSAGE_RECORD
from .values import col_of, nan_to_null

# A bare NaN in value position (after a colon, bracket or comma), rewritten to
# null only for the validity check; field values are read from the original text.
_BARE_NAN = r"([:\[,]\s*)NaN(?=\s*[,\]}])"

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped(text: Column) -> Column:
    """The text inside one more array, so that anything after its first value shows."""
    return F.concat(F.lit("["), F.regexp_replace(text, _BARE_NAN, "$1null"), F.lit("]"))


def _values(text: Column) -> Column:
    """The JSON values in ``text``, comma-separated, as variants; null if it is invalid or the parser gives up."""
    return F.try_variant_get(F.try_parse_json(_wrapped(text)), "$", "array<variant>")


def _taken_apart(text: Column, kind: str) -> Column:
    """The one value of type ``kind`` that the text holds, with the values inside as text; null if it is no such value.

    This reads what is valid but too much for a parsed variant: a field name
    that repeats, or a value above its size limit.
    """
    values = F.from_json(_wrapped(text), f"array<{kind}>", _STRICT)
    return F.when(F.size(values) == 1, values[0])


def _is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def is_json(value: str | Column = "value") -> Column:
    """Whether the text is exactly one JSON value (a bare NaN counts as a number)."""
    text = col_of(value)
    size = F.when(_values(text).isNotNull(), F.size(_values(text))).otherwise(F.size(F.from_json(_wrapped(text), "array<string>", _STRICT)))
    return F.coalesce(size == 1, F.lit(False))


def json_shape(value: str | Column = "value") -> Column:
    """'object', 'array' (of objects, possibly empty) or null when the payload is rejected."""
    text = col_of(value)
    values = _values(text)
    only = F.when(F.size(values) == 1, values[0])
    inside = F.try_variant_get(only, "$", "array<variant>")
    parsed = F.when(_is_object(only), F.lit("object")).when(
        F.schema_of_variant(only).startswith("ARRAY") & F.forall(inside, _is_object), F.lit("array")
    )
    objects = _taken_apart(text, "array<map<string,string>>")
    apart = F.when(_taken_apart(text, "map<string,string>").isNotNull(), F.lit("object")).when(
        F.forall(objects, lambda o: o.isNotNull()), F.lit("array")
    )
    return F.when(values.isNotNull(), parsed).otherwise(apart)


def record_array(value: str | Column = "value") -> Column:
    """The payload's records as ``array<MESSAGE_RECORD>`` (a lone object becomes one element)."""
    return F.from_json(col_of(value), T.ArrayType(MESSAGE_RECORD), _JSON_OPTIONS)


def decoded_fields(record: Column) -> list[Column]:
    """Flat, typed record columns from one decoded record struct (NaN prices as null)."""
    return [
        record["stationcode"].alias("stationcode"),
        record["code"].alias("code"),
        record["fueltype"].alias("fueltype"),
        nan_to_null(record["price"]).alias("price"),
        record["lastupdated"].alias("lastupdated"),
        record["brandid"].alias("brandid"),
        record["stationid"].alias("stationid"),
        record["brand"].alias("brand"),
        record["name"].alias("name"),
        record["address"].alias("address"),
        nan_to_null(record["location.latitude"]).alias("latitude"),
        nan_to_null(record["location.longitude"]).alias("longitude"),
        record["isAdBlueAvailable"].alias("isAdBlueAvailable"),
    ]


def record_struct(with_code: bool = True) -> Column:
    """A record struct with the published field names, from flat record columns.

    NaN prices and coordinates become null so that the JSON stays standard.
    """
    fields = [
        F.col("brandid").alias("brandid"),
        F.col("stationid").alias("stationid"),
        F.col("brand").alias("brand"),
    ]
    if with_code:
        fields.append(F.col("code").alias("code"))
    fields += [
        F.col("name").alias("name"),
        F.col("address").alias("address"),
        nan_to_null("latitude").alias("location.latitude"),
        nan_to_null("longitude").alias("location.longitude"),
        F.col("isAdBlueAvailable").alias("isAdBlueAvailable"),
        F.col("stationcode").alias("stationcode"),
        F.col("fueltype").alias("fueltype"),
        nan_to_null("price").alias("price"),
        F.col("lastupdated").alias("lastupdated"),
    ]
    return F.struct(*fields)


def to_json_all_fields(c: Column) -> Column:
    """Serialise a struct or array of structs, writing null fields instead of omitting them."""
    return F.to_json(c, {"ignoreNullFields": "false"})
