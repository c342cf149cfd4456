"""Typed access to an event's JSON payload.

The payload is parsed once into a VARIANT.  A field is taken only when its
JSON type matches the event shape: ``timestamp`` and ``power`` must be JSON
integers that fit 64 bits, ``struckTheGround`` a JSON boolean, and the
coordinates JSON numbers.  Strings such as ``"123"`` or ``"true"`` give
null rather than being cast, so field order, white space and unknown
fields never change the typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four top-level fields of the event shape, in payload order.
KNOWN_FIELDS = ("timestamp", "power", "struckTheGround", "coordinates")

_JSON_WS = "[ \\t\\n\\r]*"


def payload_text(value: Column) -> Column:
    """The value bytes as text; null when null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_object(text: Column) -> Column:
    """VARIANT of a JSON object text; null for anything that is not an object.

    The parser stops after the first complete value.  So that more text after an
    object is noticed, the text is parsed as the only element of an array.
    """
    looks_like_object = (text.rlike("^" + _JSON_WS + "\\{")
                         & text.rlike("\\}" + _JSON_WS + "$"))
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    # The lambda reads the parsed array twice without parsing it twice.
    only = F.transform(F.array(elements), lambda array: F.when(
        F.variant_get(array, "$[1]", "variant").isNull(), F.variant_get(array, "$[0]", "variant")))
    return F.when(looks_like_object, F.get(only, F.lit(0)))


def json_kind(obj: Column, path: str) -> Column:
    """Type name of the value at ``path`` (e.g. BIGINT, BOOLEAN, VOID)."""
    return F.schema_of_variant(F.variant_get(obj, path, "variant"))


def json_long(obj: Column, path: str) -> Column:
    """A JSON integer as BIGINT, else null."""
    return F.when(json_kind(obj, path) == "BIGINT", F.variant_get(obj, path, "bigint"))


def json_bool(obj: Column, path: str) -> Column:
    """A JSON boolean, else null."""
    return F.when(json_kind(obj, path) == "BOOLEAN", F.variant_get(obj, path, "boolean"))


def json_double(obj: Column, path: str) -> Column:
    """A JSON number (integer, decimal or exponent form) as DOUBLE, else null."""
    kind = json_kind(obj, path)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.variant_get(obj, path, "double"))


def typed_event_columns(obj: Column) -> list[Column]:
    """timestamp, power, struckTheGround, longitude, latitude of a payload."""
    return [
        json_long(obj, "$.timestamp").alias("timestamp"),
        json_long(obj, "$.power").alias("power"),
        json_bool(obj, "$.struckTheGround").alias("struckTheGround"),
        json_double(obj, "$.coordinates.longitude").alias("longitude"),
        json_double(obj, "$.coordinates.latitude").alias("latitude"),
    ]


def extra_fields(obj: Column) -> Column:
    """JSON object text of the fields outside the event shape; null if none.

    A known field whose value has the wrong JSON type is kept here too, so
    nothing of the payload is lost when the typed columns turn it to null.
    JSON nulls of known fields are not extra.
    """
    fields = F.try_variant_get(obj, "$", "map<string,variant>")

    def fits_shape(name: Column, value: Column) -> Column:
        kind = F.schema_of_variant(value)
        return (
            (name.isin("timestamp", "power") & kind.isin("BIGINT", "VOID"))
            | ((name == "struckTheGround") & kind.isin("BOOLEAN", "VOID"))
            | ((name == "coordinates") & ((kind == "VOID") | kind.startswith("OBJECT")))
        )

    rest = F.map_filter(fields, lambda k, v: ~fits_shape(k, v))
    return F.when(F.size(rest) > 0, F.to_json(rest))


def unknown_field_names(obj: Column) -> Column:
    """Array of the top-level names that are not part of the event shape."""
    names = F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))
    return F.filter(names, lambda k: ~k.isin(*KNOWN_FIELDS))


def repaired_long(obj: Column, path: str) -> Column:
    """The integer that a JSON string of digits spells, if it fits 64 bits; else null."""
    text = F.when(json_kind(obj, path) == "STRING", F.variant_get(obj, path, "string"))
    return F.regexp_extract(text, r"^\s*(-?[0-9]+)\s*$", 1).try_cast("bigint")


def repaired_bool(obj: Column, path: str) -> Column:
    """The flag that a JSON string (true or false in any case) or number (1 or 0) means; else null."""
    text = F.when(json_kind(obj, path) == "STRING", F.lower(F.variant_get(obj, path, "string")))
    word, number = F.regexp_extract(text, r"^\s*(true|false)\s*$", 1), json_double(obj, path)
    return (F.when((word == "true") | (number == 1), F.lit(True))
            .when((word == "false") | (number == 0), F.lit(False)))


def event_json(timestamp: Column, power: Column, ground: Column,
               coordinates: Column) -> Column:
    """Compact JSON text of an event, fields in payload order, nulls kept."""
    return F.to_json(
        F.struct(timestamp.alias("timestamp"), power.alias("power"),
                 ground.alias("struckTheGround"), coordinates.alias("coordinates")),
        {"ignoreNullFields": "false"})
