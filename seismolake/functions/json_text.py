"""Strict JSON validation and conversion between JSON strings and typed features."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from seismolake import schemas
from seismolake.functions.numbers import to_number, typed_cast

# Accept only standard JSON, of any size. Spark's defaults are more permissive and cap value length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def read_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON string with the given schema; fields of an incompatible type become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether a string of any length is exactly one JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array followed by its hash as a sentinel, and is valid only if the sentinel is parsed as
    the second element.
    """
    sentinel = xxhash64(text).cast("string")
    elements = json_elements(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return get(elements, 1).eqNullSafe(sentinel)


def json_type(compact_json: Column) -> Column:
    """Return the type of a serialized JSON value, which must have no leading whitespace."""
    first_char = substring(compact_json, 1, 1)
    return (
        when(first_char == '"', "string")
        .when(first_char == "n", "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def json_shape(text: Column) -> Column:
    """Classify a string as ``object``, ``array``, ``scalar``, ``empty`` or ``invalid``."""
    return (
        when(text.isNull() | ~text.rlike(r"(?U)\S"), "empty")
        .when(~is_json(text), "invalid")
        .when(text.rlike(r"\A\s*\{"), "object")
        .when(text.rlike(r"\A\s*\["), "array")
        .otherwise("scalar")
    )


def json_elements(text: Column) -> Column:
    """Return the elements of a JSON array, each as one line of JSON."""
    return read_json(text, "array<string>")


def payload_features(text: Column) -> Column:
    """Return the elements of a JSON object's ``features`` array, or null if there is none."""
    return read_json(text, "features array<string>")["features"]


def feature_fields(
    text: Column, properties: Iterable[str] = schemas.READ_PROPERTIES
) -> Column:
    """Parse a feature's id, geometry and selected properties from JSON, with values as strings."""
    return read_json(text, schemas.feature_json(properties))


def typed_feature(
    fields: Column, properties: Iterable[str] = schemas.READ_PROPERTIES
) -> Column:
    """Cast ``feature_fields`` to a struct of typed ``id``, ``geometry`` and ``properties``."""

    def cast_property(name: str) -> Column:
        text = fields["properties"][name]
        data_type = schemas.PROPERTY_TYPES[name]
        return (text if data_type == "string" else typed_cast(text, data_type)).alias(
            name.lower()
        )

    geometry = fields["geometry"]
    coordinates = transform(geometry["coordinates"], to_number).alias("coordinates")
    return struct(
        fields["id"].alias("id"),
        struct(geometry["type"].alias("type"), coordinates).alias("geometry"),
        struct(*map(cast_property, properties)).alias("properties"),
    )


def feature_to_json(feature: Column) -> Column:
    """Serialize a struct to single-line JSON, including null fields."""
    return to_json(feature, {"ignoreNullFields": "false"})
