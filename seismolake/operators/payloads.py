"""Parse raw feed responses into typed features.

Parsed values are passed through a one-element ``explode`` to block predicate pushdown. Spark would
otherwise push downstream filters below the parse and repeat it for every predicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    when,
    zeroifnull,
)

from seismolake import schemas
from seismolake.functions.json_text import (
    feature_fields,
    json_elements,
    json_shape,
    payload_features,
    read_json,
    typed_feature,
)

# Low bits of a record id that hold its position in the payload; the rest hold the response id.
_POSITION_BITS = 22


def with_json_shape(df: DataFrame, column: str) -> DataFrame:
    """Add the ``shape`` of a string column, as classified by ``json_shape``."""
    return df.withColumn("shape", explode(array(json_shape(col(column)))))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``shape`` and ``rejection``, the reason a response failed validation.

    A response is valid, with a null ``rejection``, if its status is 200 and its body a JSON object.
    """
    rejection = """CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status != 200 THEN 'http_' || http_status
        WHEN shape != 'object' THEN shape || '_body'
    END"""
    return with_json_shape(responses, "body").withColumn("rejection", expr(rejection))


def parse_payloads(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Validate feed responses and add ``features``, an array of JSON strings; null if rejected.

    With ``strict``, a rejected response fails the job instead.
    """
    payloads = validate_responses(responses)
    if strict:
        message = concat(lit("unusable feed response: "), "rejection")
        payloads = payloads.filter(assert_true(is_usable(), message).isNull())
    return payloads.withColumn(
        "features", when(is_usable(), payload_features(col("body")))
    )


def is_usable() -> Column:
    """Return a predicate that is true for responses that passed validation."""
    return isnull("rejection")


def count_features() -> Column:
    """Count the features in a ``parse_payloads`` row, valid or not, including top-level arrays."""
    body, shape = col("body"), col("shape")
    features = coalesce(
        when(shape == "object", payload_features(body)),
        when(shape == "array", json_elements(body)),
    )
    return zeroifnull(array_size(features)).cast("bigint")


def explode_features(payloads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid payloads into rows of ``passthrough_cols``, ``feature_index``, ``line_text``."""
    # With a plain explode, Spark infers filters on the array, each of which re-parses the body.
    lines = posexplode_outer("features").alias("feature_index", "line_text")
    return payloads.select(*passthrough_cols, lines).filter("feature_index IS NOT NULL")


def with_feature(lines: DataFrame, json_col: Column | None = None) -> DataFrame:
    """Parse typed ``id``, ``geometry`` and ``properties`` from text known to be a JSON object."""
    fields = feature_fields(col("line_text") if json_col is None else json_col)
    typed_cols = inline(array(typed_feature(col("fields"))))
    return lines.withColumn("fields", fields).select("*", typed_cols).drop("fields")


def filter_json_objects(lines: DataFrame) -> DataFrame:
    """Keep the rows whose ``line_text`` is a single JSON object."""
    return with_json_shape(lines, "line_text").filter("shape = 'object'").drop("shape")


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse JSON Lines into typed features, skipping lines that are not a single JSON object."""
    return with_feature(filter_json_objects(lines))


def payloads_to_records(payloads: DataFrame) -> DataFrame:
    """Convert archived payloads into typed records, one per feature, valid or not.

    ``record_id`` increases with the response id and then the feature's position. It depends on
    nothing else, so re-ingesting yields the same ids. A response with an id beyond +/-2^41, or with
    more than about four million features, overflows this encoding and fails the job.
    """
    schema = f"features array<{schemas.feature_json(schemas.PROPERTY_TYPES)}>"
    features = posexplode_outer(read_json("body", schema)["features"]).alias(
        "position", "fields"
    )
    max_features = 1 << _POSITION_BITS
    record_id = f"""nvl(
        if(position < {max_features}, try_multiply(response_id, {max_features}) + position, NULL),
        raise_error('cannot number the features of response ' || response_id))"""
    typed_cols = inline(array(typed_feature(col("fields"), schemas.PROPERTY_TYPES)))
    return (
        payloads.select("response_id", "run_date", features)
        .filter("position IS NOT NULL")
        .select(expr(record_id).alias("record_id"), "run_date", typed_cols)
    )


def with_lineage(records: DataFrame) -> DataFrame:
    """Decode ``response_id`` and ``feature_index`` from ``payloads_to_records`` record ids."""
    feature_index = pmod("record_id", lit(1 << _POSITION_BITS)).cast("int")
    response_id = shiftright("record_id", _POSITION_BITS)
    return records.withColumns(
        {"response_id": response_id, "feature_index": feature_index}
    )
