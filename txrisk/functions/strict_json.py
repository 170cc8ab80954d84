"""Strictly typed access to JSON through Spark's ``variant`` type.

``from_json`` coerces numbers to strings and ignores trailing text. Validation needs to detect both,
so each accessor here returns null unless the value has exactly the requested JSON type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    is_variant_null,
    lit,
    md5,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)


def with_parsed_json(
    df: DataFrame, payload: Column, output_col: str = "document"
) -> DataFrame:
    """Add a column with ``payload`` parsed as a variant, or null unless it is one complete UTF-8 JSON value.

    The parser stops after the first value. To detect trailing content, the payload is wrapped in an array with
    its own digest as a sentinel, which must be parsed as the second element.

    For duplicate keys, the last value is used. Spark only supports this through a session config, which this
    function leaves enabled.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    text = try_validate_utf8(payload.cast("string"))
    digest = md5(payload)
    wrapped = col("_sealed")
    is_complete = try_variant_get(wrapped, "$[1]", "string") == digest
    return (
        df.withColumn(
            "_sealed",
            try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]'))),
        )
        .withColumn(
            output_col, when(is_complete, try_variant_get(wrapped, "$[0]", "variant"))
        )
        .drop("_sealed")
    )


def field(value: Column, name: str) -> Column:
    """Return an object's field as a variant, or null if it is missing or ``value`` is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def is_present(value: Column) -> Column:
    """Return whether ``value`` is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_string(value: Column) -> Column:
    """Extract a JSON string."""
    return when(
        schema_of_variant(value) == "STRING", _try_cast_variant(value, "string")
    )


def as_integer(value: Column) -> Column:
    """Extract a 64-bit integer written without a fraction or exponent."""
    return when(
        schema_of_variant(value) == "BIGINT", _try_cast_variant(value, "bigint")
    )


def as_number(value: Column, data_type: str = "double") -> Column:
    """Extract a JSON number that fits ``data_type``. Values that overflow a double, like 1e999, are always null."""
    is_finite = F.abs(_try_cast_variant(value, "double")) < float("inf")
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)") & is_finite,
        _try_cast_variant(value, data_type),
    )


def as_object(value: Column) -> Column:
    """Extract a JSON object as a map of variants."""
    return _try_cast_variant(value, "map<string, variant>")


def as_array(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return _try_cast_variant(value, "array<variant>")


def to_json_object(record: Column) -> Column:
    """Serialize a struct to JSON, keeping null fields and writing UTC timestamps with microsecond precision."""
    options = {
        "timeZone": "UTC",
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return to_json(record, options)


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)
