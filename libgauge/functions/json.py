"""Strict JSON parsing and typed value extraction.

Spark's readers ignore trailing content after the first value, cannot distinguish a missing key from a null one, and
cast "7" or 1.5 to integers. These helpers require the entire string to be valid JSON and do not coerce types.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from libgauge.session import computed_once

# An ISO 8601 timestamp, with or without separators. `Z` or a UTC offset is required to make it unambiguous.
ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"

# Maps Spark variant types to JSON types. Any unlisted type is a fractional number or one too large for BIGINT.
JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_document(rows: DataFrame, text: Column) -> DataFrame:
    """Parse `text` into the variant column `document`, which is null unless the text is exactly one valid JSON value.

    To detect trailing content, the text is wrapped in an array with its hash appended as a sentinel. The sentinel is
    the second element only if the text is a single value. JSON allows duplicate keys, but Spark accepts them only with
    a session config, which this function enables as a side effect. The last value of a duplicate key is used.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(text)
    wrapped_text = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        computed_once(rows, "_sealed", try_parse_json(wrapped_text))
        .withColumn(
            "document",
            when(is_single_value, try_variant_get("_sealed", "$[0]", "variant")),
        )
        .drop("_sealed")
    )


def parse_array_strict(
    rows: DataFrame, text: Column, element_schema: StructType
) -> DataFrame:
    """Parse `text` into `fitting`, an array of `element_schema` that is null on invalid JSON or any type mismatch.

    This reads only the requested keys and is much faster than validating a variant value by value, so it serves as the
    fast path, with `with_document` as the fallback for the few nonconforming rows. The first field of `element_schema`
    must be an integer, because it holds the sentinel used to detect trailing content.
    """
    sentinel = xxhash64(text)
    sentinel_key = element_schema.names[0]
    parts = [
        '{"sealed text":[',
        text,
        f',[{{"{sentinel_key}":',
        sentinel.cast("string"),
        "}]]}",
    ]
    schema = (
        StructType()
        .add("sealed text", ArrayType(ArrayType(element_schema)))
        .add("_corrupt_record", StringType())
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"}
    arrays = col("_read")["sealed text"]
    is_valid = isnull("_read._corrupt_record") & (
        get(get(arrays, 1), 0)[sentinel_key] == sentinel
    )
    return (
        computed_once(
            rows, "_read", from_json(concat(*map(lit, parts)), schema, options)
        )
        .withColumn("fitting", when(is_valid, get(arrays, 0)))
        .drop("_read")
    )


def parse_array_permissive(
    rows: DataFrame, text: Column, element_schema: StructType
) -> DataFrame:
    """Parse `text` into `items`, an array of `element_schema`. Mistyped values and non-array input become null."""
    parsed_df = with_document(
        parse_array_strict(rows, text, element_schema), when(isnull("fitting"), text)
    )
    fallback_items = transform(
        elements("document"), lambda item: _cast_variant(item, element_schema)
    )
    return parsed_df.withColumn("items", coalesce("fitting", fallback_items)).drop(
        "fitting", "document"
    )


def member(value: Column | str, path: str) -> Column:
    """Extract the variant at a dot-separated key path, or null if the path is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def members(value: Column | str, *keys: str) -> Column:
    """Extract `keys` into a struct of variants, with null for missing keys. Return null for a non-object."""
    return try_variant_get(value, "$", _variant_struct_ddl(keys))


def entries(value: Column | str) -> Column:
    """Convert a JSON object to a map from key to variant. Return null for a non-object."""
    return try_variant_get(value, "$", "map<string, variant>")


def elements(value: Column | str, *keys: str) -> Column:
    """Extract array elements as variants, or as `members` structs if `keys` are given. Return null for a non-array."""
    return try_variant_get(
        value, "$", f"array<{_variant_struct_ddl(keys) if keys else 'variant'}>"
    )


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_integer(value: Column) -> Column:
    """Extract a 64-bit integer written without a fraction or exponent. Return null for any other value."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_text(value: Column) -> Column:
    """Extract a JSON string. Return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_instant(value: Column) -> Column:
    """Parse an ISO 8601 string with `Z` or a UTC offset as a timestamp. Return null for any other value."""
    text = value.try_cast("string")
    with_separators = regexp_replace(
        text, ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    with_seconds = replace(with_separators, lit(":."), lit(":00."))
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def type_name(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, integer, float, string, array or object."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(*(lit(text) for pair in JSON_TYPES.items() for text in pair))
    return coalesce(try_element_at(type_map, spark_type), lit("float"))


def _cast_variant(value: Column, data_type: DataType) -> Column:
    """Recursively cast a variant to `data_type` like `from_json`, but with null for type mismatches."""
    if isinstance(data_type, StructType):
        fields = [
            _cast_variant(member(value, field.name), field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(entries(value).isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            elements(value), lambda item: _cast_variant(item, data_type.elementType)
        )
    return as_integer(value) if data_type == LongType() else value.try_cast(data_type)


def _variant_struct_ddl(keys: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"`{key}`: variant" for key in keys) + ">"
