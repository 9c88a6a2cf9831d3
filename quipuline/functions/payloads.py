"""Strict parsing of JSON payloads.

Parsing with plain types coerces numbers to strings and conflates missing fields with explicit nulls. Partial
updates need both distinctions, so declared fields are parsed as variants, which preserve the JSON types.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    concat,
    from_json,
    get,
    is_variant_null,
    json_object_keys,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    md5,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
)

ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
END_SENTINEL = "end of payload"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, field_names: Collection[str]) -> Column:
    """Parse the requested fields present in a JSON object into a map of variants. Any other input yields null.

    Other fields only need to be well formed. For duplicate keys, the last value is used.
    """
    # Spark's parser stops after the first value. Wrapping the text in an array forces it to read up to the sentinel,
    # so trailing content is an error. The sentinel is the text's checksum, which the text itself cannot contain.
    wrapped = concat(
        lit("["), text, lit(f',{{"{END_SENTINEL}":"'), md5(text), lit('"}]')
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    schema = f"array<struct<{fields_ddl}, `{END_SENTINEL}`: string>>"

    def extract_fields(parsed: Column) -> Column:
        payload = get(parsed, 0)
        sentinel = get(parsed, 1)[END_SENTINEL]
        values = map_from_arrays(
            lit(list(field_names)), array(*(payload[name] for name in field_names))
        )
        parsed_fields = map_filter(values, lambda _, value: value.isNotNull())
        # Check against the raw keys, since a field that failed to parse would otherwise look missing.
        expected_keys = array_intersect(json_object_keys(text), lit(list(field_names)))
        return when(
            (sentinel == md5(text)) & (size(expected_keys) == size(parsed_fields)),
            parsed_fields,
        )

    return transform(
        array(from_json(wrapped, schema, STRICT_JSON_OPTIONS)), extract_fields
    )[0]


def has_field(payload: Column, name: str) -> Column:
    """Return whether the field is present, even if its value is an explicit null."""
    return map_contains_key(payload, name)


def has_value(payload: Column, name: str) -> Column:
    """Return whether the field is present and not null."""
    return payload[name].isNotNull() & ~is_variant_null(payload[name])


def get_field(payload: Column, name: str, data_type: str) -> Column:
    """Return a field as ``data_type``, or null if it is missing, null or of a different JSON type.

    Dates must be valid ``yyyy-MM-dd`` strings. For decimal types, numbers are rounded to the target scale.
    """
    value = payload[name]
    json_type = schema_of_variant(value)
    if data_type == "date":
        text = get_field(payload, name, "string")
        return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
    if data_type in ("string", "boolean"):
        type_matches = json_type == data_type.upper()
    else:
        type_matches = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(type_matches, try_variant_get(value, "$", data_type))
