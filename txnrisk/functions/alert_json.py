"""JSON serialization and parsing of alert events for the live feed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

EVENT_NAME = "alert"

# Mapping from alert column names to JSON field names.
STRING_FIELDS = {
    "alert_id": "alertId",
    "transaction_id": "transactionId",
    "account_id": "accountId",
    "reason": "reason",
}
JSON_FIELDS = {**STRING_FIELDS, "risk_score": "riskScore", "detected_at": "detectedAt"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:(\.\d{1,3})\d*)?Z\z"


def serialize_alert() -> Column:
    """Serialize the row's alert columns as single-line JSON with a UTC timestamp."""
    alert_struct = struct(
        *(col(column).alias(field) for column, field in JSON_FIELDS.items())
    )
    return to_json(
        alert_struct,
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"},
    )


def parse_payload_fields(payload: Column) -> Column:
    """Parse alert fields as variants to preserve their JSON types; return null unless the payload is exactly one object.

    Spark's parser stops after the first value and ignores trailing text. To detect it, the payload is wrapped in
    an array followed by a checksum sentinel, which is only parsed as the second element if there is no trailing text.
    """
    checksum = xxhash64(payload)
    wrapped = concat(
        lit("["), payload, lit(',{"_checksum":'), checksum.cast("string"), lit("}]")
    )
    fields_ddl = ", ".join(
        f"{field} variant" for field in [*JSON_FIELDS.values(), "_checksum"]
    )

    def extract_valid_object(elements: Column) -> Column:
        checksum_matches = (
            try_variant_get(get(elements, 1)["_checksum"], "$", "long") == checksum
        )
        return when(checksum_matches, get(elements, 0))

    return transform(
        array(from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)),
        extract_valid_object,
    )[0]


def extract_alert_columns(fields: Column) -> dict[str, Column]:
    """Extract alert columns from `parse_payload_fields` output. Missing, null or mistyped fields become null."""
    columns = {
        column: _variant_to_string(fields[field])
        for column, field in STRING_FIELDS.items()
    }
    return {
        **columns,
        "risk_score": _variant_to_double(fields["riskScore"]),
        "detected_at": _variant_to_timestamp(fields["detectedAt"]),
    }


def _variant_to_string(variant: Column) -> Column:
    return when(
        schema_of_variant(variant) == "STRING", try_variant_get(variant, "$", "string")
    )


def _variant_to_double(variant: Column) -> Column:
    is_number = schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(variant, "$", "double"))


def _variant_to_timestamp(variant: Column) -> Column:
    text = _variant_to_string(variant)
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        regexp_replace(text, _TIMESTAMP_PATTERN, "$1$2Z").try_cast("timestamp"),
    )
