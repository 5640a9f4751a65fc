"""Strict parsing of external JSON, returning null on malformed input instead of failing the job, and JSON output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_BASE64 = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def parse_json_strictly(text: Column) -> Column:
    """Parse ``text`` into a variant, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value, so it accepts trailing garbage. To detect this, the text is wrapped in
    a JSON array followed by its own checksum, which is the second element only if nothing trails the value.
    """
    checksum = F.md5(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    )
    # Bind the parsed array to a lambda variable so the text is parsed only once for both uses.
    return F.transform(
        F.array(parsed),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == checksum,
            get_json_variant(pair, "$[0]"),
        ),
    )[0]


def get_json_variant(value: Column, path: str) -> Column:
    """Extract the variant at ``path``. Returns SQL null only if the path is missing; a JSON null is a value."""
    return F.try_variant_get(value, path, "variant")


def get_json_string(value: Column, path: str) -> Column:
    """Extract the string at ``path``, returning null for any other type."""
    field = get_json_variant(value, path)
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def is_empty_json(value: Column) -> Column:
    """Check whether the value is missing, JSON null, false, zero, or an empty string, array or object."""
    return F.coalesce(F.to_json(value), F.lit("null")).isin(
        "null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"
    )


def decode_base64_json(data: Column) -> Column:
    """Decode standard, padded base64 of UTF-8 JSON into a variant. Returns null on invalid base64, UTF-8 or JSON."""
    encoded = F.when(data.rlike(STANDARD_BASE64) & (F.length(data) % 4 == 0), data)
    return parse_json_strictly(
        F.try_validate_utf8(F.try_to_binary(encoded, F.lit("base64")).cast("string"))
    )


def rows_to_json(rows: Column) -> Column:
    """Serialise an array of structs to a compact JSON array, keeping null fields and formatting timestamps in UTC."""
    return F.to_json(rows, {"ignoreNullFields": "false", "timeZone": "UTC"})
