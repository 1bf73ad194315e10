"""Typed decoding of request bodies.

Bodies are parsed once into a VARIANT (``try_parse_json``), which keeps the
JSON type of every field. That lets the gateway's decoding rules be checked
exactly: a number where text is expected makes the body invalid instead of
being silently turned into text, keys are case-sensitive, and a JSON
``null`` for a field reads as the empty value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.columns import col

NUMERIC_VARIANT = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def parse_body(body) -> Column:
    """VARIANT of the body text; null when it is not valid JSON."""
    return F.try_parse_json(col(body))


def is_object(v) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field_type(v, name: str) -> Column:
    """Variant type name of one field: STRING, BIGINT, VOID (JSON null), ...; null if absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def text_field_ok(v, name: str) -> Column:
    """The field is absent, JSON null or a string."""
    t = field_type(v, name)
    return t.isNull() | t.isin("STRING", "VOID")


def number_field_ok(v, name: str) -> Column:
    """The field is absent, JSON null or a number."""
    t = field_type(v, name)
    return t.isNull() | t.isin("VOID", *NUMERIC_VARIANT) | t.startswith("DECIMAL")


def text_field(v, name: str) -> Column:
    """The field's text; an absent or null field reads as the empty string."""
    return F.coalesce(F.try_variant_get(v, f"$.{name}", "string"), F.lit(""))


def number_field(v, name: str) -> Column:
    """The field as a double; an absent or null field, or one that is no number, reads as 0.0."""
    return F.coalesce(F.try_variant_get(v, f"$.{name}", "double"), F.lit(0.0))


DEVICE_BODY_FIELDS = ["method", "event_type", "credential_value", "image_base64", "client_timestamp"]


def device_body_valid(v) -> Column:
    """A JSON object whose known top-level fields are all text (or null); nested objects have no say."""
    ok = is_object(v)
    for name in DEVICE_BODY_FIELDS:
        ok = ok & text_field_ok(v, name)
    return F.coalesce(ok, F.lit(False))


def teacher_body_valid(v) -> Column:
    """A JSON object with a text event_type and numeric coordinates (or none)."""
    ok = (is_object(v) & text_field_ok(v, "event_type")
          & number_field_ok(v, "latitude") & number_field_ok(v, "longitude"))
    return F.coalesce(ok, F.lit(False))


def iso_instant_epoch(text) -> Column:
    """Epoch seconds of an ISO 8601 timestamp with an offset; null when not parseable."""
    t = col(text)
    shaped = t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
    ts = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(shaped, F.unix_micros(ts) / 1e6)
