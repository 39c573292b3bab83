"""Decoding and encoding of sensor message payloads as Spark column expressions.

A payload is one UTF-8 JSON object per message.  Decoding uses ``from_json``
with a fixed schema holding every metric's value field, so one parse serves
both feeds.  ``from_json`` coerces a few JSON types the wire format treats as
invalid (booleans or objects as text, quoted ``"NaN"`` as a number, floats
printed in scientific notation); those rare rows are re-checked lazily with
the exact variant parser, so the common path stays a single parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hygrotherm.config import METRICS, SITE_FIELD, TIME_FIELD

_CORRUPT = "_corrupt_record"

PAYLOAD_SCHEMA = ", ".join(
    [f"{SITE_FIELD} string"]
    + [f"{m.value_field} double" for m in METRICS]
    + [f"{TIME_FIELD} string", f"{_CORRUPT} string"]
)


def payload_text(value: Column) -> Column:
    """The payload bytes as text, or NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _variant_field(text: Column, field: str) -> Column:
    return F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")


def _variant_type(text: Column, field: str) -> Column:
    return F.schema_of_variant(_variant_field(text, field))


def _is_number_type(type_name: Column) -> Column:
    return type_name.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")


def parse_payload(text: Column) -> Column:
    """A payload's text parsed with the fixed schema, as :func:`decode_payload` takes it."""
    return F.from_json(text, PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"})


def decode_payload(text: Column, metric: Column, parsed: Column | None = None) -> dict[str, Column]:
    """Columns is_object, site_raw, value and timestamp_text of one payload.

    ``text`` is the payload as text (see :func:`payload_text`), ``metric`` the
    metric name of the record's feed.  Fields are matched by exact name; any
    record that is not a single JSON object yields NULL fields.  They refer to
    the parsed text many times, so a caller with many records should give
    ``parsed``, a column that already holds :func:`parse_payload` of the text.
    """
    parsed = parse_payload(text) if parsed is None else parsed
    # A flat payload shows at a glance that nothing follows its object, where from_json stops.
    flat = text.rlike(r"^[^{}]*\{[^{}]*\}[ \t\r\n]*\z")
    # from_json flags arrays, scalars, truncated text and plain text as corrupt;
    # it also flags a well-formed object whose value field has the wrong type,
    # which the exact parser then recognises as an object.
    well_formed = parsed[_CORRUPT].isNull() | (F.ltrim(text).startswith("{") & F.try_parse_json(text).isNotNull())
    # What is not flat must parse as the only element of an array and as the
    # value of a field, which text after the object prevents.
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_field = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    alone = in_field.isNotNull() & in_array.isNotNull() & F.try_variant_get(in_array, "$[1]", "variant").isNull()
    # Only the branches of a CASE are sure to stay unevaluated, so the usual
    # payload leaves at its first condition and never meets the exact parser.
    is_object = (
        F.when(parsed.isNotNull() & parsed[_CORRUPT].isNull() & flat, True)
        .when(parsed.isNull(), False)
        .otherwise(well_formed & (flat | alone))
    )

    site = parsed[SITE_FIELD]
    # A fractional number is printed by from_json in scientific notation.
    site = F.when(
        site.rlike("^-?[0-9.]+[eE]"), F.try_variant_get(F.try_parse_json(text), f"$.{SITE_FIELD}", "string")
    ).otherwise(site)
    # from_json renders booleans, objects and arrays as text; only strings and
    # numbers are site ids.
    odd_site = site.isin("true", "false") | site.startswith("{") | site.startswith("[")
    site = F.when(
        odd_site,
        F.when(
            _variant_type(text, SITE_FIELD).isin("STRING") | _is_number_type(_variant_type(text, SITE_FIELD)),
            site,
        ),
    ).otherwise(site)

    raw_value = None
    for m in METRICS:
        branch = parsed[m.value_field]
        raw_value = F.when(metric == m.name, branch) if raw_value is None else raw_value.when(metric == m.name, branch)
    # NaN and infinities arrive as bare tokens (numbers) or as quoted strings;
    # only the bare tokens are numbers.  from_json re-renders a bare token as a
    # quoted string and a quoted one without quotes, which tells them apart.
    special = F.isnan(raw_value) | (F.abs(raw_value) == F.lit(float("inf")))
    token_text = None
    for m in METRICS:
        t = F.from_json(text, f"{m.value_field} string")[m.value_field]
        token_text = F.when(metric == m.name, t) if token_text is None else token_text.when(metric == m.name, t)
    value = F.when(special, F.when(token_text.startswith('"'), raw_value)).otherwise(raw_value)

    ts_text = parsed[TIME_FIELD]
    # A fractional number is printed by from_json in scientific notation; the
    # exact parser gives back its own decimal text.
    ts_text = F.when(
        ts_text.rlike("^-?[0-9.]+[eE]"),
        F.try_variant_get(F.try_parse_json(text), f"$.{TIME_FIELD}", "string"),
    ).otherwise(ts_text)

    return {
        "is_object": F.coalesce(is_object, F.lit(False)),
        "site_raw": F.when(is_object, site),
        "value": F.when(is_object, value),
        "timestamp_text": F.when(is_object, ts_text),
    }


def top_level_fields(text: Column) -> Column:
    """The fields of a JSON object as distinct (field, json_type) structs, in no fixed order.

    Types are string, number (a bare NaN included), boolean, object, array and
    null.  A name that repeats in one object comes once per type.
    """
    entries = F.map_entries(F.from_json(text, "map<string,variant>", {"allowSingleQuotes": "false"}))

    def described(entry: Column) -> Column:
        name = F.schema_of_variant(entry["value"])
        json_type = (
            F.when(entry["value"].isNull() | (name == "VOID"), "null")
            .when(name.startswith("OBJECT"), "object")
            .when(name.startswith("ARRAY"), "array")
            .when(name.isin("STRING", "BOOLEAN"), F.lower(name))
            .otherwise("number")
        )
        return F.struct(entry["key"].alias("field"), json_type.alias("json_type"))

    return F.array_distinct(F.transform(entries, described))


def utc_iso_text(ts: Column) -> Column:
    """``ts`` in UTC as ``yyyy-MM-ddTHH:mm:ss.ffffff``, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def encode_payload(site_id: Column, value: Column, event_ts: Column, value_field: str) -> Column:
    """UTF-8 JSON bytes of one reading in the wire format.

    The value is rounded half away from zero to 2 decimals (JSON null when
    NULL); the event time is written in UTC with six fraction digits and no
    offset.  ``to_json`` escapes text as JSON requires and keeps non-ASCII.
    """
    body = F.struct(
        site_id.alias(SITE_FIELD),
        F.round(value, 2).alias(value_field),
        utc_iso_text(event_ts).alias(TIME_FIELD),
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
