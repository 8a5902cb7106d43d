"""Parse live feed messages, whose payloads are JSON arrays of access events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from logwarden.functions.dates import ISO_TIMESTAMP_PATTERN
from logwarden.functions.sql import (
    with_columns,
    case_when,
    literal,
    literals,
    alias_expressions,
    add_codegen_barrier,
)
from logwarden.functions.text import strict_cast
from logwarden.schemas import INPUT_TABLES, LOG_FIELDS, struct_type

_ELEMENT_SCHEMA = struct_type(dict.fromkeys(LOG_FIELDS, "string"))
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# A payload cannot contain its own hash, so it cannot forge this sentinel.
_END_SENTINEL = "sha2(payload, 256)"
# Matches the opening quote of an array element or key whose text starts with a brace.
_QUOTE_BEFORE_BRACE = r'([\[,]\s*+")(?=\{|\\u007[bB])'
_EXTRA_FIELDS = (
    "map_filter(from_json(element, 'map<string, variant>'), (name, value) ->"
    f" name NOT IN ('', {literals(LOG_FIELDS)})"
    " AND value IS NOT NULL AND NOT is_variant_null(value))"
)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message.

    Redeliveries are exact duplicates, so partial aggregation can drop them before the shuffle.
    """
    return messages.select(*INPUT_TABLES["api_messages"]).distinct()


def parse_messages(
    messages: DataFrame, include_extra_fields: bool = False
) -> DataFrame:
    """Explode each payload into one row per array element, with the nine typed log fields.

    See ``logwarden.sources.records`` for the format of rejected records and extra fields.
    """
    arrays_df = with_columns(
        _with_element_texts(messages),
        is_array="elements IS NOT NULL",
        payload="if(elements IS NULL, payload, NULL)",
    )
    exploded_df = (
        arrays_df.select("*", expr("posexplode_outer(elements) AS (position, element)"))
        .drop("elements")
        .filter("position IS NOT NULL OR NOT is_array")
    )
    event_expr = (
        f"if(startswith(element, '{{'), from_json(element, '{_ELEMENT_SCHEMA}'), NULL)"
    )
    exploded_df = with_columns(exploded_df, event=event_expr)

    field_exprs = {name: f"event.{name}" for name in LOG_FIELDS}
    field_exprs["timestamp"] = strict_cast(
        "event.timestamp", ISO_TIMESTAMP_PATTERN, "timestamp_ntz"
    )
    if include_extra_fields:
        field_exprs["extra_fields"] = _EXTRA_FIELDS
    rejection_rules = [
        ("NOT is_array", "'bad_payload'"),
        ("event IS NULL", "'not_object'"),
        (
            f"event.timestamp IS NOT NULL AND {field_exprs['timestamp']} IS NULL",
            "'bad_timestamp'",
        ),
    ]
    records = with_columns(exploded_df, reason=case_when(rejection_rules)).select(
        *alias_expressions(
            message_id="message_id",
            record_no="coalesce(position + 1, 0)",
            topic="topic",
            received_at="received_at",
            **field_exprs,
            reason="reason",
            refused_text="if(reason IS NULL, NULL, if(is_array, nvl(element, 'null'), payload))",
        )
    )
    return add_codegen_barrier(records)


def _with_element_texts(messages: DataFrame) -> DataFrame:
    """Add ``elements``: the payload's elements as strings, or null if it is not a single array."""

    def build_parse_expr(payload_expr: str) -> str:
        # The JSON parser stops after the first value and would accept trailing garbage.
        # Parsing the sentinel immediately after the payload confirms there is none.
        wrapped_expr = f"""'[' || {payload_expr} || ',["' || {_END_SENTINEL} || '"]]'"""
        return f"from_json({wrapped_expr}, 'array<array<string>>', {_STRICT_JSON})"

    # Parsing strips quotes from string elements, so a string like "{}" would look like an object.
    # To distinguish them, reparse affected payloads with a space prepended to each such string.
    ambiguous_pattern = literal(_QUOTE_BEFORE_BRACE)
    padded_expr = build_parse_expr(
        f"regexp_replace(payload, {ambiguous_pattern}, '$1 ')"
    )
    disambiguated_expr = (
        f"zip_with(parts[0], {padded_expr}[0], (a, b) -> if(startswith(b, '{{'), a, b))"
    )
    texts_expr = (
        f"if(payload RLIKE {ambiguous_pattern}, {disambiguated_expr}, parts[0])"
    )
    elements_expr = f"if(get(parts, 1) = array({_END_SENTINEL}), {texts_expr}, NULL)"
    return with_columns(
        with_columns(messages, parts=build_parse_expr("payload")),
        elements=elements_expr,
    ).drop("parts")
