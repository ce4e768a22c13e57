"""Strict decoding of the topic's JSON messages into visit events, using built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    regexp_replace,
    struct,
    translate,
    when,
    xxhash64,
)

from examlake.functions.nulls import all_not_null
from examlake.schema import END_TIME, PAGE_KEY, START_TIME

REQUIRED_IDS = ["session_id", *PAGE_KEY]
EVENT_IDS = [*REQUIRED_IDS, "choice_id"]

_EVENT_FIELD_TYPES = [f"{name}: bigint" for name in EVENT_IDS] + [
    f"{START_TIME}: string",
    f"{END_TIME}: string",
]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}

# ISO-8601 timestamps. Seconds and offset are optional; a missing offset means UTC.
_ISO_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_STRICT_TIMESTAMP_PATTERN = (
    rf"\A{_ISO_MINUTE_PATTERN}:\d\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    rf"\A{_ISO_MINUTE_PATTERN}(?::\d\d(?:[.,]\d+)?)?{_UTC_OFFSET_PATTERN}?\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, or return null. A plain cast would also accept ``2025``."""
    with_seconds = regexp_replace(
        translate(text, ",", "."), r"T\d\d:\d\d(?!:)", "$0:00"
    )
    with_offset = regexp_replace(with_seconds, r"T[\d:.]+$", "$0Z")
    normalised = when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), with_offset
    )
    return normalised.try_cast("timestamp")


def _parse_json(text: Column, fields: list[str]) -> Column:
    """Parse ``text`` as the first element of an array whose second element holds its checksum.

    ``from_json`` stops after the first value and ignores trailing content. The checksum ends up
    in the second element only if the text is exactly one JSON value.
    """
    checksum = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"items":['), text, lit(',{"_seal":'), checksum, lit("}]}")
    )
    item_schema = ", ".join([*fields, "_seal: string"])
    return from_json(
        wrapped_json,
        f"items array<struct<{item_schema}>>, failure string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_object(text: Column, parsed: Column) -> Column:
    items = parsed["items"]
    return (
        text.isNotNull()
        & is_valid_utf8(text)
        & parsed["failure"].isNull()
        & get(items, 0).isNotNull()
        & get(items, 1)["_seal"].eqNullSafe(xxhash64(text).cast("string"))
    )


def _evaluate_once(*cols: Column) -> Column:
    """Emit columns from a generator so that downstream filters cannot inline and recompute them."""
    return inline(array(struct(*cols)))


def _message_text() -> Column:
    return col("msg_value").cast("string")


def _with_event_fields(messages_df: DataFrame) -> DataFrame:
    """Add the event fields and ``_complete``, true if the message matches the event schema."""
    parsed_df = messages_df.select(
        "*",
        _evaluate_once(
            _parse_json(_message_text(), _EVENT_FIELD_TYPES).alias("_parsed")
        ),
    )
    event = get("_parsed.items", 0)
    typed_df = parsed_df.select(
        *messages_df.columns,
        _evaluate_once(
            _is_single_json_object(_message_text(), col("_parsed")).alias("_typed"),
            *(event[name].alias(name) for name in EVENT_IDS),
            *(
                parse_iso_timestamp(event[name]).alias(name)
                for name in (START_TIME, END_TIME)
            ),
        ),
    )
    is_complete = col("_typed") & all_not_null(*REQUIRED_IDS, START_TIME, END_TIME)
    return typed_df.withColumn("_complete", is_complete).drop("_typed")


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the seven event fields and an ``error_reason``, which is null for valid messages.

    The reason is ``corrupt`` if ``msg_value`` is not a UTF-8 JSON object, ``bad_field`` if a
    field is missing or has the wrong type, and otherwise ``ends_before_start`` if the end time
    precedes the start time. ``choice_id`` is optional because it is absent when a page was only
    viewed. Extra fields are ignored.
    """
    # Only incomplete messages are re-parsed, untyped, to distinguish corrupt from bad_field.
    is_object = _is_single_json_object(
        _message_text(), _parse_json(_message_text(), [])
    )
    reason = when(~col("_complete"), when(is_object, "bad_field").otherwise("corrupt"))
    reason = reason.when(col(END_TIME) < col(START_TIME), "ends_before_start")
    return (
        _with_event_fields(messages_df)
        .withColumn("error_reason", reason)
        .drop("_complete")
    )


def extract_valid_events(messages_df: DataFrame) -> DataFrame:
    """Return valid messages as events, keeping the topic position and dropping the raw payload."""
    is_valid = col("_complete") & (col(END_TIME) >= col(START_TIME))
    return (
        _with_event_fields(messages_df).filter(is_valid).drop("_complete", "msg_value")
    )
