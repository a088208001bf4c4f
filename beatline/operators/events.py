"""Validation of incident-feed messages.

Two rules exist.  *Strict* validation keeps a message only when it is a JSON
object whose eight required keys are all present with a truthy value (Python
truthiness: null, ``""``, ``false``, zero, ``[]`` and ``{}`` fail; the strings
``"false"``, ``"0"`` and ``" "`` pass; nothing is trimmed or cast).  *Lenient*
validation accepts any JSON object and resolves the district from three key
spellings, falling back to ``UNKNOWN``.  Messages that are not JSON objects
(invalid or truncated JSON, empty text, null, arrays, numbers, strings) are
rejected by both; strict rejects are kept with a reason instead of dropped.

Every function works on a static table and on a stream alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import first_present
from beatline.functions.json_fields import (DISTRICT_KEYS, EVENT_KEYS, as_text, checked_message, decode_event, field,
                                            is_json_object, is_truthy_json, json_text, snake)
from beatline.session import configure_session

MESSAGE_COLUMNS = ["partition", "offset", "timestamp"]


def decoded(feed: DataFrame) -> DataFrame:
    """The feed with ``_event`` (the message as a variant) and ``_is_object``.

    Each message is parsed and checked exactly once.  Both steps are emitted through a
    one-element ``explode`` (a generator), which the optimiser does not inline
    into the later projections and filters the way it inlines a plain column;
    otherwise every field lookup and the validity filter would repeat them.
    """
    configure_session(feed.sparkSession)
    once = lambda value: F.explode(F.array(value))
    parsed = feed.select("*", once(F.try_parse_json(checked_message(F.col("value")))).alias("_message"))
    parsed = parsed.select("*", once(decode_event(F.col("_message"), F.col("value"))).alias("_event")).drop("_message")
    return parsed.withColumn("_is_object", is_json_object(F.col("_event")))


def with_fields(d: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Add each key's value as a variant column ``{prefix}{i}`` and its compact
    JSON text as ``{prefix}{i}_json`` (each referenced once by the truthiness test)."""
    d = d.select("*", *[field(F.col("_event"), k).alias(f"{prefix}{i}") for i, k in enumerate(keys)])
    return d.select("*", *[json_text(F.col(f"{prefix}{i}")).alias(f"{prefix}{i}_json")
                           for i in range(len(keys))])


def with_strict_verdict(feed: DataFrame) -> DataFrame:
    """Decoded feed plus ``_valid`` (strict rule), ``reason`` for the rejects and one
    variant column ``_f{i}`` per required key."""
    d = with_fields(decoded(feed), EVENT_KEYS, "_f")
    truthy = [is_truthy_json(F.col(f"_f{i}_json")) for i in range(len(EVENT_KEYS))]
    valid = F.col("_is_object") & reduce(lambda a, b: a & b, truthy)
    return d.withColumn("_valid", valid).withColumn(
        "reason", F.when(~F.col("_is_object"), F.lit("parse_error"))
        .when(~F.col("_valid"), F.lit("missing_fields")))


def strict_valid_events(feed: DataFrame) -> DataFrame:
    """Messages kept by strict validation: partition, offset, timestamp and the
    eight fields as text (strings unchanged, other JSON values as JSON text)."""
    v = with_strict_verdict(feed).where(F.col("_valid"))
    return v.select(*MESSAGE_COLUMNS, *[as_text(F.col(f"_f{i}"), F.col(f"_f{i}_json"), F.col("value"), k).alias(snake(k))
                                        for i, k in enumerate(EVENT_KEYS)])


def rejected_events(feed: DataFrame) -> DataFrame:
    """Messages strict validation drops, with ``reason`` ``parse_error`` (not a JSON
    object) or ``missing_fields``."""
    v = with_strict_verdict(feed).where(~F.col("_valid"))
    return v.select(*MESSAGE_COLUMNS, "value", "reason")


def rejected_event_reasons(rejects: DataFrame) -> DataFrame:
    """Rejected messages per UTC hour and reason."""
    return rejects.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("message_count"))


def resolved_district(prefix: str = "_d") -> F.Column:
    """First truthy of ``DISTRICT``, ``District``, ``district`` as text, else
    ``UNKNOWN``; reads the columns ``with_fields`` added for ``DISTRICT_KEYS``."""
    candidates = [F.when(is_truthy_json(F.col(f"{prefix}{i}_json")),
                         as_text(F.col(f"{prefix}{i}"), F.col(f"{prefix}{i}_json"), F.col("value"), key))
                  for i, key in enumerate(DISTRICT_KEYS)]
    return F.coalesce(*candidates, F.lit("UNKNOWN"))


def lenient_event_districts(feed: DataFrame) -> DataFrame:
    """Every message that is a JSON object, with its resolved district."""
    d = with_fields(decoded(feed).where(F.col("_is_object")), DISTRICT_KEYS, "_d")
    return d.select(*MESSAGE_COLUMNS, resolved_district("_d").alias("district"))


def keyed_events(valid: DataFrame) -> DataFrame:
    """Strictly valid events projected to the district key and the alert-path fields."""
    return valid.select(*MESSAGE_COLUMNS, "district", "case_number", "date", "primary_type")


def event_payload(export: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eight message fields from an incident export read as text by header
    name: each from its Title Case header, else its upper-case header; an empty
    field is null.  Columns in ``keep`` are carried along first."""
    present = set(export.columns)
    cols = []
    for key in EVENT_KEYS:
        spellings = [h for h in (key.title(), key) if h in present]
        value = first_present(*[F.col(f"`{h}`") for h in spellings]) if spellings else F.lit(None)
        cols.append(value.cast("string").alias(key))
    return export.select(*(keep or []), *cols)


def encode_event(payload: DataFrame) -> F.Column:
    """The payload as one UTF-8 JSON object in key order; nulls are kept as JSON null."""
    return F.to_json(F.struct(*[F.col(f"`{k}`") for k in EVENT_KEYS]),
                     {"ignoreNullFields": "false"})
