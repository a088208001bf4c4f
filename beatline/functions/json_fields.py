"""Reading feed messages: JSON decoding, field lookup and truthiness.

Messages are decoded once into a ``VARIANT`` with ``try_parse_json`` (invalid
JSON gives null instead of an error).  Variants keep JSON types, which the
validation rules need: JSON ``false`` fails a required field while the string
``"false"`` passes, and keys are matched with their exact spelling.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required keys of a feed message, in message order.
EVENT_KEYS = ["CASE NUMBER", "DATE", "BLOCK", "PRIMARY TYPE", "DISTRICT", "ARREST",
              "LATITUDE", "LONGITUDE"]

# The three spellings under which lenient validation looks for the district.
DISTRICT_KEYS = ["DISTRICT", "District", "district"]


def snake(key: str) -> str:
    """Column name for a message key: ``CASE NUMBER`` -> ``case_number``."""
    return key.lower().replace(" ", "_")


def checked_message(value: Column) -> Column:
    """The message text wrapped for ``decode_event``: an array of the message and its hash.

    The parser ignores what follows a complete value.  With text behind the message the
    array is broken, or its second element is not the hash.
    """
    return F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]"))


def decode_event(wrapped: Column, value: Column) -> Column:
    """The message as a variant, from the parsed ``checked_message``; null when it is not valid JSON."""
    complete = F.try_variant_get(wrapped, "$[1]", "string") == F.xxhash64(value).cast("string")
    return F.when(complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_json_object(event: Column) -> Column:
    """True when the decoded message is a JSON object (never null)."""
    return F.coalesce(F.schema_of_variant(event).startswith("OBJECT<"), F.lit(False))


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(event: Column, key: str) -> Column:
    """The value under ``key`` as a variant (SQL null when the key is absent)."""
    return F.try_variant_get(event, _path(key), "variant")


def as_text(value: Column, json: Column, message: Column, key: str) -> Column:
    """A JSON value as text: strings unchanged, anything else as the ``message`` spells it.

    ``json`` is the value's compact JSON text.  Parsing drops the spelling of numbers
    (``7.0``), so it is looked up behind ``key`` in the message, from which nested objects
    and arrays are taken out first.  Objects and arrays keep the order of their keys, not
    their white space.
    """
    # Keys stay, text values go: every remaining brace or bracket is one of structure.
    text = r'"(?:[^"\\]++|\\.)*+"'
    bare = F.regexp_replace(F.regexp_extract(message, r"(?s)^\s*\{(.*)\}\s*$", 1), rf"({text}\s*:)|{text}", "$1")
    openings = F.sequence(F.lit(0), F.regexp_count(bare, F.lit(r"[\[{]")))
    flat = F.aggregate(openings, bare, lambda rest, _: F.regexp_replace(rest, r"[\[{][^\[\]{}]*[\]}]", "null"))  # from the inside out
    spelled = F.regexp_extract_all(flat, F.lit(f'"{re.escape(key)}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.when(json.startswith('"'), F.try_variant_get(value, "$", "string")) \
        .when(json.rlike("^-?[0-9]"), F.coalesce(F.try_element_at(spelled, F.lit(-1)), json)) \
        .when(json.rlike(r"^[\[{]"), F.get_json_object(message, _path(key))) \
        .when(json != "null", json)


def json_text(value: Column) -> Column:
    """A variant value as compact JSON text (null when the value is absent)."""
    return F.to_json(value)


# JSON texts of falsy values: null, "", false, [], {} and numeric zero in any
# spelling (0, -0, 0.0, 0e5, 0.00E-3 ...).
_FALSY_JSON = r'^(null|""|false|\[\]|\{\}|-?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?)$'


def is_truthy_json(text: Column) -> Column:
    """Python truthiness of a JSON value given as its compact JSON text; an absent
    value (null text) is false.  One regular expression, so the text is read once."""
    return F.coalesce(~text.rlike(_FALSY_JSON), F.lit(False))
