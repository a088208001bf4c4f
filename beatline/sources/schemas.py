"""Fixed schemas of the inputs, in file column order.

Inputs are never schema-inferred: CSV exports bind by position to these types,
and Parquet tables are read through the same schemas so that a missing or
mistyped column fails at load instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*columns: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


S, D, I, L, B = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType()

INCIDENTS = _schema(
    ("id", L), ("case_number", S), ("date", S), ("block", S), ("iucr", S), ("primary_type", S),
    ("description", S), ("location_description", S), ("arrest", B), ("domestic", B), ("beat", S),
    ("district", S), ("ward", S), ("community_area", S), ("fbi_code", S), ("x_coordinate", D),
    ("y_coordinate", D), ("year", I), ("updated_on", S), ("latitude", D), ("longitude", D),
    ("location", S))

STATIONS = _schema(
    ("district", S), ("district_name", S), ("address", S), ("city", S), ("state", S), ("zip", S),
    ("website", S), ("phone", S), ("fax", S), ("tty", S), ("x_coordinate", D), ("y_coordinate", D),
    ("latitude", D), ("longitude", D), ("location", S))

ARRESTS = _schema(
    ("cb_no", S), ("case_number", S), ("arrest_date", S), ("race", S),
    *[(f"charge_{k}_{part}", S) for k in range(1, 5)
      for part in ("statute", "description", "type", "class")])

VIOLENCE = _schema(
    ("case_number", S), ("date", S), ("block", S), ("victimization_fbi_cd", S), ("incident_fbi_cd", S),
    ("homicide_victim", S), ("gunshot_injury_i", S), ("age", I), ("sex", S), ("race", S), ("month", I),
    ("day_of_week", I), ("zip_code", S), ("ward", S), ("community_area", S), ("district", S),
    ("beat", S))

OFFENDERS = _schema(
    ("last", S), ("first", S), ("block", S), ("gender", S), ("race", S), ("birth_date", S),
    ("height", S), ("weight", S), ("victim_minor", S))

# Messages of the incident topic, with the columns a Kafka source delivers.
FEED = _schema(
    ("offset", L), ("partition", I), ("timestamp", TimestampType()), ("topic", S), ("key", S),
    ("value", S))

# Messages of a topic whose senders may lose their connection: ``timestamp`` is the sender's
# clock, ``received_at`` the time the message reached the topic.
DELAYED_FEED = _schema(
    ("offset", L), ("partition", L), ("timestamp", TimestampType()), ("received_at", TimestampType()),
    ("topic", S), ("key", S), ("value", S))

# Dataset name -> (table file stem, schema).
DATASETS = {
    "incidents": ("incidents", INCIDENTS),
    "stations": ("police_stations", STATIONS),
    "arrests": ("arrest_records", ARRESTS),
    "violence": ("violence_victims", VIOLENCE),
    "offenders": ("offender_registry", OFFENDERS),
}
