"""CSV exports of the five inputs and of the incident feed source.

Exports carry a header row, but fields bind **by position** to the fixed schema:
header names are ignored, a field that does not cast becomes null, missing
trailing fields are null and extra fields are dropped.  Quoting follows RFC
4180 (a quote inside a quoted field is doubled).  ``multiline`` is off by
default so large exports split into parallel tasks; turn it on for exports
whose text fields contain line breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.sources import schemas
from beatline.sources.tables import with_occurred_at

# Reading: an unquoted empty field is null, a quoted empty field ("") is the
# empty string, and no white space is trimmed.  The null marker is a control
# character that cannot occur in an export, so only truly empty fields map to it.
CSV_OPTIONS = {"header": "true", "enforceSchema": "true", "mode": "PERMISSIVE",
               "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Writing an export: nulls as unquoted empty fields, empty strings as "".
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "emptyValue": '""',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_positional_csv(spark: SparkSession, path: str, schema, multiline: bool = False) -> DataFrame:
    """Scan a CSV export with ``schema`` bound by position; never infers types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option(
        "multiLine", str(multiline).lower()).csv(path)


def read_incidents_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """22 incident columns plus ``occurred_at`` parsed from ``date``."""
    return with_occurred_at(read_positional_csv(spark, path, schemas.INCIDENTS, multiline))


def read_stations_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    return read_positional_csv(spark, path, schemas.STATIONS, multiline)


def read_arrests_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """All 20 arrest columns as text; the arrest date is not parsed."""
    return read_positional_csv(spark, path, schemas.ARRESTS, multiline)


def read_violence_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    return read_positional_csv(spark, path, schemas.VIOLENCE, multiline)


def read_offenders_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    return read_positional_csv(spark, path, schemas.OFFENDERS, multiline)


# Export file names inside an export folder, per dataset.
EXPORT_FILES = {"incidents": "crime.csv", "stations": "police_stations.csv", "arrests": "arrests.csv",
                "violence": "violence.csv", "offenders": "sex_offenders.csv"}

READERS = {"incidents": read_incidents_csv, "stations": read_stations_csv, "arrests": read_arrests_csv,
           "violence": read_violence_csv, "offenders": read_offenders_csv}


def load_csv_exports(spark: SparkSession, export_dir: str, register: bool = True) -> dict[str, DataFrame]:
    """The five exports of a folder, by their fixed file names, optionally as views."""
    frames = {name: READERS[name](spark, f"{export_dir.rstrip('/')}/{EXPORT_FILES[name]}")
              for name in EXPORT_FILES}
    if register:
        for name, frame in frames.items():
            frame.createOrReplaceTempView(name)
    return frames


def read_export_by_header(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """An export read by header name with every field as text (the feed source)."""
    return spark.read.options(**{**CSV_OPTIONS, "enforceSchema": "false", "inferSchema": "false"}) \
        .option("multiLine", str(multiline).lower()).csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema, multiline: bool = False) -> DataFrame:
    """An export bound to ``schema`` by header name, ignoring case and reading spaces as underscores.

    Column order doesn't matter and unknown columns are ignored; a missing column or a field
    that does not cast is null.  Types are fixed, never inferred.
    """
    export = read_export_by_header(spark, path, multiline)
    header = {name.lower().replace(" ", "_"): name for name in export.columns}
    return export.select(*[
        (F.col(f"`{header[f.name]}`").try_cast(f.dataType) if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def column_audit(frames: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and column: its type, all rows, non-null values and different values."""
    audits = []
    for dataset, frame in frames.items():
        spark, types = frame.sparkSession, [(dataset, f.name, f.dataType.simpleString()) for f in frame.schema.fields]
        cells = frame.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("_name"), F.col(name).cast("string").alias("value")) for name in frame.columns])).alias("_cell"))
        counts = cells.select("_cell.*").groupBy("_name", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("_name").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("value_count"),
            F.count("value").alias("distinct_count"))
        names = spark.createDataFrame(types, "dataset string, column_name string, column_type string")
        audits.append(names.join(counts, F.col("column_name") == F.col("_name"), "left").select(
            *names.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "value_count", "distinct_count")]))
    return reduce(DataFrame.unionByName, audits)


def with_line_numbers(df: DataFrame, name: str = "line") -> DataFrame:
    """Number the rows of a freshly scanned export 1, 2, ... in file order.

    An export of several files counts on from file to file, in the order of their names.
    ``monotonically_increasing_id`` rises by one from row to row of a split.  A row count per
    split gives its starting line, so no step ever sees more than one split.  Must be applied
    directly to a scan.
    """
    row = F.monotonically_increasing_id()
    several = len(df.inputFiles()) > 1
    split = F.struct("_metadata.file_path", "_metadata.file_block_start") if several else F.shiftright(row, 33)
    tagged = df.select("*", row.alias("_row"), split.alias("_split"))
    sizes = tagged.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    starts = sizes.select("_split", "_first", F.coalesce(F.sum("_n").over(
        Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    return tagged.join(starts, "_split").withColumn(name, F.col("_start") + F.col("_row") - F.col("_first") + 1) \
        .drop("_row", "_split", "_first", "_start")
