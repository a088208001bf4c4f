"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of incident dates in the exports: two-digit month and day, four-digit
# year, 12-hour clock with AM/PM.
INCIDENT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def parse_incident_time(text: Column) -> Column:
    """Parse an export date; any text not in the exact layout becomes null.

    ``try_to_timestamp`` never raises, so dirty dates (empty, ISO style,
    unpadded, padded with spaces, impossible) give null instead of failing the
    job under ANSI mode.
    """
    return F.try_to_timestamp(text, F.lit(INCIDENT_TIME_FORMAT))


def calendar_parts(ts: Column) -> list[Column]:
    """Year, month, weekday (1 = Sunday .. 7 = Saturday) and hour of a timestamp."""
    return [F.year(ts).alias("year"), F.month(ts).alias("month"),
            F.dayofweek(ts).alias("day_of_week"), F.hour(ts).alias("hour_of_day")]


def count_where(condition: Column) -> Column:
    """Number of rows whose condition is true; a null condition counts as false."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def rate(part: Column, total: Column, digits: int | None = 4) -> Column:
    """``part / total`` as a double, rounded half up to ``digits``; null when total is 0."""
    ratio = F.try_divide(part.cast("double"), total.cast("double"))
    return ratio if digits is None else F.round(ratio, digits)


def first_present(*cols: Column) -> Column:
    """The first value that is neither null nor the empty string."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def iso_timestamp(ts: Column) -> Column:
    """UTC wall-clock text ``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` only for a non-zero fraction."""
    seconds = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.unix_micros(ts) % F.lit(1_000_000)
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        fraction == 0, seconds).otherwise(F.concat(seconds, F.lit("."), F.date_format(ts, "SSSSSS")))


def arrival_time() -> Column:
    """Wall clock of the micro-batch that processes a row (processing-time semantics)."""
    return F.current_timestamp()


def zero_if_undefined(value: Column) -> Column:
    """0.0 for a missing or NaN measure."""
    return F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(value)


def pearson(x: Column, y: Column) -> Column:
    """Pearson r as an aggregate; null for fewer than two rows or a constant column.

    Spark's ``corr`` raises a division error on a constant column under ANSI
    mode, so r is assembled from population moments with ``try_divide`` and
    clamped to [-1, 1] against rounding.
    """
    x, y = x.cast("double"), y.cast("double")
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    defined = (F.count(F.lit(1)) >= 2) & (F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0)
    # least/greatest skip nulls, so the clamp goes inside the guard.
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
