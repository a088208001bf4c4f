"""Current incident rows from repeated exports.

The export repeats rows and re-issues revised rows under the same id with a
later ``updated_on``.  The current table holds one row per id: the revision
with the latest parsed ``updated_on``; a row whose ``updated_on`` does not parse
loses to any that does.

The pick is ``max`` over a struct led by the parsed time and followed by every
column, so ties are broken by the row's own values.  The result therefore does
not depend on input order or batching: merging the table in any split, or
merging the same rows again, gives the same rows.  ``max`` is a plain
aggregate with map-side partial aggregation, so a heavily revised id does not
grow a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import parse_incident_time


def latest_versions(incidents: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key`` with all columns of its latest revision, in input column order."""
    others = [c for c in incidents.columns if c != key]
    packed = F.struct(parse_incident_time(F.col("updated_on")).alias("_updated"),
                      *[F.col(c) for c in others])
    return incidents.groupBy(key).agg(F.max(packed).alias("_row")) \
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def merge_revisions(current: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """The current table after upserting ``updates`` by ``key``."""
    return latest_versions(current.unionByName(updates.select(*current.columns)), key)
