"""Every library query equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from beatline.operators import arrests, correlation, feed_sql, offenders
from beatline.plans import batch_jobs, feed_jobs
from beatline.sources import tables

from .conftest import data_dir
from .frames import normalise


def test_alert_parameters(spark, duck_factory):
    """A day-long window and a longer cooldown, against the same rule in DuckDB."""
    from datetime import timedelta
    path = data_dir("sf0.01")
    got = feed_jobs.alerts_batch_replay_job(spark, path, window=timedelta(hours=24), threshold=5,
                                            cooldown=timedelta(seconds=17280)).toPandas()
    want = duck_factory(path).execute(feed_sql.alerts_sql(feed_sql.STRICT_VALID_EVENTS_SQL, 86400, 5, 17280)).df()
    assert len(got) > 100
    assert normalise(got) == normalise(want)


@pytest.mark.parametrize("job,sql", [
    (batch_jobs.incidents_with_arrests_job, arrests.INCIDENTS_WITH_ARRESTS_SQL),
    (batch_jobs.arrest_rates_job, arrests.ARREST_RATES_SQL),
    (batch_jobs.offenders_with_district_job, offenders.OFFENDERS_WITH_DISTRICT_SQL),
    (batch_jobs.sex_offender_density_job, offenders.SEX_OFFENDER_DENSITY_SQL),
    (batch_jobs.district_scorecard_job, correlation.DISTRICT_SCORECARD_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_shuffle_joins(spark, duck_factory, job, sql):
    """The same joins with broadcasting switched off, as on large inputs."""
    path = data_dir("odd")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = job(spark, path)
        plan = got._jdf.queryExecution().executedPlan().toString()
        rows = got.toPandas()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" not in plan
    assert normalise(rows) == normalise(duck_factory(path).execute(sql).df())
