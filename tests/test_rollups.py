"""Weekly figures from daily summaries against exact ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from beatline.operators import feed_sql
from beatline.operators.trends import PARSED_TIME_SQL
from beatline.plans import feed_jobs

from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weeks_from_daily_summaries(spark, duck_factory, folder):
    path = data_dir(folder)
    got = feed_jobs.weekly_feed_rollup_job(spark, path).toPandas()
    valid = duck_factory(path).execute(f"""
        WITH valid AS ({feed_sql.STRICT_VALID_EVENTS_SQL})
        SELECT district, CAST(date_trunc('week', "timestamp") AS DATE) AS week, case_number,
               (epoch_us("timestamp") - epoch_us({PARSED_TIME_SQL})) / 1e6 AS delay FROM valid""").df()
    groups = {(district, pd.Timestamp(week)): part for (district, week), part in valid.groupby(["district", "week"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        part = groups[row.district, pd.Timestamp(row.week)]
        cases, delays = part["case_number"].nunique(), part["delay"].dropna().to_numpy()
        assert row.message_count == len(part) and abs(row.case_count - cases) <= max(1, 0.05 * cases)
        if not len(delays):
            assert np.isnan(row.median_delay) and np.isnan(row.p95_delay)
            continue
        for found, low, high in ((row.median_delay, 0.48, 0.52), (row.p95_delay, 0.93, 0.97)):
            assert (delays < found).mean() <= high and (delays <= found).mean() >= low
