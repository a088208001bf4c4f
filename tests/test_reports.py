"""The nightly batch stores eight tables and a rerun leaves the same tables."""

from __future__ import annotations

from beatline.plans import reports
from beatline.sources.stores import Store, read_result

from .conftest import data_dir


def test_rerun_replaces_tables(spark, scratch):
    store = Store(folder=scratch)
    first = {r["table_name"]: r["row_count"] for r in reports.run_batch_reports(spark, data_dir("sf0.001"),
                                                                                 store).collect()}
    snapshot = {name: sorted(map(tuple, read_result(spark, name, store).collect()), key=repr)
                for name in reports.REPORT_TABLES}
    second = {r["table_name"]: r["row_count"] for r in reports.run_batch_reports(spark, data_dir("sf0.001"),
                                                                                  store).collect()}
    assert first == second and set(first) == set(reports.REPORT_TABLES)
    assert first["correlations"] == 2 and first["top_10_arrest_rates"] <= 10 and first["hotspots"] <= 100
    for name in reports.REPORT_TABLES:
        again = sorted(map(tuple, read_result(spark, name, store).collect()), key=repr)
        assert again == snapshot[name], name
