"""The nightly batch: eight stored result tables from the five inputs.

Tables (each replaced on every run): crime_trends, arrest_rates,
top_10_arrest_rates, violence_analysis, top_violent_communities,
sex_offender_density, hotspots and correlations.

Shared work is done once.  The incident-arrest match is aggregated at the
finest grain (type, district, race) and stored as ``arrest_rates``; the per-type
top ten and the per-district rates for the correlation are re-aggregated from
that stored table.  Per-district violence counts come from the stored
``violence_analysis`` the same way.  Each stored table therefore also cuts the
lineage of everything built on it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators import arrests as arrest_ops
from beatline.operators import correlation as corr_ops
from beatline.operators import hotspots as hotspot_ops
from beatline.operators import offenders as offender_ops
from beatline.operators import trends as trend_ops
from beatline.operators import violence as violence_ops
from beatline.session import configure_session, new_run_dir
from beatline.sources import tables
from beatline.sources.stores import Store, read_result, write_result

REPORT_TABLES = ["crime_trends", "arrest_rates", "top_10_arrest_rates", "violence_analysis",
                 "top_violent_communities", "sex_offender_density", "hotspots", "correlations"]


def _write_all(jobs: dict, store: Store, concurrent: int) -> None:
    """Write several independent tables; Spark runs their jobs side by side."""
    if concurrent <= 1:
        for name, build in jobs.items():
            write_result(build(), name, store)
        return
    with ThreadPoolExecutor(max_workers=concurrent) as pool:
        for done in [pool.submit(lambda n=name, b=build: write_result(b(), n, store))
                     for name, build in jobs.items()]:
            done.result()


def build_and_store_reports(spark: SparkSession, data: dict[str, DataFrame], store: Store,
                            concurrent: int = 4) -> DataFrame:
    """Compute and replace the eight tables; return (table_name, row_count) of what was written.

    Six tables depend only on the inputs and are written concurrently (their
    jobs share the cluster instead of queueing); the top-ten table and the
    correlations are then derived from the stored ``arrest_rates`` and
    ``violence_analysis`` tables.
    """
    incidents, arrests = data["incidents"], data["arrests"]
    violence, offenders, stations = data["violence"], data["offenders"], data["stations"]
    placed = offender_ops.offenders_with_district(offenders, offender_ops.block_districts(incidents))
    offender_counts = offender_ops.offenders_by_district(placed).persist()

    _write_all({
        "crime_trends": lambda: trend_ops.crime_trends(incidents),
        "arrest_rates": lambda: arrest_ops.arrest_rates(incidents, arrests),
        "violence_analysis": lambda: violence_ops.violence_summary(violence),
        "top_violent_communities": lambda: violence_ops.top_violent_communities(
            violence_ops.violence_by_community(violence)),
        "sex_offender_density": lambda: offender_ops.sex_offender_density(offender_counts, stations),
        "hotspots": lambda: hotspot_ops.hotspot_sample(hotspot_ops.hotspot_clusters(incidents)),
    }, store, concurrent)

    stored_rates = read_result(spark, "arrest_rates", store)
    by_type = arrest_ops.with_rate(arrest_ops.rollup_counts(stored_rates, ["primary_type"]))
    rates_by_district = arrest_ops.with_rate(arrest_ops.rollup_counts(stored_rates, ["district"]), None)
    violence_by_district = read_result(spark, "violence_analysis", store).groupBy("district").agg(
        F.sum("total_incidents").cast("bigint").alias("violence_count"))
    arrest_violence = corr_ops.correlation(
        corr_ops.arrest_violence_pairs(rates_by_district, violence_by_district), "arrest_rate", "violence_count")
    offender_crime = corr_ops.correlation(
        corr_ops.offender_crime_pairs(offender_counts, trend_ops.incidents_by_district(incidents)),
        "offender_count", "crime_count")
    _write_all({
        "top_10_arrest_rates": lambda: arrest_ops.top_arrest_rates(by_type),
        "correlations": lambda: corr_ops.correlations(arrest_violence, offender_crime),
    }, store, concurrent)
    offender_counts.unpersist()

    counts = [read_result(spark, name, store).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in REPORT_TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def run_batch_reports(spark: SparkSession, data_dir: str, store: Store) -> DataFrame:
    """Load the five inputs with their fixed schemas and replace the eight tables."""
    configure_session(spark)
    return build_and_store_reports(spark, tables.load_datasets(spark, data_dir, register=False), store)


def batch_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly batch into a fresh folder below the shared root."""
    return run_batch_reports(spark, data_dir, Store(folder=new_run_dir(spark, "batch_reports")))


# DuckDB statement stating the row count of each stored table.
BATCH_REPORTS_SQL = f"""
SELECT 'crime_trends' AS table_name, count(*) AS row_count FROM ({trend_ops.CRIME_TRENDS_SQL})
UNION ALL SELECT 'arrest_rates', count(*) FROM ({arrest_ops.ARREST_RATES_SQL})
UNION ALL SELECT 'top_10_arrest_rates', count(*) FROM ({arrest_ops.TOP_ARREST_RATES_SQL})
UNION ALL SELECT 'violence_analysis', count(*) FROM ({violence_ops.VIOLENCE_ANALYSIS_SQL})
UNION ALL SELECT 'top_violent_communities', count(*) FROM ({violence_ops.TOP_VIOLENT_COMMUNITIES_SQL})
UNION ALL SELECT 'sex_offender_density', count(*) FROM ({offender_ops.SEX_OFFENDER_DENSITY_SQL})
UNION ALL SELECT 'hotspots', least(100, count(*)) FROM ({hotspot_ops.LOCATED_INCIDENTS_SQL})
UNION ALL SELECT 'correlations', count(*) FROM ({corr_ops.CORRELATIONS_SQL})
"""
