"""Batch jobs over a data folder.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected.  They are the units the nightly
report job stores and the dashboard reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.operators import arrests as arrest_ops
from beatline.operators import cases
from beatline.operators import charges
from beatline.operators import correlation as corr_ops
from beatline.operators import linkage
from beatline.operators import offenders as offender_ops
from beatline.operators import trends as trend_ops
from beatline.operators import violence as violence_ops
from beatline.session import configure_session
from beatline.sources import tables


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return tables.read_incidents(spark, data_dir)


# --- time trends -----------------------------------------------------------

def crime_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per (year, month, weekday, hour) of their parsed occurrence time."""
    return trend_ops.crime_trends(_incidents(spark, data_dir))


def incident_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident row with its parsed occurrence time and calendar parts."""
    return trend_ops.incident_calendar(_incidents(spark, data_dir))


def monthly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard line chart: crimes per calendar month over all years."""
    return trend_ops.monthly_totals(crime_trends_job(spark, data_dir))


def incidents_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per district text."""
    return trend_ops.incidents_by_district(_incidents(spark, data_dir))


# --- arrests ---------------------------------------------------------------

def incidents_with_arrests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents left-matched to arrest records by case number."""
    return arrest_ops.incidents_with_arrests(_incidents(spark, data_dir), tables.read_arrests(spark, data_dir))


def arrest_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest counts and rate per crime type, district and race."""
    return arrest_ops.arrest_rates(_incidents(spark, data_dir), tables.read_arrests(spark, data_dir))


def arrest_rate_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest counts and rounded rate per crime type."""
    return arrest_ops.arrest_rate_by_type(_incidents(spark, data_dir), tables.read_arrests(spark, data_dir))


def top_arrest_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten crime types with the highest rounded arrest rate."""
    return arrest_ops.top_arrest_rates(arrest_rate_by_type_job(spark, data_dir))


def arrest_rate_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard bar chart rows from the top-ten arrest-rate table."""
    return arrest_ops.arrest_rate_chart(top_arrest_rates_job(spark, data_dir))


def arrest_rate_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded arrest rate per district."""
    return arrest_ops.arrest_rate_by_district(_incidents(spark, data_dir), tables.read_arrests(spark, data_dir))


# --- violence --------------------------------------------------------------

def violence_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homicides, shootings and gunshot share per month and district."""
    configure_session(spark)
    return violence_ops.violence_summary(tables.read_violence(spark, data_dir))


def violence_by_community_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violence records per community area."""
    configure_session(spark)
    return violence_ops.violence_by_community(tables.read_violence(spark, data_dir))


def top_violent_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten community areas with most violence records."""
    return violence_ops.top_violent_communities(violence_by_community_job(spark, data_dir))


def violence_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violence records per district."""
    configure_session(spark)
    return violence_ops.violence_by_district(tables.read_violence(spark, data_dir))


# --- offender registry -----------------------------------------------------

def block_districts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One district per street block, from the incidents on it."""
    return offender_ops.block_districts(_incidents(spark, data_dir))


def registry_linkage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entries grouped by person, though names or details are written differently."""
    configure_session(spark)
    return linkage.link_registry(tables.read_offenders(spark, data_dir))


def offenders_with_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entries placed in a district through their home block."""
    incidents = _incidents(spark, data_dir)
    return offender_ops.offenders_with_district(tables.read_offenders(spark, data_dir),
                                                offender_ops.block_districts(incidents))


def priority_offenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entries whose victim was a minor."""
    return offender_ops.priority_offenders(offenders_with_district_job(spark, data_dir))


def offenders_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entries per district."""
    return offender_ops.offenders_by_district(offenders_with_district_job(spark, data_dir))


def sex_offender_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entries per station district with the station's name and address."""
    return offender_ops.sex_offender_density(offenders_by_district_job(spark, data_dir),
                                             tables.read_stations(spark, data_dir))


# --- cross-dataset ---------------------------------------------------------

def _measures(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return corr_ops.district_measures(_incidents(spark, data_dir), tables.read_arrests(spark, data_dir),
                                      tables.read_violence(spark, data_dir),
                                      tables.read_offenders(spark, data_dir))


def arrest_violence_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts with both an arrest rate and a violence count."""
    m = _measures(spark, data_dir)
    return corr_ops.arrest_violence_pairs(m["rates"], m["violence"])


def offender_crime_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts with both a registry count and an incident count."""
    m = _measures(spark, data_dir)
    return corr_ops.offender_crime_pairs(m["offenders"], m["crimes"])


def corr_arrest_violence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of district arrest rate and violence count."""
    return corr_ops.correlation(arrest_violence_pairs_job(spark, data_dir), "arrest_rate", "violence_count")


def corr_offender_crime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of district registry count and incident count."""
    return corr_ops.correlation(offender_crime_pairs_job(spark, data_dir), "offender_count", "crime_count")


def correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored two-row correlations table."""
    m = _measures(spark, data_dir)
    return corr_ops.correlations(
        corr_ops.correlation(corr_ops.arrest_violence_pairs(m["rates"], m["violence"]),
                             "arrest_rate", "violence_count"),
        corr_ops.correlation(corr_ops.offender_crime_pairs(m["offenders"], m["crimes"]),
                             "offender_count", "crime_count"))


def district_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per station district."""
    return corr_ops.district_scorecard(tables.read_stations(spark, data_dir), _measures(spark, data_dir))


def load_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the five inputs to their schemas, register them as views, and count their rows."""
    configure_session(spark)
    return tables.dataset_row_counts(tables.load_datasets(spark, data_dir, register=True))


def case_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One file per case number from the crime, arrest and violence records."""
    return cases.case_files(tables.read_incidents(spark, data_dir), tables.read_arrests(spark, data_dir),
                            tables.read_violence(spark, data_dir))


def violence_clearance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of homicide and shooting cases per district that led to an arrest."""
    return cases.violence_clearance(tables.read_violence(spark, data_dir), tables.read_arrests(spark, data_dir))


def charges_by_crime_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which charges the arrests for each type of crime lead to, and how often as a felony."""
    configure_session(spark)
    return charges.charges_by_crime_type(tables.read_incidents(spark, data_dir), tables.read_arrests(spark, data_dir))
