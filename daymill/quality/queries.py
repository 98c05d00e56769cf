"""Entry points for running the data quality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from daymill.plans.late_trips import apply_trip_corrections
from daymill.plans.mart import build_mart_from_signals
from daymill.plans.warehouse import Sources, Warehouse
from daymill.quality import reconcile, trip_faults
from daymill.quality.profile import profile_columns
from daymill.sources.inputs import ADDRESS_FIELDS, read_input


def trip_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report null counts, distinct counts and string lengths for each column of the trips table."""
    return profile_columns(read_input(spark, sf_dir, "trips", spread=True))


def trip_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips per day with duplicate ids, null or unknown stations, and invalid durations."""
    return trip_faults.count_daily_quality_issues(
        read_input(spark, sf_dir, "trips"), read_input(spark, sf_dir, "stations")
    )


def daily_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily trip counts, flagging large deviations from the same weekday in recent weeks."""
    return trip_faults.detect_volume_anomalies(read_input(spark, sf_dir, "trips"))


def fact_staleness_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find station-day rows in the fact table that are stale because of late-arriving trips."""
    return reconcile.find_stale_station_days(
        read_input(spark, sf_dir, "trips"), read_input(spark, sf_dir, "late_trips")
    )


def dimension_join_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which stations the dimension join drops or duplicates and how many trips are affected."""
    sources = Sources.from_folder(spark, sf_dir)
    return reconcile.audit_dimension_join(
        sources.stations, sources.regions, sources.trips
    )


def signal_gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report days with trips but no marker, days with a marker but no trips, and each marker's delay."""
    return reconcile.find_signal_gaps(
        read_input(spark, sf_dir, "trips"), read_input(spark, sf_dir, "signal_objects")
    )


def contacts_index_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contacts that are missing from the search index, exist only in the index or have mismatched counts."""
    contacts = read_input(spark, sf_dir, "contacts")
    users = read_input(spark, sf_dir, "user_docs")
    return reconcile.detect_index_drift(contacts, users, ADDRESS_FIELDS)
