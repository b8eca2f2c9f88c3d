"""SCD Type 2 histories of offenses and incidents, and point-in-time queries on them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.history import get_versions_as_of
from blotter.plans import snapshots
from blotter.plans.layout import DELIVERED_HISTORY, INCIDENT_HISTORY, OFFENSE_HISTORY
from blotter.queries.common import read_changes, read_downloads, read_staged
from blotter.scratch import materialize
from blotter.warehouse import Warehouse

_AS_OF_TIME = datetime(2023, 6, 15)
_SCD_METADATA_COLUMNS = ("scd_id", "updated_at")


def _build_offense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.backfill_offense_history(*read_downloads(spark, data_dir)).drop(
        *_SCD_METADATA_COLUMNS
    )


def offense_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every extract and return the stored category history of each description."""
    warehouse = Warehouse.temporary(spark)
    snapshots.replay_offense_snapshots(warehouse, *read_downloads(spark, data_dir))
    return warehouse.read(OFFENSE_HISTORY)


def offense_history_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's classification as of 15 June 2023."""
    return get_versions_as_of(_build_offense_history(spark, data_dir), _AS_OF_TIME)


def offense_history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current classification of every description in the history."""
    return snapshots.get_current_classification(_build_offense_history(spark, data_dir))


def offense_reclassification_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each reclassified description, oldest first."""
    return snapshots.get_reclassification_timeline(
        _build_offense_history(spark, data_dir)
    )


def incidents_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident with its description's category as of the offense time."""
    incidents = read_staged(spark, data_dir, "row_id")
    incidents = incidents.select(
        "row_id", "incident_id", "offense_description", "offense_datetime"
    )
    return snapshots.add_categories_as_of(
        incidents, materialize(_build_offense_history(spark, data_dir), "history")
    )


def restated_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per year by their category as of 15 June 2023 and their current category."""
    return snapshots.compute_restated_counts(
        read_staged(spark, data_dir),
        _build_offense_history(spark, data_dir),
        _AS_OF_TIME,
    )


def offense_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that map to multiple categories in the main feed."""
    return snapshots.find_mapping_conflicts(read_staged(spark, data_dir))


def extract_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive extracts."""
    return snapshots.capture_changes(*read_downloads(spark, data_dir))


def incident_history_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the incident history table by comparing consecutive extracts."""
    warehouse = Warehouse.temporary(spark)
    snapshots.replay_incident_snapshots(warehouse, *read_downloads(spark, data_dir))
    return warehouse.read(INCIDENT_HISTORY).drop(*_SCD_METADATA_COLUMNS)


def incident_history_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the incident history table from the change batches, versioned by update timestamp."""
    warehouse = Warehouse.temporary(spark)
    snapshots.snapshot_deliveries(warehouse, read_changes(spark, data_dir))
    return warehouse.read(DELIVERED_HISTORY).drop(*_SCD_METADATA_COLUMNS)
