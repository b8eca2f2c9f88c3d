"""Table definitions for the incident warehouse, grouped by layer."""

from blotter.functions.dates import month_key_sql
from blotter.operators.history import OPEN_CLOSED_PARTITIONING
from blotter.sources.calendar import CALENDAR_YEARS
from blotter.warehouse import Partitioning, TableSpec

# Overflow partitions for months outside the calendar range, so that mistyped years don't create many tiny partitions.
BEFORE_CALENDAR = CALENDAR_YEARS[0] * 100
AFTER_CALENDAR = (CALENDAR_YEARS[-1] + 1) * 100


def partition_by_month(timestamp_col: str) -> Partitioning:
    """Return a monthly (YYYYMM) partitioning on ``timestamp_col``. Out-of-range months go to overflow partitions."""
    clamped_month = f"least(greatest({month_key_sql(timestamp_col)}, {BEFORE_CALENDAR}), {AFTER_CALENDAR})"
    return Partitioning(
        "month_key", f"if({timestamp_col} IS NULL, NULL, {clamped_month})"
    )


def partition_of_month(month: int) -> int:
    """Return the partition value that `partition_by_month` assigns to a YYYYMM month."""
    return min(max(month, BEFORE_CALENDAR), AFTER_CALENDAR)


OFFENSE_MONTH = partition_by_month("offense_datetime")

RAW = TableSpec("raw.incidents")
# Multi-dataset layout of the raw table. Reloading a dataset rewrites only the datasets in its bucket.
RAW_BY_DATASET = TableSpec(
    RAW.name, Partitioning("dataset_bucket", "int(pmod(xxhash64(dataset_id), 1024))")
)
RAW_TYPED = TableSpec("raw.incidents_typed")

STAGING_VIEW = "staging.incidents"

DIM_DATE = TableSpec("marts.dim_date")
DIM_LOCATION = TableSpec("marts.dim_location")
DIM_OFFENSE = TableSpec("marts.dim_offense")
FACT = TableSpec("marts.fct_incidents", OFFENSE_MONTH)
KEY_CROSSWALK = TableSpec("marts.key_crosswalk")

OFFENSE_HISTORY = TableSpec("snapshots.offense_categories", OPEN_CLOSED_PARTITIONING)
INCIDENT_HISTORY = TableSpec("snapshots.incidents", OPEN_CLOSED_PARTITIONING)
DELIVERED_HISTORY = TableSpec("snapshots.delivered_incidents", OPEN_CLOSED_PARTITIONING)

BUILD_LOG = TableSpec("audit.builds")
LOAD_LOG = TableSpec("audit.loads")
PULL_LOG = TableSpec("audit.pulls")
REJECTED_ROWS = TableSpec("audit.rejected_incidents")
QUARANTINE = TableSpec("audit.quarantined_incidents")
