"""Stage feed pages as they arrive, without waiting for the outcome of the pull they belong to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.json_text import as_text
from blotter.plans.models import STAGING_SQL, stage
from blotter.sources.inputs import INCIDENT_FIELDS
from blotter.sources.pages import explode_records, is_usable, with_fields
from blotter.streaming.runner import start_append_stream
from blotter.warehouse import TableSpec, Warehouse

STAGED_RECORDS = TableSpec("live.staged_records")
UNUSABLE_PAGES = TableSpec("audit.unusable_pages")


def maintain_staged_records(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Append records from usable pages to the staging table, and quarantine unusable pages unchanged."""
    lineage_columns = ["page_id", "record_no", "dataset_id"]
    records_df = with_fields(
        explode_records(
            pages.filter(is_usable()).select("page_id", "dataset_id", "body")
        )
    )
    raw_df = records_df.select(
        *lineage_columns,
        *(as_text(F.col("fields")[name]).alias(name) for name in INCIDENT_FIELDS)
    )
    unusable_df = pages.filter(~is_usable())
    return [
        start_append_stream(
            stage(raw_df, lineage_columns).select(*lineage_columns, *STAGING_SQL),
            warehouse.table(STAGED_RECORDS),
            every,
        ),
        start_append_stream(unusable_df, warehouse.table(UNUSABLE_PAGES), every),
    ]
