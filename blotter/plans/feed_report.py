"""Build the yearly report for each dataset from recorded feed pages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from blotter.operators.checks import passed, run_checks, unique
from blotter.plans.build import build_star, read_marts
from blotter.plans.ingest import load_feed
from blotter.plans.layout import RAW
from blotter.plans.models import stage
from blotter.plans.reports import read_yearly_totals, yearly_report, yearly_totals
from blotter.sources.calendar import make_calendar
from blotter.warehouse import Warehouse

log = logging.getLogger(__name__)

_DATASET_KEY = ["dataset_id"]


def build_feed_report(
    warehouse: Warehouse,
    pages: DataFrame | None,
    years: range,
    limit: int,
    datasets: Sequence[str] | None = None,
) -> DataFrame:
    """Load the pages, build one star schema for all datasets, and return the yearly report for each.

    The raw table is committed before the build starts. Pass ``pages=None`` to resume an interrupted build from there.
    """
    if pages is not None:
        load_feed(warehouse, pages, datasets)
    build_star(warehouse, make_calendar(warehouse.spark), carry=_DATASET_KEY)

    uniqueness_checks = [
        unique("dim_location", "location_key"),
        unique("dim_offense", "offense_key"),
    ]
    if passed(run_checks(uniqueness_checks, read_marts(warehouse))):
        totals = read_yearly_totals(warehouse, years, _DATASET_KEY)
    else:
        log.warning(
            "surrogate keys collide, so the star would count incidents twice; reporting from staging"
        )
        totals = yearly_totals(
            stage(warehouse.read(RAW), _DATASET_KEY), years, _DATASET_KEY
        )
    return yearly_report(totals, limit, _DATASET_KEY).select(
        *_DATASET_KEY, "position", "year", "offense_category", "incidents"
    )
