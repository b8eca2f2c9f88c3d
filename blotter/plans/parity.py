"""Parity checks between two warehouses built from the same source data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.compare import differing_rows
from blotter.plans.layout import FACT
from blotter.plans.models import FACT_COLUMNS
from blotter.plans.reports import read_yearly_totals
from blotter.session import run_concurrently
from blotter.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParityResult:
    """Fact row counts, both warehouses' yearly totals with a ``matches`` column, and the mismatched fact rows."""

    source_fact_rows: int
    target_fact_rows: int
    totals: DataFrame
    differing_facts: DataFrame


def compare_targets(source: Warehouse, target: Warehouse, years: range) -> ParityResult:
    """Compare the fact row counts, yearly totals and fact rows of two warehouses."""
    source_fact, target_fact = (
        warehouse.read(FACT).select(*FACT_COLUMNS) for warehouse in (source, target)
    )
    source_count, target_count = run_concurrently(
        source.spark, source_fact.count, target_fact.count
    )
    level = logging.INFO if source_count == target_count else logging.WARNING
    log.log(
        level,
        "the fact has %d rows in %s and %d in %s",
        source_count,
        source.root,
        target_count,
        target.root,
    )

    source_totals = read_yearly_totals(source, years).withColumnRenamed(
        "incidents", "source_incidents"
    )
    target_totals = read_yearly_totals(target, years).withColumnRenamed(
        "incidents", "target_incidents"
    )
    totals = source_totals.join(
        target_totals, ["year", "offense_category"], "full"
    ).fillna(0, ["source_incidents", "target_incidents"])
    totals = totals.withColumn("matches", F.expr("source_incidents = target_incidents"))
    return ParityResult(
        source_count, target_count, totals, differing_rows(source_fact, target_fact)
    )
