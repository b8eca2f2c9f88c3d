"""A star schema with append-only dimensions and an incrementally loaded fact table.

Rebuilding dimensions from each download drops reclassified and withdrawn values, which orphans older fact rows.
To avoid this, dimension rows are never updated or deleted here.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.dimensions import Dimension
from blotter.operators.grouping import latest_per_key
from blotter.operators.joins import null_safe_join
from blotter.operators.merge import insert
from blotter.plans.fact_loads import (
    FACT_KEY,
    create_fact_if_absent,
    upsert_fact_batch,
    select_incremental_rows,
)
from blotter.plans.layout import DIM_LOCATION, DIM_OFFENSE, FACT
from blotter.plans.models import LOCATION, OFFENSE, build_fact_rows, stage, with_row_id
from blotter.plans.quality import enforce_referential_integrity
from blotter.plans.runs import Run, list_downloads
from blotter.scratch import materialize, scratch_scope
from blotter.session import run_concurrently
from blotter.warehouse import Warehouse

_DIMENSION_TABLES = {LOCATION: DIM_LOCATION, OFFENSE: DIM_OFFENSE}
_NATURAL_KEYS = (*LOCATION.natural_key, *OFFENSE.natural_key)


def load_star(warehouse: Warehouse, download: DataFrame, run: Run) -> None:
    """Insert new locations and offenses from the deduplicated recent rows, upsert the facts, and check foreign keys.

    Dimensions are written first, so an interrupted run never leaves orphaned fact rows. Retries are idempotent.
    """
    fact = warehouse.table(FACT)
    if not run.is_applied_to(fact):
        rows_to_load, cutoff = select_incremental_rows(fact, download)
        batch = build_fact_rows(
            stage(with_row_id(rows_to_load), ["row_id"]), ["row_id", *_NATURAL_KEYS]
        )
        with scratch_scope(warehouse.spark):
            batch = materialize(batch, "offered")
            latest_rows = latest_per_key(
                batch.dropna(subset=FACT_KEY), FACT_KEY, ["row_id"]
            )
            load_dimension = partial(
                _insert_new_dimension_rows, warehouse, latest_rows, run.run_id
            )
            run_concurrently(
                warehouse.spark,
                *(
                    partial(load_dimension, dimension)
                    for dimension in _DIMENSION_TABLES
                ),
            )
            upsert_fact_batch(fact, batch.drop(*_NATURAL_KEYS), cutoff, run.marks)
    if run.is_latest_in(fact):
        enforce_referential_integrity(warehouse)


def _insert_new_dimension_rows(
    warehouse: Warehouse, rows: DataFrame, run_id: int | None, dimension: Dimension
) -> None:
    table = warehouse.table(_DIMENSION_TABLES[dimension])
    dimension_rows = dimension.build(rows)
    if table.exists:
        dimension_rows = null_safe_join(
            dimension_rows, table.read(), dimension.natural_key, "left_anti"
        )
    insert(table, dimension_rows.withColumn("first_run_id", F.lit(run_id).cast("long")))


def replay_star_loads(
    warehouse: Warehouse, extracts: DataFrame, run_log: DataFrame
) -> None:
    """Load every logged download in chronological order. Create empty tables if all downloads so far were empty."""
    for run, download in list_downloads(extracts, run_log):
        load_star(warehouse, download, run)
    for dimension, spec in _DIMENSION_TABLES.items():
        if not warehouse.table(spec).exists:
            _insert_new_dimension_rows(
                warehouse, stage(extracts.limit(0)), None, dimension
            )
    create_fact_if_absent(warehouse, extracts)


def count_dimension_usage(warehouse: Warehouse) -> DataFrame:
    """Return each row of both dimensions with the run that inserted it and the number of fact rows referencing it."""
    usage_dfs = []
    for dimension, spec in _DIMENSION_TABLES.items():
        fact_counts = warehouse.read(FACT).groupBy(dimension.key_name).count()
        values = [*map(F.col, dimension.natural_key), F.lit(None).cast("string")][:3]
        usage_dfs.append(
            warehouse.read(spec)
            .join(fact_counts, dimension.key_name, "left")
            .select(
                F.lit(dimension.name).alias("dimension"),
                F.col(dimension.key_name).alias("surrogate_key"),
                *(
                    value.alias(f"value_{index}")
                    for index, value in enumerate(values, 1)
                ),
                "first_run_id",
                F.zeroifnull("count").alias("fact_rows"),
            )
        )
    return reduce(DataFrame.union, usage_dfs)
