"""One-off star schema migrations: surrogate key migration and schema evolution dry runs."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from blotter.functions.keys import LEGACY_KEY_FORMAT
from blotter.functions.literals import create_literal_df
from blotter.operators.compare import differing_rows
from blotter.operators.dimensions import Dimension
from blotter.operators.joins import null_safe_join
from blotter.operators.merge import replace_keys
from blotter.operators.schema_changes import (
    SchemaChangeError,
    SchemaPolicy,
    conform_to_schema,
    evolve_schema,
)
from blotter.plans.build import get_dimension_write_jobs
from blotter.plans.layout import DIM_LOCATION, DIM_OFFENSE, FACT, KEY_CROSSWALK
from blotter.plans.models import (
    LOCATION,
    OFFENSE,
    build_fact_rows,
    build_fact_rows_by_lookup,
    stage,
)
from blotter.plans.quality import enforce_referential_integrity
from blotter.scratch import materialize, materialize_with_metrics, new_scratch_location
from blotter.session import run_concurrently
from blotter.warehouse import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

_DIMENSION_TABLES = {LOCATION: DIM_LOCATION, OFFENSE: DIM_OFFENSE}
_OUTCOME_SCHEMA = "policy string, column_name string, refused boolean, table_rows bigint, filled_rows bigint"


class AmbiguousKeyError(ValueError):
    """Raised when stored fact rows cannot be mapped to their current keys. A full rebuild is required."""


def build_with_legacy_keys(warehouse: Warehouse, raw: DataFrame) -> None:
    """Write both dimensions with legacy keys, then build the fact table by looking up keys in the stored dimensions."""
    run_concurrently(
        warehouse.spark, *get_dimension_write_jobs(warehouse, raw, LEGACY_KEY_FORMAT)
    )
    locations = warehouse.read(DIM_LOCATION)
    offenses = warehouse.read(DIM_OFFENSE)
    warehouse.table(FACT).replace(
        build_fact_rows_by_lookup(stage(raw), locations, offenses)
    )


def migrate_keys(warehouse: Warehouse, raw: DataFrame) -> None:
    """Write the crosswalk, rewrite the fact and dimension tables with current keys, and check referential integrity.

    The dimensions hold the old keys, so they are rewritten last to make an interrupted migration safe to retry.
    """
    fact = warehouse.table(FACT)
    if "keys_migrated" not in fact.marks:
        enforce_referential_integrity(warehouse)
        remapped_fact = _remap_fact_keys(warehouse, fact.read(), raw)
        warehouse.table(KEY_CROSSWALK).replace(_build_crosswalk(remapped_fact))
        fact.rewrite(
            remapped_fact.select(fact.schema.names), marks={"keys_migrated": True}
        )

    def rekey_dimension(dimension: Dimension, spec: TableSpec) -> None:
        table = warehouse.table(spec)
        table.replace(table.read().withColumn(dimension.key_name, dimension.key()))

    run_concurrently(
        warehouse.spark,
        *(partial(rekey_dimension, *pair) for pair in _DIMENSION_TABLES.items()),
    )
    enforce_referential_integrity(warehouse)


def _remap_fact_keys(
    warehouse: Warehouse, fact: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the fact rows with current surrogate keys, keeping the stored keys as ``old_<key>``.

    A legacy key shared by several natural keys maps to several new keys, which the fact table alone cannot
    disambiguate. Only the rows affected by such collisions are rebuilt from ``raw``.
    """
    staged = stage(raw)
    ambiguous_count = 0
    for dimension, spec in _DIMENSION_TABLES.items():
        key, old_key = dimension.key_name, f"old_{dimension.key_name}"
        key_pairs = warehouse.read(spec).select(
            F.col(key).alias(old_key), dimension.key()
        )
        key_mapping = key_pairs.groupBy(old_key).agg(
            F.when(F.min(key) == F.max(key), F.min(key)).alias(key)
        )
        key_mapping, metrics = materialize_with_metrics(
            key_mapping, "successors", several=F.count_if(F.isnull(key))
        )
        ambiguous_count += metrics["several"]
        fact = null_safe_join(
            fact.withColumnRenamed(key, old_key), key_mapping, [old_key]
        )
        staged = null_safe_join(
            staged.withColumn(old_key, dimension.key(LEGACY_KEY_FORMAT)),
            key_mapping,
            [old_key],
        )
    if not ambiguous_count:
        return fact

    keys = [dimension.key_name for dimension in _DIMENSION_TABLES]
    is_ambiguous = reduce(or_, map(F.isnull, keys))
    rebuilt = build_fact_rows(
        staged.filter(is_ambiguous).drop(*keys), [f"old_{key}" for key in keys]
    )
    comparable = rebuilt.drop(*keys)
    if set(fact.columns) != set(rebuilt.columns) or differing_rows(
        comparable, fact.filter(is_ambiguous).drop(*keys)
    ).take(1):
        raise AmbiguousKeyError(
            "some fact rows have an ambiguous key, and the raw table no longer reproduces them"
        )
    return fact.filter(~is_ambiguous).unionByName(rebuilt)


def _build_crosswalk(remapped_fact: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{dim.name}', old_{dim.key_name}, {dim.key_name}" for dim in _DIMENSION_TABLES
    )
    keys = remapped_fact.selectExpr(
        f"stack({len(_DIMENSION_TABLES)}, {stack_args}) AS (dimension, old_key, new_key)"
    )
    return keys.groupBy(keys.columns).agg(F.count("*").alias("fact_rows"))


def compare_schema_policies(
    warehouse: Warehouse, stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into a copy of ``stored`` under each schema policy to compare the resulting data loss.

    Both inputs must be unique on ``key``. Results are written to the ``rehearsal.<policy>`` tables. Returns the
    non-null count of each column in those tables, and whether the policy rejected the batch (``refused``).

    Policies that accept the batch differ only in which columns they keep, so the merge runs once, under the
    policy that keeps every column, and the other tables are derived from that result.
    """
    spark = warehouse.spark
    original_path = new_scratch_location(spark, "original")
    original_counts, batch = run_concurrently(
        spark,
        lambda: _write_with_counts(
            stored, lambda rows: rows.write.parquet(original_path)
        ),
        lambda: materialize(batch, "batch"),
    )
    tables = {
        policy: warehouse.table(TableSpec(f"rehearsal.{policy}"))
        for policy in SchemaPolicy
    }
    for table in tables.values():
        table.adopt(original_path, stored.schema)
    superset_table = tables[SchemaPolicy.APPEND_NEW_COLUMNS]
    replace_keys(
        superset_table,
        batch.select(*key),
        batch,
        on_schema_change=SchemaPolicy.APPEND_NEW_COLUMNS,
    )
    merged = superset_table.read()

    def evaluate_policy(policy: SchemaPolicy, table: Table) -> list[dict]:
        try:
            schema = evolve_schema(table.schema, batch.schema, policy)
        except SchemaChangeError as error:
            log.warning("%s is unchanged: %s", table.name, error)
            return _build_outcome_rows(policy, table, original_counts, refused=True)
        if table is superset_table:
            return _build_outcome_rows(
                policy,
                table,
                merged.agg(_row_and_non_null_counts(merged)).first()["counts"],
            )
        return _build_outcome_rows(
            policy,
            table,
            _write_with_counts(conform_to_schema(merged, schema), table.rewrite),
        )

    outcomes = run_concurrently(
        spark, *(partial(evaluate_policy, *pair) for pair in tables.items())
    )
    return create_literal_df(
        spark, [entry for outcome in outcomes for entry in outcome], _OUTCOME_SCHEMA
    )


def _row_and_non_null_counts(rows: DataFrame) -> Column:
    """Return an aggregate array expression: the total row count, followed by each column's non-null count."""
    return F.array(F.count("*"), *map(F.count, rows.columns)).alias("counts")


def _write_with_counts(
    rows: DataFrame, write_fn: Callable[[DataFrame], object]
) -> list[int]:
    """Write ``rows`` with ``write_fn`` and collect `_row_and_non_null_counts` in the same pass."""
    observation = Observation()
    write_fn(rows.observe(observation, _row_and_non_null_counts(rows)))
    return list(observation.get["counts"])


def _build_outcome_rows(
    policy: SchemaPolicy, table: Table, counts: Sequence[int], refused: bool = False
) -> list[dict]:
    row_count, *non_null_counts = counts
    base_row = {"policy": policy.value, "refused": refused, "table_rows": row_count}
    return [
        base_row | {"column_name": name, "filled_rows": n}
        for name, n in zip(table.schema.names, non_null_counts)
    ]
