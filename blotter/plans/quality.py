"""Data quality checks for the warehouse, and audits for diagnosing their failures."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import elapsed, to_microseconds
from blotter.functions.geo import is_valid_coordinate
from blotter.functions.literals import column_named
from blotter.operators import checks
from blotter.operators.checks import Check, CheckResult, RelationshipCheck, RowCheck
from blotter.operators.joins import null_safe_join, bloom_filter_by_keys
from blotter.plans.layout import DIM_LOCATION, DIM_OFFENSE, FACT, QUARANTINE
from blotter.plans.models import (
    LOCATION,
    OFFENSE,
    STAGING_SQL,
    build_fact_rows,
    stage,
    with_row_id,
)
from blotter.scratch import materialize
from blotter.session import run_concurrently
from blotter.sources.inputs import INCIDENT_FIELDS
from blotter.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "date_key": "dim_date",
    "location_key": "dim_location",
    "offense_key": "dim_offense",
}


class ChecksFailedError(RuntimeError):
    """Raised when data quality checks required by a job fail."""

    def __init__(self, results: Sequence[CheckResult]):
        super().__init__(
            "; ".join(str(result) for result in results if result.status == "fail")
        )
        self.results = results


def staging_checks(today: date | None = None) -> list[Check]:
    """Return the four staging checks that gate all downstream models."""
    return [
        checks.not_null("staging", "incident_id"),
        checks.unique("staging", "incident_id"),
        checks.not_null("staging", "offense_date"),
        checks.not_future("staging", "offense_date", today),
    ]


def foreign_key_checks(
    keys: Sequence[str] = tuple(FOREIGN_KEYS),
) -> list[RelationshipCheck]:
    """Return referential integrity checks for the given foreign keys of the fact table."""
    return [checks.relationship("fact", key, FOREIGN_KEYS[key]) for key in keys]


def mart_checks() -> list[Check]:
    """Return the sixteen checks on the star schema."""
    primary_keys = {relation: key for key, relation in FOREIGN_KEYS.items()} | {
        "fact": "incident_id"
    }
    return [
        *(
            check(relation, key)
            for relation, key in primary_keys.items()
            for check in (checks.not_null, checks.unique)
        ),
        checks.not_null("dim_date", "full_date"),
        *(
            checks.not_null("fact", column)
            for column in (*FOREIGN_KEYS, "incident_count")
        ),
        *foreign_key_checks(),
    ]


def declared_checks(today: date | None = None) -> list[Check]:
    """Return all twenty staging and mart checks."""
    return staging_checks(today) + mart_checks()


def plausibility_rules() -> list[RowCheck]:
    """Return custom row-level checks for staged rows that include ``published_at``."""
    return [
        checks.row_check(
            "staging",
            "half_coordinates",
            F.col("latitude").isNull() != F.col("longitude").isNull(),
            "warn",
        ),
        checks.row_check("staging", "coordinates_out_of_range", ~is_valid_coordinate()),
        checks.row_check(
            "staging",
            "published_before_offense",
            F.col("published_at") < F.col("offense_datetime"),
        ),
    ]


def enforce_checks(
    required_checks: Sequence[Check], relations: checks.Relations
) -> None:
    """Run checks, and raise `ChecksFailedError` if any error-severity check fails."""
    results = checks.run_checks(required_checks, relations)
    if not checks.passed(results):
        raise ChecksFailedError(results)


def enforce_referential_integrity(warehouse: Warehouse) -> None:
    """Raise `ChecksFailedError` unless every stored fact row has matching location and offense dimension rows."""
    table_specs = {
        "fact": FACT,
        "dim_location": DIM_LOCATION,
        "dim_offense": DIM_OFFENSE,
    }
    relations = {name: warehouse.read(spec) for name, spec in table_specs.items()}
    enforce_checks(foreign_key_checks([LOCATION.key_name, OFFENSE.key_name]), relations)


def find_duplicate_ids(staged: DataFrame) -> DataFrame:
    """Return ids that fail the uniqueness check. If ``source_records`` is 1, overlapping pages are the only cause.

    All ids are shuffled once. Distinct source records are counted only for the few duplicated ids.
    """
    with_id = staged.dropna(subset="incident_id")
    duplicate_ids = (
        checks.unique("staging", "incident_id")
        .violations({"staging": with_id})
        .select("incident_id")
    )
    records = (
        bloom_filter_by_keys(with_id, duplicate_ids)
        .groupBy("incident_id", "row_id")
        .count()
    )
    id_counts = records.groupBy("incident_id").agg(
        F.sum("count").alias("occurrences"), F.count("*").alias("source_records")
    )
    return id_counts.filter(F.col("occurrences") > 1)


def publish_with_quarantine(
    warehouse: Warehouse, raw: DataFrame, today: date | None = None
) -> DataFrame:
    """Publish a fact table that passes the staging checks, quarantining invalid records instead of failing the load.

    Returns the deduplicated raw records, each with its number of ``copies`` and its ``outcome``: null_id, null_date,
    future_date, superseded (a later valid record has the same id) or published.
    """
    validated = materialize(_validate_records(with_row_id(raw), today), "judged")
    is_published = F.col("outcome") == "published"
    published = stage(validated.filter(is_published))
    enforce_checks(staging_checks(today), {"staging": published})
    published_count, quarantined_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(FACT).replace(build_fact_rows(published)),
        lambda: warehouse.table(QUARANTINE).replace(validated.filter(~is_published)),
    )
    log.info("published %d records, quarantined %d", published_count, quarantined_count)
    return validated


def _validate_records(raw: DataFrame, today: date | None) -> DataFrame:
    """Deduplicate raw records and label each with its validation ``outcome``.

    Superseded records are found from a two-column projection, so full rows are shuffled only once, for deduplication.
    """
    offense_date = F.expr(STAGING_SQL["offense_date"])
    reject_reason = (
        F.when(F.isnull("incident_number"), "null_id")
        .when(offense_date.isNull(), "null_date")
        .when(
            offense_date > (F.lit(today) if today else F.current_date()), "future_date"
        )
    )
    valid_ids = (
        raw.filter(reject_reason.isNull())
        .select("incident_number", "row_id")
        .dropna()
        .distinct()
    )
    filings = valid_ids.groupBy("incident_number").agg(
        F.count("*").alias("filings"), F.max("row_id").alias("last")
    )
    refiled = null_safe_join(
        valid_ids, filings.filter("filings > 1"), ["incident_number"], "inner"
    )
    superseded = refiled.filter("row_id < last").select(
        "row_id", F.lit("superseded").alias("outcome")
    )

    row_struct = F.any_value(
        F.struct(*map(column_named, raw.drop("row_id").columns))
    ).alias("row")
    records = (
        raw.groupBy("row_id")
        .agg(row_struct, F.count("*").alias("copies"))
        .select("row_id", "row.*", "copies")
    )
    outcome = F.coalesce(reject_reason, "outcome", F.lit("published"))
    return records.join(superseded, "row_id", "left").withColumn("outcome", outcome)


def find_key_collisions(staged: DataFrame) -> DataFrame:
    """Return location and offense natural keys whose surrogate keys collide and would fan out fact rows in a join."""
    collision_dfs = [
        dimension.collisions(staged).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key_name).alias("surrogate_key"),
            *(
                F.col(name).alias(f"value_{position}")
                for position, name in enumerate(dimension.natural_key, 1)
            ),
            "source_rows",
        )
        for dimension in (LOCATION, OFFENSE)
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        collision_dfs,
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts for each incident field before and after staging, in a single scan.

    Values are aggregated before staging, so each distinct raw value is cleaned only once.
    """
    staged_names = {
        "incident_number": "incident_id",
        "offense_date": "offense_datetime",
    }
    values = raw.unpivot([], list(INCIDENT_FIELDS), "field_name", "raw_value")
    values = values.groupBy("field_name", "raw_value").count()
    aliased = values.select(
        "*", *(F.col("raw_value").alias(name) for name in INCIDENT_FIELDS)
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN string({STAGING_SQL[staged_names.get(name, name)]})"
        for name in INCIDENT_FIELDS
    )
    per_staged_value = aliased.groupBy(
        "field_name", F.expr(f"CASE field_name {when_clauses} END AS staged_value")
    ).agg(
        F.expr("sum(count) AS rows"),
        F.expr("sum(if(raw_value IS NULL, count, 0)) AS raw_nulls"),
        F.expr("count(raw_value) AS spellings"),
        F.expr("max(length(raw_value)) AS longest"),
    )
    profile = per_staged_value.groupBy("field_name").agg(
        F.expr("sum(raw_nulls) AS raw_nulls"),
        F.expr("sum(if(staged_value IS NULL, rows, 0)) AS staged_nulls"),
        F.expr("sum(spellings) AS raw_distinct"),
        F.expr("count(staged_value) AS staged_distinct"),
        F.expr("max(longest) AS max_raw_length"),
    )
    field_names = F.explode(F.lit(list(INCIDENT_FIELDS)))
    fields = raw.sparkSession.range(1, numPartitions=1).select(
        field_names.alias("field_name")
    )
    return fields.join(profile, "field_name", "left").fillna(0, profile.columns[1:-1])


def publication_delay_micros() -> Column:
    """Return the offense-to-publication delay in microseconds, or null if it is negative or a timestamp is missing."""
    delay = elapsed("offense_datetime", "published_at")
    return F.when(delay >= 0, delay)


def lookback_coverage(staged: DataFrame, lookback_days: Sequence[int]) -> DataFrame:
    """For each candidate lookback window, count the records published within it and those that arrived too late."""
    records = staged.select(
        "row_id", publication_delay_micros().alias("lateness")
    ).distinct()
    coverage_exprs = [
        F.struct(
            F.lit(days).alias("lookback_days"),
            F.count_if(F.col("lateness") <= to_microseconds(timedelta(days))).alias(
                "covered"
            ),
            F.count_if(F.col("lateness") > to_microseconds(timedelta(days))).alias(
                "missed"
            ),
        )
        for days in lookback_days
    ]
    coverage = records.agg(F.array(*coverage_exprs).alias("windows")).select(
        F.inline("windows")
    )
    return coverage.withColumn(
        "covered_share", F.expr("try_divide(covered, covered + missed)")
    )
