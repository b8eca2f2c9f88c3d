"""Data quality checks. Each check defines which rows are invalid and passes when there are none.

`Check.violations` returns those rows. `count_failures` counts them for any number of checks at once.
"""

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from enum import StrEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import elapsed
from blotter.functions.literals import timestamp_ntz_literal, sql_name, sql_string
from blotter.operators.joins import null_safe_join

log = logging.getLogger(__name__)

Relations = Mapping[str, DataFrame]


class Severity(StrEnum):
    """A failing ``error`` check fails the run; a failing ``warn`` check is only reported."""

    ERROR = "error"
    WARN = "warn"


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """A named data quality rule for ``column`` of ``relation``."""

    relation: str
    name: str
    column: str | None
    severity: Severity

    @abstractmethod
    def violations(self, relations: Relations) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """Reports one failure per row where the ``broken`` condition is true. A null condition passes."""

    broken: Column

    def violations(self, relations: Relations) -> DataFrame:
        return relations[self.relation].filter(self.broken)


@dataclass(frozen=True, eq=False)
class UniqueCheck(Check):
    """Reports one failure per duplicated non-null value."""

    def violations(self, relations: Relations) -> DataFrame:
        non_null_rows = relations[self.relation].filter(F.col(self.column).isNotNull())
        return (
            non_null_rows.groupBy(self.column)
            .agg(F.count("*").alias("occurrences"))
            .filter(F.col("occurrences") > 1)
        )


@dataclass(frozen=True, eq=False)
class RelationshipCheck(Check):
    """Reports one failure per row whose non-null foreign key is missing from the parent. Column types must match."""

    parent: str
    parent_column: str

    def parent_keys(self, relations: Relations) -> DataFrame:
        """Return the distinct parent keys, aliased to the child's column name."""
        return (
            relations[self.parent]
            .select(F.col(self.parent_column).alias(self.column))
            .distinct()
        )

    def violations(self, relations: Relations) -> DataFrame:
        non_null_rows = relations[self.relation].filter(F.col(self.column).isNotNull())
        return null_safe_join(
            non_null_rows, self.parent_keys(relations), [self.column], "left_anti"
        )


@dataclass(frozen=True, eq=False)
class QueryCheck(Check):
    """Reports one failure per row returned by a custom query."""

    query: Callable[[Relations], DataFrame]

    def violations(self, relations: Relations) -> DataFrame:
        return self.query(relations)


def row_check(
    relation: str,
    name: str,
    failure_condition: Column,
    severity: str = "error",
    column: str | None = None,
) -> RowCheck:
    """Build a check that no row satisfies ``failure_condition``."""
    return RowCheck(relation, name, column, Severity(severity), failure_condition)


def not_null(relation: str, column: str, severity: str = "error") -> RowCheck:
    """Build a check that ``column`` contains no nulls."""
    return row_check(relation, "not_null", F.col(column).isNull(), severity, column)


def accepted_values(
    relation: str, column: str, values: Collection, severity: str = "error"
) -> RowCheck:
    """Build a check that every non-null value is one of ``values``."""
    is_invalid = F.col(column).isNotNull() & ~F.col(column).isin(
        [value for value in values if value is not None]
    )
    return row_check(relation, "accepted_values", is_invalid, severity, column)


def not_future(
    relation: str, column: str, today: date | None = None, severity: str = "error"
) -> RowCheck:
    """Build a check that no date is later than ``today``, which defaults to the current date."""
    max_date = F.lit(today) if today else F.current_date()
    return row_check(
        relation, "not_future", F.col(column).cast("date") > max_date, severity, column
    )


def unique(relation: str, column: str, severity: str = "error") -> UniqueCheck:
    """Build a check that the non-null values in ``column`` are unique."""
    return UniqueCheck(relation, "unique", column, Severity(severity))


def relationship(
    relation: str,
    column: str,
    parent: str,
    parent_column: str | None = None,
    severity: str = "error",
) -> RelationshipCheck:
    """Build a check that every non-null value exists in ``parent``. ``parent_column`` defaults to ``column``."""
    return RelationshipCheck(
        relation,
        "relationships",
        column,
        Severity(severity),
        parent,
        parent_column or column,
    )


def no_rows(
    relation: str,
    name: str,
    query: Callable[[Relations], DataFrame],
    severity: str = "error",
) -> QueryCheck:
    """Build a check that ``query`` returns no rows. The query may read any of the relations."""
    return QueryCheck(relation, name, None, Severity(severity), query)


def find_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, with ``rule_name``, ``column_name`` and ``severity``, in one scan."""
    failed_checks = [
        F.when(
            check.broken,
            F.expr(_check_struct_sql(check, rule_name=sql_string(check.name))),
        )
        for check in checks
    ]
    invalid_rows = df.filter(reduce(or_, (check.broken for check in checks)))
    exploded = invalid_rows.withColumn("_checks", F.array(*failed_checks)).withColumn(
        "_check", F.explode_outer("_checks")
    )
    exploded = exploded.filter(F.col("_check").isNotNull())
    return exploded.select(
        *df.columns, "_check.rule_name", "_check.column_name", "_check.severity"
    )


def find_orphans(
    checks: Sequence[RelationshipCheck], relations: Relations
) -> DataFrame:
    """Return the rows of a single relation that fail any of its relationship ``checks``, in one scan.

    ``missing`` lists the ``column_name`` and ``missing_key`` of each unmatched foreign key.
    """
    (relation,) = {check.relation for check in checks}
    df, missing_keys = relations[relation], []
    for index, check in enumerate(checks):
        match_column = f"_found_{index}"
        foreign_key = F.col(check.column)
        df = null_safe_join(
            df,
            check.parent_keys(relations).withColumn(match_column, F.lit(True)),
            [check.column],
        )
        entry = F.struct(
            F.lit(check.column).alias("column_name"),
            foreign_key.cast("string").alias("missing_key"),
        )
        missing_keys.append(
            F.when(foreign_key.isNotNull() & F.col(match_column).isNull(), entry)
        )
    orphans = df.filter(F.coalesce(*missing_keys).isNotNull())
    return orphans.select(
        *relations[relation].columns,
        F.array_compact(F.array(*missing_keys)).alias("missing"),
    )


def _check_struct_sql(check: Check, **more: str) -> str:
    """Build the SQL for a struct of the check's metadata, followed by the extra fields in ``more``."""
    metadata = {
        "relation": check.relation,
        "check_name": check.name,
        "column_name": check.column,
        "severity": check.severity,
    }
    fields = {
        name: sql_string(text) if text else "string(NULL)"
        for name, text in metadata.items()
    } | more
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _value_observation(
    check_index: int,
    column: str | None,
    in_parent: bool = False,
    null_too: bool = False,
) -> Column:
    """Build a struct recording a row's value for one check. Null values are skipped unless ``null_too`` is set."""
    value_sql = sql_name(column) if column else "NULL"
    struct_sql = f"struct({check_index} AS check, string({value_sql}) AS value, {in_parent} AS parent)"
    return F.expr(
        struct_sql if null_too else f"if({value_sql} IS NULL, NULL, {struct_sql})"
    )


def _count_failures_by_value(
    checks: Sequence[Check], relations: Relations
) -> DataFrame:
    """Count ``failures`` by ``check`` (its index in ``checks``) and ``value``.

    Each relation is scanned once for all its checks, without joins. Each row emits the values that the checks need,
    and a single aggregation computes each value's row count and whether it exists in the parent. Row checks emit
    values only for failing rows.
    """
    observations = defaultdict(list)
    row_checks = defaultdict(dict)
    scans = []
    for index, check in enumerate(checks):
        match check:
            case RowCheck():
                row_checks[check.relation][index] = check
            case UniqueCheck():
                observations[check.relation].append(
                    _value_observation(index, check.column)
                )
            case RelationshipCheck():
                observations[check.relation].append(
                    _value_observation(index, check.column)
                )
                observations[check.parent].append(
                    _value_observation(index, check.parent_column, in_parent=True)
                )
            case _:
                violation = F.array(_value_observation(index, None, null_too=True))
                scans.append(check.violations(relations).select(F.inline(violation)))
    for relation in observations | row_checks:
        row_observations = F.array(*observations[relation])
        if relation_checks := row_checks[relation]:
            violations = [
                F.when(check.broken, _value_observation(i, check.column, null_too=True))
                for i, check in relation_checks.items()
            ]
            any_failed = reduce(
                or_, (check.broken for check in relation_checks.values())
            )
            row_observations = F.when(
                any_failed, F.array(*observations[relation], *violations)
            ).otherwise(row_observations)
        scans.append(relations[relation].select(F.inline(row_observations)))

    all_observations = reduce(DataFrame.union, scans).filter("check IS NOT NULL")
    value_counts = all_observations.groupBy("check", "value").agg(
        F.expr("count_if(NOT parent) AS rows"), F.expr("any(parent) AS known")
    )
    is_unique_check = F.col("check").isin(
        [index for index, check in enumerate(checks) if isinstance(check, UniqueCheck)]
    )
    failures = F.when(is_unique_check, F.expr("bigint(rows > 1)")).otherwise(
        F.expr("if(known, 0, rows)")
    )
    return value_counts.select(
        "check", "value", "rows", failures.alias("failures")
    ).filter("failures > 0")


def find_failing_values(checks: Sequence[Check], relations: Relations) -> DataFrame:
    """Return each failing ``value`` per check, as a string, with the number of ``rows`` that contain it."""
    check_metadata = F.expr(
        f"array({', '.join(map(_check_struct_sql, checks))})[check]"
    )
    return (
        _count_failures_by_value(checks, relations)
        .withColumn("check", check_metadata)
        .select("check.*", "value", "rows")
    )


def count_failures(checks: Sequence[Check], relations: Relations) -> DataFrame:
    """Return one row per check, with its number of ``failures`` and a ``status`` of pass, warn or fail."""
    failures_by_value = _count_failures_by_value(checks, relations)
    count_exprs = (
        f"coalesce(sum(failures) FILTER (WHERE check = {index}), 0)"
        for index in range(len(checks))
    )
    results_sql = ", ".join(
        _check_struct_sql(check, failures=expr)
        for check, expr in zip(checks, count_exprs)
    )
    report = failures_by_value.selectExpr(f"array({results_sql}) AS results").select(
        F.inline("results")
    )
    status_sql = "CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END"
    return report.withColumn("status", F.expr(status_sql))


@dataclass(frozen=True)
class CheckResult:
    """The outcome of one check."""

    relation: str
    check_name: str
    column_name: str | None
    severity: str
    failures: int
    status: str

    def __str__(self) -> str:
        target = (
            f"{self.relation}.{self.column_name}" if self.column_name else self.relation
        )
        return f"{self.status.upper()} {self.check_name} on {target}: {self.failures} failures"


def run_checks(checks: Sequence[Check], relations: Relations) -> list[CheckResult]:
    """Run every check, whether or not others fail, and log the results."""
    results = (
        [
            CheckResult(**row.asDict())
            for row in count_failures(checks, relations).collect()
        ]
        if checks
        else []
    )
    for result in results:
        log.log(
            logging.INFO if result.status == "pass" else logging.WARNING, "%s", result
        )
    return results


def passed(results: Sequence[CheckResult]) -> bool:
    """Return True if no check has status ``fail``. Warnings do not fail the run."""
    return all(result.status != "fail" for result in results)


def freshness(
    arrival_times: Mapping[str, DataFrame], now: datetime, max_age: timedelta
) -> DataFrame:
    """Return each source's latest arrival time, its age, and a ``status`` of fresh or stale.

    Each source is a single-column DataFrame of arrival times. Timestamps after ``now`` are ignored so that a mistyped
    one cannot make a stale source appear fresh.
    """
    latest_per_source = [
        df.toDF("at")
        .filter(F.col("at") <= timestamp_ntz_literal(now))
        .agg(F.lit(name), F.max("at"))
        for name, df in arrival_times.items()
    ]
    latest = reduce(DataFrame.union, latest_per_source).toDF("source_name", "newest_at")
    with_age = latest.withColumn(
        "age_seconds",
        elapsed("newest_at", timestamp_ntz_literal(now), timedelta(seconds=1)),
    )
    is_fresh = F.col("age_seconds") <= max_age.total_seconds()
    return with_age.withColumn("status", F.when(is_fresh, "fresh").otherwise("stale"))
