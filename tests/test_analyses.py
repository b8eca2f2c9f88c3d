"""Tests for approximate queries and models: error bounds, invariants and holdout accuracy."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from blotter.plans import estimates, geography, predictions, wording
from blotter.plans.models import stage
from blotter.queries import analyses
from blotter.queries.common import read_staged
from tests.builders import parse_timestamp, make_df, make_incident
from tests.comparison import to_multiset

HOLDOUT_START = parse_timestamp("2025-01-01")


@pytest.fixture(params=["sf0.001", "sf0.01", "awkward"])
def data_dir(request, test_data, awkward_tables):
    return (
        awkward_tables if request.param == "awkward" else str(test_data / request.param)
    )


def collect_staged_rows(spark, data_dir):
    return read_staged(spark, data_dir, "row_id", "published_at").collect()


def is_located(row):
    return (
        None not in (row.latitude, row.longitude)
        and abs(row.latitude) <= 90
        and abs(row.longitude) <= 180
    )


def test_approx_distinct_addresses_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_staged_rows(spark, data_dir):
        if (
            row.precinct
            and row.street_address
            and row.offense_date
            and 2015 <= row.offense_date.year <= 2030
        ):
            for year in (row.offense_date.year, None):
                groups[row.precinct, year].append(row.street_address)
    result = analyses.approx_distinct_addresses(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (*key, len(addresses)) for key, addresses in groups.items()
    )
    for row in result:
        assert row.addresses == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )


def test_lateness_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_staged_rows(spark, data_dir):
        if row.offense_datetime and row.published_at >= row.offense_datetime:
            groups[row.offense_category].append(
                (row.published_at - row.offense_datetime) // timedelta(seconds=1)
            )
    result = analyses.approx_lateness_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (category, len(delays)) for category, delays in groups.items()
    )
    for category, size, *quantiles in result:
        delays = sorted(groups[category])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(delays)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(delays, value) / size - 0.005
                <= probability
                <= bisect_right(delays, value) / size + 0.005
            )


def assert_heavy_hitters(result_df, addresses):
    counts = Counter(filter(None, addresses))
    total = counts.total()
    heavy_hitters = {row.street_address: row for row in result_df.collect()}
    assert {
        address for address, count in counts.items() if count >= 0.001 * total
    } <= set(heavy_hitters)
    for address, row in heavy_hitters.items():
        assert counts[address] >= 0.0005 * total and row.total_incidents == total
        assert abs(row.estimated_incidents - counts[address]) <= 0.0005 * total


def test_finds_all_frequent_addresses(spark, data_dir):
    addresses = [row.street_address for row in collect_staged_rows(spark, data_dir)]
    assert_heavy_hitters(analyses.approx_frequent_addresses(spark, data_dir), addresses)


def test_finds_frequent_addresses_when_sketch_capacity_is_exceeded(spark):
    address_expr = "concat('é', CASE WHEN id % 997 < 20 THEN id % 997 WHEN id % 2203 < 20 THEN -id % 2203 ELSE id END)"
    df = spark.range(200_000, numPartitions=5).selectExpr(
        f"{address_expr} AS street_address"
    )
    assert_heavy_hitters(
        estimates.estimate_frequent_addresses(df, 0.001), df.toArrow()[0].to_pylist()
    )


def assert_centroids_converged(centroids, points, num_clusters):
    centroids, points = sorted(centroids), np.array(points)
    coordinates = [(row.latitude, row.longitude) for row in centroids]
    assert [row.centre_no for row in centroids] == list(
        range(1, min(num_clusters, len(np.unique(points, axis=0))) + 1)
    )
    assert coordinates == sorted(set(coordinates))
    squared_distances = ((points[:, None] - np.array(coordinates)) ** 2).sum(axis=2)
    for index, row in enumerate(centroids):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert row.incidents == in_cluster.sum() > 0
        assert math.dist(coordinates[index], points[in_cluster].mean(axis=0)) <= 0.002
        assert row.squared_distance == pytest.approx(
            squared_distances[in_cluster, index].sum(), rel=1e-6
        )


def test_centroids_converge_and_are_independent_of_partitioning(spark, data_dir):
    centroids = analyses.incident_cluster_centres(spark, data_dir).collect()
    points = [
        (row.latitude, row.longitude)
        for row in collect_staged_rows(spark, data_dir)
        if is_located(row)
    ]
    assert_centroids_converged(centroids, points, 12)
    repartitioned_centroids = geography.find_cluster_centres(
        read_staged(spark, data_dir).repartition(5), 12
    ).collect()
    assert sorted(row[:4] for row in repartitioned_centroids) == sorted(
        row[:4] for row in centroids
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 9])
def test_points_in_one_grid_cell_get_distinct_centroids(spark, distinct):
    points = [(41.7 + step * 1e-5, -101.5) for step in range(distinct)] * 2
    centroids_df = geography.find_cluster_centres(
        make_df("latitude double, longitude double", *points), 4
    )
    assert_centroids_converged(centroids_df.collect(), points, 4)


def test_centroids_converge_for_globally_distributed_points(spark):
    points = [
        (-80 + step * 0.006, (-120, 10, 150)[step % 3] + step % 7)
        for step in range(25_000)
    ]
    centroids_df = geography.find_cluster_centres(
        make_df("latitude double, longitude double", *points), 3
    )
    assert_centroids_converged(centroids_df.collect(), points, 3)


@pytest.mark.parametrize(
    "query, label, inputs, usable, allowed",
    [
        (
            analyses.predict_missing_precinct,
            "precinct",
            ("latitude", "longitude"),
            is_located,
            1 / 3,
        ),
        (
            analyses.predict_offense_category,
            "offense_category",
            ("offense_description",),
            lambda row: row[3],
            1 / 5,
        ),
    ],
)
def test_predictions_beat_majority_class_baseline(
    spark, data_dir, awkward_tables, query, label, inputs, usable, allowed
):
    rows_by_id = {
        row.row_id: row for row in collect_staged_rows(spark, data_dir) if usable(row)
    }
    training_rows = {
        row_id: row
        for row_id, row in rows_by_id.items()
        if row[label] and row.published_at < HOLDOUT_START
    }
    label_counts = Counter(row[label] for row in training_rows.values())
    result = query(spark, data_dir).collect()
    assert sorted(row.row_id for row in result) == sorted(
        rows_by_id.keys() - training_rows.keys()
    )
    assert {row[-1] for row in result} <= set(label_counts)
    cases = {
        (*(rows_by_id[row.row_id][name] for name in inputs), row[-1]) for row in result
    }
    assert len(cases) == len({case[:-1] for case in cases})
    if data_dir != awkward_tables:
        labelled_rows = [row for row in result if row[label]]
        baseline_errors = sum(
            row[label] != label_counts.most_common(1)[0][0] for row in labelled_rows
        )
        assert (
            sum(row[label] != row[-1] for row in labelled_rows)
            <= allowed * baseline_errors
        )


def test_most_unseen_descriptions_are_classified_correctly(spark, test_data):
    staged_df = read_staged(spark, str(test_data / "sf0.1"), "row_id", "published_at")
    training_df = staged_df.filter(
        "offense_category IS NOT NULL AND year(published_at) < 2025"
    )
    prediction = predictions.predict_categories(staged_df, HOLDOUT_START)
    unseen_rows = (
        prediction.rows.join(training_df, "offense_description", "left_anti")
        .dropna()
        .collect()
    )
    assert prediction.accuracy > 0.95 and len(unseen_rows) >= 50
    assert sum(
        row.offense_category == row.predicted_category for row in unseen_rows
    ) >= 0.9 * len(unseen_rows)


def test_last_token_of_long_description_affects_prediction(spark):
    rows = [
        make_incident(row_id, "a", offense_description="arson", offense_category="fire")
        for row_id in range(2)
    ]
    rows += [make_incident(row_id, "a") for row_id in range(2, 7)]
    long_description = " ".join(map(str, range(100_000))) + " arson"
    rows.append(
        make_incident(
            7, "a", offense_description=long_description, offense_category=None
        )
    )
    staged_df = stage(make_df("raw_incidents", *rows), ["row_id", "published_at"])
    assert (
        predictions.predict_categories(staged_df, HOLDOUT_START)
        .rows.first()
        .predicted_category
        == "fire"
    )


def test_prediction_is_null_without_training_rows(spark):
    staged_df = stage(
        make_df("raw_incidents", make_incident(1, "a")), ["row_id", "published_at"]
    )
    prediction = predictions.predict_precincts(
        staged_df, train_before=parse_timestamp("2000-01-01")
    )
    assert [row.predicted_precinct for row in prediction.rows.collect()] == [
        None
    ] and prediction.accuracy == 0


def test_forecast_is_no_worse_than_seasonal_naive_baseline(
    spark, data_dir, awkward_tables
):
    valid_rows = [
        row
        for row in collect_staged_rows(spark, data_dir)
        if row.precinct and row.offense_date
    ]
    counts = Counter(
        (row.precinct, row.offense_date.year, row.offense_date.month)
        for row in valid_rows
    )
    precincts = {precinct for precinct, year, _ in counts if 2015 <= year <= 2024}
    result = analyses.forecast_monthly_incidents(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in result) == to_multiset(
        (precinct, month, counts[precinct, 2025, month], counts[precinct, 2024, month])
        for precinct in precincts
        for month in range(1, 13)
    )
    assert all(0 <= row.forecast_incidents < math.inf for row in result)
    if data_dir != awkward_tables:
        forecast_error = sum(
            abs(row.forecast_incidents - row.actual_incidents) for row in result
        )
        assert forecast_error <= sum(
            abs(row.prior_year_incidents - row.actual_incidents) for row in result
        )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    training_rows = [
        ("p", parse_timestamp(f"{year}-07-04").date())
        for year in range(2020, 2025)
        for _ in range(3 * (year - 2019))
    ]
    holdout_rows = [
        (precinct, parse_timestamp("2025-01-01").date()) for precinct in ("p", "new")
    ]

    def forecast(rows):
        result_df = predictions.forecast_months(
            make_df("precinct string, offense_date date", *rows), range(2020, 2025)
        )
        return dict(result_df.select("month_num", "forecast_incidents").collect())

    assert (
        forecast(training_rows)
        == forecast(training_rows + holdout_rows)
        == pytest.approx({**dict.fromkeys(range(1, 13), 0), 7: 18})
    )


def test_merges_typos_and_rewordings_but_not_distinct_offenses(spark):
    # The misspellings are intentional, synthetic test data.
    long_prefix = "x" * 100_000
    typos = [
        "auto burglray",
        "auto  burglary",
        "aut oburglary",
        "autoburglary\t",
        "auto burlary",
        "aauto burglary",
    ]
    typos += ["auto burglery", "bicycle thfet", long_prefix + "yz"]
    distinct_offenses = [
        "auto burglary - attempted",
        "assault degree 2",
        "felony class b",
        "arsen",
        "???",
        long_prefix + "abc",
    ]
    frequent_offenses = [
        "auto burglary",
        "bicycle theft",
        "assault degree 1",
        "felony class a",
        "arson",
        long_prefix + "zy",
    ]
    staged_df = make_df(
        "row_id bigint, offense_description string",
        *enumerate([*frequent_offenses * 9, *typos, *distinct_offenses, None]),
    )
    old_descriptions = ["bicycle theft"] * 3 + ["arson"] * 9
    new_descriptions = (
        ["theft of pedal cycle"] * 3 + ["auto burglary"] * 3 + ["arson"] * 6
    )
    downloads_df = make_df(
        "run_at timestamp_ntz, row_id bigint, offense_description string",
        *((parse_timestamp("2023-01-01"), *row) for row in enumerate(old_descriptions)),
        *((parse_timestamp("2023-02-01"), *row) for row in enumerate(new_descriptions)),
    )
    no_min_length_df = wording.canonicalize_descriptions(
        staged_df, downloads_df, min_letters=1
    ).drop("uses")
    assert ("arsen", "arson", "variant") in to_multiset(no_min_length_df)
    assert to_multiset(
        wording.canonicalize_descriptions(staged_df, downloads_df).drop("uses")
    ) == to_multiset(
        [
            *((text, "auto burglary", "variant") for text in typos[:-2]),
            (typos[-1], frequent_offenses[-1], "variant"),
            ("bicycle thfet", "theft of pedal cycle", "variant"),
            ("bicycle theft", "theft of pedal cycle", "reworded"),
            *(
                (text, text, "canonical")
                for text in {
                    *distinct_offenses,
                    *frequent_offenses,
                    "theft of pedal cycle",
                }
                - {"bicycle theft"}
            ),
        ]
    )


def test_consolidation_yields_expected_number_of_canonical_descriptions(
    spark, test_data
):
    result = analyses.offense_wording_consolidation(
        spark, str(test_data / "sf0.1")
    ).collect()
    canonical = {row.offense_description: row.canonical_description for row in result}
    assert (
        len(canonical) == len(result) > 1000
        and 250 < len(set(canonical.values())) < 300
    )
    assert all(canonical[name] == name for name in canonical.values())
    assert (
        canonical["shots fired"]
        == "firearm discharge"
        != canonical["shots fired - attempted"]
    )
