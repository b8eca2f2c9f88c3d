"""Impute missing values in the feed from historical data, and forecast incident volume."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import cell_index
from blotter.functions.literals import timestamp_ntz_literal
from blotter.operators.voting import predict_labels, fit_feature_weights
from blotter.plans.models import filter_by_years, filter_valid_coordinates
from blotter.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Number of times the grid cell size doubles, from about 100 m to one degree.
_CELL_LEVELS = 10
_NGRAM_LENGTH = 4

# Exponential decay for the trend fit: each year's weight relative to the following year.
_YEAR_DECAY = 0.75
# Incident count at which a precinct's own seasonality has the same weight as the citywide prior.
_SEASONALITY_PRIOR_WEIGHT = 10_000


@dataclass(frozen=True)
class PredictionResult:
    """Predictions for rows outside the training set, with counts of labelled and correctly predicted rows."""

    rows: DataFrame
    labelled: int
    right: int

    @property
    def accuracy(self) -> float | None:
        return self.right / self.labelled if self.labelled else None


def predict_precincts(staged: DataFrame, train_before: datetime) -> PredictionResult:
    """Predict precincts from coordinates. Fine grid cells capture boundaries; coarse cells cover sparse areas."""
    cells_per_degree = 2**_CELL_LEVELS
    with_cells = filter_valid_coordinates(staged).withColumns(
        {
            "cell_y": cell_index("latitude", cells_per_degree),
            "cell_x": cell_index("longitude", cells_per_degree),
        }
    )
    cells_sql = ", ".join(
        f"concat_ws(' ', {level}, shiftright(cell_y, {level}), shiftright(cell_x, {level}))"
        for level in range(_CELL_LEVELS + 1)
    )
    features = F.expr(f"array({cells_sql})")
    return _train_and_predict(
        with_cells,
        ["cell_y", "cell_x"],
        features,
        "precinct",
        "predicted_precinct",
        train_before,
    )


def predict_categories(staged: DataFrame, train_before: datetime) -> PredictionResult:
    """Predict categories from descriptions. Character n-gram features handle misspelled or unseen descriptions."""
    padded = F.concat(F.lit("^"), "offense_description", F.lit("$"))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))"), 1)
    features = F.array_union(ngrams, F.array(padded))
    with_description = staged.dropna(subset="offense_description")
    return _train_and_predict(
        with_description,
        ["offense_description"],
        features,
        "offense_category",
        "predicted_category",
        train_before,
    )


def _train_and_predict(
    df: DataFrame,
    input_cols: Sequence[str],
    features: Column,
    label_col: str,
    prediction_col: str,
    train_before: datetime,
) -> PredictionResult:
    """Train on the labelled records published before ``train_before``, and predict all the others."""
    is_training = (F.col("published_at") < timestamp_ntz_literal(train_before)) & F.col(
        label_col
    ).isNotNull()
    records = materialize(
        df.select(
            "row_id", *input_cols, label_col, is_training.alias("training")
        ).distinct(),
        "records",
    )
    held_out = records.filter(~F.col("training")).drop("training")
    feature_weights = fit_feature_weights(
        records.filter("training"), input_cols, features, label_col
    )
    predictions = predict_labels(
        held_out, feature_weights, input_cols, features, prediction_col
    )
    predictions, metrics = materialize_with_metrics(
        predictions,
        "predictions",
        labelled=F.count(label_col),
        right=F.count_if(F.col(label_col) == F.col(prediction_col)),
    )
    result = PredictionResult(predictions, **metrics)
    log.info(
        "%s: accuracy %s on %d held-out rows",
        prediction_col,
        result.accuracy,
        result.labelled,
    )
    return result


def forecast_months(staged: DataFrame, history_years: range) -> DataFrame:
    """Forecast monthly incidents per precinct for the year after ``history_years``, alongside the actuals.

    The annual total extrapolates a linear trend fitted to the precinct's yearly totals, weighting recent years most.
    It is allocated to months by the precinct's seasonality, shrunk toward citywide seasonality when data is sparse.
    """
    target_year = history_years[-1] + 1
    years = range(history_years[0], target_year + 1)
    incidents = filter_by_years(staged, years).dropna(subset="precinct")
    counts = incidents.groupBy(
        "precinct", "year", F.month("offense_date").alias("month_num")
    ).count()
    counts = materialize(counts, "monthly-counts")

    month_spine = (
        counts.select("precinct")
        .distinct()
        .selectExpr("precinct", "explode(sequence(1, 12)) AS month_num")
    )
    count_sql = {
        year: f"coalesce(sum(count) FILTER (WHERE year = {year}), 0)" for year in years
    }
    trend_sql = " + ".join(
        f"{weight!r}D * {count_sql[year]}"
        for year, weight in _compute_trend_weights(history_years).items()
    )
    monthly = (
        counts.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("precinct", "month_num")
        .agg(
            F.expr(f"{count_sql[target_year]} AS actual_incidents"),
            F.expr(f"{count_sql[target_year - 1]} AS prior_year_incidents"),
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE year < {target_year}), 0) AS past"
            ),
            F.expr(f"{trend_sql} AS trend"),
        )
    )

    # Both windows have at most twelve rows per partition.
    year_window = Window.orderBy("month_num").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    precinct_window = year_window.partitionBy("precinct")
    citywide = (
        counts.filter(F.col("year") < target_year)
        .groupBy("month_num")
        .agg(F.sum("count").alias("past"))
    )
    citywide = citywide.select(
        "month_num",
        F.try_divide("past", F.sum("past").over(year_window)).alias("city_share"),
    )
    monthly = monthly.join(F.broadcast(citywide), "month_num", "left").withColumn(
        "evidence", F.sum("past").over(precinct_window)
    )

    month_share = F.expr(
        f"(past + {_SEASONALITY_PRIOR_WEIGHT} * coalesce(city_share, 0)) / (evidence + {_SEASONALITY_PRIOR_WEIGHT})"
    )
    forecast = (
        F.greatest(F.sum("trend").over(precinct_window), F.lit(0.0)) * month_share
    )
    return monthly.filter("evidence > 0").select(
        "precinct",
        "month_num",
        "actual_incidents",
        "prior_year_incidents",
        forecast.alias("forecast_incidents"),
    )


def _compute_trend_weights(years: range) -> dict[int, float]:
    """Return weights that express a one-year-ahead weighted least-squares forecast as a weighted sum of yearly totals."""
    if len(years) == 1:
        return {years[0]: 1.0}
    lags = years[-1] + 1 - np.array(years)
    _, intercepts = np.polyfit(
        lags, np.eye(len(years)), 1, w=np.sqrt(_YEAR_DECAY**lags)
    )
    return dict(zip(years, intercepts.tolist()))
