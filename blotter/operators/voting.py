"""A weighted voting classifier that predicts a row's label from its features.

A feature is any value that rows can share, such as a grid cell or a text token. Training finds each feature's most
frequent label and how reliably it predicts that label. The model is a table with one row per feature, so it can be
of any size, labels can be any string, and both training and prediction are plain aggregations and joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.grouping import most_frequent
from blotter.operators.joins import null_safe_join
from blotter.operators.skew import salted_join
from blotter.scratch import materialize

# A feature's weight is its confidence raised to this power, so one strong feature outweighs many weak ones.
_WEIGHT_EXPONENT = 6
# Weights are scaled to integers so that their sum doesn't depend on the order of addition.
_WEIGHT_SCALE = 10**9
# Added to every example. It votes for the most frequent label, so every input gets a prediction.
_BIAS_FEATURE = ""


def fit_feature_weights(
    training_df: DataFrame, input_cols: Sequence[str], features: Column, label: str
) -> DataFrame:
    """Return each feature's ``label`` and ``weight``. ``features`` builds an array of strings from ``input_cols``."""
    input_counts = training_df.groupBy(*input_cols, F.col(label).alias("label")).agg(
        F.count("*").alias("examples")
    )
    counts = input_counts.select(
        F.explode(F.array_append(features, _BIAS_FEATURE)).alias("clue"),
        "label",
        "examples",
    )
    counts = counts.groupBy("clue", "label").agg(F.sum("examples").alias("examples"))
    # Smooth the denominator by one to avoid overconfidence in features seen only once or twice.
    confidence = F.max("examples") / (F.sum("examples") + 1)
    weight = F.ceil(F.pow(confidence, _WEIGHT_EXPONENT) * _WEIGHT_SCALE)
    weights = counts.groupBy("clue").agg(
        most_frequent("label", "examples").alias("label"), weight.alias("weight")
    )
    return materialize(weights, "votes")


def predict_labels(
    rows: DataFrame,
    weights: DataFrame,
    input_cols: Sequence[str],
    features: Column,
    name: str,
) -> DataFrame:
    """Add the highest-scoring label to ``rows`` as column ``name``. Each distinct input is scored once.

    Exploded features refer to their input by hash, so long text is not repeated for each feature.
    """
    rows = rows.withColumn("_case", F.xxhash64(*input_cols))
    distinct_inputs = materialize(rows.select("_case", *input_cols).distinct(), "cases")
    feature_rows = distinct_inputs.select("_case", F.explode(features).alias("clue"))
    votes = salted_join(
        feature_rows, weights, ["clue"], spread_by=F.col("_case")
    ).select("_case", "label", "weight")
    # The bias is a single row that applies to every input. Joining on it would skew all rows onto one join key.
    if bias := weights.filter(F.col("clue") == _BIAS_FEATURE).first():
        votes = votes.union(
            distinct_inputs.select("_case", F.lit(bias.label), F.lit(bias.weight))
        )
    scores = votes.groupBy("_case", "label").agg(F.sum("weight").alias("weight"))
    return null_safe_join(
        rows,
        scores.groupBy("_case").agg(most_frequent("label", "weight").alias(name)),
        ["_case"],
    ).drop("_case")
