"""Map misspelled and reworded offense descriptions to a canonical description.

Two descriptions are linked by any of three matching rules, none of which needs an all-pairs comparison:

* they differ only in whitespace and punctuation;
* one is a single typo away from the other and much less frequent;
* nearly all records with one description were updated to the other between two extracts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.operators.grouping import most_frequent
from blotter.operators.joins import null_safe_join
from blotter.scratch import materialize
from blotter.session import run_concurrently

# The correct spelling must be at least this many times as frequent as the typo.
TYPO_FREQUENCY_RATIO = 3
# A rewording must update at least this many records, and at least this share of those with the old description.
MIN_REWORDED_RECORDS = 3
MIN_REWORDED_SHARE = 0.8

# Matches a single letter or Roman numeral, as in "class b". Offenses with different grades are distinct.
_GRADE_PATTERN = r"(?U)\b(?:\p{L}|[ivx]+)\b"
_DESCRIPTION_COLUMN = "offense_description"


def canonicalize_descriptions(
    staged: DataFrame, extracts: DataFrame, min_letters: int = 6
) -> DataFrame:
    """Return each description with its ``canonical_description``, its ``relation`` to it, and its ``uses`` count.

    ``staged`` is one feed; ``extracts`` holds successive staged snapshots of another, with ``row_id`` and ``run_at``.
    The canonical description of a group is the most frequent one that the source has not retired.

    Typos are only matched to descriptions of at least ``min_letters`` characters, because shorter ones are often one
    edit away from an unrelated word, such as "rape" and "race". Pass 1 to disable the minimum.
    """
    occurrences = (
        staged.select(_DESCRIPTION_COLUMN)
        .union(extracts.select(_DESCRIPTION_COLUMN))
        .toDF("wording")
    )
    descriptions = (
        occurrences.groupBy("wording")
        .agg(F.count("wording").alias("uses"))
        .filter("uses > 0")
    )
    descriptions, rewordings = run_concurrently(
        staged.sparkSession,
        lambda: materialize(
            descriptions.withColumn("letters", _normalize_description("wording")),
            "wordings",
        ),
        lambda: materialize(_find_rewordings(extracts), "rewordings"),
    )

    spellings = descriptions.groupBy("letters").agg(
        most_frequent("wording", "uses").alias("wording"), F.sum("uses").alias("uses")
    )
    components = connected_components(
        _match_typos(spellings, min_letters).union(rewordings)
    ).toDF("letters", "component")
    retired = rewordings.select(
        F.col("old").alias("letters"), F.lit(True).alias("retired")
    ).distinct()
    members = null_safe_join(
        null_safe_join(descriptions, components, ["letters"]), retired, ["letters"]
    ).fillna(False, "retired")
    members = members.withColumn("offense", F.coalesce("component", "letters"))

    canonical_expr = F.expr("min_by(wording, (retired, -uses, wording))")
    canonical_descriptions = members.groupBy("offense").agg(
        canonical_expr.alias("canonical_description")
    )
    relation_sql = "if(wording = canonical_description, 'canonical', if(retired, 'reworded', 'variant'))"
    return null_safe_join(members, canonical_descriptions, ["offense"]).selectExpr(
        f"wording AS {_DESCRIPTION_COLUMN}",
        "canonical_description",
        f"{relation_sql} AS relation",
        "uses",
    )


def _normalize_description(col_name: str) -> Column:
    """Strip whitespace and punctuation, except single separators between digits. Keep the original if nothing remains."""
    stripped = F.regexp_replace(
        col_name, r"(\p{N}[^\p{L}\p{M}\p{N}](?=\p{N}))|[^\p{L}\p{M}\p{N}]+", "$1"
    )
    return F.coalesce(F.nullif(stripped, F.lit("")), col_name)


def _match_typos(spellings: DataFrame, min_letters: int) -> DataFrame:
    """Link each rare spelling to its most frequent fuzzy match, unless their numbers or grades differ."""
    spellings = spellings.withColumn("id", F.xxhash64("letters"))
    deletion_hashes = _compute_deletion_hashes(
        spellings.filter(F.length("letters") >= min_letters - 1)
    )
    top_per_hash = deletion_hashes.groupBy("hash").agg(
        F.max(F.struct("uses", "id")).alias("leader")
    )
    best_matches = (
        null_safe_join(deletion_hashes, top_per_hash, ["hash"])
        .groupBy("id")
        .agg(F.max("leader")["id"].alias("meant_id"))
    )

    grades = F.regexp_extract_all("wording", F.lit(_GRADE_PATTERN), 0)
    features = spellings.select(
        "id", F.struct("letters", "uses", grades.alias("grades")).alias("typed")
    )
    candidate_pairs = null_safe_join(
        best_matches.join(features, "id"),
        features.toDF("meant_id", "meant"),
        ["meant_id"],
    )
    typo_condition = (
        f"meant.uses >= {TYPO_FREQUENCY_RATIO} * typed.uses AND length(meant.letters) >= {min_letters} "
        "AND (typed.grades = meant.grades OR size(typed.grades) = 0 OR size(meant.grades) = 0)"
    )
    return candidate_pairs.filter(typo_condition).select(
        F.col("typed.letters").alias("old"), F.col("meant.letters").alias("new")
    )


def _compute_deletion_hashes(spellings: DataFrame) -> DataFrame:
    """Return ``id``, ``uses`` and a ``hash`` for each spelling and each of its single-character deletions.

    Two strings with the same digits share a hash if they differ by one deletion, insertion, substitution or
    transposition. A string's hash is the XOR of its (character, position) hashes, so prefix and suffix XORs
    yield all deletion hashes in linear time.
    """
    digits_hash = F.xxhash64(F.regexp_replace("letters", r"\P{N}+", ""))
    characters = F.array_append(
        F.regexp_extract_all("letters", F.lit("(?s)."), 0), F.lit(None).cast("string")
    )
    char_rows = spellings.withColumn("digits", digits_hash)
    char_rows = char_rows.select(
        "id", "uses", "digits", F.posexplode(characters).alias("position", "character")
    )
    char_hash, shifted_char_hash = (
        F.when(
            F.col("character").isNotNull(),
            F.xxhash64("character", F.col("position") - shift),
        ).otherwise(0)
        for shift in (0, 1)
    )
    preceding_window = Window.partitionBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_hash = F.coalesce(
        F.bit_xor(char_hash).over(preceding_window.orderBy("position")), F.lit(0)
    )
    suffix_hash = F.coalesce(
        F.bit_xor(shifted_char_hash).over(preceding_window.orderBy(F.desc("position"))),
        F.lit(0),
    )
    return char_rows.select(
        "id",
        "uses",
        prefix_hash.bitwiseXOR(suffix_hash).bitwiseXOR(F.col("digits")).alias("hash"),
    )


def _find_rewordings(extracts: DataFrame) -> DataFrame:
    """Return the normalized ``old`` and ``new`` value of each description the source bulk-replaced in an extract."""
    snapshots = (
        extracts.select("row_id", "run_at", F.col(_DESCRIPTION_COLUMN).alias("new"))
        .dropna(subset="run_at")
        .distinct()
    )
    with_previous = snapshots.withColumn(
        "old", F.lag("new").over(Window.partitionBy("row_id").orderBy("run_at"))
    )
    transitions = with_previous.dropna().groupBy("run_at", "old", "new").count()
    transitions = transitions.groupBy(
        "run_at",
        _normalize_description("old").alias("old"),
        _normalize_description("new").alias("new"),
    )
    transitions = transitions.agg(F.sum("count").alias("count"))
    top_transitions = transitions.groupBy("run_at", "old").agg(
        most_frequent("new", "count").alias("new"),
        F.max("count").alias("moved"),
        F.sum("count").alias("carried"),
    )
    meets_thresholds = (F.col("moved") >= MIN_REWORDED_RECORDS) & (
        F.col("moved") >= MIN_REWORDED_SHARE * F.col("carried")
    )
    return top_transitions.filter(
        (F.col("old") != F.col("new")) & meets_thresholds
    ).select("old", "new")
