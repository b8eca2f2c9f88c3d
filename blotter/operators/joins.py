"""Many-to-one joins against a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import column_named, sql_name

_BLOOM_FILTER_WORDS_LOG2 = 21


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the ``key`` columns using null-safe equality.

    Spark broadcasts ``lookup_df`` only if it is small enough. Otherwise both sides are shuffled, and adaptive query
    execution (AQE) splits a hot key in ``df`` across tasks. That requires each side to come directly from a shuffle,
    which a freshly aggregated ``lookup_df`` doesn't under plain equality. Null-safe equality partitions by
    different expressions than the aggregation, which forces that shuffle.
    """
    aliases = {name: f"_lookup_{i}" for i, name in enumerate(key)}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def bloom_filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    how: str = "left_semi",
    words_log2: int = _BLOOM_FILTER_WORDS_LOG2,
) -> DataFrame:
    """Return all rows whose key is in ``keys``, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a fixed-size Bloom filter in which each key sets three bits of one word. The false
    positive rate stays below 10% up to about twenty million keys. Decreasing ``words_log2`` by one halves both the
    filter's size and its capacity. ``how="left_anti"`` returns the rows that the filter rejects instead.
    """
    hash_sql = f"xxhash64({', '.join(map(sql_name, keys.columns))})"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, {64 - words_log2})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    # Align the key types, because equal numbers of different types hash differently.
    key_types = {
        field.name: field.dataType
        for field in df.select(*map(column_named, keys.columns)).schema
    }
    keys = keys.select(
        *(
            column_named(name).try_cast(data_type).alias(name)
            for name, data_type in key_types.items()
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)
