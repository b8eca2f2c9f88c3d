"""Surrogate keys hashed from natural keys, so fact tables can derive them without joining to dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyFormat:
    """Format used to serialize natural key columns before hashing."""

    separator: str
    null_token: str


# These separators and null tokens match the keys already stored by existing warehouses and downstream consumers.
CURRENT_KEY_FORMAT = KeyFormat(
    separator="-", null_token="_dbt_utils_surrogate_key_null_"
)
LEGACY_KEY_FORMAT = KeyFormat(separator="|", null_token="__null__")


def surrogate_key(
    key_cols: Sequence[str | Column], key_format: KeyFormat = CURRENT_KEY_FORMAT
) -> Column:
    """Return the hex MD5 of ``key_cols`` concatenated in order. The result is never null.

    The separator is not escaped, so ('a-b', 'c') and ('a', 'b-c') collide. Escaping it would change existing
    keys; `Dimension.collisions` detects these collisions instead.
    """
    columns = (
        F.col(key_col) if isinstance(key_col, str) else key_col for key_col in key_cols
    )
    string_cols = (
        F.coalesce(column.cast("string"), F.lit(key_format.null_token))
        for column in columns
    )
    return F.md5(F.concat_ws(key_format.separator, *string_cols))


def row_digest(columns: Sequence[str]) -> Column:
    """Return the 32-byte SHA-256 hash of ``columns``. Unlike `surrogate_key`, it serializes values unambiguously."""
    values_json = F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))
    return F.unhex(F.sha2(values_json, 256))
