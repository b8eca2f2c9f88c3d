"""Dimensions whose surrogate key is a hash of their natural key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.keys import CURRENT_KEY_FORMAT, KeyFormat, surrogate_key
from blotter.operators.joins import null_safe_join
from blotter.operators.ordering import add_global_row_number


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row per distinct ``natural_key``. Null is treated as a regular key value."""

    name: str
    natural_key: tuple[str, ...]

    @property
    def key_name(self) -> str:
        return f"{self.name}_key"

    def key(self, key_format: KeyFormat = CURRENT_KEY_FORMAT) -> Column:
        """Return the expression that computes the surrogate key from the natural key columns."""
        return surrogate_key(self.natural_key, key_format).alias(self.key_name)

    def build(
        self, df: DataFrame, key_format: KeyFormat = CURRENT_KEY_FORMAT
    ) -> DataFrame:
        """Build the dimension from ``df``. Only distinct natural keys are shuffled and hashed."""
        return (
            df.select(*self.natural_key)
            .distinct()
            .select(self.key(key_format), *self.natural_key)
        )

    def build_numbered(self, df: DataFrame) -> DataFrame:
        """Build the dimension with sequential ids from 1 in natural key order. A new member shifts all later ids."""
        members = df.select(*self.natural_key).distinct()
        order = [F.asc_nulls_last(name) for name in self.natural_key]
        return add_global_row_number(members, order, f"{self.name}_id", ties=False)

    def look_up_key(self, df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Add each row's surrogate key from ``dimension_df``, regardless of how that key was generated."""
        return null_safe_join(
            df, dimension_df.select(self.key_name, *self.natural_key), self.natural_key
        )

    def collisions(self, df: DataFrame) -> DataFrame:
        """Return the natural keys in ``df`` that share a surrogate key, each with its ``source_rows`` count."""
        members = (
            df.groupBy(*self.natural_key)
            .agg(F.count("*").alias("source_rows"))
            .select(self.key(), "*")
        )
        key_counts = members.groupBy(self.key_name).agg(
            F.sum("source_rows").alias("_rows_of_key")
        )
        return (
            members.join(key_counts, self.key_name)
            .filter("source_rows < _rows_of_key")
            .drop("_rows_of_key")
        )
