"""Convert column types and reject the rows that fail conversion."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import sql_name
from blotter.operators.planning import add_pushdown_barrier

# Maps a SQL expression to one that yields the converted value, or null if the conversion fails.
Conversion = Callable[[str], str]


def convert_or_reject(
    df: DataFrame, conversions: Mapping[str, Conversion], prepare: Conversion = str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into converted rows, where every conversion succeeded, and rejected rows.

    ``prepare`` is applied to each value first; a null at that point is not an error. Rejected rows keep their
    original values, and ``bad_column`` names the first column that failed to convert.
    """
    input_cols = {name: f"_given_{i}" for i, name in enumerate(conversions)}
    typed_cols = {name: f"_typed_{i}" for i, name in enumerate(conversions)}
    prepared = df.withColumns(
        {input_cols[name]: F.expr(prepare(sql_name(name))) for name in conversions}
    )
    prepared = add_pushdown_barrier(prepared, *input_cols.values())
    typed = prepared.withColumns(
        {
            typed_cols[c]: F.expr(convert(input_cols[c]))
            for c, convert in conversions.items()
        }
    )
    typed = add_pushdown_barrier(typed, *typed_cols.values())
    bad_column = F.coalesce(
        *(
            F.when(F.isnotnull(input_cols[c]) & F.isnull(typed_cols[c]), c)
            for c in conversions
        )
    )

    converted = typed.filter(bad_column.isNull()).withColumns(
        {name: F.col(typed_cols[name]) for name in conversions}
    )
    rejected = typed.filter(bad_column.isNotNull()).withColumn("bad_column", bad_column)
    temp_cols = [*input_cols.values(), *typed_cols.values()]
    return converted.drop(*temp_cols), rejected.drop(*temp_cols)
