"""Query plan tuning that doesn't affect results."""

from pyspark.sql import DataFrame

from blotter.functions.literals import sql_name


def add_pushdown_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Block predicate pushdown on the expensive columns ``cols`` so that each is evaluated once per row.

    Spark pushes a filter below a projection by inlining the column's expression at every reference.
    It doesn't do that for generator output, so the values are passed through a single-row generator.
    """
    other_cols = [sql_name(name) for name in df.columns if name not in cols]
    generated = df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(map(sql_name, cols))})))"
    )
    return generated.selectExpr(*map(sql_name, df.columns))
