"""Column expressions built only from Spark's built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    The optimizer pushes filters below projections by copying the filtered
    column's expression into the filter, so an expensive expression (a JSON
    parse, a feature pass) would run once in the filter and again in the
    projection.  Producing the columns from a one-row generator keeps them
    as real attributes: filters on them stay above, and nothing is computed
    twice.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
