"""Range bucketing for bigint columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def get_range_index(column: str, boundaries: Sequence[int]) -> Column:
    """Count the sorted `boundaries` that are <= the column's value, using binary search. Nulls map to range 0."""
    step_sizes = _sql_array_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))], "int"
    )
    condition = f"get({_sql_array_literal(boundaries, 'bigint')}, _passed + _step - 1) <= `{column}`"
    return expr(
        f"aggregate({step_sizes}, 0, (_passed, _step) -> if({condition}, _passed + _step, _passed))"
    )


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Compute, in one scan, sorted and distinct boundaries that split the rows into roughly equal ranges."""
    if num_ranges < 2:
        return []
    percentiles = _sql_array_literal(
        [i / num_ranges for i in range(1, num_ranges)], "double"
    )
    boundaries = df.selectExpr(
        f"percentile_approx(`{column}`, {percentiles}, {max(1000, 10 * num_ranges)})"
    ).first()[0]
    return sorted(set(boundaries or ()))


def _sql_array_literal(values: Sequence[float], element_type: str) -> str:
    return f"cast(array({', '.join(map(str, values))}) as array<{element_type}>)"
