"""Global row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from feira.sources.folders import shared_folder

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add a 1-based row number as ``output_col``.

    The sort is range-partitioned, and each partition is offset by the row counts of those before
    it. Range boundaries are resampled every time a sort runs, so the sorted rows are checkpointed
    to keep the counts and row numbers consistent even if executors are lost. The result stays
    sorted, so files written from it are in row number order.
    """
    shared_folder(df.sparkSession)
    sorted_df = df.orderBy(*order_by).checkpoint()
    sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    return sorted_df.withColumn(
        output_col, expr(f"{offset_expr} + {_ROW_IN_PARTITION}")
    )
