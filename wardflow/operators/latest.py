"""Select the latest or earliest row per key.

These operators use aggregations rather than ranking windows, so they support streaming, and
partial aggregation means even a hot key shuffles only one row per task. The entire selected row
is shuffled, so select the columns you need beforehand. Spark uses a sort-based aggregation here,
which is fastest when the highest-cardinality key comes first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ascending ``order_by``, plus any per-key aggregates."""
    return _select_row_per_key(F.max, df, keys, order_by, aggregates)


def earliest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, plus any per-key aggregates."""
    return _select_row_per_key(F.min, df, keys, order_by, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    """Select one row per key, breaking ties on the other columns so retries are deterministic."""
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_row = agg_func(struct(*order_by, *tiebreak_cols)).alias("_chosen")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    output_cols = [name if name in keys else f"_chosen.{name}" for name in df.columns]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*output_cols, *aggregates)
    )
