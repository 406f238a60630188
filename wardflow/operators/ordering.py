"""Ordered window functions that stay parallel on heavily skewed keys.

A plain ``Window.partitionBy(key)`` sorts each group in one task, and the placeholder id of
unidentified patients alone accounts for a large share of all events. ``SlicedWindow`` samples the
data, splits each oversized group into consecutive slices, and computes a window in three steps:

1. Evaluate the window within each slice.
2. Aggregate each slice to one row, and evaluate the same window over each group's aggregates.
3. Merge both results, which is exact for the associative functions provided here.

Groups of ordinary size form a single slice and cost the same as a plain window. Sampling affects
only the range boundaries, never the result. The boundaries are embedded in the plan as a literal,
so a retried task slices its rows exactly as the first attempt did.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    first,
    from_json,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardflow.operators.joins import join_null_safe

MIN_SLICE_ROWS_SETTING = "spark.wardflow.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 4
MAX_RANGE_BOUNDARIES = 20_000
SAMPLED_ROWS_PER_SLICE = 50

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class ScanFunction:
    """A window function that can be computed per slice and merged across consecutive slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: str | Column) -> ScanFunction:
    """Return the previous row's ``columns`` as a struct, or null on a group's first row."""
    return ScanFunction(
        struct(*columns),
        over=lambda value, window: lag(value).over(window),
        summarise=max_by,
        combine=coalesce,
    )


def lead_struct(*columns: str | Column) -> ScanFunction:
    """Return the next row's ``columns`` as a struct, or null on a group's last row."""
    return ScanFunction(
        struct(*columns),
        over=lambda value, window: lead(value).over(window),
        summarise=min_by,
        combine=coalesce,
    )


def max_before(column: Column) -> ScanFunction:
    """Return the maximum over the preceding rows, or null if they have no non-null value."""
    return ScanFunction(
        column,
        over=lambda value, window: F.max(value).over(_preceding_rows_frame(window)),
        summarise=lambda value, _: F.max(value),
        combine=greatest,
    )


def sum_before(column: Column) -> ScanFunction:
    """Return the sum over the preceding rows, or 0 on a group's first row."""
    return ScanFunction(
        column,
        over=lambda value, window: coalesce(
            F.sum(value).over(_preceding_rows_frame(window)), lit(0)
        ),
        summarise=lambda value, _: F.sum(value),
        combine=lambda slice_sum, carry: slice_sum + coalesce(carry, lit(0)),
    )


def count_before() -> ScanFunction:
    """Return the number of preceding rows."""
    return sum_before(lit(1))


class SlicedWindow:
    """A skew-tolerant window, partitioned by ``keys`` and sorted ascending by ``order``.

    ``like`` is counted and sampled to choose the range boundaries. It only needs a distribution
    similar to the rows scanned later, so pass the cheapest DataFrame that has these columns, such
    as the unprocessed input.

    With ``aligned``, all groups share the same boundaries and each task gets one range of the
    sort order, so rows with nearby sort keys are co-located regardless of their group.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        aligned: bool = False,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.aligned = aligned
        self.slice_column = f"_slice_{uuid4().hex[:8]}"
        # Hash collisions are harmless: the colliding groups just share their boundaries.
        group_hash = lit(0) if aligned else xxhash64(*keys)
        self._position = struct(group_hash.alias("group"), *order)
        positions = like.select(self._position.alias("position"))
        boundaries = _sample_range_boundaries(
            positions, 1 if aligned else SLICES_PER_PARTITION
        )
        self.cuts = [boundary.as_json for boundary in boundaries]
        self.slice_keys = [*keys, self.slice_column] if self.cuts else self.keys
        self._cuts_type = ArrayType(positions.schema["position"].dataType)
        self._is_sliced = group_hash.isin(
            sorted({boundary.group for boundary in boundaries})
        )

    @property
    def has_crowded_position(self) -> bool:
        """Whether ``like`` has more rows tied on a sort key than fit a slice; ties cannot split."""
        return len(set(self.cuts)) < len(self.cuts)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by ``slice_keys``, so grouping by them and scanning need no extra shuffle."""
        if self.aligned and self.cuts:
            return self._with_slices(df).repartitionById(
                len(self.cuts) + 1, self.slice_column
            )
        return self._with_slices(df).repartition(*self.slice_keys)

    def scan(self, df: DataFrame, **functions: ScanFunction) -> DataFrame:
        """Add one column per scan function. The sort order must have no ties within a group.

        Sliced groups are read twice. The result is partitioned as by ``spread``, which lets a
        second scan reuse the shuffle.
        """
        window = Window.partitionBy(*self.slice_keys).orderBy(*self.order)
        slice_results = {
            name: fn.over(fn.value, window) for name, fn in functions.items()
        }
        if not self.cuts:
            return df.withColumns(slice_results)
        if self.aligned:
            return self._scan_aligned(self._with_slices(df), functions)

        # Safe to broadcast: one row per slice of a sliced group, at most 2 * MAX_RANGE_BOUNDARIES.
        carry_df = broadcast(
            self._carry_between_slices(self._with_slices(df), functions)
        )
        if self.slice_column not in df.columns:
            # The window alone would accept input partitioned by the keys and not split the group.
            df = self.spread(df)
        combined = {
            name: fn.combine(col(name), col("_carried")[name])
            for name, fn in functions.items()
        }
        joined = join_null_safe(
            df.withColumns(slice_results), carry_df, self.slice_keys, "left"
        )
        return joined.withColumns(combined).drop("_carried")

    def _scan_aligned(
        self, df: DataFrame, functions: dict[str, ScanFunction]
    ) -> DataFrame:
        """Scan aligned slices, prepending each slice's carry-over values as an extra row.

        Every group can span every slice, so the carry-over rows may be too many to broadcast.
        """
        carry_df = self._carry_between_slices(df, functions)
        unioned = self.spread(df.unionByName(carry_df, allowMissingColumns=True))
        window = Window.partitionBy(*self.slice_keys).orderBy(
            asc_nulls_last("_carried"), *self.order
        )
        is_data_row = isnull("_carried")
        carry = first("_carried").over(_preceding_rows_frame(window))
        combined = {
            name: fn.combine(fn.over(when(is_data_row, fn.value), window), carry[name])
            for name, fn in functions.items()
        }
        return unioned.withColumns(combined).filter(is_data_row).drop("_carried")

    def _with_slices(self, df: DataFrame) -> DataFrame:
        """Add a slice id to rows of sliced groups, using a binary search over the boundaries.

        The id is the number of boundaries at or before the row.
        """
        if not self.cuts or self.slice_column in df.columns:
            return df
        boundaries = from_json(
            lit(f"[{','.join(self.cuts)}]"), self._cuts_type, _JSON_TIMESTAMP_OPTIONS
        )
        strides = lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            can_advance = try_element_at(boundaries, index + stride) <= col("_position")
            return when(can_advance, index + stride).otherwise(index)

        slice_id = when(
            col("_position").isNotNull(), aggregate(strides, lit(0), advance)
        )
        with_position = df.withColumn(
            "_position", when(self._is_sliced, self._position)
        )
        return with_position.withColumn(self.slice_column, slice_id).drop("_position")

    def _carry_between_slices(
        self, df: DataFrame, functions: dict[str, ScanFunction]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = (
            df.filter(self._is_sliced)
            .groupBy(*self.slice_keys)
            .agg(
                *[
                    fn.summarise(fn.value, sort_key).alias(name)
                    for name, fn in functions.items()
                ]
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(self.slice_column)
        carry_columns = [
            fn.over(col(name), window).alias(name) for name, fn in functions.items()
        ]
        return summaries.select(
            *self.slice_keys, struct(*carry_columns).alias("_carried")
        )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_range_boundaries(
    positions: DataFrame, slices_per_partition: int
) -> list[Row]:
    """Return sorted, evenly spaced boundaries from a sample. Small groups yield no boundary."""
    conf = positions.sparkSession.conf
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_slices = slices_per_partition * int(conf.get("spark.sql.shuffle.partitions"))
    total_rows = positions.count()
    if total_rows <= min_rows:
        return []
    rows_per_slice = max(min_rows, total_rows // min(num_slices, MAX_RANGE_BOUNDARIES))
    step = min(SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    rank = row_number().over(Window.partitionBy("position.group").orderBy("position"))
    return (
        positions.sample(fraction=step / rows_per_slice, seed=0)
        .withColumn("rank", rank)
        .filter(col("rank") % step == 0)
        .orderBy("position")
        .limit(MAX_RANGE_BOUNDARIES)
        .select(
            "position.group",
            to_json("position", _JSON_TIMESTAMP_OPTIONS).alias("as_json"),
        )
        .collect()
    )
