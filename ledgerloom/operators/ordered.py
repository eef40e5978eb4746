"""Skew-tolerant running totals, ranks and lags within groups of any size.

A standard window sorts each group in a single task, and one exchange wallet or peak day can account
for a third of a table. This module uses a small sample to choose split points within skewed groups.
Each slice between split points is windowed independently, then combined with a carry from the
group's other slices. Sampling only affects load balancing: results do not depend on the split points.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# A group with fewer rows than this is not worth splitting.
MIN_SLICE_ROWS = 20_000
# Maximum number of split points, which also bounds the sample size and the broadcast of carries.
MAX_CUTS = 16_384
_SAMPLE_PER_SLICE = 20
_SLICES_PER_PARTITION = 4
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice."""

    # Computes the window function within the row's own slice.
    local: Callable[[WindowSpec], Column]
    # Aggregates a whole slice, given the sort key.
    summary: Callable[[Column], Column]
    # Computes the other slices' contribution, given the summaries and a window over the slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Merges the local value with the carry, which is null in an unsplit group.
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _make_null_safe(
    add: Callable[[Column, Column], Column],
) -> Callable[[Column, Column], Column]:
    return lambda local, carry: F.when(carry.isNull(), local).otherwise(
        F.when(local.isNull(), carry).otherwise(add(local, carry))
    )


def running_sum(
    value: Column, add: Callable[[Column, Column], Column] = operator.add
) -> WindowMeasure:
    """Compute the cumulative sum through the current row; null until the first non-null value."""
    return WindowMeasure(
        local=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(_preceding_frame(window)),
        combine=_make_null_safe(add),
    )


def following_sum(count: Column) -> WindowMeasure:
    """Sum a non-null integer column over the rows after the current row."""

    def sum_following(value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(_unbounded_frame(window)) - F.sum(value).over(
            _cumulative_frame(window)
        )

    return WindowMeasure(
        local=lambda window: sum_following(count, window),
        summary=lambda _: F.sum(count),
        carry=sum_following,
        combine=_make_null_safe(operator.add),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Compute the maximum over the rows before the current row."""
    return WindowMeasure(
        local=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda slice_max, window: F.max(slice_max).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def previous_value(value: Column) -> WindowMeasure:
    """Get the previous row's value. A struct wrapper distinguishes a null value from a missing row."""
    value_struct = F.struct(value.alias("value"))
    return WindowMeasure(
        local=lambda window: F.lag(value_struct).over(window),
        summary=lambda sort_key: F.max_by(value_struct, sort_key),
        carry=lambda last_value, window: F.lag(last_value).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def with_window_measures(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    measures: Mapping[str, WindowMeasure],
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Add `measures` as columns, partitioned by `group_col` and ordered by `order_by`.

    `order_by` takes expressions without a sort direction (they sort ascending, nulls first) and
    must produce no ties. Null group keys form their own group. `sample_source` is counted and
    sampled to choose the split points; pass a DataFrame that is cheaper to read than `rows` and
    similarly distributed, such as the same rows before deduplication.
    """
    sort_key = F.struct(
        *(value.alias(f"_{n}") for n, value in enumerate([F.col(group_col), *order_by]))
    )
    bounds = _compute_split_points(
        (rows if sample_source is None else sample_source).select(
            sort_key.alias("place")
        )
    )
    if bounds is None:
        window = Window.partitionBy(group_col).orderBy(*order_by)
        return rows.withColumns(
            {
                name: m.combine(m.local(window), F.lit(None))
                for name, m in measures.items()
            }
        )

    # Wrapping the group key in a struct lets null keys join. It also lets Spark infer that the
    # join adds no rows, and eliminate it from plans that use none of the measures.
    keys = {
        "_group": F.struct(group_col),
        "_slice": bounds.slice_of(F.col(group_col), sort_key),
    }
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carry = F.struct(
        *(
            m.carry(F.col(name), group_window).alias(name)
            for name, m in measures.items()
        )
    )
    carries = (
        rows.filter(bounds.splits(F.col(group_col)))
        .withColumns(keys)
        .groupBy(*keys)
        .agg(*(m.summary(sort_key).alias(name) for name, m in measures.items()))
        .select(*keys, carry.alias("_carry"))
    )
    slice_window = Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    # A group with n split points has n + 1 slices, so at most 2 * MAX_CUTS rows are broadcast.
    return (
        rows.withColumn("_slice", keys["_slice"])
        .withColumns({name: m.local(slice_window) for name, m in measures.items()})
        .withColumn("_group", keys["_group"])
        .join(F.broadcast(carries), list(keys), "left")
        .withColumns(
            {
                name: m.combine(F.col(name), F.col("_carry")[name])
                for name, m in measures.items()
            }
        )
        .drop(*carries.columns)
    )


def flag_upper_half(
    counts: DataFrame,
    group_col: str,
    value: str,
    count_col: str,
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Add an `in_upper_half` flag to a table of value frequencies per group.

    The smallest flagged value in a group is its exact median (the lower median for even counts).
    """
    measures = {
        "_up_to": running_sum(F.col(count_col)),
        "_after": following_sum(F.col(count_col)),
    }
    cumulative = with_window_measures(
        counts, group_col, [F.col(value)], measures, sample_source
    )
    return cumulative.withColumn(
        "in_upper_half", F.col("_up_to") >= F.col("_after")
    ).drop(*measures)


@dataclass(frozen=True)
class _SplitPoints:
    """Sorted (group, sort key) split points for skewed groups, stored as one array literal."""

    points: Column
    size: int
    groups: frozenset

    def splits(self, group: Column) -> Column:
        is_split = group.isin(sorted(self.groups - {None}))
        return is_split | group.isNull() if None in self.groups else is_split

    def slice_of(self, group: Column, place: Column) -> Column:
        """Count the split points at or before `place` by binary search; 0 in an unsplit group."""

        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.get(self.points, index + stride - 1) <= place
            return F.when(can_advance, index + stride).otherwise(index)

        strides = F.lit([1 << bit for bit in reversed(range(self.size.bit_length()))])
        return F.when(
            self.splits(group), F.aggregate(strides, F.lit(0), advance)
        ).otherwise(0)


def _compute_split_points(sort_keys: DataFrame) -> _SplitPoints | None:
    """Compute split points for groups larger than an average partition; None if there are none."""
    total_rows = sort_keys.count()
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(
        total_rows // MIN_SLICE_ROWS,
        _SLICES_PER_PARTITION * num_partitions,
        MAX_CUTS // 2,
    )
    if num_slices < 2:
        return None
    step = min(_SAMPLE_PER_SLICE, math.ceil(total_rows / num_slices))
    window = Window.partitionBy("place._0").orderBy("place")
    window_columns = {
        "turn": F.row_number().over(window),
        "size": F.count("*").over(_unbounded_frame(window)),
    }
    split_rows = (
        sort_keys.sample(min(1.0, step * num_slices / total_rows), seed=0)
        .withColumns(window_columns)
        .filter(
            (F.col("size") * num_partitions >= step * num_slices)
            & (F.col("turn") % step == 0)
        )
        .select(
            F.col("place._0").alias("group"),
            F.to_json("place", _MICROSECONDS).alias("cut"),
        )
        .orderBy("cut")
        .take(MAX_CUTS)
    )
    if not split_rows:
        return None
    points_json = F.lit(f"[{','.join(row.cut for row in split_rows)}]")
    points = F.from_json(
        points_json, ArrayType(sort_keys.schema["place"].dataType), _MICROSECONDS
    )
    return _SplitPoints(
        F.sort_array(points),
        len(split_rows),
        frozenset(row.group for row in split_rows),
    )
