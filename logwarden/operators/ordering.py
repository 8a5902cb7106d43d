"""Skew-resistant running aggregates and row numbers.

A standard window sorts each partition in a single task, which is a bottleneck for a whole table
or a hot key. These operators split the sort order into range slices, process the slices in
parallel, and offset each one by the aggregate of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from logwarden.functions.dates import epoch_micros
from logwarden.functions.sql import with_columns, literal, literals, alias_expressions
from logwarden.operators.skew import Lookup, find_hot_keys, key_hash, salt
from logwarden.session import split_count
from logwarden.sources.store import materialise

_SAMPLED_ROWS_PER_PART = 100
_ON_BOUNDARY = "_slice % 2 = 1"


class WindowFrame(Enum):
    """The rows of a group that are included in a row's running aggregate."""

    BEFORE = "those strictly earlier in the order"
    THROUGH = "those earlier or tied, the row itself included"
    OVERALL = "all of them"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate specification for ``with_running_aggregates``, built by the helpers below."""

    function: str
    value: str
    reach: WindowFrame


def sum_before(value: str) -> RunningAggregate:
    """Define a sum over strictly preceding rows, or 0 if there are none."""
    return RunningAggregate("sum", value, WindowFrame.BEFORE)


def sum_through(value: str) -> RunningAggregate:
    """Define a cumulative sum that includes the current row and its ties."""
    return RunningAggregate("sum", value, WindowFrame.THROUGH)


def sum_overall(value: str) -> RunningAggregate:
    """Define a sum over the whole group."""
    return RunningAggregate("sum", value, WindowFrame.OVERALL)


def max_through(value: str) -> RunningAggregate:
    """Define a running maximum that includes the current row and its ties, ignoring nulls."""
    return RunningAggregate("max", value, WindowFrame.THROUGH)


def with_running_aggregates(
    rows: DataFrame,
    order: str,
    by: Sequence[str] = (),
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add exact running aggregates per ``by`` group, ordered by the numeric expression ``order``.

    Non-skewed groups use a standard window. Hot groups, or all rows if ``by`` is empty, are sliced
    at quantiles of ``order``. Rows exactly on a boundary form their own slice: they are all tied,
    so they need no ordering and can be salted. Any very frequent value becomes such a boundary.

    ``order``, ``by`` and summed values must not be null. ``rows`` is scanned several times.
    """
    rows = with_columns(rows, _order=order)
    hot_keys = find_hot_keys(rows, by) if by else {}
    if by and not hot_keys:
        window_exprs = {
            name: _window_aggregate_sql(agg, by) for name, agg in aggregates.items()
        }
        return with_columns(rows, **window_exprs).drop("_order")

    is_hot = f"{key_hash(by)} IN ({literals(hot_keys)})" if by else "true"
    hot_row_count = sum(hot_keys.values()) if by else rows.count()
    boundaries = _sample_range_boundaries(
        rows.filter(is_hot), hot_row_count, "_order", split_count(rows.sparkSession)
    )
    sliced = with_columns(
        with_slice_id(rows, "_slice", "_order", boundaries),
        _slice=f"if({is_hot}, _slice, 0)",
    )
    sliced = with_columns(sliced, _salt=f"if({_ON_BOUNDARY}, {salt(rows)}, 0)")

    offsets = _compute_slice_offsets(sliced.filter(is_hot), by, aggregates)
    if by:
        sliced = Lookup(materialise(offsets), [*by, "_slice"]).attach(sliced)
    else:
        # Safe to broadcast: about two rows per boundary at most, regardless of input size.
        sliced = sliced.join(broadcast(offsets), "_slice", "left")

    partition_keys = [*by, "_slice", "_salt"]
    result_exprs = {
        name: _aggregate_with_offset_sql(name, agg, partition_keys)
        for name, agg in aggregates.items()
    }
    offset_columns = (f"_carry_{name}" for name in aggregates)
    return with_columns(sliced, **result_exprs).drop(
        "_order", "_slice", "_salt", *offset_columns
    )


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per ``by`` group. ``order`` must be unique within each group.

    Range partitioning spreads even the largest group over many tasks. The sorted rows are
    materialised so that losing an executor cannot change the partition boundaries.
    """
    return with_presorted_row_number(
        rows.repartitionByRange(*by, *order), name, order, by
    )


def with_presorted_row_number(
    rows: DataFrame, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers like ``with_row_number`` when each group is already range-partitioned."""
    sorted_rows = rows.sortWithinPartitions(*by, *order)
    materialised = materialise(
        with_columns(
            sorted_rows,
            _part="spark_partition_id()",
            _position="monotonically_increasing_id()",
        )
    )
    # Wrap the group key in a struct to make the join null-safe.
    materialised = with_columns(
        materialised, _group=f"struct({', '.join(by)})" if by else "0"
    )
    partition_stats = materialised.groupBy("_group", "_part").agg(
        *alias_expressions(size="count(*)", start="min(_position)")
    )
    preceding_count = "sum(size) OVER (PARTITION BY _group ORDER BY _part) - size"
    offsets = partition_stats.select(
        "_group", "_part", *alias_expressions(_offset=f"{preceding_count} - start + 1")
    )
    # Without groups there is only one offset per partition, so skip the broadcast size check.
    numbered = Lookup(offsets, ["_group", "_part"], small=None if by else True).attach(
        materialised
    )
    numbered = with_columns(numbered, **{name: "_position + _offset"})
    return numbered.drop("_group", "_part", "_position", "_offset")


def split_into_equal_ranges(
    rows: DataFrame, order: Sequence[str], num_ranges: int
) -> list[DataFrame]:
    """Split a materialised table into ``num_ranges`` evenly sized ranges of ``order``.

    Given n rows, the row at 0-based position r goes to range ``num_ranges * r // n``.

    The ``order`` columns must be integers or timestamps. Only these keys are sorted, and each range
    is a filter on them. Full rows are numbered only if a boundary falls between tied rows.
    """
    row_count = rows.count()
    dtypes = dict(rows.dtypes)
    boundaries = [-(-i * row_count // num_ranges) for i in range(num_ranges + 1)]
    inner_boundaries = {end for end in boundaries if 0 < end < row_count}
    numeric_exprs = (
        epoch_micros(c) if dtypes[c].startswith("timestamp") else c for c in order
    )
    keys = {f"key_{i}": f"bigint({expr})" for i, expr in enumerate(numeric_exprs)}
    bound_filters = {row_count: "true", 0: "false"}
    if inner_boundaries:
        numbered = with_row_number(
            rows.select(*alias_expressions(**keys)), "_place", list(keys)
        )
        boundary_rows = numbered.filter(
            f"_place IN ({literals(inner_boundaries | {end + 1 for end in inner_boundaries})})"
        )
        key_at = {
            position: key
            for position, *key in boundary_rows.select("_place", *keys).collect()
        }
        if any(key_at[end] == key_at[end + 1] for end in inner_boundaries):
            rows = materialise(with_row_number(rows, "_place", order))
            bound_filters |= {end: f"_place <= {end}" for end in inner_boundaries}
        else:
            bound_filters |= {
                end: _upper_bound_condition(list(keys.values()), key_at[end])
                for end in inner_boundaries
            }
    range_filters = (
        f"NOT ({bound_filters[start]}) AND ({bound_filters[end]})"
        for start, end in pairwise(boundaries)
    )
    return [rows.filter(condition).drop("_place") for condition in range_filters]


def split_into_arrival_batches(
    rows: DataFrame, arrival_id: str, max_batches: int
) -> list[DataFrame]:
    """Split a table into up to ``max_batches`` consecutive ID ranges using pushed-down filters."""
    boundaries = _sample_range_boundaries(rows, rows.count(), arrival_id, max_batches)
    lower_bounds = ["true", *(f"{arrival_id} > {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"{arrival_id} <= {boundary}" for boundary in boundaries), "true"]
    return [
        rows.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def with_slice_id(
    rows: DataFrame, name: str, value: str, boundaries: Sequence
) -> DataFrame:
    """Add a slice ID: the number of boundaries ``< value`` plus the number ``<= value``.

    ``boundaries`` must be sorted ascending. If they are distinct, the ID is odd for a value on a
    boundary and even otherwise.
    """
    if not boundaries:
        return with_columns(rows, **{name: "0"})
    steps = literals(
        2**power for power in reversed(range(len(boundaries).bit_length()))
    )

    def binary_search(comparison: str) -> str:
        next_index = f"if(get(_cuts, found + step - 1) {comparison} {value}, found + step, found)"
        return f"aggregate(array({steps}), 0, (found, step) -> {next_index})"

    rows = with_columns(rows, _cuts=f"array({literals(boundaries)})")
    return with_columns(
        rows, **{name: f"{binary_search('<')} + {binary_search('<=')}"}
    ).drop("_cuts")


def _upper_bound_condition(keys: Sequence[str], bounds: Sequence[int | None]) -> str:
    """Build a null-safe SQL predicate for ``keys <= bounds`` in lexicographic order, nulls first."""
    condition = "true"
    for key, bound in reversed(list(zip(keys, bounds))):
        is_below = "false" if bound is None else f"{key} IS NULL OR {key} < {bound}L"
        condition = f"({is_below} OR {key} <=> {literal(bound)} AND {condition})"
    return condition


def _sample_range_boundaries(
    rows: DataFrame, row_count: int, value: str, num_ranges: int
) -> list:
    """Return sorted, distinct boundaries that split the rows into about ``num_ranges`` equal ranges.

    The boundaries are sampled, as in Spark's range partitioning. Results never depend on them.
    """
    if num_ranges < 2 or not row_count:
        return []
    sample = rows.sample(
        min(1.0, _SAMPLED_ROWS_PER_PART * num_ranges / row_count), seed=0
    )
    probabilities = literals(i / num_ranges for i in range(1, num_ranges))
    quantiles = f"approx_percentile({value}, array({probabilities}), {10 * num_ranges})"
    return sample.selectExpr(f"array_distinct({quantiles})").collect()[0][0] or []


def _window_aggregate_sql(agg: RunningAggregate, partition_keys: Sequence[str]) -> str:
    """Build the SQL for an aggregate within one window partition.

    The partition keys are prefixed with their hash so that the sort compares numbers first.
    """
    partition_clause = (
        f"PARTITION BY {key_hash(partition_keys)}, {', '.join(partition_keys)}"
    )

    def aggregate_over(start: str, end: str) -> str:
        frame = f"RANGE BETWEEN {start} AND {end}"
        return f"{agg.function}({agg.value}) OVER ({partition_clause} ORDER BY _order {frame})"

    if agg.reach is WindowFrame.OVERALL:
        return aggregate_over("UNBOUNDED PRECEDING", "UNBOUNDED FOLLOWING")
    cumulative = aggregate_over("UNBOUNDED PRECEDING", "CURRENT ROW")
    if agg.reach is WindowFrame.THROUGH:
        return cumulative
    return f"{cumulative} - {aggregate_over('CURRENT ROW', 'CURRENT ROW')}"


def _compute_slice_offsets(
    sliced: DataFrame, by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute, per group and slice, the contribution of rows not covered by its local window."""
    totals = sliced.groupBy(*by, "_slice").agg(
        *alias_expressions(
            **{name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()}
        )
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""

    def build_offset_sql(name: str, agg: RunningAggregate) -> str:
        def aggregate_up_to(end: str) -> str:
            frame = f"ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND {end}"
            return f"{agg.function}({name}) OVER ({partition_clause} {frame})"

        return {
            WindowFrame.BEFORE: aggregate_up_to("1 PRECEDING"),
            WindowFrame.THROUGH: f"if({_ON_BOUNDARY}, {aggregate_up_to('CURRENT ROW')}, {aggregate_up_to('1 PRECEDING')})",
            WindowFrame.OVERALL: aggregate_up_to("UNBOUNDED FOLLOWING"),
        }[agg.reach]

    offset_exprs = {
        f"_carry_{name}": build_offset_sql(name, agg)
        for name, agg in aggregates.items()
    }
    return totals.select(*by, "_slice", *alias_expressions(**offset_exprs))


def _aggregate_with_offset_sql(
    name: str, agg: RunningAggregate, partition_keys: Sequence[str]
) -> str:
    offset_column = f"_carry_{name}"
    window_expr = _window_aggregate_sql(agg, partition_keys)
    if agg.reach is WindowFrame.OVERALL:
        return f"coalesce({offset_column}, {window_expr})"
    if agg.function == "max":
        return f"greatest({offset_column}, {window_expr})"
    return f"coalesce({offset_column}, 0) + if({_ON_BOUNDARY}, 0, {window_expr})"
