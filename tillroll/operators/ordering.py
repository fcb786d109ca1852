"""Exact ranks, running totals, ntiles and order statistics without a single-partition sort.

Spark evaluates each window partition in one task, and an unpartitioned window sends the whole
table to one task. These operators split the sort key into ranges of similar size, process them in
parallel, and combine the results using one summary row per range.

Range boundaries are sampled but embedded in the plan as literals. They affect load balancing,
never results, and retried tasks see the same ranges. All keys sort ascending with nulls first;
negate a numeric key to sort it descending.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillroll.functions.numbers import flag, coalesce_zero
from tillroll.operators.rows import with_column_no_inline
from tillroll.session import get_shuffle_partitions

ROWS_PER_RANGE = 5_000_000
MAX_RANGES = 20_000
_RANGES_PER_TASK = 3
_SAMPLES_PER_RANGE = 20


class _RangePartitioner:
    """Partition a sort key into at most roughly ``MAX_RANGES`` ranges with similar row counts.

    With ``groups``, only groups large enough to fill an entire range are split.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        groups: Sequence[str] = (),
        row_count: int | None = None,
    ):
        keys = rows.select(*groups, *order_by)
        self._schema = keys.schema
        self._groups = groups
        self.row_count = keys.count() if row_count is None else row_count

        num_ranges = max(
            _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
            self.row_count // ROWS_PER_RANGE,
        )
        sample_size = min(num_ranges, MAX_RANGES) * _SAMPLES_PER_RANGE
        sample = keys.sample(min(1.0, sample_size / max(self.row_count, 1)), seed=0)
        sorted_keys = F.sort_array(F.collect_list(F.struct("*")))
        bounds = sample.agg(
            F.filter(sorted_keys, lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0).alias(
                "cuts"
            )
        )
        if groups:
            same_group = " AND ".join(
                f"cut.{g} <=> get(cuts, i - 1).{g}" for g in groups
            )
            bounds = bounds.selectExpr(
                f"filter(cuts, (cut, i) -> i > 0 AND {same_group}) AS cuts"
            )
        # JSON packs thousands of boundaries into one literal, avoiding a JVM call per value.
        self.cuts: list[str] = bounds.select(
            F.transform("cuts", lambda b: F.to_json(b))
        ).first()[0]

    def _constants(self, bounds: Sequence[str], columns: Sequence[str]) -> Column:
        schema = StructType([self._schema[name] for name in columns])
        return F.from_json(F.lit(f"[{','.join(bounds)}]"), ArrayType(schema))

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add the range id ``_range``: the number of boundaries at or below the row's key.

        Uses a binary search in which each step is a projection that adds one bit, so the search
        stays in generated code.
        """
        columns = self._schema.names
        range_id = F.col("_range")
        rows = rows.withColumn("_range", F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self._constants(
                self.cuts[2**bit - 1 :: 2 ** (bit + 1)], columns
            )
            in_upper_half = F.get(midpoints, range_id) <= F.struct(*columns)
            rows = rows.withColumn("_range", range_id * 2 + flag(in_upper_half))
        return with_column_no_inline(rows, "_range", range_id)

    def in_cut_group(self) -> Column:
        """Return whether the row's group spans multiple ranges."""
        if not self._groups:
            return F.lit(True)
        split_groups = F.array_distinct(self._constants(self.cuts, self._groups))
        return F.array_contains(split_groups, F.struct(*self._groups))


class SkewAwareWindow:
    """Window functions that split large groups across multiple tasks.

    ``sample_source`` is sampled eagerly to find those groups. It only needs the key columns, with
    roughly the same distribution as the rows passed to the methods, so it can be a cheaper table.
    If no group is large, the methods fall back to regular window functions.
    """

    def __init__(
        self,
        sample_source: DataFrame,
        order_by: Sequence[str],
        groups: Sequence[str] = (),
    ):
        self._order_by = order_by
        self._groups = groups
        self._ranges = _RangePartitioner(sample_source, order_by, groups)
        self.is_split = bool(self._ranges.cuts)
        self._piece = Window.partitionBy(
            *groups, *(["_range"] if self.is_split else [])
        )
        self._across_pieces = Window.partitionBy(*groups).orderBy("_range")

    def running_totals(
        self,
        rows: DataFrame,
        ties: Sequence[str] = (),
        subtotals: DataFrame | None = None,
        **amounts: Column,
    ) -> DataFrame:
        """Add the cumulative sum of each non-null amount, including the current row.

        ``ties`` lists tie-breaker columns. A split window scans the rows twice unless given
        ``subtotals``: a cheaper table of the keys and pre-aggregated amounts with matching names.
        """
        running_window = self._piece.orderBy(*self._order_by, *ties).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }
        if not self.is_split:
            return rows.withColumns(totals)
        prior_ranges = self._across_pieces.rowsBetween(Window.unboundedPreceding, -1)
        carry = F.struct(
            *(F.sum(F.sum(name)).over(prior_ranges).alias(name) for name in amounts)
        )
        totals = {
            name: local_total + coalesce_zero(f"_carry.{name}")
            for name, local_total in totals.items()
        }
        source = rows.withColumns(amounts) if subtotals is None else subtotals
        return (
            self._with_carry(rows, source, carry)
            .withColumns(totals)
            .drop("_range", "_carry")
        )

    def row_number(
        self, rows: DataFrame, name: str, ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_totals(rows, ties, **{name: F.lit(1)})

    def lag(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's non-null ``value``, or null in a group's first row."""
        return self._neighbour(rows, name, value, F.lag, F.max_by)

    def lead(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's non-null ``value``, or null in a group's last row."""
        return self._neighbour(rows, name, value, F.lead, F.min_by)

    def _neighbour(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        local_value = offset_fn(value).over(self._piece.orderBy(*self._order_by))
        if not self.is_split:
            return rows.withColumn(name, local_value)
        carry = offset_fn(boundary_agg(value, F.struct(*self._order_by))).over(
            self._across_pieces
        )
        joined = self._with_carry(rows, rows, carry)
        return joined.withColumn(name, F.coalesce(local_value, "_carry")).drop(
            "_range", "_carry"
        )

    def _with_carry(
        self, rows: DataFrame, source: DataFrame, carry: Column
    ) -> DataFrame:
        """Add ``_range`` and ``_carry``, an aggregate over the group's ranges in ``source``."""
        bucketed = self._ranges.numbered(rows)
        partition_key = F.struct(*self._groups, "_range")
        carries = (
            self._ranges.numbered(source.filter(self._ranges.in_cut_group()))
            .groupBy(*self._groups, "_range")
            .agg(carry.alias("_carry"))
            .select(partition_key.alias("_piece"), "_carry")
        )
        # Safe to broadcast: at most two rows per boundary, regardless of table size.
        return bucketed.join(
            F.broadcast(carries), partition_key == F.col("_piece"), "left"
        ).drop("_piece")


def keys_at(
    rows: DataFrame,
    order_by: Sequence[str],
    positions: Callable[[int], Sequence[int]],
    row_count: int | None = None,
) -> list[tuple]:
    """Return the sort keys at a small number of positions, in ascending order.

    ``positions`` takes the row count and returns 1-based positions; out-of-bounds positions are
    skipped. Rows are counted per range, and only ranges containing a requested position are
    sorted. End ``order_by`` with an id so that frequent values can also be split across ranges.
    Pass ``row_count``, if known, to avoid an extra scan.
    """
    partitioner = _RangePartitioner(rows, order_by, row_count=row_count)
    valid_positions = sorted(
        p for p in positions(partitioner.row_count) if 1 <= p <= partitioner.row_count
    )
    if not valid_positions:
        return []
    bucketed = partitioner.numbered(rows.select(*order_by))
    range_ids, sizes = zip(*sorted(bucketed.groupBy("_range").count().collect()))
    offsets = [0, *accumulate(sizes)]
    locations = []
    for position in valid_positions:
        index = bisect_left(offsets, position) - 1
        locations.append((range_ids[index], position - offsets[index]))

    range_window = Window.partitionBy("_range").orderBy(*order_by)
    matches = (
        bucketed.filter(F.col("_range").isin([range_id for range_id, _ in locations]))
        .withColumn("_place", F.row_number().over(range_window))
        .filter(F.col("_place").isin([row_number for _, row_number in locations]))
        .collect()
    )
    keys = {row[-2:]: row[:-2] for row in matches}
    return [keys[location] for location in locations]


def is_at_or_after(columns: Sequence[Column], key: Sequence) -> Column:
    """Return a predicate for rows sorting at or after ``key`` that supports Parquet pushdown."""
    condition = F.lit(True)
    for column, value in reversed(list(zip(columns, key))):
        if value is None:
            condition = column.isNotNull() | condition
        else:
            condition = (column > value) | ((column == value) & condition)
    return condition


def ntile_start_positions(row_count: int, tiles: int) -> list[int]:
    """Return the first position of each non-empty tile. Earlier tiles take the remainder."""
    size, remainder = divmod(row_count, tiles)
    return [
        tile * size + min(tile, remainder) + 1 for tile in range(min(tiles, row_count))
    ]


def with_ntiles(
    rows: DataFrame, tiles: int, unique: str, **measures: Column
) -> DataFrame:
    """Add ``ntile(tiles)`` for each numeric measure, breaking ties by the column ``unique``.

    Tile boundaries are computed for all measures together. Tiles are then assigned by comparison
    with literals, so the rows are never shuffled. The input is scanned multiple times.
    """
    unpivoted = rows.select(
        F.posexplode(F.array(*measures.values())).alias("no", "value"), unique
    )

    def get_boundary_positions(unpivoted_count: int) -> list[int]:
        count = unpivoted_count // len(measures)
        return [
            i * count + p
            for i in range(len(measures))
            for p in ntile_start_positions(count, tiles)[1:]
        ]

    bounds = keys_at(unpivoted, ["no", "value", unique], get_boundary_positions)

    def assign_tile(index: int, measure: Column) -> Column:
        conditions = (
            is_at_or_after([measure, F.col(unique)], key[1:])
            for key in bounds
            if key[0] == index
        )
        return sum(map(flag, conditions), F.lit(1))

    return rows.withColumns(
        {name: assign_tile(i, m) for i, (name, m) in enumerate(measures.items())}
    )


def with_dense_rank(
    rows: DataFrame, name: str, value: Column, unique: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``dense_rank`` by ascending ``value``, scaling to large groups and many tied rows.

    The rank is a running count of the first row for each distinct value. ``unique`` names a
    non-null id column. The input is scanned multiple times.
    """
    keyed = rows.withColumn("_value", value)
    first_rows = keyed.groupBy(*groups, "_value").agg(F.min(unique).alias(unique))
    flagged = keyed.join(
        first_rows.select(unique, F.lit(1).alias("_opens")), unique, "left"
    )
    window = SkewAwareWindow(keyed, ["_value", unique], groups)
    return window.running_totals(flagged, **{name: coalesce_zero("_opens")}).select(
        *rows.columns, name
    )
