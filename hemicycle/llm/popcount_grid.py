"""Join 64-bit fingerprints by Hamming distance, using a grid over per-segment popcounts.

A fingerprint is split into segments, whose popcounts form the coordinates of a point. Flipping a
bit moves the point by one step along one axis, so the Manhattan distance between two points never
exceeds the Hamming distance between their fingerprints. A range join on the points therefore finds
every matching pair, and an exact distance check then removes the false positives.

The axes are divided among ``radius // 2 + 1`` grids. In at least one of them, two points in range
are at most one step apart, so each point probes its own cell and the adjacent ones. Hot cells,
caused by near-duplicates or high volume, are skipped. Their points are instead joined in a single
grid over all axes, where a point probes more cells but is compared only with points in range.

A point is packed into one bigint, with each count unary-encoded within its own segment. A step is
then a single bit flip, and the Manhattan distance is the number of bits in which two points differ.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    explode,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
)

from hemicycle.llm.storage import store, store_with_metrics

N_BITS = 64


@dataclass(frozen=True)
class PopcountGrid:
    """A grid index for Hamming distance self-joins.

    ``segment_bits`` and ``cell_capacity`` affect only performance, not the result. Narrow segments
    give more axes, and so fewer chance collisions in a cell. A cell with more than
    ``cell_capacity`` points is hot. The default is roughly the break-even point between comparing
    with a whole cell and making the extra probes in the grid over all axes.
    """

    radius: int = 3
    segment_bits: int = 2
    cell_capacity: int = 1024

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if not 0 <= self.radius < 2 * len(self._segment_starts):
            raise ValueError(
                "radius must be at least 0 and below twice the number of segments"
            )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return pairs of different ``fingerprint`` values within Hamming distance ``radius``.

        The input must be deduplicated, and materialised because it is read several times. A pair
        may appear in either order, and more than once.
        """
        points = fingerprints.select(
            "fingerprint", self.embed(col("fingerprint")).alias("point")
        )
        indexed = self._place(points, n_grids=self.radius // 2 + 1)
        probes = self._down(indexed, min(self.radius, 1))
        hot_cells, metrics = store_with_metrics(
            indexed.groupBy("axes", "cell")
            .count()
            .filter(col("count") > self.cell_capacity),
            n_cells=F.count("*"),
        )
        if not metrics["n_cells"]:
            return self._meet(probes, indexed)
        join_keys = ["axes", "cell"]
        regular_links = self._meet(
            probes.join(hot_cells, join_keys, "anti"),
            indexed.join(hot_cells, join_keys, "anti"),
        )
        hot_points = (
            probes.join(hot_cells, join_keys, "semi")
            .select("fingerprint", "point")
            .distinct()
        )
        return regular_links.union(self._links_over_all_axes(store(hot_points)))

    def embed(self, fingerprint: Column) -> Column:
        """Encode a fingerprint as a point by moving each segment's set bits to its low end."""
        segment_mask = 2**self.segment_bits - 1
        unary = array(
            *(_bigint_literal(2**count - 1) for count in range(self.segment_bits + 1))
        )
        axes = (
            shiftleft(
                unary[
                    bit_count(shiftright(fingerprint, offset).bitwiseAND(segment_mask))
                ],
                offset,
            )
            for offset in self._segment_starts
        )
        return reduce(lambda point, axis: point.bitwiseOR(axis), axes)

    @property
    def _segment_starts(self) -> range:
        return range(0, N_BITS, self.segment_bits)

    @property
    def _lowest_bits(self) -> int:
        return sum(1 << offset for offset in self._segment_starts)

    def _place(self, points: DataFrame, n_grids: int) -> DataFrame:
        """Assign each point a ``cell`` in each grid. A grid is identified by its ``axes`` bitmask."""
        segment_mask = 2**self.segment_bits - 1
        grid_masks = [
            _bigint_literal(
                sum(
                    segment_mask << offset
                    for offset in self._segment_starts[grid::n_grids]
                )
            )
            for grid in range(n_grids)
        ]
        return points.withColumn("axes", explode(array(*grid_masks))).withColumn(
            "cell", col("point").bitwiseAND(col("axes"))
        )

    def _down(self, cells: DataFrame, n_steps: int) -> DataFrame:
        """Expand to cells within ``n_steps`` decrements, each clearing a count's top bit."""
        below_set = shiftrightunsigned(
            col("cell").bitwiseAND(_bigint_literal(~self._lowest_bits)), 1
        )
        top_bits = col("cell").bitwiseAND(bitwise_not(below_set))
        return _expand_to_neighbour_cells(
            cells, n_steps, top_bits, later_bits=lambda bit: bit - 1
        )

    def _up(self, cells: DataFrame, n_steps: int) -> DataFrame:
        """Expand to cells within ``n_steps`` increments, each setting the bit above a count."""
        above_set = shiftleft("cell", 1).bitwiseOR(_bigint_literal(self._lowest_bits))
        next_bits = bitwise_not("cell").bitwiseAND(above_set)
        return _expand_to_neighbour_cells(
            cells, n_steps, next_bits, later_bits=lambda bit: -2 * bit
        )

    def _links_over_all_axes(self, points: DataFrame) -> DataFrame:
        """Find pairs with a meet-in-the-middle search, expanding each side by half the radius.

        The point with more set bits is decremented. The other is also decremented, to the per-axis
        minimum of the two, and then incremented if the first cannot reach that cell.
        """
        indexed = self._place(points, n_grids=1)
        half_radius = self.radius // 2
        expansions = (
            self._up(self._down(indexed, half_radius - n_up), n_up)
            for n_up in range(half_radius + 1)
        )
        return self._meet(
            self._down(indexed, self.radius - half_radius),
            reduce(DataFrame.union, expansions),
        )

    def _meet(self, probes: DataFrame, indexed: DataFrame) -> DataFrame:
        """Join rows in the same cell, verifying the exact distance in the join condition."""

        def hamming_distance(column: str) -> Column:
            return bit_count(col(f"visit.{column}").bitwiseXOR(col(f"host.{column}")))

        def ordering_key(side: str) -> Column:
            popcount = bit_count(col(f"{side}.point").bitwiseAND(col(f"{side}.axes")))
            return struct(popcount, col(f"{side}.fingerprint"))

        min_cell = (
            col("visit.point")
            .bitwiseAND(col("host.point"))
            .bitwiseAND(col("host.axes"))
        )
        conditions = [
            col("visit.axes") == col("host.axes"),
            col("visit.cell") == col("host.cell"),
            hamming_distance("point") <= self.radius,
            hamming_distance("fingerprint") <= self.radius,
            # Skip duplicate matches of the same pair with its sides swapped or in lower cells.
            ordering_key("visit") > ordering_key("host"),
            min_cell.bitwiseAND(bitwise_not("host.cell")) == 0,
        ]
        return (
            probes.alias("visit")
            .join(indexed.alias("host").hint("merge"), conditions)
            .select("visit.fingerprint", col("host.fingerprint").alias("other"))
        )


def _expand_to_neighbour_cells(
    cells: DataFrame,
    n_steps: int,
    flippable_bits: Column,
    later_bits: Callable[[int], int],
) -> DataFrame:
    """Replicate each row to every cell reachable by up to ``n_steps`` flips of ``flippable_bits``.

    Once a bit is flipped, only its ``later_bits`` may follow, so no cell is generated twice.
    """
    flips = [
        (0, 0),
        *((1 << offset, later_bits(1 << offset)) for offset in range(N_BITS)),
    ]
    flips_sql = ", ".join(
        f"({_to_signed(bit)}L, {_to_signed(later_mask)}L)" for bit, later_mask in flips
    )
    step = col("step")
    cells = cells.withColumn("open", col("axes"))
    for _ in range(n_steps):
        cells = (
            cells.selectExpr("*", f"inline(array({flips_sql})) AS (step, later)")
            .filter(flippable_bits.bitwiseAND(col("open")).bitwiseAND(step) == step)
            .withColumn("cell", col("cell").bitwiseXOR(step))
            .withColumn("open", col("open").bitwiseAND(col("later")))
            .drop("step", "later")
        )
    return cells.drop("open")


def _to_signed(bits: int) -> int:
    return (bits + 2 ** (N_BITS - 1)) % 2**N_BITS - 2 ** (N_BITS - 1)


def _bigint_literal(bits: int) -> Column:
    return lit(_to_signed(bits)).cast("bigint")
