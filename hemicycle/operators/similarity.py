"""Nearest-neighbour search by cosine similarity over unit-length ``features`` vectors.

Candidates are indexed in a tree. One in ``fan_out`` is selected by hash as the leader of a cell
holding the items nearest to it. Leaders are clustered recursively up to a single root cell, so cell
size stays constant while the number of cells scales with the data. A beam search follows the
``beam`` nearest leaders at each level, then scores the members of the final cells exactly.

Pairs are never materialised. The upper levels, up to ``MAX_GUIDE_BYTES``, are broadcast and
traversed without a shuffle. On lower levels, items are cogrouped by *district*: the cells whose
leaders share a parent cell. A vector is shuffled once per district, however many of its cells it
probes. Districts are split into tiles of bounded size. Each task multiplies two tiles cell by cell
and emits only the top matches per item. When large vectors would be shuffled to the same few
districts repeatedly, several beam widths are searched in one pass.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hemicycle.functions.numbers import hash_bucket, total
from hemicycle.functions.vectors import vector_indices, vector_values
from hemicycle.linalg.batches import spool_batches
from hemicycle.linalg.nearest import (
    top_matches_in_cells,
    sort_by_cell,
    group_values_by_row,
)
from hemicycle.linalg.sparse import to_list_array
from hemicycle.operators.joins import LookupTable, row_bytes
from hemicycle.operators.ranking import top_k
from hemicycle.sources.workspace import checkpoint, checkpoint_with_metrics

FAN_OUT = 64
TOLERANCE = 0.1
# Tile size limits: items per cell of the tile's district, and total bytes.
MAX_TILE_ITEMS = 2048
MAX_TILE_BYTES = 24 * 2**20
MAX_GUIDE_BYTES = 64 * 2**20

_INITIAL_BEAM_WIDTH = 4
# Beam width used when assigning an item to a cell.
_ASSIGNMENT_BEAM_WIDTH = 4
_BEAMS_PER_PASS = 4
_BYTES_PER_ROUTE_ENTRY = 16
_ITEMS_PER_TASK = 50_000
_EPSILON = 1e-9
_ROOT_ID = 0
_ITEM_COLUMNS = ("item", "columns", "values")


def nearest_neighbours(
    queries: DataFrame,
    key: str,
    width: int,
    n: int,
    candidates: DataFrame | None = None,
    tolerance: float = TOLERANCE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each query's ``n`` most similar candidates: (key, rank, neighbour, similarity).

    Candidates default to the queries, and a query never matches its own key. Cosine similarities
    are exact, but neighbour selection is approximate. The beam width is doubled until at most a
    ``tolerance`` fraction of the results improves and every query has ``n`` results. With a
    negative ``tolerance`` it is doubled until the search is exact.
    """
    query_items, query_stats = checkpoint_with_metrics(
        _to_sparse_items(queries, key),
        n_queries=F.count("*"),
        item_bytes=avg(_item_bytes()),
    )
    candidate_items = (
        query_items if candidates is None else _to_sparse_items(candidates, key)
    )
    # Duplicate vectors score the same for every query, so n + 1 copies of each are enough.
    deduplicated = top_k(candidate_items, n + 1, ["columns", "values"], ["item"]).drop(
        "rank"
    )
    tree = _LeaderTree(deduplicated, width, fan_out)
    neighbours = None
    for beam, results in tree.widening_searches(
        query_items, n, query_stats["item_bytes"] or 0
    ):
        compared = _with_previous_similarity(results, neighbours)
        is_converged = col("similarity") <= col("former") + _EPSILON
        neighbours, metrics = checkpoint_with_metrics(
            compared, rows=F.count("*"), settled=count_if(is_converged)
        )
        is_complete = metrics["rows"] == n * query_stats["n_queries"]
        if (
            beam >= tree.n_cells
            or is_complete
            and metrics["settled"] >= (1 - tolerance) * metrics["rows"]
        ):
            return neighbours.select(
                col("item").alias(key), "rank", "neighbour", "similarity"
            )


def exact_neighbours(
    vectors: DataFrame, key: str, width: int, n: int, decimals: int | None = None
) -> DataFrame:
    """Find exact nearest neighbours by brute force, for inputs of bounded size.

    Similarities are compared to ``decimals`` decimal places, with ties broken by the lower key.
    """
    items = _to_sparse_items(vectors, key)
    neighbours = _best(
        _route_to_root(items),
        _assign_to_root(items),
        width,
        n,
        others_only=True,
        decimals=decimals,
    )
    return neighbours.select(col("item").alias(key), "rank", "neighbour", "similarity")


class _LeaderTree:
    """Tree index, built top-down, whose levels assign items a ``district`` and ``cell``.

    The leaf level contains every item.
    """

    def __init__(self, items: DataFrame, width: int, fan_out: int):
        if fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, not {fan_out}")
        uniform_hash = (
            shiftrightunsigned(xxhash64("item", lit("height")), 11) + 1
        ) / 2**53
        items = checkpoint(
            items.withColumn("height", floor(-log(float(fan_out), uniform_hash)))
        )
        height_stats = (
            items.groupBy("height").agg(F.count("*"), total(_item_bytes())).collect()
        )

        def count_at_or_above(height: int) -> int:
            return sum(
                n_items
                for item_height, n_items, _ in height_stats
                if item_height >= height
            )

        # Skip levels that fit entirely within the initial beam, since they would prune nothing.
        top_height = next(
            height
            for height in count()
            if count_at_or_above(height + 1) <= _INITIAL_BEAM_WIDTH
        )
        self.n_cells = count_at_or_above(1) if top_height else 1
        self._width = width
        self._n_districts = count_at_or_above(2) if top_height > 1 else 1
        self._sent: list[Broadcast] = []
        self._stored: list[DataFrame] = []
        level = _assign_to_root(
            items.filter(col("height") >= top_height).select(*_ITEM_COLUMNS)
        )
        n_bytes = 0
        for height in reversed(range(top_height)):
            n_bytes += sum(
                size for item_height, _, size in height_stats if item_height > height
            )
            if n_bytes <= MAX_GUIDE_BYTES:
                leader_batch = sort_by_cell(
                    level.withColumn("leads", _leader_cell_id("item")).toArrow()
                )
                self._sent.append(
                    items.sparkSession.sparkContext.broadcast(leader_batch)
                )
            else:
                self._stored.append(level)
            leaders = level.withColumns(
                {"district": col("cell"), "cell": _leader_cell_id("item")}
            )
            routed = self._route(
                items.filter(col("height") == height).select(*_ITEM_COLUMNS), 1
            )
            level = checkpoint(
                leaders.unionByName(routed.select(*_ITEM_COLUMNS, inline("route")))
            )
        self._members = level

    def widening_searches(
        self, queries: DataFrame, n: int, item_bytes: float
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield doubling beam widths with their results, for queries of about ``item_bytes``."""
        beam = _INITIAL_BEAM_WIDTH
        while True:
            n_beams = self._n_beams_together(beam, item_bytes)
            results = self.search(queries, beam, n, n_beams)
            if n_beams > 1:
                results = checkpoint(results)
            for beam_index in range(n_beams):
                yield beam << beam_index, results.filter(
                    col("turn") == beam_index
                ).drop("turn")
            beam <<= n_beams

    def search(
        self, queries: DataFrame, beam: int, n: int, n_beams: int = 1
    ) -> DataFrame:
        """Search ``n_beams`` widths, doubling from ``beam``; ``turn`` indexes the widths from 0."""
        beam_widths = {
            f"route_{beam_index}": beam << beam_index for beam_index in range(n_beams)
        }
        if self._sent and not self._stored:
            beams = {
                route: self._beams(n_cells) for route, n_cells in beam_widths.items()
            }
            routed = _route_items(queries, self._sent, beams, self._width)
        else:
            routed = queries
            for route, n_cells in beam_widths.items():
                routed = self._route(routed, n_cells).withColumnRenamed("route", route)
        sides = checkpoint(routed), self._members
        return _best(
            *sides, self._width, n, others_only=True, routes=list(beam_widths)
        ).drop("cell")

    def _n_beams_together(self, beam: int, item_bytes: float) -> int:
        """Return how many beam widths, starting at ``beam``, to batch into one search.

        Batching shuffles less data only if there are so few districts that a wider beam adds
        hardly any, and the combined routes are smaller than the vector.
        """
        if self._stored or self._n_districts > 2 * beam:
            return 1
        beams = [beam]
        while len(beams) < _BEAMS_PER_PASS and beams[-1] < self.n_cells:
            if _BYTES_PER_ROUTE_ENTRY * (sum(beams) + 2 * beams[-1]) > item_bytes:
                break
            beams.append(2 * beams[-1])
        return len(beams)

    def _beams(self, n_cells: int) -> list[int]:
        """Return the beam width at each level of a traversal that ends in ``n_cells`` cells."""
        n_levels = len(self._sent) + len(self._stored)
        return [max(n_cells, _ASSIGNMENT_BEAM_WIDTH)] * (n_levels - 1) + [n_cells]

    def _route(self, items: DataFrame, n_cells: int) -> DataFrame:
        """Add ``route``: the district and cell of the ``n_cells`` nearest lowest-level leaders."""
        n_broadcast_levels = len(self._sent)
        beams = self._beams(n_cells)
        routed = _route_to_root(items)
        if n_broadcast_levels:
            routed = _route_items(items, self._sent, {"route": beams}, self._width)
        route_entry = struct(
            col("cell").alias("district"), _leader_cell_id("neighbour").alias("cell")
        )
        for level, beam in zip(self._stored, beams[n_broadcast_levels:]):
            nearest = _best(
                checkpoint(routed), level, self._width, beam, others_only=False
            )
            routes = nearest.groupBy("item").agg(
                collect_list(route_entry).alias("route")
            )
            routed = items.join(routes, "item")
        return routed


def _route_items(
    items: DataFrame, levels: list[Broadcast], routes: dict[str, list[int]], width: int
) -> DataFrame:
    """Add the ``routes`` columns by beam search over broadcast ``levels``, without a shuffle."""

    def compute_route(batch: pa.RecordBatch, beams: list[int]) -> pa.Array:
        cells = to_list_array(np.full((len(batch), 1), _ROOT_ID))
        for level, beam in zip(levels, beams):
            item_indices, leader_indices, _ = top_matches_in_cells(
                batch, cells, level.value, width, beam, MAX_TILE_ITEMS
            )
            leaders = level.value.select(["cell", "leads"]).take(leader_indices)
            cells = group_values_by_row(item_indices, len(batch), leaders["leads"])
        route_entries = leaders.rename_columns(["district", "cell"])
        return group_values_by_row(
            item_indices, len(batch), route_entries.to_struct_array()
        )

    def append_routes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for name, beams in routes.items():
                batch = batch.append_column(name, compute_route(batch, beams))
            yield batch

    routed = items.withColumns(
        dict.fromkeys(routes, array(struct(*_root_cell_columns())))
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in routed.dtypes)
    return items.mapInArrow(
        lambda batches: spool_batches(append_routes(batches)), schema
    )


def _to_sparse_items(vectors: DataFrame, key: str) -> DataFrame:
    return vectors.select(
        col(key).alias("item"),
        vector_indices("features").alias("columns"),
        vector_values("features").alias("values"),
    )


def _item_bytes() -> Column:
    """Estimate an item's size in a tile: an int and a double per stored value, plus its IDs."""
    return 12 * F.size("values").cast("bigint") + 48


def _root_cell_columns() -> list[Column]:
    return [lit(_ROOT_ID).cast("bigint").alias(name) for name in ("district", "cell")]


def _assign_to_root(items: DataFrame) -> DataFrame:
    return items.select("*", *_root_cell_columns())


def _route_to_root(items: DataFrame) -> DataFrame:
    return items.withColumn("route", array(struct(*_root_cell_columns())))


def _explode_routes(routed: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Explode ``routes`` to one row per item and ``district``, with each route's ``cells`` in it."""
    district_entries = [
        F.filter(name, lambda entry: entry["district"] == col("district"))
        for name in routes
    ]
    districts = array_distinct(concat(*(col(name)["district"] for name in routes)))
    cells = array(*(entries["cell"] for entries in district_entries)).alias("cells")
    return routed.withColumn("district", explode(districts)).select(
        *_ITEM_COLUMNS, "district", cells
    )


def _leader_cell_id(leader: str) -> Column:
    return xxhash64(leader)


def _with_previous_similarity(
    results: DataFrame, previous: DataFrame | None
) -> DataFrame:
    """Add ``former``: the similarity at the same rank in the previous search, if any."""
    if previous is None:
        return results.withColumn("former", lit(None).cast("double"))
    previous_scores = previous.select("item", "rank", col("similarity").alias("former"))
    return results.join(previous_scores, ["item", "rank"], "left")


def _best(
    routed: DataFrame,
    members: DataFrame,
    width: int,
    n: int,
    *,
    others_only: bool,
    decimals: int | None = None,
    routes: Sequence[str] = ("route",),
) -> DataFrame:
    """Return each ``item``'s top ``n`` matches, with their cells, among the cells on each route.

    ``turn`` is the index of the route column in ``routes``.
    """

    def search_route(
        queries: pa.RecordBatch, candidates: pa.RecordBatch, route_index: int
    ) -> pa.Table:
        query_indices = candidate_indices = np.empty(0, np.intp)
        similarities = np.empty(0)
        if len(queries) and len(candidates):
            self_indices = None
            if others_only:
                self_indices = (
                    pc.index_in(queries["item"], candidates["item"])
                    .fill_null(-1)
                    .to_numpy()
                )
            cells = queries["cells"].flatten()[route_index :: len(routes)]
            query_indices, candidate_indices, similarities = top_matches_in_cells(
                queries,
                cells,
                candidates,
                width,
                n,
                MAX_TILE_ITEMS,
                own=self_indices,
                decimals=decimals,
            )
        return pa.table(
            {
                "item": queries["item"].take(query_indices),
                "neighbour": candidates["item"].take(candidate_indices),
                "cell": candidates["cell"].take(candidate_indices),
                "similarity": similarities,
                "turn": np.full(len(similarities), route_index, np.int32),
            }
        )

    def search_tile_pair(query_tile: pa.Table, member_tile: pa.Table) -> pa.Table:
        sides = query_tile, member_tile
        if len(query_tile) and len(member_tile):
            sides = query_tile.combine_chunks().to_batches()[0], sort_by_cell(
                member_tile
            )
        return pa.concat_tables(
            search_route(*sides, route_index) for route_index in range(len(routes))
        )

    probes = _explode_routes(routed, routes)
    tile_counts, n_tasks = _tiles_per_district(probes, members)
    cogroup_keys = ("meeting_district", "visit_tile", "member_tile")

    def group_by_tile_pair(
        items: DataFrame, cell_col: str, tile_col: str, other_tile_col: str
    ) -> GroupedData:
        """Hash each item to one tile on its side and replicate it for each tile on the other."""
        replicated = tile_counts.join(items, ["district"], spread_by="item").select(
            col("district").alias("meeting_district"),
            hash_bucket("item", col(f"n_{tile_col}s")).alias(tile_col),
            explode(sequence(lit(0), col(f"n_{other_tile_col}s") - 1)).alias(
                other_tile_col
            ),
            *(col(name).alias(name) for name in (*_ITEM_COLUMNS, cell_col)),
        )
        return replicated.repartition(n_tasks, *cogroup_keys).groupBy(*cogroup_keys)

    item_type, neighbour_type = (
        dict(side.dtypes)["item"] for side in (probes, members)
    )
    schema = f"item {item_type}, neighbour {neighbour_type}, cell bigint, similarity double, turn int"
    matches = (
        group_by_tile_pair(probes, "cells", "visit_tile", "member_tile")
        .cogroup(group_by_tile_pair(members, "cell", "member_tile", "visit_tile"))
        .applyInArrow(search_tile_pair, schema)
    )
    return top_k(matches, n, ["item", "turn"], [desc("similarity"), "neighbour"])


def _tiles_per_district(
    probes: DataFrame, members: DataFrame
) -> tuple[LookupTable, int]:
    """Return the tile count for each side of each district and the task count for all tile pairs."""

    def measure_districts(side: DataFrame, prefix: str, extra_agg: Column) -> DataFrame:
        return side.groupBy("district").agg(
            F.count("*").alias(f"{prefix}_rows"),
            total(_item_bytes()).alias(f"{prefix}_bytes"),
            extra_agg,
        )

    def count_tiles(prefix: str, count_col: str) -> Column:
        tiles_by_items = col(count_col) / col("n_cells") / MAX_TILE_ITEMS
        return ceil(
            greatest(tiles_by_items, col(f"{prefix}_bytes") / MAX_TILE_BYTES)
        ).cast("int")

    def estimate_shuffle_size(unit: str) -> Column:
        return total(
            expr(f"visit_{unit} * n_member_tiles + member_{unit} * n_visit_tiles")
        )

    district_stats = (
        measure_districts(
            probes, "visit", total(F.size(element_at("cells", -1))).alias("n_stops")
        )
        .join(
            measure_districts(
                members, "member", count_distinct("cell").alias("n_cells")
            ),
            "district",
        )
        .withColumn("n_visit_tiles", count_tiles("visit", "n_stops"))
        .withColumn("n_member_tiles", count_tiles("member", "member_rows"))
    )
    tile_counts, metrics = checkpoint_with_metrics(
        district_stats,
        n_bytes=total(row_bytes(district_stats)),
        rows=estimate_shuffle_size("rows"),
        bytes=estimate_shuffle_size("bytes"),
    )
    # An explicit partition count prevents AQE coalescing; these rows are small but CPU-intensive.
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        parallelism,
        metrics["rows"] / _ITEMS_PER_TASK,
        metrics["bytes"] / MAX_TILE_BYTES,
    )
    return LookupTable(tile_counts, metrics["n_bytes"]), math.ceil(n_tasks)
