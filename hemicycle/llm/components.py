"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least

from hemicycle.functions.numbers import total
from hemicycle.llm.kernels.forest import contract
from hemicycle.llm.storage import store, store_with_metrics
from hemicycle.operators.joins import LookupTable, row_bytes


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null bigint columns. The number of iterations is logarithmic in the
    size of the largest component, and each iteration is materialised in the shared folder.
    Neighbours are only aggregated to their minimum and the edges of high-degree nodes are salted,
    so no task has to collect an entire group.
    """
    edges = _contract_edges(edges)
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbour_bounds = symmetric_edges.groupBy("node").agg(
            least("node", F.min("other")).alias("smallest"),
            F.max("other").alias("largest"),
        )
        # Once a component is a star, a node with a smaller neighbour has no other neighbours.
        unconverged = (col("smallest") < col("node")) & (
            col("smallest") != col("largest")
        )
        min_neighbours, metrics = store_with_metrics(
            neighbour_bounds,
            n_unsettled=count_if(unconverged),
            n_bytes=total(row_bytes(neighbour_bounds)),
        )
        if not metrics["n_unsettled"]:
            leaves = min_neighbours.filter(col("smallest") < col("node"))
            return leaves.select("node", col("smallest").alias("root"))
        edges = _contract_edges(
            _small_star_step(
                _large_star_step(edges, min_neighbours, metrics["n_bytes"])
            )
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edge count while preserving components. Output edges have ``other < node``."""
    return store(
        edges.toDF("node", "other").mapInArrow(contract, "node bigint, other bigint")
    )


def _large_star_step(
    edges: DataFrame, min_neighbours: DataFrame, n_bytes: int
) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    lookup = LookupTable(
        min_neighbours.select(col("node").alias("other"), "smallest"), n_bytes
    )
    joined = lookup.join(edges, ["other"], spread_by="node")
    return joined.select("node", col("smallest").alias("other"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    lookup = LookupTable.stored(
        edges.groupBy("node").agg(F.min("other").alias("smallest"))
    )
    neighbour_edges = lookup.join(edges, ["node"], spread_by="other").select(
        "other", "smallest"
    )
    return lookup.table.union(neighbour_edges).distinct()
