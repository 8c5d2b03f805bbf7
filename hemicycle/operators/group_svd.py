"""Batched truncated SVD of several matrices using shared distributed passes.

Every matrix, regardless of size, is hash-partitioned into row blocks. Its solver starts from
seeded random vectors and iterates over all its blocks until the singular vectors converge. Block
contents and summation order depend only on that matrix, so its result is bitwise reproducible
regardless of the other matrices in the batch. This matters when singular values are tied, because
rounding then determines which of the equally valid singular vectors are returned.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit
from pyspark.sql.types import ArrayType

from hemicycle.functions.numbers import hash_bucket
from hemicycle.linalg.eigen import SingularVectorSolver
from hemicycle.linalg.sparse import SparseRows, iter_packed_blocks
from hemicycle.operators.svd import FAN_IN, Decomposition
from hemicycle.sources.workspace import cached

CELLS_PER_BLOCK = 2**20

_CELL_COLUMNS = ("term_id", "value")
_BLOCK_SCHEMA = "matrix int, block int, lengths binary, columns binary, values binary"
_PRODUCT_SCHEMA = "matrix int, block int, product binary"


class MatrixShape(NamedTuple):
    width: int
    n_cells: int

    @property
    def n_blocks(self) -> int:
        return math.ceil(self.n_cells / CELLS_PER_BLOCK)


def compute_batched_svd(
    cells: DataFrame, shapes: Sequence[MatrixShape], k: int
) -> list[Decomposition]:
    """Compute the top ``k`` singular values and right singular vectors of each matrix.

    ``cells`` has (matrix, row, term_id, value), where ``matrix`` is an index into ``shapes``.
    Duplicate cells are summed. ``term_id`` and ``value`` may be arrays holding many cells of a
    row, which need much less memory to shuffle and sort.
    """
    with cached(_blocks(cells, shapes)) as blocks:
        solvers = [SingularVectorSolver(shape.width, k) for shape in shapes]
        while probes := {
            i: solver.probe for i, solver in enumerate(solvers) if not solver.done
        }:
            n_blocks = max(shapes[matrix_id].n_blocks for matrix_id in probes)
            for matrix_id, product in _gram_times(blocks, probes, n_blocks):
                solvers[matrix_id].absorb(
                    np.frombuffer(product).reshape(probes[matrix_id].shape)
                )
    return [solver.result() for solver in solvers]


def _blocks(cells: DataFrame, shapes: Sequence[MatrixShape]) -> DataFrame:
    """Pack cells into row blocks. Each task sorts, packs and multiplies about one full block."""
    n_blocks = [shape.n_blocks for shape in shapes]

    def pack_block(block: pa.Table) -> pa.Table:
        row_ids = (
            block["row"]
            .to_numpy()
            .repeat(pc.list_value_length(block["term_id"]).to_numpy())
        )
        columns, values = (
            pc.list_flatten(block[name]).to_numpy() for name in _CELL_COLUMNS
        )
        sparse_rows = SparseRows.from_cells(row_ids, columns, values)
        packed = block.select(["matrix", "block"]).slice(0, 1)
        for name, buffer in sparse_rows.pack().items():
            packed = packed.append_column(name, [[buffer]])
        return packed

    if not isinstance(cells.schema["term_id"].dataType, ArrayType):
        cells = cells.withColumns({name: array(name) for name in _CELL_COLUMNS})
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    # Blocks of a multi-block matrix are more than half full, so only small matrices share a task.
    n_half_blocks = math.ceil(
        2 * sum(shape.n_cells for shape in shapes) / CELLS_PER_BLOCK
    )
    n_partitions = min(sum(n_blocks), max(parallelism, n_half_blocks))
    block_offset = get(lit(np.cumsum([0, *n_blocks]).tolist()), "matrix")
    return (
        cells.withColumn("block", hash_bucket("row", get(lit(n_blocks), "matrix")))
        .withColumn("task", (block_offset + col("block")) % n_partitions)
        .repartitionById(n_partitions, "task")
        .groupBy("task", "matrix", "block")
        .applyInArrow(pack_block, _BLOCK_SCHEMA)
    )


def _gram_times(
    blocks: DataFrame, probes: dict[int, np.ndarray], n_blocks: int
) -> list:
    """Compute ``A.T @ A @ v`` for each matrix ``A`` and its probe vectors ``v`` in one pass.

    Return (matrix index, product bytes) pairs.
    """
    probes_bc = blocks.sparkSession.sparkContext.broadcast(probes)

    def multiply_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = [
                SparseRows.unpack(block)
                .gram_times(probes_bc.value[matrix_id])
                .tobytes()
                for matrix_id, block in zip(
                    batch["matrix"].to_pylist(), iter_packed_blocks(batch)
                )
            ]
            yield batch.select(["matrix", "block"]).append_column(
                "product", pa.array(products)
            )

    def sum_partial_products(parts: pa.Table) -> pa.Table:
        sorted_parts = parts.sort_by("part")["product"]
        product = sum(
            np.frombuffer(part.as_buffer()) for part in sorted_parts
        ).tobytes()
        return (
            parts.select(["matrix", "block"])
            .slice(0, 1)
            .append_column("product", [[product]])
        )

    active_blocks = blocks.filter(col("matrix").isin(list(probes)))
    products = active_blocks.mapInArrow(multiply_blocks, _PRODUCT_SCHEMA)
    while n_blocks > 1:
        n_blocks = math.ceil(n_blocks / FAN_IN)
        merge_cols = {
            "part": col("block"),
            "block": (col("block") / FAN_IN).cast("int"),
        }
        grouped = products.withColumns(merge_cols).groupBy("matrix", "block")
        products = grouped.applyInArrow(sum_partial_products, _PRODUCT_SCHEMA)
    try:
        return products.select("matrix", "product").collect()
    finally:
        probes_bc.destroy()
