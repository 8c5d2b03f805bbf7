"""Truncated singular value decompositions of uncentred document-term matrices.

A large matrix stays on the executors as row blocks. Each pass broadcasts a few vectors and collects
their products, so network traffic depends on the vocabulary size and not on the corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from hemicycle.functions.vectors import vector_indices, vector_values
from hemicycle.linalg.batches import spool_batches
from hemicycle.linalg.eigen import SingularVectorSolver
from hemicycle.linalg.sparse import SparseRows, iter_packed_blocks
from hemicycle.sources.workspace import cached

# Partial products are tree-aggregated on the executors, FAN_IN at a time, until they fit the limit.
# The solver takes dozens of passes, and the driver collects up to MAX_COLLECTED_BYTES on each.
FAN_IN = 32
MAX_COLLECTED_BYTES = 4 * 2**20

Decomposition = tuple[np.ndarray, np.ndarray]


class RowBlocks:
    """A distributed sparse matrix A, packed for repeated multiplication."""

    def __init__(self, blocks: DataFrame):
        self._blocks = blocks
        self._n_tasks = blocks.rdd.getNumPartitions()

    def gram_times(self, vectors: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ v`` for every row ``v`` of ``vectors``, in one pass."""
        shape = vectors.shape
        broadcast_vectors = self._blocks.sparkSession.sparkContext.broadcast(vectors)

        def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            product = np.zeros(shape)
            for batch in batches:
                for block in iter_packed_blocks(batch):
                    weights = np.frombuffer(block["weights"])
                    product += SparseRows.unpack(block).gram_times(
                        broadcast_vectors.value, weights
                    )
            yield pa.record_batch({"product": [product.tobytes()]})

        def sum_partials(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            buffers = (
                partial.as_buffer() for batch in batches for partial in batch["product"]
            )
            return sum(
                (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
                np.zeros(shape),
            )

        def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"product": [sum_partials(batches).tobytes()]})

        partials = self._blocks.mapInArrow(multiply, "product binary")
        n_partials = self._n_tasks
        while n_partials > 1 and n_partials * vectors.nbytes > MAX_COLLECTED_BYTES:
            n_partials = math.ceil(n_partials / FAN_IN)
            tagged = partials.withColumn("task", spark_partition_id())
            repartitioned = tagged.repartitionById(
                n_partials, (col("task") / FAN_IN).cast("int")
            )
            partials = repartitioned.sortWithinPartitions("task").mapInArrow(
                merge, "product binary"
            )
        try:
            return sum_partials(partials.toArrow().to_batches())
        finally:
            broadcast_vectors.destroy()


@contextmanager
def row_blocks(vectors: DataFrame, weight: Column | float = 1.0) -> Iterator[RowBlocks]:
    """Yield the ``features`` matrix with rows weighted by ``weight``, cached within the context."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, values, weights in (batch.columns for batch in batches):
            block = SparseRows.from_lists(columns, values).pack()
            yield pa.RecordBatch.from_pylist(
                [block | {"weights": weights.to_numpy().tobytes()}]
            )

    rows = vectors.select(
        vector_indices("features").alias("columns"),
        vector_values("features").alias("values"),
        lit(weight).cast("double").alias("weight"),
    )
    schema = "lengths binary, columns binary, values binary, weights binary"
    with cached(
        rows.mapInArrow(lambda batches: spool_batches(pack(batches)), schema)
    ) as blocks:
        yield RowBlocks(blocks)


def compute_truncated_svd(
    vectors: DataFrame, width: int, k: int, min_gain: float = 0.0
) -> Decomposition:
    """Return the top ``k`` singular values and right singular vectors of the ``features`` matrix."""
    with row_blocks(vectors) as matrix:
        return SingularVectorSolver(width, k, min_gain=min_gain).run(matrix.gram_times)
