"""Expressions over MLlib vector columns. Sparse vectors are never densified."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    coalesce,
    from_json,
    lit,
    sequence,
    sqrt,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

from hemicycle.linalg.sparse import SparseRows, to_list_array


def vector_values(vector: str) -> Column:
    return unwrap_udt(vector)["values"]


def vector_indices(vector: str) -> Column:
    """Return the indices matching :func:`vector_values` (all indices for a dense vector)."""
    size = F.size(vector_values(vector))
    return coalesce(
        unwrap_udt(vector)["indices"], F.slice(sequence(lit(0), size), 1, size)
    )


def vector_entries(vector: str, index_field: str, value_field: str) -> Column:
    """Return a vector's stored entries as an array of structs with the given field names."""
    return arrays_zip(
        vector_indices(vector).alias(index_field),
        vector_values(vector).alias(value_field),
    )


def array_norm(values: Column) -> Column:
    """Return the L2 norm of an array of doubles."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def norm(vector: str) -> Column:
    """Return the L2 norm of a vector."""
    return array_norm(vector_values(vector))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending ``indices`` and their ``values``."""
    # Spark cannot cast a struct to a vector, so round-trip through JSON instead.
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]


def map_vector_batches(
    func: Callable[..., np.ndarray],
    return_type: str,
    vector: str,
    *extra_cols: str | Column
) -> Column:
    """Apply ``func(rows, *extra_cols)`` to each Arrow batch, returning a scalar or array per row.

    Spark has no built-in sparse vector-matrix product, and an implementation using higher-order
    functions is about ten times slower than this UDF.
    """

    @arrow_udf(return_type)
    def vector_arithmetic(*columns: pa.Array) -> pa.Array:
        indices, values, *extra_arrays = columns
        rows = SparseRows.from_lists(indices, values)
        result = func(rows, *(column.to_numpy() for column in extra_arrays))
        return pa.array(result) if result.ndim == 1 else to_list_array(result)

    return vector_arithmetic(vector_indices(vector), vector_values(vector), *extra_cols)


def project(
    vector: str, directions: np.ndarray, offsets: np.ndarray | float = 0.0
) -> Column:
    """Return a vector's dot products with the rows of ``directions``, plus ``offsets``."""
    return map_vector_batches(
        lambda rows: rows.dots(directions) + offsets, "array<double>", vector
    )
