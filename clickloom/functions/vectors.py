"""Vectors of a fixed length, in columns and in Arrow batches, and repeatable random numbers."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, split, xxhash64


def vector_to_columns(vector: Column, size: int, prefix: str) -> list[Column]:
    """Spread an array into the columns `<prefix>_0` to `<prefix>_<size - 1>`."""
    return [vector[index].alias(f"{prefix}_{index}") for index in range(size)]


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """A non-empty array literal. Passed as one text, it costs one call however long it is."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")


def list_array_to_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Arrow lists of `size` numbers each as a matrix with one column per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, size).T


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of `as_matrix`."""
    size, count = matrix.shape
    return pa.ListArray.from_arrays(np.arange(count + 1) * size, matrix.T.ravel())


def factorize(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Number the different values from 0 without gaps. Null is a value of its own."""
    return pc.index_in(values, pc.unique(values)).to_numpy().astype(np.int64)


def hashed_uniform(*values: Column) -> Column:
    """A number in (0, 1) that looks random but depends on `values` alone.

    Unlike `rand`, it is the same under any partitioning and when a lost task is run again.
    """
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)
