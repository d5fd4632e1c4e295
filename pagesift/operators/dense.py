"""Dense linear algebra on fixed-length `array<double>` columns, and conversion to and from NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, lit, sqrt, try_divide, zip_with

from pagesift.operators.sparse import SparseRows

TERM_VECTOR_SCHEMA = "term string, vector array<double>"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per vector."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        lists.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(lists), width)
    )


def to_vectors(matrix: np.ndarray, dtype: type = np.float64) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(dtype, copy=False).ravel())


def term_matrix(
    rows: SparseRows, entries: pa.Table, width: int, missing: float = 0.0
) -> np.ndarray:
    """Stack the `vector` of each term in a block, in column order. Terms without one are filled with `missing`."""
    matrix = np.full((len(rows.terms), width), missing)
    matrix[entries["column"].to_numpy()] = to_matrix(entries["vector"], width)
    return matrix


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def cosine(vector: Column | str, other: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or null if either is all zeros."""
    products = zip_with(vector, other, lambda left, right: left * right)
    dot = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return try_divide(dot, sqrt(squared_norm(vector) * squared_norm(other)))


def build_vector_column(template: str, indices: Iterable[int]) -> Column:
    """Build an array column by substituting each index for `{0}` in a SQL expression template."""
    return expr("array(" + ", ".join(template.format(i) for i in indices) + ")")


def sum_by_term(partial_sums: DataFrame, width: int) -> DataFrame:
    """Sum vectors element-wise by term. The input precision is preserved in both the shuffle and the result."""
    total = build_vector_column("sum(vector[{0}])", range(width)).cast(
        partial_sums.schema["vector"].dataType
    )
    return partial_sums.repartition("term").groupBy("term").agg(total.alias("vector"))


def column_totals(vectors: DataFrame, width: int, squared: bool = False) -> np.ndarray:
    """Sum each vector element over all rows, squaring it first if `squared` is set."""
    template = "sum(vector[{0}] * vector[{0}])" if squared else "sum(vector[{0}])"
    totals = vectors.agg(build_vector_column(template, range(width))).first()[0]
    return np.array([total or 0.0 for total in totals])


def gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Compute the `width` by `width` Gram matrix `X.T @ X`, where the rows of `X` are the vectors."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = to_matrix(batch["vector"], width)
            gram += matrix.T @ matrix
        yield pa.record_batch({"place": np.arange(gram.size), "product": gram.ravel()})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_gram, "place bigint, product double"
    )
    total = np.zeros(width * width)
    for flat_index, product in partial_sums.groupBy("place").sum("product").collect():
        total[flat_index] = product
    return total.reshape(width, width)


def rotate_vectors(vectors: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Multiply each row's `vector` by a small local matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = to_matrix(batch["vector"], len(rotation)) @ rotation
            yield pa.record_batch(
                {"term": batch["term"], "vector": to_vectors(product)}
            )

    return vectors.mapInArrow(multiply, TERM_VECTOR_SCHEMA)
