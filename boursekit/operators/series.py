"""Daily time series as rows of a distributed matrix, and that matrix's principal components.

Each series is one row with a `name`, its `days` since the Unix epoch, and the corresponding `values`.
Nulls and days missing from the shared date axis are treated as 0. The calendar bounds
the width of the matrix; only the number of rows grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WIDTH = 256


def to_series(df: DataFrame, name_col: str, date_col: str, value_col: str) -> DataFrame:
    """Group `df` into one series per `name_col` value. Expects at most one row per name and date."""
    point = F.struct(
        F.unix_date(date_col).alias("day"),
        F.col(value_col).cast("double").alias("value"),
    )
    points = df.groupBy(F.col(name_col).alias("name")).agg(
        F.collect_list(point).alias("points")
    )
    return points.select(
        "name", F.col("points.day").alias("days"), F.col("points.value").alias("values")
    )


def collect_date_axis(series: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct days across all `series`."""
    days = series.select(F.explode("days")).distinct().collect()
    return np.array(sorted(row[0] for row in days), dtype=np.int64)


def to_centred_matrix(
    series: pa.RecordBatch | pa.Table, axis: np.ndarray
) -> np.ndarray:
    """Convert `series` to dense, mean-centred rows over `axis`. A constant series becomes exactly 0."""
    rows = np.repeat(
        np.arange(len(series)), np.asarray(pc.list_value_length(series["days"]))
    )
    columns = np.searchsorted(axis, np.asarray(pc.list_flatten(series["days"])))
    matrix = np.zeros((len(series), len(axis)))
    matrix[rows, columns] = np.asarray(pc.list_flatten(series["values"]).fill_null(0.0))
    shifted = matrix - matrix[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)


def compute_principal_components(
    series: DataFrame,
    axis: np.ndarray,
    num_factors: int,
    width: int = BLOCK_WIDTH,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Return the `num_factors` orthonormal factors over `axis` that explain the most variance in the centred `series`.

    Uses subspace iteration (Halko, Martinsson and Tropp, 2011). Each iteration multiplies the
    Gram matrix by a block of `width` trial vectors, and only that small product leaves the
    executors. Iteration stops when the eigenvector residual norms sum to at most `tolerance`
    times the sum of the eigenvalues. Factors beyond the number of days are 0.
    """
    factors = np.zeros((len(axis), num_factors))
    if not len(axis):
        return factors
    block = np.random.default_rng(0).standard_normal((len(axis), min(width, len(axis))))
    while True:
        basis = np.linalg.qr(block).Q
        block = _multiply_by_gram_matrix(series, axis, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ block)
        eigenvalues = eigenvalues[::-1][:num_factors]
        rotation = rotation[:, ::-1][:, :num_factors]
        eigenvectors = basis @ rotation
        residuals = np.linalg.norm(
            block @ rotation - eigenvectors * eigenvalues, axis=0
        )
        if residuals.sum() <= tolerance * eigenvalues.sum():
            factors[:, : eigenvectors.shape[1]] = eigenvectors
            return factors


def project_onto_factors(
    series: DataFrame, axis: np.ndarray, factors: np.ndarray
) -> DataFrame:
    """Return the `name`, `sum_of_squares` and `exposures` (dot products with `factors`) of each centred series."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_centred_matrix(batch, axis)
            exposures = pa.array((matrix @ factors).tolist(), pa.list_(pa.float64()))
            yield pa.record_batch(
                {
                    "name": batch["name"],
                    "sum_of_squares": (matrix**2).sum(1),
                    "exposures": exposures,
                }
            )

    return series.mapInArrow(
        project_batches, "name string, sum_of_squares double, exposures array<double>"
    )


def _multiply_by_gram_matrix(
    series: DataFrame, axis: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis.shape)
        for batch in batches:
            matrix = to_centred_matrix(batch, axis)
            product += matrix.T @ (matrix @ basis)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    partial_products = series.mapInArrow(
        multiply_partition, "cell bigint, value double"
    )
    cells = (
        partial_products.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    product = np.zeros(basis.size)
    product[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return product.reshape(basis.shape)
