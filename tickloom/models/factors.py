"""Principal component analysis (PCA) of instrument returns."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.plans.workspace import checkpoint, materialize

_BLOCK_SIZE = 48
_MAX_BASIS_BLOCKS = 8
_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-10
_RANK_TOLERANCE = 1e-6
_SCHEMA = "factor int, symbol string, explained_share double, loading double"


def compute_principal_factors(
    returns: DataFrame, factors: int = 3, most_passes: int = 100
) -> DataFrame:
    """Compute each symbol's `loading` on the leading eigenvectors of the return correlation matrix.

    Missing returns are treated as 0 in windows where other symbols have one. Symbols that are
    constant after this zero-fill are excluded. Each eigenvector is signed so that its
    largest-magnitude entry is positive.

    The matrix is never built explicitly. A restarted block Krylov solver stores its vectors in a
    table with one row per symbol: the current `basis`, its `images` under the matrix, and the next
    search directions (`fresh`). Only their inner products are collected to the driver, and their
    number does not depend on the input size. Raise `ArithmeticError` if the solver has not
    converged after `most_passes` iterations.
    """
    returns = checkpoint(returns.select("symbol", "slot", "move"))
    num_windows = returns.select("slot").distinct().count()
    scaling_stats = checkpoint(_compute_scaling_stats(returns, num_windows))
    if not (num_symbols := scaling_stats.count()):
        return returns.sparkSession.createDataFrame([], _SCHEMA)

    factors, width = min(factors, num_symbols), max(_BLOCK_SIZE, 2 * factors)
    empty_array = F.array().cast("array<double>")
    initial_directions = F.transform(
        F.sequence(F.lit(1), F.lit(width)), lambda n: F.hash("symbol", n) / 2**31
    )
    subspace = scaling_stats.withColumns(
        {"basis": empty_array, "images": empty_array, "fresh": initial_directions}
    )
    for _ in range(most_passes):
        subspace = checkpoint(_extend_basis(subspace, returns, num_windows, width))
        eigenvalues, rotation = _compute_ritz_pairs(
            *_compute_inner_products(subspace), _MAX_BASIS_BLOCKS * width
        )
        rotate = partial(
            _rotate_basis, values=eigenvalues, rotation=rotation, width=width
        )
        # Materialize, as a checkpoint would retain size estimates that compound with every join.
        subspace = materialize(
            subspace.mapInArrow(rotate, subspace.schema.simpleString()), "factors"
        )
        squared_residuals = F.expr(
            " + ".join(f"fresh[{n}] * fresh[{n}]" for n in range(factors))
        )
        sign_exprs = [
            f"sign(max_by(basis[{n}], (abs(basis[{n}]), symbol)))"
            for n in range(factors)
        ]
        residual_norm, *signs = subspace.agg(
            F.sqrt(F.sum(squared_residuals)), *map(F.expr, sign_exprs)
        ).first()
        if residual_norm <= _TOLERANCE + _ROUNDING_TOLERANCE * eigenvalues[0]:
            return _compute_loadings(
                subspace,
                (eigenvalues[:factors].clip(min=0) / num_symbols).tolist(),
                signs,
            )
    raise ArithmeticError(f"The factors have not settled after {most_passes} passes")


def _compute_scaling_stats(returns: DataFrame, num_windows: int) -> DataFrame:
    """Compute the `mean` and centred `norm` of each non-constant symbol's zero-filled returns."""
    count, mean = F.count("*"), F.avg("move")
    coverage = count / num_windows
    sum_of_squares = count * (F.var_pop("move") + mean * mean * (1 - coverage))
    has_variance = (F.min("move") < F.max("move")) | (
        (count < num_windows) & (F.max("move") != 0)
    )
    scaling_stats = returns.groupBy("symbol").agg(
        (mean * coverage).alias("mean"),
        F.when(has_variance, F.sqrt(sum_of_squares)).alias("norm"),
    )
    return scaling_stats.filter(F.col("norm") > 0)


def _extend_basis(
    subspace: DataFrame, returns: DataFrame, num_windows: int, width: int
) -> DataFrame:
    """Append the search directions to `basis` and their matrix-vector products to `images`.

    For sparse returns R with means m, the centred product is R'(R v) - num_windows * m (m'v).
    """

    def weighted_sums(weight_expr: str, vector_col: str) -> Column:
        terms = ", ".join(
            f"sum({weight_expr} * {vector_col}[{i}])" for i in range(width)
        )
        return F.expr(f"array({terms})").alias("sums")

    mean_corrections = F.lit(
        np.array(subspace.agg(weighted_sums("mean / norm", "fresh")).first()[0])
        * num_windows
    )
    directions = returns.join(subspace.select("symbol", "norm", "fresh"), "symbol")
    window_sums = directions.groupBy("slot").agg(weighted_sums("move / norm", "fresh"))
    symbol_sums = (
        returns.join(window_sums, "slot")
        .groupBy("symbol")
        .agg(weighted_sums("move", "sums"))
    )
    mean, norm = F.col("mean"), F.col("norm")
    image = F.zip_with(
        "sums",
        mean_corrections,
        lambda raw_sum, correction: (raw_sum - mean * correction) / norm,
    )
    extended_cols = {
        "basis": F.concat("basis", "fresh"),
        "images": F.concat("images", image),
    }
    return subspace.join(symbol_sums, "symbol").withColumns(extended_cols).drop("sums")


def _compute_inner_products(subspace: DataFrame) -> list[np.ndarray]:
    """Return the Gram matrix (basis' basis) and the projected matrix (basis' images)."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _to_matrix(batch["basis"]).T
            @ np.hstack([_to_matrix(column) for column in batch.columns])
            for batch in batches
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "product": total.ravel()}
            )

    partial_products = subspace.select("basis", "images").mapInArrow(
        compute_partial_products, "cell long, product double"
    )
    products = (
        partial_products.groupBy("cell")
        .sum("product")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    return np.hsplit(products.reshape(round((len(products) / 2) ** 0.5), -1), 2)


def _compute_ritz_pairs(
    gram: np.ndarray, projected: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, ...]:
    """Return the largest Ritz values and the basis coefficients of their Ritz vectors."""
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram / norms / norms[:, None])
    is_independent = gram_eigenvalues > _RANK_TOLERANCE
    orthonormal = (
        gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
        / norms[:, None]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    return (
        eigenvalues[::-1][:max_pairs],
        orthonormal @ eigenvectors[:, ::-1][:, :max_pairs],
    )


def _rotate_basis(
    batches: Iterator[pa.RecordBatch],
    values: np.ndarray,
    rotation: np.ndarray,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Set `basis` to the Ritz vectors and `fresh` to the residuals of the first `width` of them."""
    for batch in batches:
        basis, images = (
            _to_matrix(batch[name]) @ rotation for name in ("basis", "images")
        )
        residuals = np.pad(images - basis * values, [(0, 0), (0, width)])[:, :width]
        vectors = {"basis": basis, "images": images, "fresh": residuals}
        columns = {name: batch[name] for name in batch.schema.names}
        yield pa.record_batch(
            columns | {name: list(rows) for name, rows in vectors.items()}
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_loadings(
    subspace: DataFrame, variance_ratios: list[float], signs: list[float]
) -> DataFrame:
    entries = subspace.select(
        "symbol", F.posexplode(F.slice("basis", 1, len(variance_ratios)))
    )
    return entries.select(
        (F.col("pos") + 1).alias("factor"),
        "symbol",
        F.get(F.lit(variance_ratios), "pos").alias("explained_share"),
        (F.col("col") * F.get(F.lit(signs), "pos")).alias("loading"),
    )
