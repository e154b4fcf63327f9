"""Two-way (series and date) fixed effects regression with standard errors clustered by store.

There are too many fixed effects for dummy variables, so they are projected out of every variable instead, which
leaves the other coefficients unchanged (Frisch-Waugh-Lovell theorem). Demeaning by series takes a single window.
On an unbalanced panel, demeaning alternately by date and by series only converges towards the joint projection, so
these alternating projections are accelerated with conjugate gradients (Correia, 2017). Each iteration scans only
the distinct series calendars (sets of dates), and the data collected to the driver scales with dates, not stores.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
)

from tillbook.columns import SALES_KEY, SERIES_KEY
from tillbook.functions.numbers import sum_columns
from tillbook.operators.layout import Partitioner, undealt
from tillbook.session import create_local_dataframe, run_concurrently
from tillbook.sources.storage import materialize

# Tolerances are relative to each variable's norm. In order, they bound its residual date means at convergence, its
# remaining norm when absorbed by the fixed effects, and its remaining squared norm when collinear with other terms.
CONVERGENCE_TOLERANCE = 1e-13
ABSORPTION_TOLERANCE = 1e-9
COLLINEARITY_TOLERANCE = 1e-12

ITERATIONS_PER_DATE = 10


def _demean_by_series(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY)
    return df.withColumns(
        {name: col(name) - avg(name).over(series_window) for name in variables}
    )


def _apply_date_effects_operator(
    calendars: DataFrame, days: np.ndarray, date_effects: np.ndarray
) -> np.ndarray:
    """Map ``date_effects`` onto the rows by date, demean by series, and sum the result by date."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(date_effects.shape)
        for batch in batches:
            lengths = batch["days"].value_lengths().to_numpy()
            series_idx = np.repeat(np.arange(len(batch)), lengths)
            date_idx = np.searchsorted(days, batch["days"].flatten())
            weights = batch["count"].to_numpy()[series_idx]
            for total, effects in zip(sums.T, date_effects.T):
                demeaned = (
                    effects[date_idx]
                    - (np.bincount(series_idx, effects[date_idx]) / lengths)[series_idx]
                )
                total += np.bincount(date_idx, weights * demeaned, len(days))
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    cells = (
        calendars.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
    )
    return (
        cells.toArrow().sort_by("cell")["total"].to_numpy().reshape(date_effects.shape)
    )


def conjugate_gradients(
    apply_operator: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: np.ndarray,
) -> np.ndarray:
    """Solve a symmetric, possibly singular system for each column of ``rhs``, with a per-column tolerance."""
    solution = np.zeros(rhs.shape)
    residual = rhs.copy()
    direction = rhs / diagonal
    error = (residual**2 / diagonal).sum(axis=0)
    for _ in range(ITERATIONS_PER_DATE * len(rhs)):
        unconverged = error > tolerance**2
        if not unconverged.any():
            return solution
        matvec = apply_operator(direction)
        step = np.divide(
            error,
            (direction * matvec).sum(axis=0),
            np.zeros(len(error)),
            where=unconverged,
        )
        solution += step * direction
        residual -= step * matvec
        prev_error = error
        error = (residual**2 / diagonal).sum(axis=0)
        direction = (
            residual / diagonal
            + np.divide(error, prev_error, np.zeros(len(error)), where=unconverged)
            * direction
        )
    raise ArithmeticError("The levels of the dates did not converge.")


def absorb_fixed_effects(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Replace each variable with its residual after removing series and date effects. Expects materialized input."""
    spark = df.sparkSession
    day = unix_date("week_date").alias("day")
    demeaned_by_day = _demean_by_series(
        df.withColumn("raw", struct(*variables)), variables
    ).groupBy(day)
    sums = array(*map(F.sum, variables)).alias("sums")
    squares = array(*[F.sum(col("raw")[name] ** 2) for name in variables]).alias(
        "squares"
    )
    calendars = (
        df.groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(day)).alias("days"))
        .groupBy("days")
        .count()
    )
    date_stats, calendars = run_concurrently(
        spark,
        demeaned_by_day.agg(count("*").alias("n_rows"), sums, squares).toArrow,
        lambda: materialize(calendars),
    )
    if not len(date_stats):
        return df
    days, n_rows, sums, squares = [
        np.array(column.to_pylist()) for column in date_stats.sort_by("day").columns
    ]
    tolerance = CONVERGENCE_TOLERANCE * np.sqrt(squares.sum(axis=0))
    date_effects = conjugate_gradients(
        lambda x: _apply_date_effects_operator(calendars, days, x),
        sums,
        n_rows[:, None],
        tolerance,
    )

    joined = df.select("*", day).join(
        broadcast(create_local_dataframe(spark, day=days, levels=list(date_effects))),
        "day",
    )
    adjusted_cols = {
        name: col(name) - col("levels")[i] for i, name in enumerate(variables)
    }
    return _demean_by_series(joined.withColumns(adjusted_cols), variables).select(
        *df.columns
    )


def _generalized_inverse(
    gram_matrix: np.ndarray, raw_squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a generalised inverse of the terms' Gram matrix and a mask of the identifiable coefficients."""
    squares = gram_matrix.diagonal()
    scale = np.divide(
        1,
        np.sqrt(squares),
        np.zeros(len(squares)),
        where=squares > ABSORPTION_TOLERANCE**2 * raw_squares,
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix * np.outer(scale, scale))
    is_zero = eigenvalues < COLLINEARITY_TOLERANCE
    basis = scale[:, None] * eigenvectors[:, ~is_zero]
    return (
        basis / eigenvalues[~is_zero] @ basis.T,
        (eigenvectors[:, is_zero] ** 2).sum(axis=1) < COLLINEARITY_TOLERANCE,
    )


def fit_fixed_effects(
    df: DataFrame,
    target: str,
    models: Mapping[str, Sequence[str]],
    partitioner: Partitioner = undealt,
) -> DataFrame:
    """Estimate the ``coefficient`` and ``std_error`` per ``model`` and ``term``, with ``n_rows`` and ``n_stores``.

    ``df`` must have one row per series and date and no nulls. Standard errors use the sandwich estimator clustered
    by store, with the variance scaled by ``n_stores / (n_stores - 1)``, and are null for a single store. Both values
    are null for a term that is collinear with the fixed effects or other terms. Empty input gives an empty result.
    If ``partitioner`` partitions by store, each pass shuffles the rows once, before any columns are added.
    """
    variables = list(
        dict.fromkeys([target, *[term for terms in models.values() for term in terms]])
    )
    df = materialize(
        df.select(*SALES_KEY, *[col(name).cast("double") for name in variables])
    )

    def product_name(col_a: str, col_b: str) -> str:
        return "_times_".join(sorted([col_a, col_b]))

    residuals = absorb_fixed_effects(
        partitioner(df).withColumn("given", struct(*variables)), variables
    )
    pairs = combinations_with_replacement(variables, 2)
    products = [
        F.sum(col(col_a) * col(col_b)).alias(product_name(col_a, col_b))
        for col_a, col_b in pairs
    ]
    squares = [F.sum(col("given")[name] ** 2).alias(name) for name in variables]
    store_sums = materialize(
        residuals.groupBy("store")
        .agg(count("*").alias("n_rows"), *products, *squares)
        .drop("store")
    )
    totals = store_sums.agg(
        count("*").alias("n_stores"),
        *[F.sum(name).alias(name) for name in store_sums.columns]
    ).first()

    def estimate_terms(model: str, terms: Sequence[str]) -> Iterator[Column]:
        moments = np.array(
            [
                [totals[product_name(term, other)] or 0.0 for other in [*terms, target]]
                for term in terms
            ]
        )
        inverse, identified_mask = _generalized_inverse(
            moments[:, :-1], np.array([totals[term] or 0.0 for term in terms])
        )
        slopes = (inverse @ moments[:, -1]).tolist()
        fitted = [
            sum_columns(
                col(product_name(term, other)) * slope
                for other, slope in zip(terms, slopes)
            )
            for term in terms
        ]
        scores = [
            col(product_name(term, target)) - fitted_product
            for term, fitted_product in zip(terms, fitted)
        ]
        correction = (
            math.sqrt(totals.n_stores / (totals.n_stores - 1))
            if totals.n_stores > 1
            else None
        )
        for term, slope, weights, is_identified in zip(
            terms, slopes, inverse.tolist(), identified_mask.tolist()
        ):
            influence = sum_columns(
                score * weight for score, weight in zip(scores, weights)
            )
            stats = {
                "coefficient": lit(slope),
                "std_error": sqrt(F.sum(influence**2)) * correction,
            }
            stat_cols = [
                when(lit(is_identified), expr).alias(name)
                for name, expr in stats.items()
            ]
            yield struct(lit(model).alias("model"), lit(term).alias("term"), *stat_cols)

    fits = array(
        *[estimate for model in models.items() for estimate in estimate_terms(*model)]
    ).alias("fits")
    summary = store_sums.agg(
        fits, F.sum("n_rows").alias("n_rows"), count("*").alias("n_stores")
    )
    return summary.filter(col("n_stores") > 0).select(
        inline("fits"), "n_rows", "n_stores"
    )
