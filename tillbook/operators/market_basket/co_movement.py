"""Pearson correlation between departments across all baskets.

Baskets are never exploded into pairs. Each task computes the Gram matrix of its batch of baskets
and emits one partial sum per department pair. Correlations are then computed from the sums tile by
tile, and each tile emits only the candidate pairs that a report needs. The cost is linear in the
number of baskets, and no task holds more than one tile of the correlation matrix.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    sqrt,
    stack,
    struct,
    var_pop,
    when,
)

from tillbook.columns import STORE_WEEK_KEY
from tillbook.functions.aggregates import has_multiple_values
from tillbook.operators.ranking import top_ranked
from tillbook.sources.storage import materialize

TOP_PAIRS = 15
CONFLICT_THRESHOLD = 0.9
DEPARTMENTS_PER_TILE = 512

# Correlations are compared at this precision, so that floating-point noise cannot break a tie.
COMPARISON_DECIMALS = 9


def _department_moments(sales: DataFrame, n_baskets: int) -> DataFrame:
    """Compute the mean and standard deviation over all baskets for each department with non-zero variance.

    A department present in every basket is centered on its mean (``origin``), so its products stay
    numerically stable even at low variance. The others are not centered, to preserve their implicit zeros.
    """
    coverage = count("*") / n_baskets
    mean = avg("weekly_sales")
    origin = when(coverage == 1, mean).otherwise(0.0)
    moments = sales.groupBy("dept").agg(
        origin.alias("origin"),
        (coverage * mean - origin).alias("mean"),
        sqrt(coverage * (var_pop("weekly_sales") + (1 - coverage) * mean * mean)).alias(
            "deviation"
        ),
        (has_multiple_values("weekly_sales") | ((coverage < 1) & (mean != 0))).alias(
            "varies"
        ),
    )
    return moments.filter("varies").drop("varies")


def _iter_department_blocks(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield department IDs, basket indices and a dense amount matrix for each block of ``width`` departments."""
    basket_idx = np.repeat(np.arange(batch.num_rows), batch["depts"].value_lengths())
    depts, col_idx = np.unique(batch["depts"].flatten(), return_inverse=True)
    amounts = batch["amounts"].flatten().to_numpy()
    for start in range(0, len(depts), width):
        in_block = (col_idx >= start) & (col_idx < start + width)
        baskets, row_idx = np.unique(basket_idx[in_block], return_inverse=True)
        matrix = np.zeros((len(baskets), min(width, len(depts) - start)))
        matrix[row_idx, col_idx[in_block] - start] = amounts[in_block]
        yield depts[start : start + width], baskets, matrix


def _batch_products(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of products per department pair for each batch of baskets."""
    for batch in batches:
        for block_a, block_b in combinations_with_replacement(
            _iter_department_blocks(batch, width), 2
        ):
            (dept_a, baskets_a, matrix_a), (dept_b, baskets_b, matrix_b) = (
                block_a,
                block_b,
            )
            products = (
                matrix_a[np.isin(baskets_a, baskets_b)].T
                @ matrix_b[np.isin(baskets_b, baskets_a)]
            )
            left, right = np.nonzero((dept_a[:, None] < dept_b) & (products != 0))
            yield pa.record_batch(
                {
                    "dept_a": dept_a[left],
                    "dept_b": dept_b[right],
                    "product": products[left, right],
                }
            )


def product_sums(
    sales: DataFrame, amount: Column, width: int = DEPARTMENTS_PER_TILE
) -> DataFrame:
    """Sum the ``product`` of amounts for each department pair ``dept_a < dept_b`` that co-occurs in a basket."""
    baskets = sales.groupBy(*STORE_WEEK_KEY).agg(
        collect_list("dept").alias("depts"), collect_list(amount).alias("amounts")
    )
    partial_sums = baskets.select("depts", "amounts").mapInArrow(
        lambda batches: _batch_products(batches, width),
        "dept_a long, dept_b long, product double",
    )
    return partial_sums.groupBy("dept_a", "dept_b").agg(
        F.sum("product").alias("product")
    )


def _tile_correlations(
    row_stats: pa.Table, col_stats: pa.Table, sums: pa.Table, n_baskets: int
) -> np.ndarray:
    """Compute correlations between two sorted department lists; pairs missing from ``sums`` have a zero product."""
    products = np.zeros((row_stats.num_rows, col_stats.num_rows))
    indices = np.searchsorted(row_stats["dept"], sums["dept_a"]), np.searchsorted(
        col_stats["dept"], sums["dept_b"]
    )
    products[indices] = sums["product"].to_numpy()
    covariance = products / n_baskets - np.outer(row_stats["mean"], col_stats["mean"])
    return np.clip(
        covariance / np.outer(row_stats["deviation"], col_stats["deviation"]), -1.0, 1.0
    )


def _top_k_mask(scores: np.ndarray, k: int, axis: int) -> np.ndarray:
    top_indices = np.argsort(-scores, axis=axis, kind="stable").take(
        range(min(k, scores.shape[axis])), axis=axis
    )
    mask = np.zeros(scores.shape, bool)
    np.put_along_axis(mask, top_indices, True, axis=axis)
    return mask


def find_candidate_pairs(
    sales: DataFrame,
    n_baskets: int,
    per_dept: int,
    above: float = math.inf,
    width: int = DEPARTMENTS_PER_TILE,
) -> DataFrame:
    """Return candidate pairs ``dept_a < dept_b`` with their ``correlation``, whether or not they share a basket.

    The result includes at least the ``per_dept`` most correlated pairs for each department and every pair
    whose correlation exceeds ``above``. Departments with zero variance have no correlation and are excluded.
    """
    moments = materialize(_department_moments(sales, n_baskets))
    n_buckets = max(1, math.ceil(moments.count() / width))

    def hash_bucket(dept_col: str) -> Column:
        return pmod(F.hash(dept_col), n_buckets)

    replicated = moments.withColumn(
        "other", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    row_assignment = {
        "tile": hash_bucket("dept") * n_buckets + col("other"),
        "is_row": lit(True),
    }
    col_assignment = {
        "tile": col("other") * n_buckets + hash_bucket("dept"),
        "is_row": lit(False),
    }
    moments_by_tile = replicated.withColumns(row_assignment).unionByName(
        replicated.withColumns(col_assignment)
    )
    sums = product_sums(
        sales.join(moments, "dept"), col("weekly_sales") - col("origin"), width
    )
    sums = sums.withColumn(
        "tile", hash_bucket("dept_a") * n_buckets + hash_bucket("dept_b")
    )

    def select_tile_candidates(tile_moments: pa.Table, tile_sums: pa.Table) -> pa.Table:
        sorted_moments = tile_moments.sort_by("dept")
        is_row = sorted_moments["is_row"].to_numpy()
        row_stats = sorted_moments.filter(is_row)
        col_stats = sorted_moments.filter(~is_row)
        correlation = _tile_correlations(row_stats, col_stats, tile_sums, n_baskets)
        dept_a = row_stats["dept"].to_numpy()
        dept_b = col_stats["dept"].to_numpy()
        is_pair = dept_a[:, None] < dept_b
        scores = np.where(is_pair, correlation.round(COMPARISON_DECIMALS), -np.inf)
        is_candidate = (
            _top_k_mask(scores, per_dept, 0)
            | _top_k_mask(scores, per_dept, 1)
            | (correlation > above)
        )
        left, right = np.nonzero(is_pair & is_candidate)
        return pa.table(
            {
                "dept_a": dept_a[left],
                "dept_b": dept_b[right],
                "correlation": correlation[left, right],
            }
        )

    tiles = moments_by_tile.groupBy("tile").cogroup(sums.groupBy("tile"))
    return tiles.applyInArrow(
        select_tile_candidates, "dept_a long, dept_b long, correlation double"
    )


def top_correlated_pairs(
    sales: DataFrame, n_baskets: int, top_n: int = TOP_PAIRS
) -> DataFrame:
    """Return the ``top_n`` pairs by signed correlation, breaking ties by ascending department ID."""
    sort_keys = [bround("correlation", COMPARISON_DECIMALS).desc(), "dept_a", "dept_b"]
    return top_ranked(
        find_candidate_pairs(sales, n_baskets, per_dept=top_n),
        sort_keys,
        top_n,
        "pair_rank",
    )


def find_correlated_departments(
    sales: DataFrame, n_baskets: int, threshold: float = CONFLICT_THRESHOLD
) -> DataFrame:
    """For each department, find the most correlated department and all those correlated above ``threshold``."""
    pairs = find_candidate_pairs(sales, n_baskets, per_dept=1, above=threshold)
    directed_pairs = pairs.select(
        stack(lit(2), "dept_a", "dept_b", "dept_b", "dept_a").alias("dept", "partner"),
        "correlation",
    )
    sort_key = struct(-bround("correlation", COMPARISON_DECIMALS), "partner")
    partners = directed_pairs.groupBy("dept").agg(
        sort_array(
            collect_list(when(col("correlation") > threshold, col("partner")))
        ).alias("conflicts"),
        min_by("partner", sort_key).alias("closest_dept"),
        min_by("correlation", sort_key).alias("closest_correlation"),
    )
    departments = sales.select("dept").distinct().join(partners, "dept", "left")
    return departments.withColumn(
        "conflicts", coalesce("conflicts", array().cast("array<bigint>"))
    )
