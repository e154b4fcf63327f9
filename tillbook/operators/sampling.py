"""Deterministic sampling and subsetting.

Pseudorandom values are derived by hashing each row's key, so a sample does not depend on row order
or file layout, and a retried task selects the same rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42

# Oversample by this many standard deviations so that enough candidates pass the filter.
_SAFETY_MARGIN = 10


def uniform_draw(key_cols: Sequence[Column | str], seed: int = SEED) -> Column:
    """Hash the key columns and seed to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def oversample_size(size: int) -> float:
    """Return the expected row count a Bernoulli sample needs to reliably yield at least ``size`` rows."""
    return (math.sqrt(size) + _SAFETY_MARGIN / 2) ** 2


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    The input is pre-filtered to slightly more than ``size`` candidates, so the cost of the final
    sort is independent of the input size. ``df`` is scanned twice.
    """
    random_value = uniform_draw(key_cols, seed)
    return (
        df.filter(random_value * df.count() < oversample_size(size))
        .orderBy(random_value, *key_cols)
        .limit(size)
    )


def first_stores(sales_df: DataFrame, n_stores: int) -> list[int]:
    """Return the ``n_stores`` lowest store IDs."""
    return [
        row.store
        for row in sales_df.select("store").distinct().orderBy("store").take(n_stores)
    ]
