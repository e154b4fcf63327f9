"""Approximate distinct counts of stores and series for any period, from weekly HyperLogLog sketches.

Adding a value to a sketch is idempotent, so rows need no deduplication, sketches can be merged in any
order, and a feed can safely be ingested twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from tillbook.columns import SERIES_KEY
from tillbook.functions.dates import friday_on_or_after

# A sketch has 2**14 registers: at most 16 KB, for a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_COLUMNS = ["stores", "series"]


def build_weekly_sketches(df: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Build ``stores`` and ``series`` sketches per ``week_date``, the Friday that ends each week."""
    return df.groupBy(friday_on_or_after("week_date").alias("week_date")).agg(
        hll_sketch_agg("store", sketch_bits).alias("stores"),
        hll_sketch_agg(xxhash64(*SERIES_KEY), sketch_bits).alias("series"),
    )


def merge_weekly_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` and ``existing`` sketches by week, returning only the weeks in ``incoming``."""
    combined = existing.join(incoming, "week_date", "left_semi").unionByName(incoming)
    return combined.groupBy("week_date").agg(
        *[hll_union_agg(name, True).alias(name) for name in SKETCH_COLUMNS]
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Compute exact ``n_weeks`` and estimated ``n_stores`` and ``n_series`` per ``grain`` and ``period_date``.

    A week belongs to the month, quarter and year of its Friday. The ``all`` grain uses its first Friday
    as ``period_date``.
    """
    period_starts = {
        grain: trunc("week_date", grain) for grain in ("month", "quarter", "year")
    }
    period_starts |= {"week": col("week_date"), "all": lit(None).cast("date")}
    periods = sketches.withColumns(period_starts).unpivot(
        sketches.columns, list(period_starts), "grain", "start"
    )
    counts = periods.groupBy("grain", "start").agg(
        coalesce("start", F.min("week_date")).alias("period_date"),
        count("*").alias("n_weeks"),
        *[
            hll_sketch_estimate(hll_union_agg(name, True)).alias(f"n_{name}")
            for name in SKETCH_COLUMNS
        ],
    )
    return counts.drop("start")
