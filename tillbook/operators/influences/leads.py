"""Leading indicator analysis: cross-correlation of week-over-week signal changes at several lead times."""

from collections.abc import Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    first,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillbook.functions.dates import DAYS_PER_WEEK
from tillbook.session import create_local_dataframe

MAX_LEAD_WEEKS = 13
MIN_DEVIATION = 1e-9
LEAD_KEY = ["target", "indicator", "lead_weeks"]


def _paired_changes(
    store_weeks: DataFrame,
    targets: Sequence[str],
    signals: Sequence[str],
    max_lead: int,
) -> DataFrame:
    """Pair each indicator's weekly change with each target's change 1 to ``max_lead`` weeks later.

    Uses range frames instead of row frames, so a missing week yields no pair. All windows share one shuffle by store.
    """
    store_window = Window.partitionBy("store").orderBy("day")

    def lead_by_weeks(name: str, n_weeks: int) -> Column:
        return first(name).over(
            store_window.rangeBetween(n_weeks * DAYS_PER_WEEK, n_weeks * DAYS_PER_WEEK)
        )

    changes = store_weeks.select("store", unix_date("week_date").alias("day"), *signals)
    changes = changes.withColumns(
        {name: col(name) - lead_by_weeks(name, -1) for name in signals}
    )
    future_targets = array(
        *[lead_by_weeks("targets", lead) for lead in range(1, max_lead + 1)]
    )
    leads = changes.withColumn("targets", struct(*targets)).withColumn(
        "coming", future_targets
    )
    leads = leads.select(*signals, posexplode("coming").alias("place", "later"))
    pairs = [
        struct(lit(target), lit(indicator), col(indicator), col("later")[target]).cast(
            "struct<target: string, indicator: string, early: double, late: double>"
        )
        for target in targets
        for indicator in signals
        if indicator != target
    ]
    return leads.select(
        (col("place") + 1).alias("lead_weeks"), inline(array(*pairs))
    ).dropna()


def lead_correlations(
    store_weeks: DataFrame,
    targets: Sequence[str],
    signals: Sequence[str],
    max_lead: int = MAX_LEAD_WEEKS,
) -> DataFrame:
    """Return one row per ``target``, ``indicator`` (any other signal) and ``lead_weeks``, even if it has no pairs.

    ``store_weeks`` must have one row per store and date. A pair is the indicator's week-over-week change and the
    target's change ``lead_weeks`` later in the same store. ``correlation`` is null if either side is nearly constant.
    ``is_best_lead`` flags the largest absolute correlation per target and indicator; ties go to the shorter lead.
    """
    stddevs = [stddev_pop(name) for name in ("early", "late")]
    correlation = try_divide(covar_pop("early", "late"), stddevs[0] * stddevs[1])
    correlations = (
        _paired_changes(store_weeks, targets, signals, max_lead)
        .groupBy(*LEAD_KEY)
        .agg(
            count("*").alias("n_pairs"),
            when(least(*stddevs) >= MIN_DEVIATION, correlation).alias("correlation"),
        )
    )
    combinations = product(targets, signals, range(1, max_lead + 1))
    target, indicator, lead = zip(
        *[(name, signal, lead) for name, signal, lead in combinations if signal != name]
    )
    grid = create_local_dataframe(
        store_weeks.sparkSession,
        target=target,
        indicator=indicator,
        lead_weeks=pa.array(lead, pa.int32()),
    )
    # Round so that floating-point summation noise cannot break a tie.
    abs_corr = F.round(F.abs("correlation"), 12)
    rank = row_number().over(
        Window.partitionBy("target", "indicator").orderBy(abs_corr.desc(), "lead_weeks")
    )
    all_leads = grid.join(correlations, LEAD_KEY, "left").fillna(0, ["n_pairs"])
    return all_leads.withColumn("is_best_lead", (rank == 1) & abs_corr.isNotNull())
