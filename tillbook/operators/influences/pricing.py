"""Store pricing signals derived from weekly changes in CPI and unemployment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, signum, when

from tillbook.columns import STORE_WEEK_KEY
from tillbook.functions.dates import friday_on_or_after
from tillbook.functions.numbers import finite_or_null
from tillbook.operators.preparation.cleaning import with_week_date

INDICATORS = ("cpi", "unemployment")
MIN_CHANGE = 1e-9


def _direction(change_col: str) -> Column:
    return when(F.abs(change_col) >= MIN_CHANGE, signum(change_col)).otherwise(0)


def price_signals(factor_changes: DataFrame, raw_features: DataFrame) -> DataFrame:
    """Return both indicator changes, ``price_signal`` and ``is_imputed`` per store and Saturday-to-Friday week.

    Rising CPI and falling unemployment each count towards ``raise``, the reverse towards ``lower``; a tie is ``hold``.
    """
    group_cols = ["store", friday_on_or_after("week_date").alias("week_date")]
    sum_exprs = [F.sum(f"{name}_change").alias(f"{name}_change") for name in INDICATORS]
    changes = factor_changes.groupBy(*group_cols).agg(*sum_exprs)
    has_missing_indicator = (
        least(*[count(finite_or_null(name)) for name in INDICATORS]) == 0
    )
    imputed_flags = (
        with_week_date(raw_features)
        .groupBy(*group_cols)
        .agg(has_missing_indicator.alias("is_imputed"))
    )
    score = _direction("cpi_change") - _direction("unemployment_change")
    signal = when(score > 0, "raise").when(score < 0, "lower").otherwise("hold")
    return (
        changes.withColumn("price_signal", signal)
        .join(imputed_flags, STORE_WEEK_KEY, "left")
        .fillna(True, ["is_imputed"])
    )
