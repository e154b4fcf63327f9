"""Calendars of events that temporarily affect sales: holidays, unusual weather and a chain's custom events.

A calendar has one row per occurrence: the ``event`` type, its ``store`` (null if chain-wide), and its
``first_date`` and ``last_date``. Occurrences of the same type are assumed to have the same effect.
"""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    cos,
    count,
    covar_pop,
    date_add,
    date_sub,
    greatest,
    inline,
    least,
    lit,
    lower,
    monthname,
    sin,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillbook.columns import STORE_WEEK_KEY
from tillbook.functions.dates import DAYS_PER_WEEK, is_friday
from tillbook.functions.numbers import TOLERANCE
from tillbook.operators.intervals import join_overlapping, run_key
from tillbook.operators.layout import Partitioner, undealt
from tillbook.session import create_local_dataframe
from tillbook.sources.storage import materialize

CALENDAR_TYPES = {
    "event": "string",
    "store": "long",
    "first_date": "date",
    "last_date": "date",
}

# Offset of each phase from the holiday, in weeks.
HOLIDAY_PHASES = {"before_holiday": -1, "holiday": 0, "after_holiday": 1}

# A moving holiday such as Easter falls within five weeks of the previous year's date.
MAX_DRIFT_DAYS = 35

WEATHER_THRESHOLD = 2.0
MIN_WEATHER_WEEKS = 52
DAYS_PER_YEAR = 365.25


def cast_to_calendar_schema(df: DataFrame) -> DataFrame:
    """Select and cast the calendar columns. A missing column or a value that cannot be cast raises an error."""
    if missing := [name for name in CALENDAR_TYPES if name not in df.columns]:
        raise ValueError(f"The calendar lacks the columns {', '.join(missing)}.")
    return df.select(*[col(name).cast(dtype) for name, dtype in CALENDAR_TYPES.items()])


def _first_occurrences(holidays: Sequence[date]) -> dict[date, date]:
    """Map each date to the first occurrence of the same holiday.

    Two dates are the same holiday if each is the other's best match about a year away.
    """

    def drift(earlier: date, later: date) -> float:
        return abs((later - earlier).days - DAYS_PER_YEAR)

    first_dates = {}
    for holiday in sorted(holidays):
        earlier = min(holidays, key=partial(drift, later=holiday))
        recurs = (
            drift(earlier, holiday) <= MAX_DRIFT_DAYS
            and min(holidays, key=partial(drift, earlier)) == holiday
        )
        first_dates[holiday] = first_dates[earlier] if recurs else holiday
    return first_dates


def holiday_events(spark: SparkSession, holidays: Sequence[date]) -> DataFrame:
    """Build a calendar of the weeks ending on the ``holidays``, plus the week before and after each.

    A holiday is named after the month containing most of the week of its first occurrence, as in
    ``before_holiday_nov``. The name stays the same in later years, even if the holiday moves to another month.
    """
    phases = [
        struct(lit(name).alias("phase"), lit(offset).alias("distance"))
        for name, offset in HOLIDAY_PHASES.items()
    ]
    first_dates = _first_occurrences(holidays)
    dtype = pa.date32()
    weeks = create_local_dataframe(
        spark,
        holiday=pa.array(first_dates, dtype),
        first=pa.array(first_dates.values(), dtype),
    )
    weeks = weeks.select("*", inline(array(*phases)))
    month = lower(monthname(date_sub("first", DAYS_PER_WEEK // 2)))
    last_date = date_add("holiday", col("distance") * DAYS_PER_WEEK)
    columns = {
        "event": concat_ws("_", "phase", month),
        "store": lit(None),
        "last_date": last_date,
    }
    return cast_to_calendar_schema(
        weeks.withColumns(
            columns | {"first_date": date_sub(last_date, DAYS_PER_WEEK - 1)}
        )
    )


def _seasonal_temperature_residual(store_window: Window) -> Column:
    """Return the temperature residual from a per-store least-squares fit of an annual sinusoid."""
    angle = unix_date("week_date") * (2 * math.pi / DAYS_PER_YEAR)
    sine = sin(angle)
    cosine = cos(angle)
    temperature = col("temperature")

    def cov(x: Column, y: Column) -> Column:
        return covar_pop(x, y).over(store_window)

    def fit_term(regressor: Column, other: Column) -> Column:
        numerator = cov(regressor, temperature) * cov(other, other) - cov(
            other, temperature
        ) * cov(sine, cosine)
        slope = try_divide(
            numerator, cov(sine, sine) * cov(cosine, cosine) - cov(sine, cosine) ** 2
        )
        return slope * (regressor - avg(regressor).over(store_window))

    return (
        temperature
        - avg(temperature).over(store_window)
        - fit_term(sine, cosine)
        - fit_term(cosine, sine)
    )


def weather_events(
    factors: DataFrame, threshold: float = WEATHER_THRESHOLD
) -> DataFrame:
    """Build a calendar of ``warm_spell`` and ``cold_spell`` events from each store's weekly ``temperature``.

    A spell is a run of consecutive Fridays more than ``threshold`` standard deviations from the store's seasonal
    baseline. A missing temperature ends a spell. Stores with less than a year of readings have no spells.
    """
    store_window = Window.partitionBy("store")
    residual = col("departure")
    weeks = (
        factors.filter(is_friday("week_date"))
        .select(*STORE_WEEK_KEY, "temperature")
        .dropna()
    )
    weeks = weeks.withColumn("departure", _seasonal_temperature_residual(store_window))
    is_outlier = (
        F.abs(residual)
        > threshold * stddev_pop(residual).over(store_window) + TOLERANCE
    )
    has_enough_history = count("*").over(store_window) >= MIN_WEATHER_WEEKS
    event_type = when(residual > 0, "warm_spell").otherwise("cold_spell")
    outliers = weeks.withColumn(
        "event", when(has_enough_history & is_outlier, event_type)
    ).dropna(subset="event")
    spells = outliers.withColumn(
        "run", run_key(["store", "event"], "week_date")
    ).groupBy("store", "event", "run")
    first_date = date_sub(F.min("week_date"), DAYS_PER_WEEK - 1).alias("first_date")
    return cast_to_calendar_schema(
        spells.agg(first_date, F.max("week_date").alias("last_date"))
    )


def with_events(
    df: DataFrame,
    calendar: DataFrame,
    partitioner: Partitioner = undealt,
    store_dates: DataFrame | None = None,
) -> DataFrame:
    """Add ``events``: the sorted event types active at each row's store in the week ending on ``week_date``.

    Occurrences may overlap, repeat or extend beyond the date range of ``df``. Those with a null type, a null date
    or an end before their start are ignored. Chain-wide events are range-joined to the distinct dates rather than
    replicated per store first, and ``df`` itself is joined only once, on store and date.

    ``df`` should be materialized, unless ``store_dates`` is a materialized table of its distinct stores and dates.
    ``partitioner`` is the one that was applied to ``df``.
    """
    if store_dates is None:
        store_dates = materialize(df.select(*STORE_WEEK_KEY).distinct())
    week_span = date_sub("week_date", DAYS_PER_WEEK - 1), col("week_date")
    # Clip to the data's date range so that open-ended events (e.g. year 9999) do not generate thousands of bins.
    earliest, latest = (
        lit(day).cast("date")
        for day in store_dates.agg(F.min(week_span[0]), F.max(week_span[1])).first()
    )
    valid_events = calendar.filter(
        col("event").isNotNull() & (col("first_date") <= col("last_date"))
    )
    event_span = greatest("first_date", earliest), least("last_date", latest)

    dates = store_dates.select("week_date").distinct()
    is_chain_wide = col("store").isNull()
    chain_events = join_overlapping(
        dates, week_span, valid_events.filter(is_chain_wide), event_span
    )
    chain_events = materialize(chain_events.select("week_date", "event").distinct())
    store_events = join_overlapping(
        store_dates,
        week_span,
        valid_events.filter(~is_chain_wide),
        event_span,
        on=["store"],
    )
    all_events = store_dates.join(chain_events, "week_date").unionByName(
        store_events.select(*STORE_WEEK_KEY, "event")
    )
    event_lists = (
        partitioner(all_events)
        .groupBy(*STORE_WEEK_KEY)
        .agg(sort_array(collect_set("event")).alias("events"))
    )
    enriched = df.drop("events").join(event_lists, STORE_WEEK_KEY, "left")
    return enriched.withColumn("events", coalesce("events", array()))
