"""Event-aware forecasting: each series' baseline level is adjusted by the lifts of the week's events.

    forecast = level * (1 + the sum of the lifts of the week's events in that department)

The baseline uses only non-event weeks, so a holiday peak does not inflate subsequent forecasts.
Events overlap, so their lifts are fitted jointly by weighted least squares, with sales variance proportional to
the level. Rows are pre-aggregated by department and event pair, and the solver tasks receive only those sums.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    last,
    lit,
    map_from_arrays,
    map_from_entries,
    median,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillbook.columns import SERIES_KEY, STORE_WEEK_KEY
from tillbook.functions.dates import is_friday
from tillbook.functions.numbers import at_least
from tillbook.sources.storage import Output, materialize

LEVEL_WEEKS = 4
PRIOR_ROWS = 20.0

# Bounds memory use: each department's fit holds one sum per pair of event types.
MAX_EVENT_TYPES = 1000

ANOMALY_THRESHOLD = 4.0
MIN_ANOMALY_WEEKS = 13

# Ratio of the standard deviation to the median absolute deviation (MAD) for a normal distribution.
MAD_SCALE_FACTOR = 1.4826

# Minimum robust standard deviation, as a fraction of store sales, so rounding noise is not flagged as an anomaly.
MIN_SPREAD = 0.01

LIFT_SCHEMA = "dept long, event string, n_rows long, lift double"


def with_baseline_level(
    sales: DataFrame, n_weeks: int = LEVEL_WEEKS, is_dealt: bool = False
) -> DataFrame:
    """Add ``level``, each series' rolling mean over weeks without ``events``, and ``previous``, its lagged sales.

    Both use only preceding rows and are null when there are none. Set ``is_dealt`` to skip the repartition when
    each series is already contained in a single partition.
    """
    if n_weeks < 1:
        raise ValueError(f"n_weeks must be at least 1, not {n_weeks}")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_date")
    has_no_events = size("events") == 0
    rolling_window = (
        Window.partitionBy(*SERIES_KEY, has_no_events)
        .orderBy("week_date")
        .rowsBetween(1 - n_weeks, 0)
    )
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    partitioned = sales if is_dealt else sales.repartition(*SERIES_KEY)
    baselines = partitioned.withColumn(
        "level", when(has_no_events, avg("weekly_sales").over(rolling_window))
    )
    level = last("level", ignorenulls=True).over(history_window)
    previous = lag("weekly_sales").over(series_window)
    return baselines.withColumns({"level": level, "previous": previous})


def _solve_lifts(sums: pa.Table, prior_rows: float) -> pa.Table:
    """Solve for one department's lifts, shrinking each to its ``prior`` by ``prior_rows`` pseudo-rows of mean level."""
    events, event_idx = np.unique(sums["event"].to_numpy(), return_inverse=True)
    other_idx = np.searchsorted(events, sums["other"].to_numpy())
    gram_matrix = np.zeros((len(events), len(events)))
    gram_matrix[event_idx, other_idx] = sums["level"].to_numpy()
    event_sums = sums.filter(event_idx == other_idx).take(
        np.argsort(event_idx[event_idx == other_idx])
    )
    level, excess, n_rows, prior = (
        event_sums[name].to_numpy() for name in ("level", "excess", "n_rows", "prior")
    )
    penalty = prior_rows * level / n_rows
    lifts = np.linalg.solve(gram_matrix + np.diag(penalty), excess + penalty * prior)
    return event_sums.select(["dept", "event", "n_rows"]).append_column("lift", [lifts])


def _lift_by_event() -> Column:
    return map_from_entries(collect_list(struct("event", "lift")))


@dataclass(frozen=True)
class EventModel:
    """Fitted ``lifts`` per ``dept`` and ``event``: the training ``n_rows`` and the ``lift`` as a fraction of the level.

    Rows with a null department hold the chain-wide lifts.
    """

    lifts: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, prior_rows: float = PRIOR_ROWS) -> "EventModel":
        """Fit the model on all rows from ``with_baseline_level`` that have an event and a positive level.

        Chain-wide lifts are shrunk towards 0 and department lifts towards the chain's, with a prior weight of
        ``prior_rows``. This stabilises the estimates for rare events and for events that always co-occur.
        """
        if prior_rows <= 0:
            raise ValueError(f"prior_rows must be positive, not {prior_rows}")
        pairs = df.filter(col("level") > 0).withColumn("event", explode("events"))
        pairs = pairs.withColumn("other", explode("events"))
        pairs = pairs.withColumns(
            {"excess": col("weekly_sales") - col("level"), "n_rows": lit(1)}
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("level", "excess", "n_rows")]
        sums = materialize(
            pairs.groupBy(col("dept").cast("long").alias("dept"), "event", "other").agg(
                *sum_exprs
            )
        )
        if (n_event_types := sums.select("event").distinct().count()) > MAX_EVENT_TYPES:
            raise ValueError(
                f"{n_event_types} kinds of event are more than {MAX_EVENT_TYPES}; give similar ones one name."
            )

        def solve(group_sums: pa.Table) -> pa.Table:
            return _solve_lifts(group_sums, prior_rows)

        pooled = sums.groupBy("event", "other").agg(*sum_exprs)
        pooled = pooled.withColumns({"dept": lit(None).cast("long"), "prior": lit(0.0)})
        chain_lifts = materialize(
            pooled.groupBy("dept").applyInArrow(solve, LIFT_SCHEMA)
        )
        with_priors = sums.join(
            broadcast(chain_lifts.select("event", col("lift").alias("prior"))), "event"
        )
        return cls(
            materialize(
                chain_lifts.unionByName(
                    with_priors.groupBy("dept").applyInArrow(solve, LIFT_SCHEMA)
                )
            )
        )

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add the total ``lift`` and a non-negative ``forecast`` to the output of ``with_baseline_level``.

        An event unseen in a department falls back to the chain-wide lift, or to 0 if it is unseen there too.
        A series with no level yet falls back to its previous sales, or to 0 in its first week.
        """
        is_chain = col("dept").isNull()
        chain_lifts = (
            self.lifts.filter(is_chain).select("event", "lift").toArrow().to_pydict()
        )
        chain_map = map_from_arrays(
            lit(chain_lifts["event"]).cast("array<string>"), lit(chain_lifts["lift"])
        )
        dept_lifts = (
            self.lifts.filter(~is_chain)
            .groupBy("dept")
            .agg(_lift_by_event().alias("own_lifts"))
        )

        def add_lift(acc: Column, event: Column) -> Column:
            return acc + coalesce(
                try_element_at("own_lifts", event),
                try_element_at(chain_map, event),
                lit(0.0),
            )

        lift = when(col("level").isNull(), 0.0).otherwise(
            aggregate("events", lit(0.0), add_lift)
        )
        with_lift = (
            df.join(dept_lifts, "dept", "left")
            .withColumn("lift", lift)
            .drop("own_lifts")
        )
        baseline = coalesce("level", "previous", lit(0.0))
        return with_lift.withColumn("forecast", at_least(baseline * (1 + col("lift"))))

    def save(self, output: Output) -> None:
        output.write("lifts", self.lifts)

    @classmethod
    def load(cls, output: Output) -> "EventModel":
        return cls(output.read("lifts"))


def find_sales_anomalies(
    forecasts: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the Fridays on which sales for a store or the chain (null ``store``) were far from ``expected``.

    Only series with a positive level are included. Store expectations are scaled by the chain's actual-to-expected
    ratio, so a chain-wide anomaly is reported once. ``gap`` is the relative deviation from expected sales, and
    ``score`` its robust z-score within the store. Stores with fewer than ``MIN_ANOMALY_WEEKS`` weeks are skipped.
    """
    eligible = forecasts.filter(is_friday("week_date") & (col("level") > 0))
    eligible = eligible.withColumnsRenamed(
        {"weekly_sales": "actual", "forecast": "expected"}
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("actual", "expected")]
    store_totals = materialize(eligible.groupBy(*STORE_WEEK_KEY).agg(*sum_exprs))
    chain_totals = store_totals.groupBy("week_date").agg(*sum_exprs)
    # Safe to broadcast: there is only one row per week.
    ratios = broadcast(
        chain_totals.select(
            "week_date", try_divide("actual", "expected").alias("swing")
        )
    )
    store_totals = store_totals.join(ratios, "week_date").withColumn(
        "expected", col("expected") * col("swing")
    )
    weeks = store_totals.unionByName(chain_totals, allowMissingColumns=True).filter(
        col("expected") > 0
    )

    store_window = Window.partitionBy("store")
    weeks = weeks.withColumn("gap", col("actual") / col("expected") - 1)
    weeks = weeks.withColumn("distance", col("gap") - median("gap").over(store_window))
    robust_stddev = greatest(
        MAD_SCALE_FACTOR * median(F.abs("distance")).over(store_window), lit(MIN_SPREAD)
    )
    score = when(
        count("*").over(store_window) >= MIN_ANOMALY_WEEKS,
        col("distance") / robust_stddev,
    ).alias("score")
    return weeks.select(*STORE_WEEK_KEY, "actual", "expected", "gap", score).filter(
        F.abs("score") > threshold
    )
