"""Exponentially weighted linear regression, fitted per department and day on all earlier rows.

Each department-day is reduced to its sufficient statistics: count, means and covariances. A department's model
therefore trains on one small row per day regardless of the number of stores, and a corrected report only requires
re-aggregating a few days. Centred moments are merged pairwise (Chan, Golub and LeVeque, 1983), which avoids the
catastrophic cancellation of raw sums of squares.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, covar_pop

from tillbook.columns import LAG_FEATURES, SALES_KEY
from tillbook.functions.numbers import sum_columns, at_least

HALF_LIFE_DAYS = 91.0
MIN_TRAINING_ROWS = 30
DEPT_DAY_KEY = ["dept", "week_date"]
VARIABLES = [*LAG_FEATURES, "weekly_sales"]

# A feature is constant if its variance is below the first tolerance times its squared mean. Features are
# collinear if a linear combination of them, each scaled to unit variance, has variance below the second.
ZERO_VARIANCE_TOLERANCE = 1e-24
COLLINEARITY_TOLERANCE = 1e-12


def daily_moments(examples: DataFrame) -> DataFrame:
    """Compute ``n_rows``, the variables' ``means`` and their upper-triangle ``covariances`` per department and day."""
    pairs = zip(*np.triu_indices(len(VARIABLES)))
    return examples.groupBy(*DEPT_DAY_KEY).agg(
        count("*").alias("n_rows"),
        array(*map(avg, VARIABLES)).alias("means"),
        array(*[covar_pop(VARIABLES[i], VARIABLES[j]) for i, j in pairs]).alias(
            "covariances"
        ),
    )


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    """Return the intercept and slopes, or ``None`` if there is no unique solution."""
    variances = covariances.diagonal()[:-1]
    if (
        not (variances > ZERO_VARIANCE_TOLERANCE * means[:-1] ** 2).all()
        or not np.isfinite(covariances).all()
    ):
        return None
    stddevs = np.sqrt(variances)
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlations, covariances[:-1, -1] / stddevs) / stddevs
    return [means[-1] - slopes @ means[:-1], *slopes]


def fit_daily_models(
    moments: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Fit ``weights`` on the ``n_train`` earlier rows for each department and day in ``daily_moments``.

    The weights are null when there are too few training rows or no unique solution.
    """
    if half_life_days <= 0:
        raise ValueError(f"half_life_days must be positive, not {half_life_days}")
    upper_idx = np.triu_indices(len(VARIABLES))

    def fit_department(days: pa.Table) -> pa.Table:
        days, coefficients = days.sort_by("week_date"), []
        n_rows = days["n_rows"].to_numpy()
        dates = days["week_date"].cast(pa.int32()).to_numpy()
        n_train = n_rows.cumsum() - n_rows
        decay_factors = 0.5 ** (np.diff(dates, prepend=dates[0]) / half_life_days)
        weight, means, (cov, day_cov) = (
            0.0,
            np.zeros(len(VARIABLES)),
            np.zeros((2, *[len(VARIABLES)] * 2)),
        )
        for day, n_earlier, decay in zip(
            days.drop_columns("week_date").to_pylist(), n_train, decay_factors
        ):
            coefficients.append(
                _solve_least_squares(means, cov)
                if n_earlier >= MIN_TRAINING_ROWS
                else None
            )
            day_cov[upper_idx] = day_cov.T[upper_idx] = day["covariances"]
            decayed_weight = decay * weight
            weight = decay * weight + day["n_rows"]
            delta = day["means"] - means
            w_old = decayed_weight / weight
            w_new = day["n_rows"] / weight
            means = means + w_new * delta
            cov = w_old * cov + w_new * day_cov + w_old * w_new * np.outer(delta, delta)
        model_columns = {
            "n_train": n_train,
            "weights": pa.array(coefficients, pa.list_(pa.float64())),
        }
        return pa.table({name: days[name] for name in DEPT_DAY_KEY} | model_columns)

    schema = "dept long, week_date date, n_train long, weights array<double>"
    return moments.groupBy("dept").applyInArrow(fit_department, schema)


def apply_daily_models(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each row's ``forecast`` with its department-day model, or use its rolling mean if weights are null."""
    weights = col("weights")
    prediction = weights[0] + sum_columns(
        weights[i] * col(name) for i, name in enumerate(LAG_FEATURES, start=1)
    )
    forecast = coalesce(at_least(prediction), "sales_roll4").alias("forecast")
    actual = col("weekly_sales").alias("actual")
    return examples.join(models, DEPT_DAY_KEY).select(
        *SALES_KEY, actual, "n_train", forecast
    )
