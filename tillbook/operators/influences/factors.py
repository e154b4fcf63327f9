"""Correlation and regression of sales against CPI, unemployment, fuel price, temperature and markdowns.

The analyses are simple aggregations over the panel; only a few summary statistics are collected to the driver.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.aggregates import correlation
from tillbook.functions.labels import lookup
from tillbook.operators.ranking import top_ranked
from tillbook.operators.scaling import Scaling
from tillbook.session import create_local_dataframe

EXTERNAL_FACTORS = (
    "cpi",
    "unemployment",
    "fuel_price",
    "temperature",
    "markdown_total",
)
REGRESSION_FEATURES = (*EXTERNAL_FACTORS, "log_size", "type_encoded")

# Eigenvalues below this fraction of the largest are treated as exact collinearity.
COLLINEARITY_LIMIT = 1e-11

IMPLICATIONS = {
    "Positive": {
        "cpi": "Sales hold up where prices are higher, so there is room to pass on moderate cost increases.",
        "unemployment": "Sales are higher where jobs are scarce; rule out a regional effect before relying on it.",
        "fuel_price": "Sales are higher when fuel is dear; rule out a shared trend before relying on it.",
        "temperature": "Warm weeks sell more, so plan stock and staff with the weather forecast.",
        "markdown_total": "Weeks with more discount spend sell more; keep funding the promotions that pay.",
    },
    "Negative": {
        "cpi": "Sales are softer where prices are higher, so protect the entry-level price points.",
        "unemployment": "Sales are softer where jobs are scarce; size stock and shifts to the local labour market.",
        "fuel_price": "Sales are softer when fuel is dear; reward bigger baskets in stores that people drive to.",
        "temperature": "Cold weeks sell more, so shift stock and staff towards the cold season.",
        "markdown_total": "Discounts coincide with weak weeks; they may follow poor sales rather than cause them.",
    },
}
UNKNOWN_IMPLICATION = "There is no standing advice for this factor."


def _existing_columns(panel: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in panel.columns]


def _sales_correlation(factor: str) -> Column:
    return bround(correlation(factor, "weekly_sales"), 3).alias(factor)


def sales_correlations(
    panel: DataFrame,
    group_cols: Sequence[str],
    factors: Sequence[str] = EXTERNAL_FACTORS,
) -> DataFrame:
    """Compute ``n_rows`` and each factor's correlation with sales per group, with one column per factor."""
    return panel.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        *map(_sales_correlation, _existing_columns(panel, factors)),
    )


def chain_correlations(
    panel: DataFrame, factors: Sequence[str] = EXTERNAL_FACTORS
) -> DataFrame:
    """Return one row per factor with its sales correlation and business implication, ranked by absolute correlation."""
    factors = _existing_columns(panel, factors)
    df = sales_correlations(panel, [], factors).unpivot(
        [], factors, "factor", "correlation"
    )
    df = df.withColumn(
        "direction", when(col("correlation") > 0, "Positive").otherwise("Negative")
    )
    ranked = top_ranked(
        df,
        [F.abs("correlation").desc_nulls_last(), "factor"],
        len(factors),
        "factor_rank",
    )
    implications = [
        when(col("direction") == sign, lookup("factor", texts))
        for sign, texts in IMPLICATIONS.items()
    ]
    return ranked.withColumn(
        "implication", coalesce(*implications, lit(UNKNOWN_IMPLICATION))
    )


def correlation_matrix(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair with its correlation over the rows where both values are present."""
    pairs = list(combinations(columns, 2))
    # Stack the pairs so that codegen uses one small aggregate instead of hundreds of aggregation buffers.
    stacked = [
        struct(lit(pair_id).alias("pair"), col(col_a).alias("x"), col(col_b).alias("y"))
        for pair_id, (col_a, col_b) in enumerate(pairs)
    ]
    values = panel.select(*[col(name).cast("double") for name in columns]).select(
        inline(array(*stacked))
    )
    pair_stats = (
        values.dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("n_rows"),
            bround(correlation("x", "y"), 3).alias("correlation"),
        )
    )
    names_a, names_b = zip(*pairs)
    pair_names = create_local_dataframe(
        panel.sparkSession, pair=range(len(pairs)), column_a=names_a, column_b=names_b
    )
    return (
        pair_names.join(pair_stats, "pair", "left").fillna(0, ["n_rows"]).drop("pair")
    )


def _second_moment_matrix(df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the row count and the matrix of mean pairwise column products."""
    pairs = combinations_with_replacement(df.columns, 2)
    n_rows, *sums = df.selectExpr(
        "count(*)", *[f"sum(`{col_a}` * `{col_b}`)" for col_a, col_b in pairs]
    ).first()
    matrix = np.zeros((len(df.columns),) * 2)
    if n_rows:
        matrix[np.triu_indices(len(matrix))] = np.array(sums) / n_rows
    return n_rows, matrix + np.triu(matrix, 1).T


class SalesFit(NamedTuple):
    """Regression result with ``coefficients`` in dollars per standard deviation; ``scaling`` lists sales last."""

    n_rows: int
    scaling: Scaling
    coefficients: np.ndarray
    r_squared: float | None


def fit_sales(
    panel: DataFrame, features: Sequence[str] = REGRESSION_FEATURES
) -> SalesFit:
    """Fit an ordinary least squares regression of sales on the standardised features.

    Uses all rows without missing values. The normal equations are solved with a pseudo-inverse, so a constant
    feature gets a coefficient of 0 and collinear features share their effect evenly. ``panel`` is scanned twice.
    """
    complete_rows = panel.select(*features, "weekly_sales").dropna()
    scaling = Scaling.fit(complete_rows, complete_rows.columns)
    n_rows, correlations = _second_moment_matrix(scaling.transform(complete_rows))
    sales_corr = correlations[:-1, -1]
    sales_stddev = scaling.deviations[-1]
    betas = (
        np.linalg.pinv(correlations[:-1, :-1], rcond=COLLINEARITY_LIMIT, hermitian=True)
        @ sales_corr
    )
    r_squared = float(betas @ sales_corr) if sales_stddev > 0 else None
    return SalesFit(n_rows, scaling, betas * sales_stddev, r_squared)


def regress_sales(
    panel: DataFrame, features: Sequence[str] = REGRESSION_FEATURES
) -> DataFrame:
    """Return the ``fit_sales`` coefficients for the features present in the panel, ranked by absolute value."""
    features = _existing_columns(panel, features)
    n_rows, _, coefficients, r_squared = fit_sales(panel, features)
    df = create_local_dataframe(
        panel.sparkSession, feature=features, coefficient=coefficients
    )
    df = df.filter(lit(n_rows > 0)).withColumn("coefficient", bround("coefficient", 2))
    ranked = top_ranked(
        df, [F.abs("coefficient").desc(), "feature"], len(features), "feature_rank"
    )
    return ranked.withColumns(
        {"r_squared": lit(r_squared).cast("double"), "n_rows": lit(n_rows).cast("long")}
    )
