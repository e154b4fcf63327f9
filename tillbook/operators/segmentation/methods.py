"""Metadata recording whether a result is exact or was approximated because of the store count."""

from pyspark.sql import DataFrame

from tillbook.session import create_local_dataframe

APPROXIMATIONS = {
    "ward": "merged from k-means leaves",
    "silhouette": "estimated from slices of each group",
}


def methods_used(points_df: DataFrame, **exact_up_to: int) -> DataFrame:
    """Return one row per given step (``ward`` or ``silhouette``) with the ``method`` selected by its store limit."""
    n_stores = points_df.count()
    return create_local_dataframe(
        points_df.sparkSession,
        step=list(exact_up_to),
        method=[
            "exact" if n_stores <= limit else APPROXIMATIONS[step]
            for step, limit in exact_up_to.items()
        ],
        n_stores=[n_stores] * len(exact_up_to),
        exact_up_to=list(exact_up_to.values()),
    )
