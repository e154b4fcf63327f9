"""Rollup grouping for reports at both chain and store type level."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit

from tillbook.functions.labels import CHAIN_SCOPE, explode_scopes


def by_chain_and_type(df: DataFrame) -> GroupedData:
    """Group by ``scope``: ``chain`` for all rows and ``type:<store_type>`` for rows with a store type.

    A placeholder row with nulls in every input column ensures that the chain is reported even for empty
    input. Aggregations should therefore count a specific column rather than use ``count("*")``.
    """
    scoped_df = df.select(explode_scopes("type", "store_type"), "*")
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(CHAIN_SCOPE).alias("scope")
    )
    return scoped_df.unionByName(placeholder_df, allowMissingColumns=True).groupBy(
        "scope"
    )
