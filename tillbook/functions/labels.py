"""Expressions that map codes to labels."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    lit,
    try_element_at,
    when,
)

CHAIN_SCOPE = "chain"


def lookup(key: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small literal map, returning null if there is no exact match."""
    map_col = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return try_element_at(map_col, key)


def explode_scopes(prefix: str, column: str) -> Column:
    """Explode each row into scope ``chain`` and, unless ``column`` is null, scope ``<prefix>:<value>``.

    Grouping by the resulting ``scope`` gives the chain-wide total and its breakdown in one pass.
    """
    group_scope = concat(lit(f"{prefix}:"), col(column).cast("string"))
    scopes = when(col(column).isNull(), array(lit(CHAIN_SCOPE))).otherwise(
        array(lit(CHAIN_SCOPE), group_scope)
    )
    return explode(scopes).alias("scope")
