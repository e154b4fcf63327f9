"""Jobs that generate inventory, pricing and marketing recommendations per store type or segment."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.segmentation.profiles import mean_profiles
from tillbook.operators.segmentation.segments import segmented_stores
from tillbook.operators.segmentation.strategy import (
    RECOMMENDATION_COLUMNS,
    INVENTORY_COLUMNS,
    MARKETING_COLUMNS,
    PRICING_COLUMNS,
    with_recommendation_codes,
    format_recommendation,
)
from tillbook.plans.inputs import load_profiles, load_profiles_with_store_type
from tillbook.sources.storage import Output, materialize

SEGMENT_FIGURES = [
    "n_stores",
    "avg_weekly_sales",
    "volatility_ratio",
    "holiday_lift",
    "avg_markdown",
    "markdown_freq",
    "avg_unemployment",
    "avg_cpi",
]


def _build_recommendations_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_recommendation_codes(
        mean_profiles(load_profiles_with_store_type(spark, data_dir), "store_type")
    )


def inventory_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend safety stock (based on sales volatility) and holiday stocking policies for each store type."""
    return _build_recommendations_by_type(spark, data_dir).select(
        "store_type", *INVENTORY_COLUMNS
    )


def pricing_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend premium pricing or markdowns for each store type, based on average sales."""
    return _build_recommendations_by_type(spark, data_dir).select(
        "store_type", *PRICING_COLUMNS, format_recommendation("pricing_advice")
    )


def marketing_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend value or loyalty marketing for each store type, based on regional unemployment."""
    return _build_recommendations_by_type(spark, data_dir).select(
        "store_type", *MARKETING_COLUMNS
    )


def run_strategy_stage(store_segments: DataFrame, output: Output) -> DataFrame:
    """Generate recommendations per segment, write the stage's tables and return ``segment_strategy``."""
    recommendations = materialize(
        with_recommendation_codes(mean_profiles(store_segments, "segment"))
    )
    tables = output.write_all(
        inventory=recommendations.select(
            "segment",
            *INVENTORY_COLUMNS,
            format_recommendation("stock_advice", "holiday_advice")
        ),
        pricing=recommendations.select(
            "segment", *PRICING_COLUMNS, format_recommendation("pricing_advice")
        ),
        marketing=recommendations.select(
            "segment", *MARKETING_COLUMNS, format_recommendation("marketing_advice")
        ),
        segment_strategy=recommendations.select(
            "segment",
            *SEGMENT_FIGURES,
            *RECOMMENDATION_COLUMNS,
            format_recommendation(*RECOMMENDATION_COLUMNS)
        ),
    )
    return tables["segment_strategy"]


def formulate_segment_strategy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Segment the stores and generate inventory, pricing and marketing recommendations for each segment.

    Writes ``inventory``, ``pricing``, ``marketing`` and ``segment_strategy`` (returned).
    """
    output = Output.for_job(spark, "formulate_segment_strategy", out_dir)
    return run_strategy_stage(segmented_stores(load_profiles(spark, data_dir)), output)
