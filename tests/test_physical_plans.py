"""Tests for physical plan properties that determine whether a job scales to large, skewed data."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tillbook.plans import preparation, reports, segmentation, time_series


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle, ordered from the scan upwards."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*?)\)", plan)
    ]


def test_store_profile_plan_has_no_lags_or_dept_level_joins(spark, small_dir):
    assert not re.search(
        r"\blag\(|dept", get_physical_plan(segmentation.store_profile(spark, small_dir))
    )


def test_store_filters_are_pushed_down(spark, small_dir):
    assert "EqualTo(store,2)" in get_physical_plan(
        time_series.weekly_series(spark, small_dir, store=2)
    )
    assert "In(store, [1,2" in get_physical_plan(
        preparation.demo_store_subset(spark, small_dir, n_stores=3)
    )


def test_heatmap_plan_has_no_window_operator(spark, small_dir):
    assert "Window" not in get_physical_plan(
        reports.store_dept_heatmap(spark, small_dir)
    )
