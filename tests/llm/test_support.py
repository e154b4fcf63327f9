import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, udf, when

from tests.builders import create_df
from tests.llm.corpora import sort_rows
from tillbook.llm.support.components import connected_components
from tillbook.llm.support.expressions import (
    ascii_lower,
    match_spans,
    merge_spans,
    prefix_scan,
)
from tillbook.llm.support.skew import skew_aware_lookup, replicate_rows, salted_join
from tillbook.sources import files
from tillbook.sources.storage import get_shared_dir


def test_ascii_lower_changes_only_ascii_letters(spark):
    texts_df = create_df(spark, [("ABC xyz",), ("ÀB İKK",)], "text string")
    assert sort_rows(texts_df.select(ascii_lower(col("text"))).collect()) == [
        ("abc xyz",),
        ("Àb İkK",),
    ]


def test_prefix_scan_computes_running_totals_across_array_lengths(spark):
    arrays_df = create_df(
        spark, [(list(range(1, size + 1)),) for size in range(20)], "numbers array<int>"
    )
    for numbers, totals in arrays_df.select(
        "numbers", prefix_scan(col("numbers"), lambda a, b: a + b)
    ).collect():
        assert totals == list(accumulate(numbers))


def test_match_spans_use_code_point_offsets(spark):
    texts_df = create_df(
        spark, [("",), ("ab",), ("abab😀abbb é ab",), ("none",)], "text string"
    )
    for text, spans in texts_df.select(
        "text", match_spans(col("text"), lit("ab+"))
    ).collect():
        assert list(map(tuple, spans)) == [
            match.span() for match in re.finditer("ab+", text)
        ]


def test_merges_adjacent_and_nested_spans(spark):
    spans = [
        {"start": start, "end": end}
        for start, end in [(12, 13), (0, 9), (2, 3), (4, 5), (9, 11)]
    ]
    merged_df = create_df(
        spark, [(spans,), ([],)], "spans array<struct<start: int, end: int>>"
    ).select(merge_spans(col("spans")))
    assert sorted(list(map(tuple, row[0])) for row in merged_df.collect()) == [
        [],
        [(0, 11), (12, 13)],
    ]


def test_connected_components_keeps_only_final_iteration_staging_tables(spark):
    staging_glob = files.join(get_shared_dir(spark), "*", "stage-*")
    n_before = len(files.glob_paths(spark, staging_glob))
    chain_df = spark.range(1, 40, numPartitions=8).selectExpr(
        "id AS node", "id - 1 AS parent"
    )
    assert sort_rows(connected_components(chain_df).collect()) == sort_rows(
        (node, 0) for node in range(1, 40)
    )
    assert len(files.glob_paths(spark, staging_glob)) == n_before + 2


def test_skew_aware_lookup_keeps_all_rows_and_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).withColumn(
        "key", when(col("id") >= 6000, col("id")).otherwise(0)
    )
    lookup_df = (
        skewed_df.where("key < 8000")
        .groupBy("key")
        .agg(count("*").alias("n_rows"), (col("key") + 1).alias("value"))
    )
    result_pdf = (
        skew_aware_lookup(skewed_df, lookup_df, "key", "value")
        .withColumn("partition", spark_partition_id())
        .toPandas()
    )
    assert len(result_pdf) == 9000
    assert (result_pdf.value == result_pdf.key + 1).equals(result_pdf.key < 8000)
    assert result_pdf.partition.value_counts().max() < 1500


def test_salted_join_returns_all_matches_and_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).withColumn(
        "key", when(col("id") >= 6000, col("id")).otherwise(0)
    )
    lookup_df = create_df(
        session,
        [(0, "a"), (0, "b"), (7000, "c"), (5, "unasked")],
        "key long, partner string",
    )
    result_pdf = (
        salted_join(skewed_df, lookup_df, "key")
        .withColumn("partition", spark_partition_id())
        .toPandas()
    )
    expected = [(row_id, partner) for row_id in range(6000) for partner in "ab"] + [
        (7000, "c")
    ]
    assert sorted(zip(result_pdf.id, result_pdf.partner)) == expected
    assert result_pdf.partition.value_counts().max() < len(result_pdf) / 3


def test_replicate_rows_spreads_copies_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    replicated_df = replicate_rows(
        create_df(session, [("a", 8000)], "name string, n long"),
        ["name"],
        "n",
        block=10,
    )
    result_pdf = replicated_df.withColumn("partition", spark_partition_id()).toPandas()
    assert sorted(result_pdf["copy"]) == list(range(8000))
    assert result_pdf.partition.value_counts().max() < 1500


def test_replicates_rows_across_block_boundaries(spark):
    replicated_df = replicate_rows(
        create_df(spark, [("a", 7), ("b", 1)], "name string, n long"),
        ["name"],
        "n",
        block=3,
    )
    assert sort_rows(replicated_df.collect()) == [
        *[("a", copy) for copy in range(7)],
        ("b", 0),
    ]


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1500)],
        (5000, 5000),
    ]
    edges_df = create_df(spark, pairs, "node long, parent long").repartition(8)
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 1000) for node in [*range(1001, 1500), 2000]
    ]
    assert sort_rows(connected_components(edges_df).collect()) == sort_rows(expected)


@pytest.mark.usefixtures("without_python")
@pytest.mark.parametrize(
    "step",
    [
        lambda df: df.mapInArrow(lambda batches: batches, "id long"),
        lambda df: df.groupBy("id").applyInArrow(lambda table: table, "id long"),
        lambda df: df.select(udf(lambda x: x)("id")),
        lambda df: df.rdd.map(tuple),
    ],
)
def test_without_python_fixture_detects_udfs_and_rdd_functions(spark, step):
    with pytest.raises(AssertionError, match="Python function"):
        step(spark.range(1)).collect()
