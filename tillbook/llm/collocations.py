"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.phrase_counting import N_SHARDS, count_frequent_phrases
from tillbook.llm.support.expressions import text_digest
from tillbook.llm.support.skew import skew_aware_lookup
from tillbook.sources.storage import materialize

UNDETERMINED_LANGUAGE = "und"
MIN_COUNT = 100
MAX_WORDS = 5
SCORE_SCALE = 1000
N_HEATS = 64


def _part_key(words: Column) -> Column:
    return text_digest(concat("lang", lit("\n"), array_join(words, " ")))


def _drop_subsumed_phrases(candidates: DataFrame, absorbing_percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``absorbing_percent`` percent of their count.

    A phrase is never more frequent than its subphrases, so checking phrases one word longer is sufficient.
    """
    words = col("words")
    subphrase_len = size("words") - 1
    subphrase_key = explode(
        array(
            _part_key(F.slice(words, 1, subphrase_len)),
            _part_key(F.slice(words, 2, subphrase_len)),
        )
    )
    parent_counts = candidates.filter(subphrase_len > 1).select(
        subphrase_key.alias("part"), "n"
    )
    parent_counts = parent_counts.groupBy("part").agg(F.max("n").alias("most"))
    joined_df = candidates.withColumn("part", _part_key(words)).join(
        parent_counts, "part", "left"
    )
    is_subsumed = coalesce(
        100 * col("most") >= absorbing_percent * col("n"), lit(False)
    )
    return joined_df.filter(~is_subsumed).select(*candidates.columns)


def _with_part_counts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add a ``counts`` map of prefix and suffix frequencies.

    Key 0 holds the language's total word count, k the count of the k-word prefix, and -k the count of
    the remaining suffix.
    """
    words, cut = col("words"), col("cut")
    parts = candidates.withColumn(
        "cut", explode(sequence(1 - size(words), size(words) - 1))
    )
    part_words = when(cut >= 0, F.slice(words, 1, cut)).otherwise(
        F.slice(words, 1 - cut, size(words))
    )
    parts = parts.select(
        "lang", "phrase", "n", "cut", _part_key(part_words).alias("part")
    )

    phrase_counts = phrases.select(
        _part_key(words).alias("part"), col("n").alias("n_part")
    )
    count_lookup = phrase_counts.unionByName(
        parts.select("part", "cut"), allowMissingColumns=True
    ).groupBy("part")
    count_lookup = count_lookup.agg(
        F.max("n_part").alias("n_part"), count("cut").alias("n_rows")
    ).filter(col("n_rows") > 0)
    grouped_parts = skew_aware_lookup(
        parts, materialize(count_lookup), "part", "n_part"
    ).groupBy("lang", "phrase", "n")
    return grouped_parts.agg(
        map_from_entries(collect_list(struct("cut", "n_part"))).alias("counts")
    )


def _split_score(cut: Column) -> Column:
    """Score the phrase split at ``cut``, using decimals to keep products exact well beyond 64 bits."""
    n_words, n_prefix, n_suffix = [col("counts")[key] for key in (0, cut, -cut)]
    decimal_type = "decimal(19, 0)"
    score = call_function(
        "div",
        col("n").cast(decimal_type) * n_words * SCORE_SCALE,
        n_prefix.cast(decimal_type) * n_suffix,
    )
    return struct(
        score.alias("score"),
        cut.alias("cut"),
        n_prefix.alias("n_first"),
        n_suffix.alias("n_rest"),
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorbing_percent: int = 100,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Score every ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times within a ``lang``.

    Words are split on whitespace, and phrases never span a line break or any of ``.,;:!?``. ASCII letters are
    lowercased, and overlapping occurrences are counted. The ``score`` is 1,000 times ``n_phrase`` divided by the
    expected count under independence, ``n_first * n_rest / n_words``, with the result rounded down. It uses the
    lowest-scoring two-way split (``cut``), with ties going to the earliest. A phrase is dropped if a longer phrase
    contains it and has at least ``absorbing_percent`` percent of its count, even if that phrase is also dropped.
    ``n_shards`` affects only the execution plan.

    A null ``lang`` is treated as ``und``. Null and empty texts contribute nothing, and text length is unlimited.
    Input rows are not deduplicated. All other columns, including IDs, are ignored, and empty input returns
    no rows.
    """
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE)).alias("lang"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    phrases = count_frequent_phrases(texts, min_count, max_words, n_shards).withColumn(
        "words", split("phrase", " ")
    )
    candidates = materialize(
        _drop_subsumed_phrases(phrases.filter(size("words") > 1), absorbing_percent)
    )
    counts_df = _with_part_counts(candidates, phrases)
    min_score_split = array_min(
        transform(sequence(lit(1), array_max(map_keys("counts"))), _split_score)
    )
    return counts_df.withColumn("weakest", min_score_split).select(
        "lang",
        "phrase",
        col("n").alias("n_phrase"),
        col("counts")[0].alias("n_words"),
        "weakest.*",
    )


def top_n_per_language(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` collocations per language with a 1-based ``rank``.

    Rows are ranked by descending score, then descending count, then phrase byte order. Ranking runs within
    salted buckets first and then across each bucket's top rows, so no single task sorts an entire language.
    """

    def select_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                desc("score"), desc("n_phrase"), "phrase"
            )
        )
        return df.withColumn("rank", rank.cast("long")).filter(col("rank") <= top_n)

    return select_top_n(
        select_top_n(collocations, "lang", pmod(F.hash("phrase"), lit(N_HEATS))), "lang"
    )
