"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "né", "ßu", "pi", "dan", "el"]
COMMON_WORDS = ["the", "of", "and", "to", "with"]

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    document row_key verdict kept position line code root seed block size shard slot bytes start group copy
    score labels findings n_words n_rows is_training dropped_lines kept_text salt is_repeated
""".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"swap{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "Émile İstanbul STRAẞE K one word 😀 end\x00"),
    (904, generate_text(60, 904)),
    (904, generate_text(60, 904)),
    (905, generate_text(60, 905)),
    (905, generate_text(70, 906)),
    (None, generate_text(60, 907)),
    (None, None),
    (-(2**63), generate_text(55, 908)),
    (2**63 - 1, "word"),
    (910, generate_text(40_000, 910)),
    (911, "x" * 40_000),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns to test for name collisions."""
    extra_columns = {name: lit("own") for name in CLASHING_COLUMNS}
    return create_df(spark, rows, "doc_id long, text string").withColumns(extra_columns)


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples for a null-safe comparison that preserves duplicates."""
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
