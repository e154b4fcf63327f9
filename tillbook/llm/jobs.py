"""Jobs that run each corpus operator with production settings on the full ``documents`` table in a directory.

The jobs output hashes instead of full text, so results are cheap to store and compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tillbook.llm.collocations import top_n_per_language, mine_collocations
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.license_scan import scan_licenses
from tillbook.llm.line_dedup import find_common_lines
from tillbook.llm.lm_scoring import score_documents
from tillbook.llm.merkle import MerkleTree
from tillbook.llm.minhash import find_similar_documents
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality_rules import evaluate_quality
from tillbook.llm.secret_rules import GENERIC_RULES
from tillbook.llm.secret_scan import scan_secrets
from tillbook.llm.sharding import link_exact_duplicates, shard_documents
from tillbook.llm.simhash import find_near_duplicates
from tillbook.llm.substring_dedup import remove_repeated_substrings
from tillbook.sources import files

HELD_OUT_ONE_IN = 10
TOP_COLLOCATIONS = 2000


def read_table(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def _size(array: Column | str) -> Column:
    return size(array).cast("long")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality thresholds.

    ``base_failed`` flags documents that fail a basic rule: fewer than 50 words, or more than half of them repeated.
    """
    evaluated = evaluate_quality(read_table(spark, "documents", data_dir))
    base_failed = arrays_overlap(
        "failed_rules", lit(["length", "repeated_words"])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, base_failed, "kept", failed_rules)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, "documents", data_dir))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 4."""
    components = find_near_duplicates(read_table(spark, "documents", data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes.

    The base columns cover the plain names of the MIT, Apache and General Public License. Their labels
    are reported even when a more specific rule suppresses them.
    """
    scanned = scan_licenses(read_table(spark, "documents", data_dir))
    base_detections = F.filter(
        "detections", lambda detection: detection["evidence"] == "phrase"
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _size(base_detections).alias("n_base"),
        array_min(base_detections["start"]).cast("long").alias("first_word"),
        array_max(base_detections["start"]).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union(base_detections["label"], "labels")), ","
        ).alias("labels"),
        "score",
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level language model trained on a 90% split, selected by id checksum."""
    is_training = crc32(col("doc_id").cast("string")) % HELD_OUT_ONE_IN != 0
    return score_documents(read_table(spark, "documents", data_dir), is_training)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, reporting each full match as ``kind:start:end``.

    The counts and the hash cover the three generic kinds. ``secret_spans`` narrows each match to
    the secret value, excluding the name it is assigned to.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        spans = transform(
            findings,
            lambda match: concat_ws(
                ":", match["kind"], match[start_field], match["end"]
            ),
        )
        return array_join(spans, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_table(spark, "documents", data_dir)).select(
        "doc_id",
        *[_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in generic_kinds],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        format_spans(col("findings"), "secret_start").alias("secret_spans"),
    )


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, co-locating exact duplicates.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a ninth shard requires resharding.
    """
    docs = read_table(spark, "documents", data_dir)
    manifest = shard_documents(docs, link_exact_duplicates(docs))
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that share 13 consecutive words with a ``benchmark`` item, allowing two substitutions.

    Items of 4 to 12 words must match in full, with one substitution allowed for items of 7 or more words.
    """
    leaks = find_contamination(
        read_table(spark, "documents", data_dir),
        read_table(spark, "benchmark", data_dir),
    )
    spans = transform(
        "leaked_spans", lambda leak: concat_ws(":", leak["start"], leak["end"])
    )
    return leaks.withColumn("leaked_spans", array_join(spans, ","))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of at least 20 characters found in three or more documents, keeping them in the last one."""
    lines = find_common_lines(read_table(spark, "documents", data_dir))
    return lines.select(
        "doc_id",
        "n_lines",
        _size("dropped_lines").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in an earlier document."""
    deduplicated = remove_repeated_substrings(read_table(spark, "documents", data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        _size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by word-bigram similarity of at least 80%, and mark the first per cluster as kept."""
    components = find_similar_documents(
        read_table(spark, "documents", data_dir), shingle_words=2
    )
    is_representative = (col("doc_id") == col("component_id")).alias("kept")
    return components.select(
        "doc_id", "n_shingles", "component_id", is_representative, "component_size"
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_COLLOCATIONS
) -> DataFrame:
    """Rank phrases of two to five words with at least 100 occurrences by lift within each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its lowest-scoring
    split, and ``n`` is the total word count for the language.
    """
    top_phrases = top_n_per_language(
        mine_collocations(read_table(spark, "documents", data_dir)), top_n
    )
    count_aliases = {"n_phrase": "a", "n_first": "l", "n_rest": "r", "n_words": "n"}
    return top_phrases.select(
        "lang", "rank", "phrase", *count_aliases, "score"
    ).withColumnsRenamed(count_aliases)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf and its inclusion proof against the table's Merkle root."""
    return (
        MerkleTree.build(read_table(spark, "documents", data_dir))
        .manifest()
        .withColumnRenamed("group", "lang")
    )
