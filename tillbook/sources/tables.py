"""Readers that load raw sources from Parquet tables or CSV exports using their declared schemas."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_csv,
    inline,
    raise_error,
    trim,
    when,
)

from tillbook.session import map_concurrently
from tillbook.sources import files
from tillbook.sources.schemas import FEATURES, FEED, SALES, STORES, UPLOAD_LINES, Source

# CSV nulls are written as NA or an empty field, and quotes inside quoted fields are escaped by doubling.
CSV_OPTIONS = {"nullValue": "NA", "emptyValue": "NA", "escape": '"'}

# CSV headers that differ from the schema column name by more than case and punctuation.
HEADER_ALIASES = {"date": "date_text", "type": "store_type", "size": "store_size"}


def resolve_source_path(spark: SparkSession, data_dir: str, source: Source) -> str:
    """Return a source's file or directory path, preferring a Parquet table over a CSV export."""
    candidates = [f"{source.name}.parquet", source.name]
    if source.kind:
        candidates += [
            f"{source.name}.csv",
            f"{source.kind}.csv",
            f"{source.kind}_data.csv",
        ]
    for name in candidates:
        path = files.join(data_dir, name)
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds none of {', '.join(candidates)}")


def _require_columns(source: Source, actual_cols: Sequence[str], path: str) -> None:
    present_cols = {name.lower() for name in actual_cols}
    missing_cols = [name for name in source.schema.names if name not in present_cols]
    if missing_cols:
        raise ValueError(
            f"{path} lacks required columns of {source.name}: {', '.join(missing_cols)}"
        )


def _normalise_column_name(name: str) -> str:
    return re.sub("[^a-z0-9]", "", name.lower())


def _read_csv_files(
    spark: SparkSession, paths: list[str], header: str, source: Source
) -> DataFrame:
    """Parse CSV files with the same header from text, since Spark's CSV reader does not validate pruned columns."""
    column_lookup = {_normalise_column_name(name): name for name in source.schema.names}
    col_names = [
        column_lookup.get(
            _normalise_column_name(
                HEADER_ALIASES.get(_normalise_column_name(raw_name), raw_name)
            ),
            "",
        )
        for raw_name in next(csv.reader([header]))
    ]
    _require_columns(source, col_names, paths[0])

    schema = ", ".join(
        [*(f"field_{i} string" for i in range(len(col_names))), "malformed string"]
    )
    fields = from_csv(
        "value", schema, CSV_OPTIONS | {"columnNameOfCorruptRecord": "malformed"}
    )
    lines_df = spark.read.text(paths).filter(
        (col("value") != header) & (trim("value") != "")
    )
    parsed_df = lines_df.select("_metadata.file_path", inline(array(fields)))
    error_template = (
        f"%s has a line without the {len(col_names)} fields of its header: %s"
    )
    error_message = format_string(error_template, "file_path", "malformed")
    validated_df = parsed_df.filter(
        when(col("malformed").isNull(), True).otherwise(raise_error(error_message))
    )
    typed_cols = [
        col(f"field_{col_names.index(field.name)}").try_cast(field.dataType)
        for field in source.schema
    ]
    return validated_df.select(*typed_cols).toDF(*source.schema.names)


def _read_csv(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read CSV files, mapping columns by each file's header. Empty, ``NA`` and uncastable values become null.

    A line with the wrong field count fails the job, since its values cannot be mapped to columns.
    """
    paths = [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    paths_by_header = defaultdict(list)
    for file, header in zip(
        paths,
        map_concurrently(spark, lambda file: files.read_first_line(spark, file), paths),
    ):
        if header is not None:
            paths_by_header[header].append(file)
    if not paths_by_header:
        _require_columns(source, [], path)
    dfs = [
        _read_csv_files(spark, group_paths, header, source)
        for header, group_paths in paths_by_header.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def _read(spark: SparkSession, path: str, source: Source) -> DataFrame:
    if path.endswith(".csv"):
        return _read_csv(spark, path, source)
    _require_columns(source, spark.read.parquet(path).columns, path)
    return spark.read.schema(source.schema).parquet(path)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, resolve_source_path(spark, data_dir, SALES), SALES)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, resolve_source_path(spark, data_dir, FEATURES), FEATURES)


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per store, deduplicating CSV input because hand-edited duplicates would fan out sales joins."""
    path = resolve_source_path(spark, data_dir, STORES)
    stores_df = _read(spark, path, STORES)
    if not path.endswith(".csv"):
        return stores_df
    grouped_stores = stores_df.filter(col("store").isNotNull()).groupBy("store")
    return grouped_stores.agg(
        F.max("store_type").alias("store_type"), F.max("store_size").alias("store_size")
    )


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(
        spark, resolve_source_path(spark, data_dir, UPLOAD_LINES), UPLOAD_LINES
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, resolve_source_path(spark, data_dir, FEED), FEED)


def stream_feed(spark: SparkSession, data_dir: str, files_per_batch: int) -> DataFrame:
    """Read the live sales feed as a stream, ingesting reports from new Parquet files in its directory."""
    path = resolve_source_path(spark, data_dir, FEED)
    # The file stream source requires a directory or a glob. Use a glob, since the feed may be a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(FEED.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
