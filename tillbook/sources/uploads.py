"""Validation and parsing of uploaded CSV files that arrive as a table of text lines.

Each line is validated independently against regexes derived from the declared schemas, so even a single
large upload is processed in parallel without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_csv, min_by, struct, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from tillbook.sources.schemas import CSV_SOURCES, UPLOAD_LINES, Source
from tillbook.sources.tables import CSV_OPTIONS

HEADER_LINE = 1
REQUIRED_FIELDS = ("store", "dept", "is_holiday")

# Matches a quoted or unquoted field. Possessive quantifiers keep matching time linear on very long lines.
_ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_NULL_PATTERN = "NA|"
_CORRUPT_RECORD_COLUMN = "unparsed_line"

# Stricter than Spark's CSV parser, which also accepts padding, exponents and NaN.
_TYPE_PATTERNS = {
    LongType(): "-?[0-9]++",
    IntegerType(): "-?[0-9]++",
    DoubleType(): r"-?(?=[0-9])0*+[0-9]{0,308}+(?:\.[0-9]++)?",
    BooleanType(): "(?i:true|false)",
}


def _optionally_quoted(pattern: str) -> str:
    return f'(?:{pattern}|"(?:{pattern})")'


def _nullable_field_pattern(field: StructField) -> str:
    type_pattern = _TYPE_PATTERNS.get(field.dataType)
    return (
        _optionally_quoted(f"{type_pattern}|{_NULL_PATTERN}")
        if type_pattern
        else _ANY_FIELD_PATTERN
    )


def _valid_field_pattern(field: StructField) -> str:
    return (
        _optionally_quoted(_TYPE_PATTERNS[field.dataType])
        if field.name in REQUIRED_FIELDS
        else _nullable_field_pattern(field)
    )


def _all_fields_match(
    source: Source, pattern_fn: Callable[[StructField], str]
) -> Column:
    return col("line_text").rlike(
        r"\A" + ",".join(map(pattern_fn, source.schema)) + r"\z"
    )


def _parse_record(source: Source) -> Column:
    schema = StructType(list(source.schema)).add(_CORRUPT_RECORD_COLUMN, "string")
    return from_csv(
        "line_text",
        schema.toDDL(),
        {**CSV_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def _get_rejection_reason(source: Source) -> Column:
    # Only numbers with 10 or more digits can overflow, so skip parsing for all other lines.
    out_of_range = (
        col("line_text").rlike("[0-9]{10}")
        & _parse_record(source)[_CORRUPT_RECORD_COLUMN].isNotNull()
    )
    return (
        when(_all_fields_match(source, _valid_field_pattern) & ~out_of_range, None)
        .when(
            ~_all_fields_match(source, lambda field: _ANY_FIELD_PATTERN), "field_count"
        )
        .when(
            ~_all_fields_match(source, _nullable_field_pattern) | out_of_range,
            "bad_value",
        )
        .otherwise("missing_value")
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column containing each line's rejection reason, or null if the line is valid.

    Headers, empty lines and lines with an unknown file kind are filtered out.
    """
    records_df = lines_df.filter(
        col("file_kind").isin([source.kind for source in CSV_SOURCES])
        & (col("line_no") != HEADER_LINE)
        & (col("line_text") != "")
    )
    reasons = [
        when(col("file_kind") == source.kind, _get_rejection_reason(source))
        for source in CSV_SOURCES
    ]
    return records_df.select(
        *UPLOAD_LINES.schema.names, coalesce(*reasons).alias("reason")
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their untruncated text and rejection reason."""
    return validated_df.filter(col("reason").isNotNull())


def parse_accepted_lines(validated_df: DataFrame, source: Source) -> DataFrame:
    """Parse the accepted lines for ``source`` into its declared schema, keeping the line and upload IDs."""
    accepted_df = validated_df.filter(
        (col("file_kind") == source.kind) & col("reason").isNull()
    )
    records_df = accepted_df.select(
        "line_id", "upload_id", _parse_record(source).alias("record")
    )
    return records_df.select("line_id", "upload_id", "record.*").drop(
        _CORRUPT_RECORD_COLUMN
    )


def deduplicate_store_lines(stores_df: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by upload and store, keeping the row with the lowest ``line_id``."""
    earliest = min_by(struct("store_type", "store_size"), "line_id").alias("earliest")
    return (
        stores_df.groupBy("upload_id", "store")
        .agg(earliest)
        .select("upload_id", "store", "earliest.*")
    )
