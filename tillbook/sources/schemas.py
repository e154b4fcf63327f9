"""Schema definitions for the raw sources and the cleaned sales table."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.columns import STORE_FACTORS


@dataclass(frozen=True)
class Source:
    """A raw source table. ``kind`` is its optional short name in CSV exports and uploads."""

    name: str
    schema: StructType
    kind: str | None = None


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALES_COLUMNS = {
    "store": LongType(),
    "dept": LongType(),
    "date_text": StringType(),
    "weekly_sales": DoubleType(),
    "is_holiday": BooleanType(),
}

SALES = Source("dept_sales", _build_schema(**_SALES_COLUMNS), kind="sales")

STORES = Source(
    "stores",
    _build_schema(store=LongType(), store_type=StringType(), store_size=IntegerType()),
    kind="stores",
)

FEATURES = Source(
    "store_features",
    _build_schema(
        store=LongType(),
        date_text=StringType(),
        **{factor: DoubleType() for factor in STORE_FACTORS},
        is_holiday=BooleanType(),
    ),
    kind="features",
)

FEED = Source(
    "sales_feed",
    _build_schema(report_id=LongType(), sent_at=TimestampNTZType(), **_SALES_COLUMNS),
)

UPLOAD_LINES = Source(
    "upload_lines",
    _build_schema(
        line_id=LongType(),
        upload_id=LongType(),
        file_kind=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
)

CSV_SOURCES = (SALES, STORES, FEATURES)

CLEAN_SALES = _build_schema(
    store=LongType(),
    dept=LongType(),
    week_date=DateType(),
    weekly_sales=DoubleType(),
    is_holiday=BooleanType(),
)
