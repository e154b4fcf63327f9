"""Builders for small test source tables. All rows are synthetic, and some are deliberately malformed."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.schemas import FEATURES, FEED, SALES, STORES, UPLOAD_LINES, Source

FIRST_FRIDAY = date(2020, 1, 3)
CLEAN_SCHEMA = "store long, dept long, week_date date, weekly_sales double"


def week(number: int, days: int = 0) -> date:
    return FIRST_FRIDAY + timedelta(weeks=number, days=days)


def format_week_date(number: int, days: int = 0) -> str:
    return week(number, days).strftime("%d/%m/%Y")


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def sales_rows(amounts, store: int = 1, dept: int = 1) -> list[tuple]:
    """Build clean sales rows for consecutive Fridays, skipping weeks whose amount is ``None``."""
    return [
        (store, dept, week(number), float(amount))
        for number, amount in enumerate(amounts)
        if amount is not None
    ]


def features_row(store: int, date_text: str | None, **values) -> tuple:
    row = {"store": store, "date_text": date_text, "is_holiday": False, **values}
    return tuple(row.get(name) for name in FEATURES.schema.names)


def write_source(
    out_dir: Path, source: Source, rows: list[tuple], base_dir: str | None = None
) -> None:
    table = _to_arrow_table(rows, source.schema)
    if base_dir is not None:
        table = pa.concat_tables(
            [
                pq.read_table(Path(base_dir, f"{source.name}.parquet")).cast(
                    table.schema
                ),
                table,
            ]
        )
    pq.write_table(table, out_dir / f"{source.name}.parquet")


def write_empty_sources(out_dir: Path) -> str:
    for source in (SALES, STORES, FEATURES, FEED, UPLOAD_LINES):
        write_source(out_dir, source, [])
    return str(out_dir)


BAD_DATES = [
    None,
    "",
    "2020-01-03",
    "3/1/2020",
    "31/04/2020",
    "29/02/2021",
    "03/01/0000",
]
BAD_DATES += ["03/01/2020\n", " 03/01/2020"]

EDGE_CASE_SALES = [
    *[(1, 900, text, 5.0, False) for text in BAD_DATES],
    *[
        (1, 901, format_week_date(n), amount, True)
        for n, amount in enumerate([math.nan, math.inf, -math.inf, None, -4.0])
    ],
    (1, 901, format_week_date(0), 7.0, False),
    # A skewed key that accounts for a third of all rows.
    *[(2, 902, format_week_date(3), float(i % 50), i == 7) for i in range(8000)],
    # A constant series, a series with no Friday rows, and one whose date range contains no Friday.
    *[(801, 11, format_week_date(n), 0.1, n % 13 == 0) for n in range(110)],
    *[(802, 11, format_week_date(n, days=2), 100.0 + n, False) for n in (0, 1, 5)],
    (803, 11, format_week_date(9, days=1), 0.0, False),
    # Series that first appear at the end of the history.
    (801, 903, format_week_date(145), 12.0, False),
    (804, 11, format_week_date(146), 900.0, False),
]

EDGE_CASE_STORES = [
    (801, "", 50_000),
    (802, "A ", 0),
    (803, None, None),
    (804, "A", 170_001),
    (805, "b", -1),
]

EDGE_CASE_FEATURES = [
    features_row(
        801,
        format_week_date(4),
        temperature=math.nan,
        cpi=math.inf,
        fuel_price=3.0,
        markdown1=-5.0,
    ),
    features_row(801, format_week_date(4), fuel_price=3.5, markdown2=2.5),
    features_row(802, format_week_date(2), cpi=210.0, temperature=-8.0),
    features_row(802, "02.01.2020", cpi=999.0),
    features_row(806, format_week_date(1), unemployment=6.0),
]

_NOON = datetime(2022, 11, 5, 12)

EDGE_CASE_REPORTS = [
    *[(-1, _NOON, 801, 11, format_week_date(148), 50.0, False)] * 500,
    (90_001, _NOON, 801, 11, format_week_date(148), 0.1, True),
    (90_002, _NOON - timedelta(days=1), 801, 11, format_week_date(148), 70.0, False),
    (
        90_003,
        _NOON + timedelta(days=1),
        801,
        11,
        format_week_date(148),
        math.nan,
        False,
    ),
    (90_004, _NOON, 801, 11, format_week_date(20), -3.0, False),
    (90_005, _NOON, 801, 11, format_week_date(148, days=-3), 9.0, False),
    (
        2**62,
        datetime(2022, 11, 5, 23, 59, 59),
        807,
        1,
        format_week_date(160),
        1.0,
        False,
    ),
    (90_006, datetime(2023, 6, 1), 1, 11, "soon", 1.0, False),
]

_EDGE_CASE_LINES = [
    ("stores", '7,"A,B",100'),
    ("stores", "7,C,200"),
    ("stores", "8,C,2147483648"),
    ("sales", '7,1,"03/01/2020","-5.25",tRuE'),
    ("sales", "7,1,yesterday,NA,FALSE"),
    ("sales", '7,1,03/01/2020,"1,000",FALSE'),
    ("sales", "7,,03/01/2020,1,FALSE"),
    ("sales", "7,NA,03/01/2020,1,yes"),
    ("sales", "99999999999999999999,1,03/01/2020,1,FALSE"),
    ("sales", "7,1,03/01/2020,1,FALSE,"),
    ("sales", '7,1,"03/01/2020",1,FALSE' * 3000),
    ("sales", None),
    ("features", "7,03/01/2020,1,2,,,,,,3,4,False"),
    ("features", '7,03/01/2020,5,NA,"",,,,,1,4,False'),
    ("notes", "not a table"),
]
EDGE_CASE_UPLOAD = [
    (90_000 + n, 900, kind, n + 2, text)
    for n, (kind, text) in enumerate(_EDGE_CASE_LINES)
]


def write_messy_sources(base_dir: str, out_dir: Path) -> str:
    edge_case_rows = [
        EDGE_CASE_SALES,
        EDGE_CASE_STORES,
        EDGE_CASE_FEATURES,
        EDGE_CASE_REPORTS,
        EDGE_CASE_UPLOAD,
    ]
    for source, rows in zip(
        (SALES, STORES, FEATURES, FEED, UPLOAD_LINES), edge_case_rows
    ):
        write_source(out_dir, source, rows, base_dir)
    return str(out_dir)
