"""Test upload validation on every combination of raw field values. Malformed lines are deliberately synthetic."""

from itertools import product

import pytest

from tests.builders import create_df
from tillbook.sources import uploads
from tillbook.sources.schemas import SALES, STORES, UPLOAD_LINES

INVALID = object()
NULLS = {"": None, "NA": None, '""': None, '"NA"': None}
KEYS = {
    **NULLS,
    "007": 7,
    '"-3"': -3,
    str(2**63 - 1): 2**63 - 1,
    str(2**63): INVALID,
    "1.0": INVALID,
    "７": INVALID,
}
SIZES = {
    **NULLS,
    str(-(2**31)): -(2**31),
    str(2**31): INVALID,
    "0" * 30 + "5": 5,
    "-": INVALID,
}
TEXTS = {
    **NULLS,
    " a ": " a ",
    '"b,c"': "b,c",
    '"say ""hi"""': 'say "hi"',
    "na": "na",
    "#\\": "#\\",
}
AMOUNTS = {
    **NULLS,
    "0": 0.0,
    '"-00.50"': -0.5,
    "1" * 12: 111111111111.0,
    '"1,000"': INVALID,
    "9" * 400: INVALID,
}
FLAGS = {"": None, "TRUE": True, '"fAlSe"': False, "1": INVALID}


def validate_csv_lines(spark, source, raw_lines: list[str]):
    rows = [
        (line_id, 1, source.kind, line_id + 2, text)
        for line_id, text in enumerate(raw_lines)
    ]
    return uploads.validate_lines(create_df(spark, rows, UPLOAD_LINES.schema))


@pytest.mark.parametrize(
    "source, spellings",
    [
        (SALES, [KEYS, {"1": 1, "NA": None}, TEXTS, AMOUNTS, FLAGS]),
        (STORES, [KEYS, TEXTS, SIZES]),
    ],
    ids=["sales", "stores"],
)
def test_every_line_is_parsed_or_rejected_with_first_error(spark, source, spellings):
    validated_df = validate_csv_lines(
        spark, source, [",".join(fields) for fields in product(*spellings)]
    )
    actual = {
        row.line_id: row[2:]
        for row in uploads.parse_accepted_lines(validated_df, source).collect()
    }
    actual |= {
        row.line_id: row.reason
        for row in uploads.get_rejected_lines(validated_df).collect()
    }

    def get_expected_result(values: tuple) -> tuple | str:
        if INVALID in values:
            return "bad_value"
        null_columns = {
            name for name, value in zip(source.schema.names, values) if value is None
        }
        return (
            "missing_value"
            if null_columns & {"store", "dept", "is_holiday"}
            else values
        )

    assert actual == dict(
        enumerate(
            map(
                get_expected_result,
                product(*[choices.values() for choices in spellings]),
            )
        )
    )


def test_field_count_error_takes_precedence(spark):
    raw_lines = [
        "x",
        "x,A",
        "x,A,1,",
        '1,"A,1',
        ",,,",
        '1,"A",1' * 20_000,
        '1,"' + 'a""' * 50_000,
    ]
    rejected = uploads.get_rejected_lines(
        validate_csv_lines(spark, STORES, raw_lines)
    ).collect()
    assert [(row.line_text, row.reason) for row in rejected] == [
        (text, "field_count") for text in raw_lines
    ]
