"""Test scalar functions against Python's standard library parsers and hand-computed cases. All inputs are synthetic."""

import csv
import io
import ipaddress
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from coldaisle.functions import addresses, csv_text, json_text, numbers, text, times
from tests.support import rows_of


@pytest.fixture
def apply(spark):
    def evaluate(function, values, sql_type="string"):
        df = spark.createDataFrame(list(enumerate(values)), f"n int, x {sql_type}")
        return [
            row["y"]
            for row in rows_of(df.selectExpr("n", f"{function('x')} AS y").orderBy("n"))
        ]

    return evaluate


def random_texts(tokens, count, token_limit):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    ]


def is_accepted(parse, value) -> bool:
    try:
        parse(value)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.blank_to_null,
            {
                " \t\N{IDEOGRAPHIC SPACE}": None,
                "\N{NO-BREAK SPACE}a b\n": "a b",
                None: None,
            },
        ),
        (
            text.label_or_unknown,
            {" a  b ": "a  b", "\ta": "\ta", " ": "Unknown", None: "Unknown"},
        ),
        (text.caption, {"at_risk": "At Risk"}),
        (text.split_list, {"a; b;;a ;": ["a", "b", "a"], "": [], None: []}),
        (text.stable_uuid, {"": "d41d8cd9-8f00-b204-e980-0998ecf8427e"}),
        (
            numbers.as_integer,
            {
                "+07": 7,
                "-1": -1,
                "1.0": None,
                "2147483648": None,
                "1\n": None,
                "": None,
            },
        ),
        (numbers.as_whole_number, {"24.0": 24, "240": 240, "24.5": None}),
        (
            numbers.as_double,
            {
                " 41.5": 41.5,
                "1e3": 1000.0,
                ".5": 0.5,
                "1d": None,
                "NaN": None,
                "1e999": None,
            },
        ),
        (numbers.as_flag, {"TRUE": True, "False": False, "yes": None, "1": None}),
        (
            lambda x: numbers.as_decimal(x, "decimal(4,2)"),
            {"1.005": Decimal("1.01"), "99.995": None, "5%": None},
        ),
        (
            times.as_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-1-1": None,
                "2024": None,
            },
        ),
        (
            addresses.as_mac,
            {"AA-bb-00-11-22-33": "aa:bb:00:11:22:33", "aa:bb:00:11:22": None},
        ),
        (
            addresses.with_host_prefix,
            {"10.0.0.1": "10.0.0.1/32", "::1": "::1/128", "::/0": "::/0", None: None},
        ),
    ],
)
def test_text_conversions(apply, function, cases):
    assert apply(function, cases) == list(cases.values())


def test_readable_size_switches_unit_at_10240(apply):
    cases = {
        10239: "10239 bytes",
        10240: "10 kB",
        10239 * 1024 + 511: "10239 kB",
        10239 * 1024 + 512: "10 MB",
    }
    cases |= {
        8 * 2**30: "8192 MB",
        10 * 2**30: "10 GB",
        2**63 - 1: "8192 PB",
        None: None,
    }
    assert apply(numbers.readable_size, cases, "bigint") == list(cases.values())


def test_ratio_rounding_and_truncation(apply):
    assert apply(lambda x: numbers.percent("1", x), [16, 2000, 0, None], "int") == [
        Decimal("6.3"),
        Decimal("0.1"),
        None,
        None,
    ]
    assert apply(lambda x: numbers.truncated_percent("23", x), [48, 0], "int") == [
        47,
        None,
    ]
    assert apply(numbers.gigabits, [2_499_999_999, 2_500_000_000], "bigint") == [2, 3]


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "line\nbreak",
        "'; DROP TABLE x; --",
        "%_",
        1e-9,
        True,
        date(1, 1, 1),
    ]
    assert list(spark.range(1).selectExpr(*map(text.literal, values)).first()) == values


def test_dates_and_buckets_use_utc_before_and_after_epoch(apply):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC),
    ]
    assert apply(times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply(times.utc_hour, timestamps, "timestamp") == [23, 23]
    minute_buckets = apply(
        lambda x: times.bucket_start(x, timedelta(minutes=1)), timestamps, "timestamp"
    )
    assert minute_buckets == [ts.replace(second=0, microsecond=0) for ts in timestamps]


def csv_rows(text: str) -> str:
    return f"transform({csv_text.split_csv_records(text)}, line -> {csv_text.split_csv_cells('line')})"


def test_csv_splitting_matches_stdlib_reader(apply):
    texts = random_texts(
        ['"', '"', ",", ",", "\n", "\r\n", "\r", "a", " ", "é"], 3000, 16
    )
    expected = [
        [cells for cells in csv.reader(io.StringIO(value, newline="")) if cells]
        for value in texts
    ]
    assert apply(csv_rows, texts) == expected


def test_csv_splitting_handles_large_cell(apply):
    assert apply(csv_rows, ['"' + 'x""\n' * 200_000 + '",y']) == [
        [['x"\n' * 200_000, "y"]]
    ]


def test_ip_validation_matches_stdlib_parser(apply):
    texts = random_texts(
        [
            "1:",
            "1:",
            "aB2f:",
            "0:",
            ":",
            "::",
            "7",
            "12345",
            "10.2.3.4",
            "1.2.3.256",
            "/32",
            "/129",
        ],
        8000,
        11,
    )
    expected = [is_accepted(ipaddress.ip_interface, value) for value in texts]
    assert sum(expected) > 200
    assert apply(addresses.is_ip, texts) == expected


def test_json_validation_matches_stdlib_parser(apply):
    texts = random_texts(
        ["{", "}", "[", "]", ",", '"a"', '"a":', '"', "1", "null", " ", "{}", "[]"],
        4000,
        7,
    )
    assert apply(json_text.is_json, texts) == [
        is_accepted(json.loads, value) for value in texts
    ]


def test_edit_json_object_preserves_types_of_other_fields(apply):
    other_fields = {
        "text": "5",
        "number": 5.0,
        "none": None,
        "nested": {"gone": [1, "{}"]},
        'q"\n': "é",
    }
    original = json.dumps({"gone": 1, "layer": "", **other_fields})
    edited = apply(
        lambda x: json_text.edit_json_object(x, drop=["gone"], put={"layer": 2}),
        [original, "{}"],
    )
    assert [repr(json.loads(value)) for value in edited] == [
        repr({**other_fields, "layer": 2}),
        repr({"layer": 2}),
    ]
