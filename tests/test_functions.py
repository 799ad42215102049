"""Tests for column expressions, checked against Python's string, datetime and JSON handling."""

import json
import math
import random
from datetime import datetime, time

import pytest
from pyspark.sql.functions import col, struct

from ridelake.functions import geo, parsing, text, times
from tests.odd_rows import TEXTS
from tests.tables import create_df


def evaluate(spark, data_type, values, column):
    """Evaluate ``column`` with ``values`` as input column ``x``, preserving input order."""
    df = create_df(spark, f"position int, x {data_type}", enumerate(values))
    return [result for _, result in sorted(df.select("position", column).collect())]


def test_title_case_starts_a_word_after_any_uncased_character(spark):
    names = [
        *TEXTS[1:],
        "SINT-JANSPLEIN 48a",
        "a  b",
        "ßa ǆA",
        "ΟΔΟΣ x",
        "東a京b",
        "o'NEIL_x",
    ]
    assert evaluate(spark, "string", names, text.title_case("x")) == [
        n.title() for n in names
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    names = [
        *TEXTS[1:],
        "\u2003a\u00a0b\u3000\n",
        "\u200ba",
        "a" + " " * 100_000 + "b ",
    ]
    assert evaluate(spark, "string", names, text.strip("x")) == [
        name.strip() for name in names
    ]


def test_address_formatting_keeps_separators_for_null_parts(spark):
    parts = [("Kade", None, "2000", "Stad"), (None, "7", None, None)]
    df = create_df(spark, "a string, b string, c string, d string", parts)
    addresses = df.select(
        text.format_postal_address(*"abcd"), text.format_street_address(*"ab")
    ).collect()
    assert addresses == [("Kade \n2000 Stad", "Kade "), ("7", None)]


def test_extract_city_returns_first_letters_after_four_digits(spark):
    cases = {
        "A 1\n2960 Sint-Job": "Sint",
        "A 1234 bus\n2000 B": "bus",
        "2000  Élo": "",
        "20 B": None,
    }
    assert evaluate(spark, "string", cases, text.extract_city("x")) == list(
        cases.values()
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    cases = {
        "2021-03-28T02:30:00": datetime(2021, 3, 28, 2, 30),
        "2020-02-29T23:59:59.12": datetime(2020, 2, 29, 23, 59, 59, 120_000),
        "2021-02-29T00:00:00": None,
        "2021-01-01T24:00:00": None,
        "2021-01-01T00:00:60": None,
        "0000-01-01T00:00:00": None,
        "2021-01-01 00:00:00": None,
        "2021-01-01T00:00:00.": None,
        "2021-01-01T00:00:00.1234567": None,
        "2021-01-01T00:00:00\n": None,
        "2021-1-1T00:00:00": None,
    }
    assert evaluate(spark, "string", cases, times.parse_time(col("x"))) == list(
        cases.values()
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2021, 3, 28, 2, 30, 0, 5)
    elapsed = times.elapsed(times.wall_clock(datetime(2021, 3, 28, 1)), "x")
    results = evaluate(
        spark, "timestamp_ntz", [dst_gap_time], struct(times.hour_start("x"), elapsed)
    )
    assert results == [(datetime(2021, 3, 28, 2), 90 * times.MINUTE + 5)]


def test_time_of_day_windows_are_half_open_and_can_cross_midnight(spark):
    timestamps = [
        datetime(1960, 1, 1, 8),
        datetime(2020, 1, 1, 9),
        datetime(2020, 1, 1, 23, 30),
    ]
    morning = times.in_time_of_day("x", time(8), time(9))
    night = times.in_time_of_day("x", time(23), time(0))
    results = evaluate(spark, "timestamp_ntz", timestamps, struct(morning, night))
    assert results == [(True, False), (False, False), (False, True)]


def test_calendar_span_counts_whole_months_first(spark):
    cases = {
        datetime(2024, 1, 20): (1, 9, 2, 150),
        datetime(2024, 1, 31, 2, 30): (1, 0, 0, 0),
        datetime(2024, 1, 31, 2, 30, 1): (0, 28, 23, 1439),
    }
    span = times.calendar_span("x", times.wall_clock(datetime(2024, 2, 29, 2, 30)))
    assert evaluate(spark, "timestamp_ntz", cases, span) == list(cases.values())


def test_parse_point_requires_plain_decimal_coordinates_in_range(spark):
    valid = {"( -90 , 180.0 )": (-90, 180), "(007.5,0)": (7.5, 0)}
    invalid = ["(90.1,0)", "(1.,2)", "(+1,2)", "(1e1,2)", "(1,2) ", "(1,\t2)"]
    invalid += ["(\u0661,2)", "", None]
    parsed = evaluate(spark, "string", [*valid, *invalid], geo.parse_point("x"))
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_parse_point_accepts_every_half_degree_within_coordinate_bounds(spark):
    pairs = [pair for n in range(-500, 501) for pair in ((n / 2, 0), (0, n / 2))]
    parsed = evaluate(
        spark, "string", [f"({lat},{lon})" for lat, lon in pairs], geo.parse_point("x")
    )
    assert parsed == [
        (lat, lon) if abs(lat) <= 90 and abs(lon) <= 180 else None for lat, lon in pairs
    ]


def test_distance_between_identical_nearby_and_antipodal_points(spark):
    pairs = [(5, 5, 5, 5), (0, 0, 0, 1), (0, 179.5, 0, -179.5)]
    pairs += [(lat / 7, 0, -lat / 7, 180) for lat in range(600)]
    points_df = create_df(
        spark, "a double, b double, c double, d double", pairs
    ).selectExpr("struct(a AS lat, b AS lon) AS p", "struct(c AS lat, d AS lon) AS q")
    distances = [km for (km,) in points_df.select(geo.distance_km("p", "q")).collect()]
    assert distances == pytest.approx(
        [0, 111.195, 111.195] + [6371 * math.pi] * 600, abs=1e-3
    )


def test_parse_json_accepts_well_formed_and_rejects_malformed_input(spark):
    # Fuzz a valid document by applying one synthetic mutation per candidate.
    valid_json = '{"a": 1, "inner": {"b": [2, {"c": "x"}], "d": "y"}, "skipped": [true, "z\\n", null]}'
    rng = random.Random(1)
    candidates = [
        valid_json,
        valid_json + " x",
        valid_json + "]",
        valid_json + ",null]",
        valid_json.replace('"y"', "'y'"),
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        mutation = rng.choice([*"{}[],:\"'\\\t x0", "", "NaN"])
        candidates.append(
            valid_json[:offset]
            + mutation
            + valid_json[offset + rng.choice([0, 1, 1, 1000]) :]
        )

    def is_json_object(candidate):
        try:
            return isinstance(json.loads(candidate, parse_constant=int), dict)
        except ValueError:
            return False

    schema = "struct<a: int, inner: struct<b: array<variant>, d: string>>"
    accepted = evaluate(
        spark, "string", candidates, parsing.parse_json("x", schema).isNotNull()
    )
    assert [
        c
        for c, is_accepted in zip(candidates, accepted)
        if is_accepted != is_json_object(c)
    ] == []


def test_parse_csv_fields_distinguishes_null_from_empty_and_rejects_stray_quotes(spark):
    cases = {
        ',"", a ,"b,""c""\\"': [None, "", " a ", 'b,"c"\\'],
        "": [None],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        'a"b': None,
        '"a"b': None,
        '"a""': None,
    }
    assert evaluate(spark, "string", cases, parsing.parse_csv_fields("x")) == list(
        cases.values()
    )
