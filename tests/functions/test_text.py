import random
import re
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.functions import text
from tests.awkward import (
    INVALID_DATES,
    INVALID_NUMBERS,
    VALID_12_HOUR_DATES,
    VALID_ISO_DATES,
    VALID_NUMBERS,
)
from tests.support import settings, create_df


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_parse_number_is_exact(spark):
    assert evaluate_expression(spark, text.parse_number("value"), VALID_NUMBERS) == [
        Decimal(value) for value in VALID_NUMBERS
    ]


def test_parse_whole_number_truncates_toward_zero(spark):
    expected = [int(Decimal(value)) for value in VALID_NUMBERS]
    assert (
        evaluate_expression(spark, text.parse_whole_number("value"), VALID_NUMBERS)
        == expected
    )


@pytest.mark.parametrize("parse", [text.parse_number, text.parse_whole_number])
def test_unsupported_number_formats_return_null(spark, parse):
    assert set(evaluate_expression(spark, parse("value"), INVALID_NUMBERS)) == {None}


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "America/Sao_Paulo"])
def test_parse_clock_time_is_independent_of_session_time_zone(spark, zone):
    expected = [
        datetime.strptime(value.strip(), "%d-%b-%Y %I:%M:%S %p")
        for value in VALID_12_HOUR_DATES
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate_expression(
                spark, text.parse_clock_time("value"), VALID_12_HOUR_DATES
            )
            == expected
        )


def test_iso_dates_are_parsed_only_by_parse_any_date(spark):
    expected = [
        datetime.fromisoformat(value.strip()).date() for value in VALID_ISO_DATES
    ]
    assert (
        evaluate_expression(spark, text.parse_any_date("value"), VALID_ISO_DATES)
        == expected
    )
    assert set(
        evaluate_expression(spark, text.parse_clock_date("value"), VALID_ISO_DATES)
    ) == {None}


def test_invalid_and_malformed_dates_return_null(spark):
    assert set(
        evaluate_expression(spark, text.parse_any_date("value"), INVALID_DATES)
    ) == {None}


def mutate_values(values, count):
    """Yield synthetic test values with up to three characters substituted, inserted or deleted."""
    rng = random.Random(0)
    for value in rng.choices(values, k=count):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(value) + 1)
            value = (
                value[:pos]
                + rng.choice(["", *"0011223369 -.:+ePMJ\n"])
                + value[pos + rng.randint(0, 1) :]
            )
        yield value


def read_in_python(value):
    formats_by_regex = {
        r"[0-9]{1,2}-[A-Za-z]{3}-[1-9][0-9]{3} [0-9]{1,2}:[0-5][0-9]:[0-5][0-9] [AaPp][Mm]": "%d-%b-%Y %I:%M:%S %p",
        r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}": "%Y-%m-%d",
        r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]": "%Y-%m-%d %H:%M:%S",
    }
    for regex, date_format in formats_by_regex.items():
        if re.fullmatch(regex, value.strip(" ")):
            with suppress(ValueError):
                return datetime.strptime(value.strip(" "), date_format)
    return None


def test_parsing_fuzzed_dates_matches_python_reference(spark):
    values = list(mutate_values(VALID_12_HOUR_DATES + VALID_ISO_DATES, 30_000))
    expected = list(map(read_in_python, values))
    assert len(set(expected)) > 500
    assert evaluate_expression(spark, text.parse_any_date("value"), values) == [
        parsed and parsed.date() for parsed in expected
    ]
    expected_12_hour = [
        parsed if value.strip().upper().endswith("M") else None
        for value, parsed in zip(values, expected)
    ]
    assert (
        evaluate_expression(spark, text.parse_clock_time("value"), values)
        == expected_12_hour
    )


def test_is_missing_matches_null_empty_and_space_only_strings(spark):
    assert evaluate_expression(
        spark, text.is_missing("value"), [None, "", "  ", "\t", " x"]
    ) == [True, True, True, False, False]


def test_empty_to_null_preserves_spaces(spark):
    assert evaluate_expression(
        spark, text.empty_to_null("value"), [None, "", " ", "x"]
    ) == [None, None, " ", "x"]


def test_format_day_first(spark):
    assert evaluate_expression(
        spark, text.format_day_first("value"), [date(2024, 3, 5), None], "date"
    ) == ["05-03-2024", None]
