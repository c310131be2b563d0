"""Edge-case tests for column expressions."""

import base64
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col

from cuadre.functions import amounts, dates, erp, text
from cuadre.settings import DEFAULT_SETTINGS, Period, Settings


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input (a value or a tuple) to its expected result."""

    def assert_results(schema, expression, cases):
        inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
        results = spark.createDataFrame(inputs, schema).select(expression).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_results


def to_decimals(*values):
    return tuple(Decimal(str(value)) for value in values)


def round_half_up_to_cents(amount: Fraction) -> Decimal:
    cents = math.floor(abs(amount) * 100 + Fraction(1, 2))
    return Decimal(cents if amount >= 0 else -cents) / 100


def test_division_rounds_once(check):
    rng = random.Random(0)
    pairs = [
        to_decimals("0.01", 2),
        to_decimals("-0.01", 2),
        to_decimals("100.00", "20000.0001"),
    ] + [
        (
            Decimal(rng.randint(-(10**9), 10**9)) / 100,
            Decimal(rng.randint(1, 10**6)) / -10_000,
        )
        for _ in range(300)
    ]
    cases = {
        (a, b): round_half_up_to_cents(Fraction(a) / Fraction(b)) for a, b in pairs
    }
    quotient = amounts.divide_half_up(col("a"), col("b"))
    check(
        "a decimal(18,2), b decimal(18,4)", quotient, cases | {to_decimals(1, 0): None}
    )


def test_line_net_rounds_once(check):
    lines = [
        to_decimals("0.0001", "499999.99", "99.99"),
        to_decimals("-0.5", "0.01", 0),
        to_decimals("123456.7891", "98765432.10", "33.33"),
    ]
    cases = {
        (q, p, d): round_half_up_to_cents(
            Fraction(q) * Fraction(p) * (1 - Fraction(d) / 100)
        )
        for q, p, d in lines
    }
    schema = "q decimal(18,4), p decimal(18,2), d decimal(5,2)"
    check(schema, amounts.line_net("q", "p", "d"), cases)


def test_difference_equal_to_tolerance_neither_matches_nor_differs(check):
    predicates = (
        amounts.matches,
        amounts.is_at_tolerance,
        amounts.differs,
        amounts.exceeds,
    )
    results = array(*(predicate("a", "b", Decimal(1)) for predicate in predicates))
    cases = {
        to_decimals("116.99", 116): [True, False, False, False],
        to_decimals(117, 116): [False, True, False, False],
        to_decimals("117.01", 116): [False, False, True, True],
        to_decimals("114.99", 116): [False, False, True, False],
    }
    check("a decimal(18,2), b decimal(18,2)", results, cases)


def test_billable_units_round_half_to_even_and_fall_back_to_ordered_quantity(check):
    units = {2.5: 2, 3.5: 4, 0.4: 3, 0.5: 3, -1: 0}
    cases = {to_decimals(delivered, 3): count for delivered, count in units.items()}
    check("d decimal(18,4), o decimal(18,4)", amounts.billable_units("d", "o"), cases)


def test_parses_day_first_dates_strictly(check):
    invalid = [
        "31/02/2024",
        "2024-01-05",
        " 5/1/2024",
        "5/1/2024\n",
        "5/1/24",
        "1/1/0000",
        "",
        None,
    ]
    cases = {
        "5/1/2024": date(2024, 1, 5),
        "29/02/2024": date(2024, 2, 29),
    } | dict.fromkeys(invalid)
    check("t string", dates.parse_day_first("t"), cases)


def test_period_bounds_are_inclusive(check):
    cases = {
        datetime(2022, 12, 31, 23, 59, 59, 999_999): False,
        datetime(2023, 1, 1): True,
        datetime(2024, 1, 31, 23, 59, 59, 999_999): True,
        datetime(2024, 2, 1): False,
    }
    check("t timestamp_ntz", dates.in_period("t", DEFAULT_SETTINGS.period), cases)


def test_elapsed_seconds_ignore_daylight_saving(check):
    cases = {(datetime(2023, 3, 12, 1), datetime(2023, 3, 12, 2, 30, 0, 900_000)): 5400}
    check("a timestamp_ntz, b timestamp_ntz", dates.seconds_between("a", "b"), cases)


def test_parse_id_list_handles_long_lists_and_returns_empty_for_invalid_input(check):
    many_ids = list(range(50_000))
    no_id_inputs = ["[]", "False", "", None, "[1,]", "[1, a]", "12", "[1.5]", "[1] x"]
    cases = {"[12,34, 12]": [12, 34, 12], str(many_ids): many_ids} | {
        s: [] for s in no_id_inputs
    }
    check("t string", text.parse_id_list("t"), cases)


def test_splits_names_on_commas_and_trims_only_spaces(check):
    cases = {" PV1,PV12 ,, PV1": ["PV1", "PV12", "PV1"], "\tPV1": ["\tPV1"], None: []}
    check("t string", text.split_names("t"), cases)


def test_base64_has_no_line_breaks(check):
    contents = [b"", bytes(range(256))]
    check(
        "b binary",
        text.encode_base64("b"),
        {b: base64.b64encode(b).decode() for b in contents},
    )


def test_document_number_parses_entire_suffix_after_last_slash(check):
    cases = {"INV/2023/00012": 12} | dict.fromkeys(
        ["/", "12", "A/12x", f"A/{10**18}", "A/1\n"]
    )
    check("name string", erp.document_number(), cases)


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 2, 1), date(2024, 1, 1))
    with pytest.raises(ValueError, match="batch_size"):
        Settings(batch_size=0)
