"""Tests that parsers return a value or null and never raise. Malformed inputs are synthetic."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, to_timestamp

from tests.support import settings
from tillhouse.functions import codes, dates, parsing
from tillhouse.functions.text import ascii_lower, render_template
from tillhouse.quality import entities


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_outputs(transform, expected: dict):
        input_df = spark.createDataFrame(
            pa.table({"text": pa.array(list(expected), pa.string())})
        )
        results = (
            input_df.repartition(2).select("text", transform(col("text"))).toArrow()
        )
        assert (
            dict(zip(*(column.to_pylist() for column in results.columns))) == expected
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def expect_nulls(*inputs: str) -> dict:
    return dict.fromkeys([None, "", *inputs])


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {".25": 0.25, "1e-1": 0.1, " -3 ": -3.0, "+4.": 4.0, "1E300": 1e300}
    invalid = expect_nulls(
        "$3", "1d", "0x10", "NaN", "inf", "1e999", "-1e999", "\t3", "1 2", ".", "e"
    )
    check(parsing.parse_number, valid | invalid)


def test_parse_integer_accepts_only_signed_32_bit_integers(check):
    valid = {"+2": 2, " 010 ": 10, "-2147483648": -(2**31), "0000000000007": 7}
    invalid = expect_nulls("2.5", "2.0", "two", "2147483648", "2\n", "\u0663")
    check(parsing.parse_integer, valid | invalid)


def test_parse_money_keeps_only_digits_decimal_points_and_minus_signs(check):
    valid = {
        "$1,250.50": 1250.5,
        "-$5": -5.0,
        "(12.00)": 12.0,
        "1.5E3": 1.53,
        "€18,90": 1890.0,
    }
    check(
        parsing.parse_money, valid | expect_nulls("n/a", "-", "4.20.1", "5-", "9" * 400)
    )


def test_parse_fraction_divides_percentages_by_100(check):
    valid = {"20%": 0.2, "0.2": 0.2, "20 %": 0.2, "%5%": 0.05, "20": 20.0}
    check(parsing.parse_fraction, valid | expect_nulls("%", "none"))


def test_parse_barcode_normalizes_to_plain_digits(check):
    valid = {"1.23456E+11": "123456000000", " 0042.9 ": "42", "-0.5": "0"}
    check(
        parsing.parse_barcode,
        valid | expect_nulls("none", "4.1E+25", "-1E19", str(2**63)),
    )


def test_parse_timestamp_requires_exact_format_and_valid_date(check):
    morning = datetime(2018, 3, 11, 2, 30, tzinfo=UTC)
    midnight = datetime(2018, 3, 11, tzinfo=UTC)
    valid = {
        "03/11/2018 02:30": morning,
        "2018-03-11 02:30": morning,
        "2018-03-11T02:30:00": morning,
        "03/11/2018": midnight,
        "2018-03-11": midnight,
        "1582-10-10": datetime(1582, 10, 10, tzinfo=UTC),
    }
    invalid = expect_nulls(
        "3/4/2018",
        "02/30/2018",
        "2018-03-04 10:30:00",
        "2018-03-04 24:00",
        "2018-03-04t10:30:00",
        "2018-03-04T10:30:60",
        " 2018-03-04",
        "2018-03-04\n",
        "0000-01-01",
        "03-04-2018",
    )
    formats = entities.ORDER_DATE_FORMATS
    check(lambda text: parsing.parse_timestamp(text, formats), valid | invalid)


def test_date_conversions_use_utc(check):
    def apply_to_timestamp(convert):
        return lambda text: convert(to_timestamp(text))

    new_year = "2018-01-01 00:00:00Z"
    before_epoch = "1969-12-31 23:59:59.5Z"
    expected_dates = {new_year: date(2018, 1, 1), before_epoch: date(1969, 12, 31)}
    check(apply_to_timestamp(dates.utc_date), expected_dates)
    check(
        apply_to_timestamp(dates.utc_text),
        {"2018-03-11 02:30:00Z": "2018-03-11 02:30:00", None: None},
    )


def test_standardize_maps_known_codes_and_only_trims_other_values(check):
    check(
        lambda text: codes.standardize(text, entities.SEGMENT_CODES, ignore_case=True),
        {
            " cons ": "Consumer",
            "COSUMER": "Consumer",
            " consumer": "consumer",
            "HO\t": "HO\t",
        },
    )
    check(
        lambda text: codes.standardize(
            text, entities.SHIP_MODE_CODES, ignore_case=False
        ),
        {"Std ": "Standard Class", "std": "std", None: None},
    )


def test_source_system_is_parent_directory_without_spaces(check):
    paths = ["/in/Region 3/a.csv", "Region%203/a.csv", "/Region 1/Region3/a b.csv"]
    check(
        codes.source_system,
        dict.fromkeys(paths, "Region3") | {"a.csv": "", "/a.csv": ""},
    )


def test_render_template_inserts_text_verbatim_and_formats_numbers(check):
    check(
        lambda text: render_template("<{text}>"),
        {"100% {wool} %s": "<100% {wool} %s>", None: "<unknown>"},
    )
    check(
        lambda text: render_template("${value:2} {value:1}", value=text.cast("double")),
        {
            "12.25": "$12.25 12.3",
            "-0.004": "$0.00 0.0",
            "-1e10": "$-10000000000.00 -10000000000.0",
        },
    )


def test_ascii_lower_preserves_non_ascii_characters(check):
    check(
        ascii_lower,
        {"ABC": "abc", "ÉCOLE \N{KELVIN SIGN}": "École \N{KELVIN SIGN}", None: None},
    )
