"""Test monetary arithmetic against exact fractions, including rounding ties and extreme values."""

import math
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.support import row_multiset, records, write_raw_tables
from tillhouse.functions import exact
from tillhouse.plans import analysis, metrics, model


def round_half_up(value: Fraction, scale: int) -> float:
    magnitude = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return float(Fraction(magnitude if value >= 0 else -magnitude, 10**scale))


def to_fraction(value: float) -> Fraction:
    return Fraction(repr(value))


def random_amount(rng: random.Random) -> float:
    scale = rng.choice([0, 2, 2, 3, 8, 9, 12, 15])
    return rng.randrange(10 ** rng.choice([1, 2, 4, 11])) / 10**scale


def test_totals_and_means_are_exact_and_round_half_away_from_zero(spark):
    rng = random.Random(1)
    groups = [
        [1.005],
        [-1.005],
        [0.1] * 10,
        [0.01, 0.02],
        [1e15, 0.125, -1e15],
        [2.675, None],
    ]
    groups += [
        [10.004999999],
        [1e6, 0.004999999999999],
        [0.123456789012345] * 3,
        [1.5e-40],
    ]
    for _ in range(500):
        groups.append([rng.choice([1, -1]) * random_amount(rng) for _ in range(4)])
    rows = [
        {"group": n, "value": value}
        for n, values in enumerate(groups)
        for value in values
    ]
    result_df = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .repartition(5)
        .groupBy("group")
        .agg(
            exact.total("value").alias("unrounded"),
            exact.rounded_total("value").alias("total"),
            exact.mean("value").alias("mean"),
        )
    )
    for row in records(result_df):
        values = [
            to_fraction(value) for value in groups[row["group"]] if value is not None
        ]
        assert row["unrounded"] == float(sum(values))
        assert row["total"] == round_half_up(sum(values), 2)
        assert row["mean"] == round_half_up(sum(values) / len(values), 2)


def test_multiplication_and_subtraction_return_nearest_double(spark):
    rng = random.Random(3)
    cases = [(0.1, 0.3, 3), (1.005, 1.0, 7), (0.07, 0.01, 0)]
    cases += [(random_amount(rng), random_amount(rng), n % 50) for n in range(500)]
    result_df = spark.createDataFrame(
        cases, "one double, other double, count long"
    ).withColumns(
        {
            "times": exact.times("one", "count"),
            "less": exact.subtract_amounts("one", "other"),
        }
    )
    for row in records(result_df):
        assert row["times"] == float(to_fraction(row["one"]) * row["count"])
        assert row["less"] == float(to_fraction(row["one"]) - to_fraction(row["other"]))


def test_out_of_range_amounts_fall_back_to_double_arithmetic(spark):
    large_amount = "1e200"
    row = spark.range(4).agg(
        exact.rounded_total(large_amount),
        exact.mean(large_amount),
        exact.times(large_amount, "3"),
        exact.subtract_amounts(large_amount, "0.01D"),
        exact.percent("1e14", "1e-8"),
        exact.prorate(large_amount, large_amount, "4e200", 2),
    )
    assert tuple(row.first()) == pytest.approx(
        (4e200, 1e200, 3e200, 1e200, 1e24, 2.5e199)
    )


def test_null_input_or_zero_denominator_returns_null(spark):
    null_expr = "double(NULL)"
    row = spark.range(1).agg(
        exact.total(null_expr),
        exact.mean(null_expr),
        exact.percent("1", "0"),
        exact.prorate("5D", "0D", "0D", 2),
    )
    assert tuple(row.first()) == (None, None, None, None)


def test_percentages_round_only_once(spark):
    cases = [(1, 800), (-1, 800), (2, 3), (49_999_999_999, 10**15), (7, 7)]
    df = spark.createDataFrame(cases, "part long, whole long")
    for row in records(df.withColumn("share", exact.percent("part", "whole"))):
        assert row["share"] == round_half_up(
            Fraction(100 * row["part"], row["whole"]), 2
        )


def test_prorate_is_exact_at_and_near_rounding_boundaries(spark):
    rng = random.Random(2)
    cases = [
        (100.0, 1.0, 3.0),
        (0.01, 1.0, 2.0),
        (2.01, 0.35, 0.7),
        (0.01, 1e6, 2e6 + 1e-8),
    ]
    cases += [(2.01, 3.5e-40, 7e-40), (2.01, 3.5e40, 7e40)]
    for _ in range(3_000):
        value = random_amount(rng)
        part = random_amount(rng)
        whole = rng.choice([2, 4, 8]) * part or 1.0
        cases += [(value, part, whole), (value, part, max(random_amount(rng), whole))]
    df = spark.createDataFrame(cases, "value double, part double, whole double")
    share = exact.prorate("value", "part", "whole", 2)
    for row in records(df.withColumn("share", share)):
        value, part, whole = (
            to_fraction(row[name]) for name in ("value", "part", "whole")
        )
        assert row["share"] == round_half_up(value * part / whole, 2), row


def test_queries_do_not_truncate_high_precision_amounts(spark, tmp_path):
    sales = {"East": "0.123456789", "West": "10.004999999", "North": "0.000000004"}
    input_dir = write_raw_tables(
        tmp_path,
        customers=[{"customer_id": name, "region": name} for name in sales],
        orders=[{"order_id": name, "customer_id": name} for name in sales],
        transactions=[
            {"order_id": name, "sales": amount} for name, amount in sales.items()
        ],
        returns=[{"order_id": "North"}],
    )
    spend = row_multiset(
        analysis.top_customers_by_spend(spark, input_dir), "region", "total_spend"
    )
    assert spend == row_multiset(
        [(name, float(amount)) for name, amount in sales.items()]
    )
    assert ("West", 10.0) in row_multiset(
        metrics.revenue_by_region(spark, input_dir), "region", "total_sales"
    )
    allocation_columns = ("total_order_sales", "allocation_weight", "allocated_refund")
    assert row_multiset(
        model.bridge_return_products(spark, input_dir), *allocation_columns
    ) == row_multiset([(4e-9, 1.0, 10.0)])
    assert row_multiset(
        model.refund_reconciliation(spark, input_dir), "outcome"
    ) == row_multiset([("over_refunded",)])
