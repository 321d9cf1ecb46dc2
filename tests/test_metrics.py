"""Tests for metric edge cases and the accuracy of approximations and predictions."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import row_multiset, records, run_sql, write_raw_tables
from tillhouse.metrics import return_risk
from tillhouse.plans import analysis, metrics
from tillhouse.plans.inputs import load_clean_tables
from tillhouse.plans.statements import statement, prepend_ctes
from tillhouse.quality.entities import ORDERS, RETURNS

ORDER_OUTCOMES_SQL = """
SELECT order_id, year(timezone('UTC', min(order_purchase_date))) AS year, min(vendor_id) AS vendor,
       order_id IN (SELECT order_id FROM clean_returns) AS came_back
FROM clean_orders GROUP BY order_id
"""


def test_slow_movers_are_bottom_quartile_by_quantity(spark, tmp_path):
    input_dir = write_raw_tables(
        tmp_path,
        products=[{"product_id": f"P{n}"} for n in range(9)],
        transactions=[{"product_id": f"P{n}", "quantity": str(n)} for n in range(1, 9)],
    )
    slow_movers_df = analysis.slow_movers_list(spark, input_dir)
    assert row_multiset(slow_movers_df, "rank", "product_id") == row_multiset(
        [(1, "P1"), (2, "P2")]
    )


def test_vendor_returns_report_region_fanout_and_deduplicated_totals(spark, tmp_path):
    input_dir = write_raw_tables(
        tmp_path,
        customers=[{}, {"customer_id": "C2", "region": "West"}],
        orders=[{}, {"order_id": "O2", "customer_id": "C2"}],
        transactions=[{}, {"order_id": "O2"}],
    )
    expected = [("V1", "Elm Freight", 20.0, 2, 20.0, 10.0, 1, 10.0)]
    assert row_multiset(metrics.kpi_vendor_returns(spark, input_dir)) == row_multiset(
        expected
    )


def test_return_impact_avoids_join_explosion_on_duplicate_orders(spark, tmp_path):
    input_dir = write_raw_tables(
        tmp_path, orders=[{}] * 100_000, returns=[{"refund_amount": "2000"}]
    )
    impact_df = metrics.product_return_impact(spark, input_dir)
    assert row_multiset(impact_df) == row_multiset(
        [("P1", "Teapot", "Elm", "East", 10**10, 2e8, 0.02, 0.0)]
    )


def test_approximations_stay_within_error_bounds_beyond_sketch_capacity(
    spark, tmp_path
):
    num_rows = 40_000
    id_value_pairs = [(str(n), str(n * 7_919 % num_rows + 1)) for n in range(num_rows)]
    input_dir = write_raw_tables(
        tmp_path,
        customers=[{"customer_id": key} for key, _ in id_value_pairs],
        orders=[{"order_id": key, "customer_id": key} for key, _ in id_value_pairs],
        transactions=[
            {"order_id": key, "product_id": key, "quantity": n}
            for key, n in id_value_pairs
        ],
        returns=[{"order_id": key, "refund_amount": n} for key, n in id_value_pairs],
        products=[{"product_id": key} for key, _ in id_value_pairs],
    )
    for row in records(analysis.unique_customers_rollup_approx(spark, input_dir)):
        assert num_rows != row["unique_customers"] == pytest.approx(num_rows, rel=0.05)
        assert row["order_count"] == pytest.approx(num_rows, rel=0.05)
    p75 = analysis.anomaly_thresholds_approx(spark, input_dir).first().p75_refund
    p25 = analysis.slow_moving_approx(spark, input_dir).first().threshold
    assert (p25, p75) == pytest.approx(
        (0.25 * num_rows, 0.75 * num_rows), abs=0.001 * num_rows + 1
    )


def compute_roc_auc(labels, scores) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_return_risk_beats_vendor_rate_baseline_on_holdout_year(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    orders = run_sql(input_dir, prepend_ctes(ORDER_OUTCOMES_SQL)).to_pandas()
    is_holdout = orders.year == orders.year.max()
    vendor_rates = orders[~is_holdout].groupby("vendor").came_back.mean()
    predictions = analysis.return_risk_model(spark, input_dir).toArrow().to_pandas()
    scored = orders[is_holdout].merge(predictions, how="outer", validate="1:1")
    assert (scored.was_returned == scored.came_back).all()
    assert scored.risk.between(0, 1).all()
    assert scored.risk.mean() == pytest.approx(scored.came_back.mean(), abs=0.02)
    baseline_auc = compute_roc_auc(
        scored.came_back, scored.vendor.map(vendor_rates).fillna(0)
    )
    assert compute_roc_auc(scored.came_back, scored.risk) > baseline_auc


def test_risk_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, data_dir, warehouse
):
    clean_tables = load_clean_tables(spark, data_dir)
    orders_df = return_risk.label_orders(clean_tables(ORDERS), clean_tables(RETURNS))
    flipped_df = orders_df.withColumn(
        "was_returned", col("was_returned") != (col("year") == 2018)
    )
    original_scores, flipped_scores = (
        row_multiset(return_risk.backtest(warehouse, df), "order_id", "risk")
        for df in (orders_df, flipped_df.repartition(5))
    )
    assert original_scores == flipped_scores


@pytest.mark.parametrize(
    ("earlier", "returned"), [([], []), (["A"], []), (["A"], ["A"])]
)
def test_risk_is_constant_for_empty_or_single_class_training_data(
    spark, tmp_path, earlier, returned
):
    orders = [
        {"order_id": order_id, "order_purchase_date": "2017-01-01"}
        for order_id in earlier
    ]
    orders += [{}, {"order_id": "O2", "vendor_id": None}]
    input_dir = write_raw_tables(
        tmp_path, orders=orders, returns=[{"order_id": o} for o in returned]
    )
    risks = [
        row["risk"] for row in records(analysis.return_risk_model(spark, input_dir))
    ]
    assert len(risks) == 2 and np.ptp(risks) == 0 and 0 <= risks[0] <= 1
