"""Predict order returns from historical return rates by vendor, customer, ship mode and status.

The model is additive in log-odds: the base return rate, plus an effect for each feature value.
Each value's rate is shrunk towards the base rate by a beta prior whose strength is estimated from
the data (empirical Bayes), so infrequent customers and uninformative features have little effect.
Fitting needs only counts, so it takes a single pass and is deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    try_divide,
    year,
)

from tillhouse.functions import exact
from tillhouse.functions.dates import utc_date
from tillhouse.operators.execution import map_concurrently, materialize
from tillhouse.operators.joins import HotKeys, skew_join
from tillhouse.sources.warehouse import Warehouse

MODEL = "return_risk"
FEATURES = ("vendor_id", "customer_id", "ship_mode", "order_status")

_BASE_RATE_TABLE = "return_risk_base"
_BASE_RATE_SCHEMA = "rate double"
_MAX_CORRELATION = 0.5


def label_orders(clean_orders: DataFrame, clean_returns: DataFrame) -> DataFrame:
    """Return one row per order id with its earliest ``year``, features and ``was_returned`` label."""
    orders = clean_orders.groupBy("order_id").agg(
        year(utc_date(F.min("order_purchase_date"))).alias("year"),
        *[F.min(feature).alias(feature) for feature in FEATURES],
    )
    returns = clean_returns.groupBy("order_id").agg(lit(True).alias("was_returned"))
    return orders.join(returns, "order_id", "left").fillna(False, "was_returned")


def fit(warehouse: Warehouse, training_orders: DataFrame) -> None:
    """Fit the model on labelled orders and publish it, with one effects table per feature."""
    return_count = count_if("was_returned")
    base_rate_df = training_orders.agg(
        coalesce(try_divide(return_count, count("*")), lit(0.0)).alias("rate")
    )
    counts = materialize(
        training_orders.unpivot("was_returned", list(FEATURES), "feature", "value")
        .dropna(subset="value")
        .groupBy("feature", "value")
        .agg(count("*").alias("orders"), return_count.alias("returned"))
    )
    with warehouse.release(MODEL) as release:
        base_rate = release.write(_BASE_RATE_TABLE, base_rate_df).first().rate
        correlations = _estimate_intraclass_correlations(counts, base_rate)

        def write_effects(feature: str) -> None:
            effects = counts.filter(col("feature") == feature).select(
                col("value").alias(feature),
                _log_odds_ratio(base_rate, correlations.get(feature)).alias("effect"),
            )
            release.write(_effect_table_name(feature), effects)

        map_concurrently(warehouse.spark, write_effects, FEATURES)


def score(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Add a ``risk`` column using the published model. Unseen feature values have no effect."""
    release = warehouse.latest(MODEL)
    base_rate = release.read(_BASE_RATE_TABLE, _BASE_RATE_SCHEMA).first().rate
    scored = orders.withColumn("_lift", lit(0.0))
    hot_keys = HotKeys(orders)
    for feature in FEATURES:
        effects = release.read(
            _effect_table_name(feature), f"{feature} string, effect double"
        )
        lift = col("_lift") + coalesce("effect", lit(0.0))
        scored = skew_join(scored, effects, feature, "left", hot=hot_keys)
        scored = scored.withColumn("_lift", lift).drop("effect")
    weight = exp("_lift") * base_rate
    return scored.select(
        *orders.columns, (weight / (weight + (1 - base_rate))).alias("risk")
    )


def backtest(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Fit on all labelled orders before the latest year, then score that year's orders."""
    orders = materialize(orders)
    latest_year = lit(orders.agg(F.max("year")).first()[0])
    fit(warehouse, orders.filter(col("year") < latest_year))
    scored = score(warehouse, orders.filter(col("year") == latest_year))
    return scored.select("order_id", "was_returned", "risk")


def _estimate_intraclass_correlations(
    counts: DataFrame, base_rate: float
) -> dict[str, float | None]:
    """Estimate, per feature, the correlation between outcomes of orders that share a value.

    Uses the beta-binomial method-of-moments estimator: the overdispersion of the per-value return
    counts, normalized by the number of pairs of orders that share a value.
    """
    if not 0 < base_rate < 1:
        return {}
    order_count = col("orders")
    chi_squared = (col("returned") - order_count * base_rate) ** 2 / (
        order_count * (base_rate * (1 - base_rate))
    )
    estimates = (
        counts.withColumn("excess", chi_squared - 1)
        .groupBy("feature")
        .agg(try_divide(exact.total("excess"), F.sum(order_count - 1)))
    )
    return dict(estimates.take(len(FEATURES)))


def _log_odds_ratio(base_rate: float, correlation: float | None) -> Column:
    if correlation is None or correlation <= 0:
        return lit(0.0)
    prior_strength = 1 / min(correlation, _MAX_CORRELATION) - 1
    posterior_alpha = col("returned") + prior_strength * base_rate
    posterior_beta = col("orders") - col("returned") + prior_strength * (1 - base_rate)
    return log(posterior_alpha / posterior_beta * ((1 - base_rate) / base_rate))


def _effect_table_name(feature: str) -> str:
    return f"return_risk_by_{feature}"
