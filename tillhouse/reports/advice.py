"""Generate one-sentence region assessments and vendor recommendations using analyst-style SQL."""

from pyspark.sql import DataFrame

from tillhouse.operators.execution import materialize
from tillhouse.reports.generation import register_model, spread_calls
from tillhouse.reports.text_models import TextModel

REGION_ASSESSMENT_SQL = """
WITH replies AS (
    SELECT *, ask_model(format_string(
        'Judge in one sentence how healthy this region is.%n%n'
        'Region: %s. Revenue: %.2f. Profit: %s.',
        region, total_revenue, nvl2(total_profit, format_string('%.2f', total_profit), 'unknown')
    )) AS reply
    FROM {figures}
)
SELECT region, total_revenue, total_profit, get_json_object(reply, '$[1].text') AS ai_assessment
FROM replies
"""

VENDOR_RECOMMENDATION_SQL = """
WITH replies AS (
    SELECT *, ask_model(format_string(
        'Advise in one sentence: continue with this vendor, renegotiate or drop it?%n%n'
        'Vendor: %s. Sales: %.2f. Orders returned: %.2f%%.',
        vendor_name, total_sales, return_rate_pct
    )) AS reply
    FROM {figures}
)
SELECT vendor_name, total_sales, return_rate_pct,
       get_json_object(reply, '$[1].text') AS ai_vendor_recommendation
FROM replies
"""


def assess_regions(region_totals_df: DataFrame, model: TextModel) -> DataFrame:
    """Return each region's revenue and profit with the model's assessment."""
    return _run_model_query(REGION_ASSESSMENT_SQL, region_totals_df, model)


def recommend_vendors(return_rates_df: DataFrame, model: TextModel) -> DataFrame:
    """Return each vendor's sales and return rate with the model's recommendation."""
    return _run_model_query(VENDOR_RECOMMENDATION_SQL, return_rates_df, model)


def _run_model_query(query: str, metrics_df: DataFrame, model: TextModel) -> DataFrame:
    """Run the query and materialize its result so later actions don't repeat model calls."""
    register_model(metrics_df.sparkSession, model)
    repartitioned_df = spread_calls(materialize(metrics_df))
    return materialize(metrics_df.sparkSession.sql(query, figures=repartitioned_df))
