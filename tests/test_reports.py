"""Tests for LLM calls and the reports that use them. Prompts, responses and keys are synthetic."""

import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark import TaskContext

from tests.support import row_multiset, records, write_raw_tables
from tillhouse import settings as options
from tillhouse.plans import reports
from tillhouse.plans.statements import statement
from tillhouse.reports import advice, review
from tillhouse.reports.narratives import generate_narratives


@pytest.fixture
def echo(spark):
    """Return a fake LLM that counts calls and echoes the prompt, raising if it contains "North"."""
    call_count = spark.sparkContext.accumulator(0)

    def fake_llm(prompt, temperature, max_tokens):
        call_count.add(1)
        if "North" in prompt:
            raise TimeoutError("no answer")
        return [{"type": "reasoning", "summary": []}, {"type": "text", "text": prompt}]

    fake_llm.calls = call_count
    return fake_llm


@pytest.mark.parametrize(
    ("report", "text", "facts"),
    [
        (
            reports.dq_audit_report,
            "ai_explanation",
            ["issue_type", "rejected_count", "sample_records"],
        ),
        (
            reports.flagged_return_customers,
            "investigation_brief",
            ["customer_id", "rules_violated"],
        ),
        (reports.rag_query_history, "answer", ["question"]),
        (reports.business_insights, "executive_summary", ["kpi_data"]),
        (reports.batch_generate, "completion", []),
    ],
)
def test_report_calls_llm_once_per_row_across_repeated_reads(
    spark, data_dir, echo, report, text, facts
):
    report_df = report(spark, data_dir, echo)
    rows = records(report_df)
    assert len(records(report_df)) == echo.calls.value == len(rows)
    for row in rows:
        cites_all_facts = all(str(row[fact] or "") in row[text] for fact in facts)
        assert cites_all_facts or row[text] == "LLM call failed: no answer"


def test_insights_without_sales_have_nulls_and_empty_lists(spark, tmp_path):
    insights_df = reports.business_insights(
        spark, write_raw_tables(tmp_path, transactions=[])
    )
    kpis = {
        topic: json.loads(data)
        for topic, data in row_multiset(insights_df, "insight_type", "kpi_data")
    }
    assert kpis["vendor_return_rate"] == {"vendors": []}
    assert kpis["revenue_performance"]["grand_total_revenue"] is None
    assert kpis["slow_moving_inventory"]["top_5_return_cost_products"] == []


def test_batch_generate_distributes_plain_function_calls_across_partitions(
    spark, data_dir
):
    def get_partition_id(prompt, temperature, max_tokens):
        return str(TaskContext.get().partitionId())

    calls_by_partition = row_multiset(
        reports.batch_generate(spark, data_dir, get_partition_id), "completion"
    )
    assert len(calls_by_partition) >= max(spark.sparkContext.defaultParallelism, 2)


def test_sql_calls_llm_once_per_row(spark, echo):
    totals_df = spark.createDataFrame(
        [("East", 12_345_678.9, None), ("North", 1.0, 1.0)],
        "region string, total_revenue double, total_profit double",
    )
    assessed_df = advice.assess_regions(totals_df, echo)
    assessments = dict(list(row_multiset(assessed_df, "region", "ai_assessment")))
    assert assessments["East"].endswith(
        "Region: East. Revenue: 12345678.90. Profit: unknown."
    )
    assert assessments["North"] is None
    assert len(records(assessed_df)) == echo.calls.value == 2


def test_narratives_call_llm_only_for_new_or_failed_prompts(spark, warehouse, echo):
    def generate(**prompts: str):
        rows = [("brief", subject, prompt, 512) for subject, prompt in prompts.items()]
        requests_df = spark.createDataFrame(
            rows, ["task", "subject", "prompt", "max_tokens"]
        )
        return row_multiset(
            generate_narratives(warehouse, requests_df, echo),
            "subject",
            "narrative",
            "failed",
        )

    failed_row = ("c", "LLM call failed: no answer", True)
    first_run = generate(a="East", b="East", c="North")
    assert first_run == row_multiset(
        [("a", "East", False), ("b", "East", False), failed_row]
    )
    assert echo.calls.value == 2
    second_run = generate(a="East", b="West", c="North")
    assert second_run == row_multiset(
        [("a", "East", False), ("b", "West", False), failed_row]
    )
    assert echo.calls.value == 4


def test_review_requires_all_facts_and_rejects_jargon_in_dq_explanations(spark):
    responses_df = spark.createDataFrame(
        [
            (
                1,
                "dq_explanation",
                ["EAST", "1.5", None],
                "Annulled in the east: 1.5 schemas",
            ),
            (
                1,
                "dq_explanation",
                ["EAST", "1.5", None],
                "Annulled in the east: 1.5 schemas",
            ),
            (2, "dq_explanation", None, "A Parse Failure_"),
            (3, None, [], "énull"),
            (4, "fraud_brief", ["É", "É", "x", "X", "1.5"], "é 125"),
            (5, "fraud_brief", [], None),
        ],
        "response_id long, task string, prompt_facts array<string>, response string",
    )
    assert row_multiset(
        review.review_answers(responses_df).drop("task")
    ) == row_multiset(
        [
            (1, 0, False, True),
            (2, 0, True, False),
            (3, 0, True, True),
            (4, 4, False, False),
            (5, 0, False, False),
        ]
    )


def mock_endpoint(monkeypatch, *statuses: int) -> list[urllib.request.Request]:
    """Patch urlopen to respond with the given HTTP statuses in order, without network access."""
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if (status := statuses[len(requests) - 1]) != 200:
            raise urllib.error.HTTPError(request.full_url, status, "refused", {}, None)
        return io.StringIO(json.dumps({"choices": [{"message": {"content": "Fine."}}]}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return requests
