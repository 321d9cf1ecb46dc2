"""End-to-end tests for the refresh job and workflow, from landing files to stored reports."""

import pytest
from tillhouse import cli

# Synthetic incremental batch: a customer region change, a late-arriving order line and return for
# an earlier order, an order line that fails validation, and a truncated file.
INCREMENTAL_FILES = {
    "Region 2/customers_2.csv": "CustomerID,full_name,segment,region\nC1,Ada Quill,CONS,W\n",
    "transactions_2.csv": (
        'Order_ID,Product_ID,Sales,Quantity,Discount\nO1,P1,"$1,000",2,10%\nO1,P1,5,0,0\n'
    ),
    "returns_2.json": (
        '{"OrderId": "O1", "reason": "Late", "status": "APPRVD", "amount": 101,'
        ' "date_of_return": "04-01-2018"}'
    ),
    "products_2.json": '[{"product_id": "P2"',
}


def test_cli_runs_queries_and_sql(spark, awkward_dir, tmp_path, warehouse, capsys):
    cli.main(
        [
            "query",
            "dim_dates",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "days"),
        ]
    )
    warehouse.replace("days", spark.read.parquet(str(tmp_path / "days")))
    cli.main(
        ["sql", "--warehouse", warehouse.root.path, "SELECT max(date_key) FROM days"]
    )
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "2019-12-31" in stdout and "fact_sales: Order lines" in stdout
