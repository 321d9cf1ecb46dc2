"""Test that writes are atomic and idempotent, and that published data is never deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.support import row_multiset
from tillhouse.operators.execution import materialize
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.sources.keyed import BatchLog, KeyedTable


def test_append_is_idempotent_and_supports_schema_evolution(spark, warehouse):
    warehouse.append("numbers", spark.range(2), "a")
    warehouse.append("numbers", spark.range(100), "a")
    warehouse.append("numbers", spark.range(2, 3).withColumn("note", lit("new")), "b")
    assert row_multiset(warehouse.read("numbers")) == row_multiset(
        [(0, None), (1, None), (2, "new")]
    )


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(1))
    assert (snapshot_df.count(), warehouse.read("numbers").count()) == (3, 1)
    assert [Path(folder).name for folder in warehouse.superseded()] == [
        "version-000000001"
    ]


def test_failed_release_publishes_no_tables(spark, warehouse, tmp_path):
    with warehouse.release("pair") as release:
        release.write("left", spark.range(1))
        release.write("right", spark.range(1))
    with pytest.raises(PySparkException), warehouse.release("pair") as release:
        release.write("left", spark.range(5))
        release.write(
            "right", spark.range(5).filter(assert_true(col("id") < 3).isNull())
        )
    assert [warehouse.read(name).count() for name in warehouse.names()] == [1, 1]
    assert not list(tmp_path.rglob("_draft-*"))


def test_tables_are_readable_by_name_from_sql(spark, warehouse):
    warehouse.append("appended", spark.range(2), "a")
    warehouse.replace("replaced", spark.range(5))
    warehouse.register()
    assert spark.sql("SELECT * FROM appended JOIN replaced USING (id)").count() == 2


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("absent")
    assert warehouse.read("absent", "id long").isEmpty()


def test_keyed_table_matches_reference_dict_across_replays_and_compactions(
    spark, warehouse
):
    table = KeyedTable(warehouse, "stock", ["item"], "item string, units int", 2)
    batches = [
        {"a": 1, "b": 2},
        {"a": None, "c": 3},
        {"b": 4},
        {},
        {"a": 5, "c": None},
        {"d": 6},
    ]
    expected_states = [{}]
    for batch_id, changes in enumerate(batches):
        rows = [(item, units, units is None) for item, units in changes.items()]
        changes_df = spark.createDataFrame(
            rows, "item string, units int, _deleted boolean"
        )
        assert table.next_batch() == batch_id
        table.merge(changes_df, batch_id)
        table.merge(changes_df.withColumn("units", lit(99)), batch_id)
        expected_states.append(
            {k: v for k, v in (expected_states[-1] | changes).items() if v is not None}
        )
    for batch_id, state in enumerate(expected_states):
        assert row_multiset(table.read(before=batch_id)) == row_multiset(
            list(state.items())
        )
    assert row_multiset(
        table.read(matching=spark.createDataFrame([("b",)], ["item"]))
    ) == row_multiset([("b", 4)])
    assert table.history().count() == len(expected_states[-1])


def test_batch_log_key_lookup_reads_few_files_after_many_batches(spark, warehouse):
    log = BatchLog(warehouse, "visits", "id", fan_in=2)
    keys_df = spark.range(2, 3)
    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        view = log.extend(
            spark.range(batch_id).withColumn("batch", lit(batch_id)), batch_id
        )
    matched_df = view.matching(keys_df)
    assert row_multiset(matched_df) == row_multiset(
        [(2, 3, False), (2, 4, False), (2, 5, True)]
    )
    assert sum("visits" in file for file in matched_df.inputFiles()) == 2


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "stage"
        )
