"""Table storage tests: writes are atomic and batch replays are idempotent."""

from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fallow.operators import partitions
from fallow.session import run_concurrently
from fallow.sources.scratch import materialize, scratch_scope, get_checkpoint_root
from fallow.sources.storage import (
    AppendTable,
    MonthlyTable,
    OverwriteTable,
    AggregateTable,
    UpsertTable,
)
from tests.helpers import at, create_dataframe, sort_rows, collect_sorted_rows

COLUMNS = {"key": "bigint", "value": "string"}


def create_failing_df(spark):
    return spark.range(1).select(
        F.col("id").alias("key"), F.raise_error("stopped").cast("string").alias("value")
    )


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    table = OverwriteTable(spark, tmp_path, COLUMNS)
    assert (table.exists(), collect_sorted_rows(table.read())) == (False, [])
    table.replace(create_dataframe(spark, COLUMNS, [(1, "a")]))
    with pytest.raises(Exception, match="stopped"):
        table.replace(create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.replace(table.read().withColumn("value", F.upper("value")))
    assert collect_sorted_rows(table.read()) == [(1, "A")]


def test_batch_is_appended_exactly_once_after_failed_attempt(spark, tmp_path):
    table = AppendTable(spark, tmp_path, COLUMNS)
    with pytest.raises(Exception, match="stopped"):
        table.append(1, create_failing_df(spark))
    for batch_id in (1, 11, 1):
        table.append(batch_id, create_dataframe(spark, COLUMNS, [(batch_id, None)] * 2))
    assert collect_sorted_rows(table.read(), "key") == [(1,), (1,), (11,), (11,)]
    assert collect_sorted_rows(table.read(1), "key") == [(1,), (1,)]


def test_batch_id_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="batch id"):
        AppendTable(spark, tmp_path, COLUMNS).has("../other")


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    rng, expected = Random(3), {}
    table = UpsertTable(spark, tmp_path, COLUMNS, ["key"], compact_every=3)
    for batch_id in range(8):
        deleted_keys = rng.sample(range(10), 3)
        upserts = {
            key: rng.choice(("a", "b", None)) for key in rng.sample(range(10), 4)
        }
        table.upsert(
            batch_id,
            create_dataframe(spark, COLUMNS, upserts.items()),
            delete=create_dataframe(spark, COLUMNS, zip(deleted_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_sorted_rows(table.read()) == sort_rows(expected.items())
    table.upsert(0, create_dataframe(spark, COLUMNS, [(99, "replayed")]))
    assert collect_sorted_rows(table.read()) == sort_rows(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


@pytest.mark.parametrize(("one_each", "copies"), [(True, 1), (False, 2)])
def test_only_new_keys_are_appended_across_multiple_partitions(
    spark, tmp_path, monkeypatch, one_each, copies
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 3)
    schema = {"name": "string", "time": "timestamp_ntz"}
    table = MonthlyTable(spark, tmp_path, schema, "time")
    rows = [
        (name, at(day))
        for name in ("a", None, "")
        for day in ("2024-05-31", "2024-06-01")
    ]
    for batch_id, batch_rows in enumerate((rows[:3], rows)):
        table.append_new(
            batch_id,
            create_dataframe(spark, schema, batch_rows * 2),
            list(schema),
            one_each,
        )
    assert collect_sorted_rows(table.read()) == sort_rows(rows * copies)
    assert collect_sorted_rows(table.read(1)) == sort_rows(rows[3:] * copies)


def test_read_by_day_aggregates_overlapping_days_across_batches(spark, tmp_path):
    schema = {"day": "date", "total": "bigint"}
    days = [date(2024, 6, day) for day in (1, 2, 3)]
    table = AggregateTable(spark, tmp_path, schema, {"total": F.sum})
    for batch_id in range(2):
        table.upsert(
            batch_id,
            create_dataframe(
                spark,
                schema,
                [(day, 1) for day in (None, *days[batch_id : batch_id + 2])],
            ),
        )
        assert collect_sorted_rows(table.read_by_day("day")) == collect_sorted_rows(
            table.read()
        )
    assert collect_sorted_rows(table.read_by_day("day")) == [
        (None, 2),
        (days[0], 1),
        (days[1], 2),
        (days[2], 1),
    ]


def test_scratch_scope_cleans_up_only_its_own_intermediate_tables(spark):
    def input_files_exist(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, lambda: materialize(spark.range(3))),
        ]
        assert all(map(input_files_exist, scoped_dfs))
    assert input_files_exist(unscoped_df) and not any(
        map(input_files_exist, scoped_dfs)
    )
    assert urlparse(unscoped_df.inputFiles()[0]).path.startswith(
        urlparse(get_checkpoint_root(spark)).path
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_spark)
