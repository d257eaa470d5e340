"""Tests for tables, folders, retention and JDBC storage."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from spendwatch import schemas
from spendwatch.operators import merging
from spendwatch.operators.panes import pane_summaries, window_statistics
from spendwatch.operators.validation import check_required
from spendwatch.session import session_settings
from spendwatch.settings import WINDOW_SLIDE
from spendwatch.sources.database import SETTINGS_PREFIX, Database, open_database
from spendwatch.sources.datasets import Dataset
from spendwatch.sources.folders import (
    Folder,
    ManagedFolder,
    materialize,
    write_concurrently,
)
from spendwatch.sources.retention import RetentionPolicy
from spendwatch.sources.snapshots import SnapshotTable
from spendwatch.sources.tables import BatchLog, DatedTable, add_inserted_at
from spendwatch.sources.upserts import UpsertTable
from spendwatch.streaming.results import ResultTables
from tests.builders import DAY_SECONDS, timestamp_at, make_flag, make_df, make_payment
from tests.compare import assert_same_rows, collect_rows, collect_column


def make_flags_df(spark, *seconds, user="a"):
    return make_df(
        spark, [make_flag(second, user, 4.0) for second in seconds], schemas.ANOMALIES
    )


def count_stored_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder.path).rglob("*.parquet")
    )


def test_write_overwrites_only_matching_date_partitions(spark, folder):
    table = DatedTable(folder / "table", schemas.ANOMALIES, "event_time")
    table.write(make_flags_df(spark, -1, 0, 1))
    table.write(make_flags_df(spark, 7))
    assert sorted(collect_column(table.read(), "event_time")) == [
        timestamp_at(-1),
        timestamp_at(7),
    ]
    assert table.folder.names() == ["utc_date=2023-12-31", "utc_date=2024-01-01"]


def test_batch_append_is_idempotent(spark, folder):
    log = BatchLog(folder / "log", schemas.ANOMALIES, "event_time")
    for label in ("first", "second", "second"):
        log.append(make_flags_df(spark, 0, DAY_SECONDS), label)
    log.append(make_flags_df(spark), "empty")
    assert log.read().count() == 4
    assert not list(Path(folder.path).rglob("batch=empty"))


@pytest.mark.parametrize("streamed", [False, True])
def test_files_are_sorted_by_user_and_time_desc_with_timestamp_statistics(
    spark, folder, streamed
):
    flags_df = (
        make_flags_df(spark, 1, 3, user="b")
        .union(make_flags_df(spark, 2, 4))
        .coalesce(1)
    )
    if streamed:
        BatchLog(folder / "table", schemas.ANOMALIES, "event_time").append(
            flags_df, "first"
        )
    else:
        DatedTable(folder / "table", schemas.ANOMALIES, "event_time").write(flags_df)
    (file,) = map(pq.ParquetFile, Path(folder.path).rglob("*.parquet"))
    expected = [
        ("a", timestamp_at(4)),
        ("a", timestamp_at(2)),
        ("b", timestamp_at(3)),
        ("b", timestamp_at(1)),
    ]
    assert collect_rows(file.read(["user_id", "event_time"])) == expected
    assert file.metadata.row_group(0).column(0).statistics.max == timestamp_at(4)


def test_create_if_missing_is_idempotent_and_rejects_schema_mismatch(spark, folder):
    table = DatedTable(folder, schemas.ANOMALIES, "event_time")
    table.create_if_missing()
    assert table.read().isEmpty()
    table.write(make_flags_df(spark, 0))
    table.create_if_missing()
    assert table.read().count() == 1
    with pytest.raises(ValueError, match="another schema"):
        DatedTable(folder, schemas.WINDOW_METRICS, "window_start").create_if_missing()


def test_rejection_reason_names_null_required_column(spark):
    flags_df = make_df(
        spark, [make_flag(0, "a", 4.0), make_flag(0, None, None)], schemas.ANOMALIES
    )
    assert collect_column(check_required(flags_df, schemas.ANOMALIES), "reason") == [
        None,
        "missing_user_id",
    ]


def test_retention_filters_expired_rows_and_drops_fully_expired_partitions(
    spark, folder
):
    managed_folder = ManagedFolder(folder, "copy")
    cutoff = DAY_SECONDS // 2
    table = DatedTable(managed_folder / "table", schemas.ANOMALIES, "event_time")
    table.write(make_flags_df(spark, -1, cutoff - 1, cutoff))
    retention = RetentionPolicy(now=timestamp_at(cutoff + 7 * DAY_SECONDS))
    for _ in range(2):
        retention.clean_up(table, managed_folder)
        assert sorted(collect_column(table.read(), "event_time")) == [
            timestamp_at(cutoff - 1),
            timestamp_at(cutoff),
        ]
    assert collect_column(retention.visible(table), "event_time") == [
        timestamp_at(cutoff)
    ]


def test_managed_folder_rejects_removal_outside_its_root(folder):
    managed_folder = ManagedFolder(folder, "own")
    unmanaged_folder = folder / "other"
    unmanaged_folder.create()
    for target in (unmanaged_folder, folder, managed_folder / ".." / "other"):
        with pytest.raises(PermissionError):
            managed_folder.remove(target)
    assert unmanaged_folder.exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_concurrent_writes_all_finish_before_error_is_raised(spark, folder):
    def fail():
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        write_concurrently(
            spark, fail, lambda: (folder / "rows").write_rows(spark.range(3))
        )
    assert (folder / "rows").is_complete()


def test_snapshot_table_skips_incomplete_versions_and_retains_recent_ones(
    spark, folder
):
    table = SnapshotTable(folder, spark.range(0).schema)
    assert table.read().isEmpty()
    for num_rows in range(1, 6):
        table.write(spark.range(num_rows, numPartitions=1))
    assert len(folder.names()) == 3
    (folder / "000000000009-unfinished").create()
    assert (table.read().count(), table.read(before=4).count()) == (5, 4)


def test_snapshots_from_previous_runs_are_listed_as_outdated(spark, folder):
    for _ in range(5):
        table = SnapshotTable(folder, spark.range(0).schema)
        table.write(spark.range(1, numPartitions=1))
    assert table.outdated() == [folder / name for name in folder.names()[:2]]


def test_database_round_trip_preserves_values(spark):
    edge_case_strings = {"device_id": "\U0001f4f1" * 40_000, "location": ""}
    rows = [make_flag(0.000001, " ü ", math.nan, -math.inf) | edge_case_strings]
    # Half-hourly timestamps spanning the DST fall-back transition in the session time zone.
    rows += [
        make_flag(307 * DAY_SECONDS + step * 1_800, "a", 4.0) for step in range(20)
    ]
    input_df = make_df(spark, rows, schemas.ANOMALIES)
    with open_database(spark) as database:
        table = database.table("anomalies", schemas.ANOMALIES, "event_time")
        table.create_if_missing()
        table.append(input_df, "first")
        table.create_if_missing()
        assert_same_rows(table.read(), input_df)
        with pytest.raises(Py4JJavaError, match="NULL"):
            table.append(make_flags_df(spark, None), "second")
        with pytest.raises(Py4JJavaError):
            table.append(make_flags_df(spark, 0, user=None), "third")


def test_database_is_configured_from_session_settings(spark):
    # Dummy URL and password; no connection is opened.
    options = {
        "url": "jdbc:postgresql://db.invalid/payments",
        "password": "not-a-secret",
    }
    assert Database.from_settings(spark) is None
    with session_settings(
        spark, {SETTINGS_PREFIX + key: options[key] for key in options}
    ):
        database = Database.from_settings(spark)
    assert database.options == options
    assert options["password"] not in repr(database)


def test_streaming_result_tables_reject_existing_dated_table(folder):
    DatedTable(
        folder / "anomalies", schemas.ANOMALIES, "event_time"
    ).create_if_missing()
    with pytest.raises(ValueError, match="another schema"):
        ResultTables.in_folder(folder)


def test_upserting_panes_matches_full_recompute(spark):
    stored_events = [make_payment(0, 10.0)]
    new_events = [make_payment(1, 20.0), make_payment(15, 60.0)]
    panes_df = pane_summaries(make_df(spark, new_events), WINDOW_SLIDE)
    merged_df = merging.upsert_window_metrics(
        add_inserted_at(window_statistics(make_df(spark, stored_events))), panes_df
    )
    expected_df = window_statistics(make_df(spark, stored_events + new_events))
    assert_same_rows(merged_df.select(*schemas.METRIC_COLUMNS), expected_df)


def test_read_prunes_batches_older_than_lookback(spark, folder):
    log = BatchLog(folder / "anomalies", schemas.ANOMALIES, "event_time")
    for label, seconds in {
        "old": (-1, 299),
        "edge": (0, 300),
        "ahead": (DAY_SECONDS,),
    }.items():
        log.append(make_flags_df(spark, *seconds).coalesce(1), label)
    recent_df = Dataset(spark, folder.path).results("anomalies", timestamp_at(300))
    assert sorted(collect_column(recent_df, "event_time")) == [
        timestamp_at(300),
        timestamp_at(DAY_SECONDS),
    ]
    assert {Path(file).parent.name for file in recent_df.inputFiles()} == {
        "batch=edge",
        "batch=ahead",
    }


def test_retry_completes_batch_that_failed_between_date_partitions(
    spark, folder, monkeypatch
):
    def fail_on_second_date(source, target, original_move=Folder.move_to):
        if "2024-01-02" in target.path:
            raise OSError("made-up failure")
        original_move(source, target)

    log = BatchLog(folder, schemas.ANOMALIES, "event_time")
    flags_df = make_flags_df(spark, 0, DAY_SECONDS, None)
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Folder, "move_to", fail_on_second_date)
        log.append(flags_df, "only")
    assert log.batches() == []
    log.append(flags_df, "only")
    assert (log.batches(), log.read().count()) == (["only"], 3)


def test_small_upserts_are_compacted_without_rewriting_large_layer(spark, folder):
    def make_updates_df(num_users, value):
        return spark.range(num_users, numPartitions=1).selectExpr(
            "id AS user_id", f"{value} AS value"
        )

    table = UpsertTable(folder, make_updates_df(0, 0).schema, lambda df: df.coalesce(1))
    table.upsert(make_updates_df(50_000, 0), 0)
    (large_layer,) = folder.names()
    for version in [*range(1, 20), 19]:
        table.upsert(make_updates_df(1, version), version)
    assert sorted(collect_column(table.read().where("user_id = 0"), "value")) == list(
        range(20)
    )
    assert len(table.read().inputFiles()) <= 7 and len(folder.names()) < 15
    assert any(large_layer in file for file in table.read().inputFiles())
    assert table.candidates(before=19).count() == 50_018


def test_layers_from_previous_runs_are_outdated_after_compaction(spark, folder):
    updates_df = spark.range(1, numPartitions=1).toDF("user_id")
    for version in range(14):
        table = UpsertTable(folder, updates_df.schema, lambda df: df.coalesce(1))
        table.upsert(updates_df, version)
    assert table.outdated() == [folder / name for name in folder.names()[:6]]
    assert not any(
        layer.path in file
        for layer in table.outdated()
        for file in table.read().inputFiles()
    )
