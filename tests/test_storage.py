"""Tests for commit-based tables, the ledger built on them, and the shared scratch directory."""

import shutil
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from pageledger import files, scratch
from pageledger.schemas import INT, TEXT, struct_of
from pageledger.storage.bucketed import BucketedTable
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import Table, WriteConflict
from tests.compare import values
from tests.tables import job

SCHEMA = struct_of(name=TEXT, size=INT)


@pytest.fixture
def rows(spark):
    return lambda values_sql: spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS t(name, size)"
    )


def test_append_accumulates_rows_and_replace_overwrites_them(spark, store, rows):
    table = Table(spark, store, SCHEMA)
    assert table.read().schema == SCHEMA and table.read().isEmpty()
    table.append(rows("('a', 1)"))
    table.append(rows("('a', 1)"))
    assert values(table.read()) == [("a", 1), ("a", 1)]
    table.replace(table.read().distinct())
    assert values(table.read()) == [("a", 1)]
    assert table.read(version=2).count() == 2


def test_deleting_superseded_directories_preserves_rows_and_tags(spark, store, rows):
    table = Table(spark, store, SCHEMA)
    table.append(rows("('old', 1)"), "run1")
    assert table.superseded_folders() == []
    table.replace(rows("('a', 1)"))
    (superseded_dir,) = table.superseded_folders()
    shutil.rmtree(superseded_dir)
    table.append(rows("('b', 2)"), table.next_tag("run"))
    assert values(table.read(), "name") == ["a", "b"] and table.has("run2")


@pytest.mark.parametrize("looked_up_by", [[], ["name"]])
def test_last_upsert_wins_before_and_after_compaction(spark, store, rows, looked_up_by):
    table = KeyedTable(
        spark, store, SCHEMA, key=["name"], looked_up_by=looked_up_by, fold_after=2
    )
    for size in range(6):
        table.upsert(rows(f"(NULL, {size}), ('k{size % 2}', {size})"))
        assert dict(values(table.read()))[None] == size
    assert values(table.rows_for(rows("(NULL, 0), ('k0', 0)"), version=4)) == [
        (None, 3),
        ("k0", 2),
    ]
    for superseded_dir in table.superseded_folders():
        shutil.rmtree(superseded_dir)
    assert values(table.read()) == [(None, 5), ("k0", 4), ("k1", 5)]


def test_single_key_upsert_reads_and_rewrites_one_bucket(spark, store, rows):
    table = KeyedTable(
        spark, store, SCHEMA, key=["name"], looked_up_by=["name"], fold_after=1
    )
    table.upsert(spark.range(200).selectExpr("string(id) AS name", "0 AS size"))
    assert len(table.rows_for(rows("('7', 0)")).inputFiles()) == 1
    table.upsert(rows("('7', 1)"))
    files_before = set(table.read().inputFiles())
    table.upsert(rows("('7', 2)"))
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        8,
        1,
    )
    assert values(table.read(), "size") == [0] * 199 + [2]


def test_compacted_jobs_are_sorted_by_status_and_support_predicate_pushdown(
    spark, export, store, capsys
):
    job_rows = [job(str(n), "done" if n % 3 else "pending") for n in range(99)]
    jobs = replace(
        Ledger(spark, export(page_jobs=job_rows), store).table("page_jobs"),
        fold_after=1,
    )
    jobs.upsert(jobs.read().filter("job_id = '0'").withColumn("status", lit("done")))
    for file in jobs.read().inputFiles():
        statuses = pq.read_table(file)["status"].to_pylist()
        assert statuses == sorted(statuses)
    pending_df = jobs.read().filter("status = 'pending'")
    pending_df.explain("formatted")
    assert (
        pending_df.count() == 32
        and "EqualTo(status,pending)" in capsys.readouterr().out
    )


def test_bucket_can_be_emptied_and_bucket_count_stays_fixed(spark, store, rows):
    BucketedTable(spark, store, SCHEMA, by=["name"], buckets=97).rewrite(
        rows("('a', 1), ('b', 2)")
    )
    writer, stale_writer = (
        BucketedTable(spark, store, SCHEMA, by=["name"]) for _ in range(2)
    )
    stale_writer.read()
    writer.replace_keys(rows("('a', 0), ('c', 0)"), rows("('c', 3), ('c', 4)"))
    with pytest.raises(WriteConflict):
        stale_writer.replace_keys(rows("('a', 0)"), rows("('a', 5)"))
    assert values(writer.read()) == [("b", 2), ("c", 3), ("c", 4)]


def test_tagged_writes_are_idempotent(spark, store, rows):
    table = Table(spark, store, SCHEMA)
    assert table.next_tag("run") == "run1"
    table.append(rows("('a', 1)"), "run1")
    assert (
        values(table.append(rows("('b', 2)"), "run1"))
        == values(table.read())
        == [("a", 1)]
    )
    assert table.next_tag("run") == "run2"
    with pytest.raises(ValueError, match="tag"):
        table.append(rows("('a', 1)"), "../elsewhere")


def test_uncommitted_write_is_not_visible(spark, store, rows):
    table = Table(spark, store, SCHEMA)
    table.append(rows("('a', 1)"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("size", raise_error("disk full").cast("int")), "t"
        )
    rows("('unmarked', 0)").write.parquet(f"{store}/commit=00000002-replace-t-0badc0de")

    assert values(table.read()) == [("a", 1)]
    assert (
        values(table.replace(rows("('b', 2)"), "t"))
        == values(table.read())
        == [("b", 2)]
    )


def test_replace_fails_after_concurrent_commit(spark, store, rows):
    class ConcurrentlyModifiedTable(Table):
        def with_folders(self, df):
            Table(spark, store, SCHEMA).append(rows("('faster', 1)"))
            return super().with_folders(df)

    with pytest.raises(RuntimeError, match="another job"):
        ConcurrentlyModifiedTable(spark, store, SCHEMA).replace(rows("('slower', 2)"))
    assert values(Table(spark, store, SCHEMA).read(), "name") == ["faster"]


@pytest.mark.parametrize(("name", "is_stored"), [("slower", True), ("faster", False)])
def test_concurrent_upserts_conflict_only_on_same_key(
    spark, store, rows, name, is_stored
):
    class ConcurrentlyModifiedTable(KeyedTable):
        def with_folders(self, df):
            KeyedTable(spark, store, SCHEMA, key=["name"]).upsert(rows("('faster', 1)"))
            return super().with_folders(df)

    table = ConcurrentlyModifiedTable(spark, store, SCHEMA, key=["name"])
    with nullcontext() if is_stored else pytest.raises(WriteConflict):
        table.upsert(rows(f"('{name}', 2)"))
    assert values(table.read(), "size") == [1, 2][: 1 + is_stored]


def test_concurrent_writers_cannot_commit_same_version(spark, store, rows, monkeypatch):
    def touch_after_concurrent_commit(*args):
        monkeypatch.undo()
        Table(spark, store, SCHEMA).append(rows("('faster', 1)"))
        files.touch(*args)

    monkeypatch.setattr(files, "touch", touch_after_concurrent_commit)
    with pytest.raises(WriteConflict):
        Table(spark, store, SCHEMA).append(rows("('slower', 2)"))
    assert values(Table(spark, store, SCHEMA).read(), "name") == ["faster"]


def test_write_based_on_stale_read_cannot_overwrite_newer_commit(spark, store, rows):
    stale_writer, other_writer = (
        KeyedTable(spark, store, SCHEMA, key=["name"]) for _ in range(2)
    )
    stale_writer.read()
    other_writer.upsert(rows("('theirs', 1)"))
    stale_writer.upsert(rows("('ours', 1)"))
    for write in (stale_writer.upsert, stale_writer.replace):
        with pytest.raises(WriteConflict):
            write(rows("('theirs', 0)"))
    assert values(stale_writer.read()) == [("ours", 1), ("theirs", 1)]


def test_reads_single_partition(spark, store, rows):
    table = Table(spark, store, SCHEMA, folders={"parity": col("size") % 2})
    table.append(rows("('a', 1)").limit(0))
    assert table.read(parity=1).isEmpty()
    table.append(rows("('a', 1), ('b', 2)"))
    table.append(rows("('c', 3)"))
    assert values(table.read(parity=1), "name") == ["a", "c"]


def test_store_overlays_export_without_modifying_it(spark, export, store):
    data_dir = export(page_jobs=[job("a"), job("b")])
    jobs = Ledger(spark, data_dir, store).table("page_jobs")
    jobs.upsert(jobs.read().filter("job_id = 'a'").withColumn("status", lit("done")))
    assert values(Ledger(spark, data_dir, store).read("page_jobs"), "status") == [
        "done",
        "pending",
    ]
    assert values(Ledger(spark, data_dir).read("page_jobs"), "status") == [
        "pending",
        "pending",
    ]


def test_start_empty_persists_across_ledger_instances(spark, export, store):
    data_dir = export(page_jobs=[job("exported")])
    assert Ledger(spark, data_dir, store, start_empty=True).read("page_jobs").isEmpty()
    assert Ledger(spark, data_dir, store).read("page_jobs").isEmpty()


def test_start_empty_is_ignored_for_existing_store(spark, export, store):
    data_dir = export(page_jobs=[job("exported")])
    jobs = Ledger(spark, data_dir, store).table("page_jobs")
    jobs.upsert(jobs.read().withColumn("job_id", lit("new")))
    reopened_ledger = Ledger(spark, data_dir, store, start_empty=True)
    assert values(reopened_ledger.read("page_jobs"), "job_id") == ["exported", "new"]


def test_new_deployment_requires_only_input_tables(spark, tmp_path):
    assert Ledger(spark, str(tmp_path)).read("page_jobs").isEmpty()
    with pytest.raises(Exception, match="incidents.parquet"):
        Ledger(spark, str(tmp_path)).read("incidents")
    with pytest.raises(FileNotFoundError):
        Ledger(spark, str(tmp_path / "typo"))


def test_schema_mismatch_is_rejected(spark, tmp_path):
    spark.sql("SELECT 1 AS worker_id").write.parquet(
        f"{tmp_path}/worker_heartbeats.parquet"
    )
    with pytest.raises(
        ValueError, match=r"missing .*beat_at.* unexpected \['worker_id:int'\]"
    ):
        Ledger(spark, str(tmp_path)).read_verified("worker_heartbeats")


def test_stage_writes_to_shared_scratch_directory(spark):
    scratch_dir = Path(scratch.get_scratch_dir(spark).removeprefix("file:"))
    staged_files = scratch.stage(spark.range(3)).inputFiles()
    assert staged_files and all(
        Path(file.removeprefix("file://")).is_relative_to(scratch_dir)
        for file in staged_files
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_broadcast_hint_applies_only_to_small_inputs(spark):
    df = scratch.stage(spark.range(1000))
    assert scratch.broadcast_if_small(df, max_bytes=10) is df
    assert scratch.broadcast_if_small(df) is not df


def test_repartitions_only_medium_scans_with_few_files(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)

    def stage_rows(num_rows: int, num_files: int):
        return scratch.stage(
            spark.range(num_rows, numPartitions=num_files).selectExpr("xxhash64(id) id")
        )

    tiny_df = stage_rows(10, 1)
    single_file_df = stage_rows(300_000, 1)
    multi_file_df = stage_rows(300_000, 4)
    assert (
        scratch.repartition_if_small(tiny_df, "id") is tiny_df
        and scratch.repartition_if_small(multi_file_df, "id") is multi_file_df
    )
    assert (
        scratch.repartition_if_small(single_file_df, "id")
        .select(spark_partition_id())
        .distinct()
        .count()
        == 4
    )
