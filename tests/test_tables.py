"""Tests for stored tables: atomic writes, schema evolution, batch replay and upserts."""

import json
from types import SimpleNamespace

import pytest

from leadmart.functions.text import escape_glob
from leadmart.operators.sizing import create_local_df
from leadmart.session import shared_folder
from leadmart.sources.files import Folder
from leadmart.sources.tables import Batch, Precedence, Table
from leadmart.sources.warehouse import Warehouse
from tests.support import stop_before_commit, collect_tuples


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a function that reopens the same table. Its path contains glob metacharacters."""
    return lambda: Table(spark, str(tmp_path / "a [b] {c}"))


def test_failed_overwrite_preserves_existing_rows(spark, open_table):
    open_table().replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).where(
        "assert_true(id < 99, 'Lost task') IS NULL"
    )
    with pytest.raises(Exception, match="Lost task"):
        open_table().replace(failing_df)
    assert collect_tuples(open_table().read()) == [(0,), (1,), (2,)]


def test_readers_have_snapshot_isolation(spark, open_table):
    snapshot_df = open_table().replace(spark.range(2))
    open_table().replace(spark.range(5, 6))
    assert collect_tuples(snapshot_df) == [(0,), (1,)]
    assert collect_tuples(open_table().read()) == [(5,)]
    assert len(open_table().unused_folders()) == 1


def test_second_concurrent_writer_fails_on_commit_conflict(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(7, 9))
    assert collect_tuples(open_table().read()) == [(0,)]


def test_schema_evolution_only_adds_columns(spark, open_table):
    open_table().append(create_local_df(spark, [(1, "a")], "id int, old string"))
    open_table().append(create_local_df(spark, [("b", 2)], "new string, id int"))
    with pytest.raises(TypeError, match="stored as int"):
        open_table().append(create_local_df(spark, [("3",)], "id string"))
    assert collect_tuples(open_table().read()) == [(1, "a", None), (2, None, "b")]


def test_table_tracks_committed_batches_per_stream(spark, open_table):
    open_table().append(spark.range(1), Batch("first", 4))
    open_table().append(spark.range(1))
    table = open_table()
    assert table.has_taken(Batch("first", 4))
    assert not table.has_taken(Batch("first", 5))
    assert not table.has_taken(Batch("second", 0))


def test_small_parts_are_compacted_only_on_request(spark, open_table):
    for row_id in range(5):
        open_table().append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert len(open_table().commit.parts) == 5
    open_table().merge_parts(keep=2)
    assert len(open_table().commit.parts) == 2
    assert collect_tuples(open_table().read()) == list(zip(range(5)))


def test_opening_table_does_not_scan_full_commit_log(spark, open_table, monkeypatch):
    table = open_table()
    table.create(spark.range(1).schema)
    first_commit_json = table.folder.read_text("commits/000000000001.json")
    for commit_number in range(2, 201):
        commit_json = json.dumps(
            json.loads(first_commit_json) | {"number": commit_number}
        )
        table.folder.publish_text(f"commits/{commit_number:012d}.json", commit_json)
        assert commit_number > 9 or open_table().commit.number == commit_number

    checked_paths, original_has = [], Folder.has
    monkeypatch.delattr(Folder, "matches")
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: checked_paths.append(name) or original_has(self, name),
    )
    assert open_table().commit.number == 200
    assert len(checked_paths) < 20


def test_multi_table_transaction_commits_atomically(spark, source_dir, warehouse_dir):
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def append_to_both_tables(row_id):
        with warehouse.atomic() as transaction:
            for name in "ab":
                transaction.table(name).append(spark.range(row_id, row_id + 1))
                assert (row_id,) in collect_tuples(transaction.read(name))
                assert not warehouse.stored(name)

    with stop_before_commit("tables"):
        append_to_both_tables(1)
    append_to_both_tables(2)
    assert [collect_tuples(warehouse.read(name)) for name in "ab"] == [[(2,)], [(2,)]]

    with pytest.raises(
        FileExistsError, match="meanwhile"
    ), warehouse.atomic() as transaction:
        transaction.table("a").append(spark.range(3, 4))
        warehouse.table("a").append(spark.range(4, 5))
    assert collect_tuples(warehouse.read("a")) == [(2,), (4,)]


def test_upsert_keeps_top_row_per_key_and_compaction_drops_superseded_rows(
    spark, open_table
):
    max_rank_by_key = {}
    for rank in (3, 1, 5, 4, 2, 6, 0):
        rows = [("steady", rank), (f"key{rank % 2}", rank), ("steady", rank - 1)]
        updates_df = create_local_df(spark, rows, "key string, rank int")
        open_table().upsert(updates_df, Precedence("key", {"rank": "desc"}))
        max_rank_by_key |= {
            key: max(rank, max_rank_by_key.get(key, rank)) for key, _ in rows
        }
        assert collect_tuples(open_table().read()) == sorted(max_rank_by_key.items())
    open_table().merge_parts()
    [part] = open_table().commit.parts
    assert spark.read.parquet(escape_glob(open_table().path_of(part))).count() == len(
        max_rank_by_key
    )
    assert collect_tuples(open_table().read()) == sorted(max_rank_by_key.items())
    assert spark.catalog.listTables(pattern="leadmart_*") == []


def test_reading_missing_table_raises_clear_error(open_table):
    with pytest.raises(FileNotFoundError, match="No table has been written"):
        open_table().read()


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        shared_folder(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session({}))
