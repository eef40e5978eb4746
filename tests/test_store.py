from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom.schemas import Table
from ledgerloom.sources import store as store_module
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.scratch import ScratchSpace, materialize, get_shared_folder
from ledgerloom.sources.store import (
    Append,
    ConcurrentCommitError,
    Replace,
    Store,
    Upsert,
)
from tests.support import create_df, write_landing_file, rows_of, settings

NOTES = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))
LOG = Table("log", NOTES.columns)


@pytest.fixture
def notes(spark):
    return lambda text_by_id: create_df(
        spark,
        NOTES,
        [{"id": note_id, "text": text_by_id[note_id]} for note_id in text_by_id],
    )


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(NOTES).dtypes == list(NOTES.columns.items())
    assert rows_of(store.read(NOTES)) == []


def test_upserts_and_deletes_apply_in_order_across_auto_compaction(
    store, notes, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    steps = [
        ({1: "a", 2: "b", 3: "c"}, []),
        ({2: None, 4: "d"}, [1, 2]),
        ({5: "e"}, [4]),
        ({1: "back"}, [3]),
        ({}, [5, 9]),
    ]
    expected = {}
    for upserts, deleted_ids in steps:
        store.commit(Upsert(NOTES, notes(upserts), notes(dict.fromkeys(deleted_ids))))
        expected = {
            note_id: text
            for note_id, text in expected.items()
            if note_id not in deleted_ids
        } | upserts
        assert rows_of(store.read(NOTES)) == sorted(expected.items())


def test_auto_and_manual_compaction_are_not_reported_as_changes(
    store, notes, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    for version in range(1, 9):
        store.commit(
            Upsert(NOTES, notes({version: "a"})), Append(LOG, notes({version: "a"}))
        )
        for table in (NOTES, LOG):
            assert rows_of(store.written_between(table, version - 1, version)) == [
                (version, "a")
            ]
    assert len({path.rpartition("/")[0] for path in store.read(LOG).inputFiles()}) <= 3
    assert rows_of(store.read(LOG)) == rows_of(store.read(NOTES))
    store.compact(NOTES, LOG)
    assert rows_of(store.written_between(NOTES, 7, 9)) == [(8, "a")]


def test_reading_changes_too_large_to_broadcast_does_not_shuffle_base(
    spark, store, notes
):
    base_write = store.prepare(Replace(NOTES, notes({1: "a", 2: "b", 3: "c"})))
    store.commit(base_write)
    store.commit(Upsert(NOTES, notes({2: "new"}), notes({3: None})))

    def find_shuffled_files(node, is_shuffled=False):
        node_name = node.nodeName()
        if node_name.startswith("Scan") and is_shuffled:
            yield from node.relation().inputFiles()
        is_shuffled = (
            node_name == "Exchange" or is_shuffled and node_name != "BroadcastHashJoin"
        )
        for i in range(node.children().size()):
            yield from find_shuffled_files(node.children().apply(i), is_shuffled)

    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, static_plan_conf):
        notes_df = store.read(NOTES)
        shuffled_files = list(
            find_shuffled_files(notes_df._jdf.queryExecution().executedPlan())
        )
        assert rows_of(notes_df) == [(1, "a"), (2, "new")]
    assert shuffled_files and not any(
        base_write.added.rpartition("/")[2] in path for path in shuffled_files
    )


def test_failed_write_commits_nothing(spark, store, notes):
    store.commit(Replace(NOTES, notes({1: "old"})), marks={"step": 1})
    failing_df = notes({2: "x"}).withColumn("text", F.raise_error(F.lit("disk full")))
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            Replace(NOTES, notes({1: "new"})),
            Append(LOG, failing_df),
            marks={"step": 2},
        )
    for reader in (store, Store(spark, store.root)):
        assert rows_of(reader.read(NOTES)) == [(1, "old")]
        assert (reader.mark("step"), reader.has(LOG)) == (1, False)


def test_prepared_write_is_visible_only_to_writer_until_commit(spark, store, notes):
    store.commit(Replace(NOTES, notes({1: "a", 2: "b"})))
    changes_df = notes({3: "c"}).withColumn("why", F.lit("new"))
    prepared_write = store.prepare(
        Upsert(NOTES, changes_df, notes({1: None})), keep=["why"]
    )
    assert rows_of(prepared_write.rows) == [(3, "c", "new")]
    assert rows_of(Store(spark, store.root).read(NOTES)) == [(1, "a"), (2, "b")]
    store.commit(prepared_write)
    assert rows_of(store.read(NOTES)) == [(2, "b"), (3, "c")]
    with pytest.raises(ConcurrentCommitError):
        store.commit(prepared_write)


def test_unused_folders_excludes_retained_versions_and_pending_writes(store, notes):
    first_write = store.prepare(Replace(NOTES, notes({1: "a"})))
    abandoned_write = store.prepare(Append(LOG, notes({1: "a"})))
    store.commit(first_write)
    store.commit(Replace(NOTES, notes({2: "b"})))
    store.prepare(Append(LOG, notes({3: "still being written"})))
    assert store.unused_folders(versions_kept=2) == abandoned_write.base
    assert sorted(store.unused_folders()) == abandoned_write.base + first_write.base


def test_reads_are_snapshot_isolated_and_stale_commits_are_rejected(
    spark, store, notes
):
    store.commit(Append(LOG, notes({1: "a"})))
    other_store = Store(spark, store.root)
    store.commit(Append(LOG, notes({1: "a"})))
    assert other_store.read(LOG).count() == 1
    with pytest.raises(ConcurrentCommitError):
        other_store.commit(Replace(LOG, notes({})))
    other_store.refresh()
    assert other_store.read(LOG).count() == 2


def test_seed_files_are_read_in_place_until_compaction(spark, tmp_path, notes):
    write_landing_file(
        tmp_path / "given", NOTES, [{"id": 1, "text": "a"}, {"id": 2, "text": "b"}]
    )
    store = Store(spark, str(tmp_path / "store"), seed=str(tmp_path / "given"))
    store.commit(Upsert(NOTES, notes({2: "changed"})))
    assert any("/given/" in path for path in store.read(NOTES).inputFiles())
    store.compact(NOTES)
    assert not any("/given/" in path for path in store.read(NOTES).inputFiles())
    assert rows_of(store.read(NOTES)) == [(1, "a"), (2, "changed")]


def test_missing_seed_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "store"), seed=str(tmp_path / "nowhere"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_space_removes_only_its_own_intermediate_tables(spark, tmp_path):
    fs = HadoopFiles(spark)
    external_df = materialize(spark.range(3))
    with ScratchSpace(spark) as scratch:
        first_df = scratch.table(external_df, "state")
        second_df = scratch.table(first_df.filter("id > 0"), "state")
        assert not any(map(fs.exists, first_df.inputFiles()))
        assert second_df.count() == 2
    assert not any(map(fs.exists, second_df.inputFiles()))
    assert external_df.count() == 3

    with pytest.raises(FileExistsError):
        fs.create_temporary_folder(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.remove(str(tmp_path))
