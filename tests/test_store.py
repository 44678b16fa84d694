import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from redtag.errors import SettingsError, StateError
from redtag.sources.bucketing import Bucketing
from redtag.sources.scratch import materialize, scratch_folder
from redtag.sources.store import TableStore
from tests.support import get_executed_plan, values


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a folder"))
    with store.publish("first") as txn:
        txn.put("numbers", spark.range(2), "low")
    return store


def test_put_adds_or_overwrites_partitions_and_keeps_old_versions_readable(
    spark, store
):
    for start in (10, 20):
        with store.publish("second") as txn:
            txn.put("numbers", spark.range(start, start + 1), "high")
    assert values(store.read("numbers"), "id") == [0, 1, 20]
    assert values(store.after("first").read("numbers"), "id") == [0, 1]
    assert (len(store.unused_folders(1)), len(store.unused_folders(2))) == (1, 0)


def test_failed_step_commits_no_tables(spark, store):
    with pytest.raises(ZeroDivisionError), store.publish("second") as txn:
        txn.replace("numbers", spark.range(5))
        txn.replace("others", spark.range(5))
        raise ZeroDivisionError
    assert (store.current().tables, list(store.current().steps)) == (
        ["numbers"],
        ["first"],
    )
    assert values(store.read("numbers"), "id") == [0, 1]


def test_commit_fails_on_concurrent_write_conflict(spark, store):
    with pytest.raises(StateError, match="another job"), store.publish(
        "slow"
    ) as slow_txn:
        slow_txn.replace("numbers", spark.range(5))
        with store.publish("fast") as fast_txn:
            fast_txn.clear("numbers", spark.range(0).schema)
    assert values(store.read("numbers"), "id") == []


def test_commit_fails_when_another_application_modifies_its_input(spark, store):
    other_store = TableStore(spark, store.root)
    for publish in (other_store.publish, other_store.publish_slice):
        with pytest.raises(StateError, match="another job"), store.publish(
            "slow"
        ) as slow_txn:
            slow_txn.replace("others", slow_txn.read("numbers"))
            with publish("fast") as fast_txn:
                fast_txn.put("numbers", spark.range(4), "low")
    assert store.current().tables == ["numbers"] and "slow" not in store.current().steps


def test_grouped_steps_commit_atomically(spark, store):
    with pytest.raises(ZeroDivisionError), store.together():
        with store.publish("fast") as fast_txn:
            fast_txn.replace("numbers", spark.range(3))
        raise ZeroDivisionError
    with store.together():
        assert store.current().steps == {"first": 1}
    with store.together(), store.publish("slow") as slow_txn:
        slow_txn.replace("others", spark.range(1))
        with store.publish("fast") as fast_txn:
            fast_txn.replace("numbers", spark.range(3))
    assert (store.read("numbers").count(), store.read("others").count()) == (3, 1)
    assert store.current().steps == {"first": 1, "fast": 2, "slow": 2}


def test_concurrent_slices_each_write_one_marker_and_persist_across_steps(spark, store):
    with store.publish_slice("slow") as slow_txn:
        slow_txn.put("numbers", slow_txn.read("numbers", ["low"]), "copy")
        for start in (6, 7):
            with TableStore(spark, store.root).publish_slice("fast") as fast_txn:
                fast_txn.put("numbers", spark.range(start, start + 1), "high")
    markers = list(Path(store.root).glob("_versions/00000001.slices/*.json"))
    assert len(markers) == 3 and not any(
        '"low"' in marker.read_text() for marker in markers
    )
    assert values(store.read("numbers"), "id") == [0, 0, 1, 1, 7]
    with store.publish("second") as txn:
        txn.forget("numbers", ["low"])
    assert values(store.read("numbers"), "id") == [0, 1, 7]
    assert store.current().steps == {"first": 1, "fast": 1, "slow": 1, "second": 2}


def test_slice_commit_fails_after_concurrent_step_commit(spark, store):
    with pytest.raises(StateError, match="another job"), store.publish_slice(
        "slow"
    ) as slow_txn:
        slow_txn.put("numbers", spark.range(7, 8), "high")
        with store.publish("fast") as fast_txn:
            fast_txn.replace("numbers", spark.range(1))
    assert values(store.read("numbers"), "id") == [0]
    assert values(store.after("first").read("numbers"), "id") == [0, 1]


def test_version_number_race_does_not_overwrite_concurrent_commit(
    spark, store, monkeypatch
):
    other_store = TableStore(spark, store.root)
    original_exists = store.files.exists

    def exists_with_concurrent_commit(path):
        existed = original_exists(path)
        if path.endswith("00000002"):
            manifest = other_store.current().manifest | {
                "number": 2,
                "steps": {"first": 1, "rival": 2},
            }
            other_store.files.create_text(f"{path}/version.json", json.dumps(manifest))
        return existed

    monkeypatch.setattr(store.files, "exists", exists_with_concurrent_commit)
    with pytest.raises(StateError, match="another job"), store.publish("second") as txn:
        txn.forget("numbers", ["low"])
    assert store.current().steps == {"first": 1, "rival": 2}


def test_another_application_reads_bucketed_table_without_shuffle(spark, store):
    df = (
        spark.range(20)
        .selectExpr("id % 5 AS key", "id > 9 AS high")
        .repartition(3, "key")
    )
    with store.publish("second") as txn:
        txn.replace("keyed", df, bucketing=Bucketing(["key"], 3, ["high"]))
    for entry in spark.sql("SHOW TABLE EXTENDED LIKE '*'").collect():
        if "/keyed/" in entry.information:
            spark.sql(f"DROP TABLE {entry.tableName}")
    counts_df = (
        TableStore(spark, store.root)
        .read("keyed")
        .filter("high")
        .groupBy("key")
        .count()
    )
    assert values(counts_df, "count") == [
        2
    ] * 5 and "Exchange" not in get_executed_plan(counts_df)


def test_flat_file_version_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "_versions").mkdir()
    (tmp_path / "_versions" / "00000001.json").write_text("{}")
    with pytest.raises(StateError, match="N/version.json"):
        TableStore(spark, tmp_path).current()


def test_unknown_table_or_step_raises_state_error(store):
    with pytest.raises(StateError):
        store.read("others")
    with pytest.raises(StateError):
        store.after("second")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch_folder(session, "numbers")
