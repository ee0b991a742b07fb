from pathlib import Path
from types import SimpleNamespace

import pytest

from shiplag import open_warehouse
from shiplag.schema import TABLES
from shiplag.session import run_concurrently
from shiplag.sources import storage, versions
from shiplag.sources.feed import require_feed_columns
from shiplag.sources.warehouse import publish_warehouse, reset_warehouse
from tests.builders import line, make_feed, make_warehouse


def test_draft_is_not_visible_until_published(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        versions.read_published(spark, output_dir, "numbers")
    versions.publish_table(spark.range(1), output_dir, "numbers")

    draft = versions.open_draft_version(spark, output_dir)
    draft.write("numbers", spark.range(2))
    assert versions.read_published(spark, output_dir, "numbers").count() == 1
    draft.publish()
    assert versions.read_published(spark, output_dir, "numbers").count() == 2


def test_same_run_id_resumes_only_unpublished_draft(spark, tmp_path):
    def write_draft(run_id, row_count):
        draft = versions.open_draft_version(spark, str(tmp_path), run_id)
        return (
            draft,
            draft.write_once("numbers", lambda: spark.range(row_count)).count(),
        )

    assert write_draft("monday", 1)[1] == 1
    assert write_draft("tuesday", 2)[1] == 2
    draft, row_count = write_draft("monday", 3)
    assert row_count == 1
    draft.publish()
    assert write_draft("monday", 4)[1] == 4


def test_stale_draft_cannot_be_published(spark, tmp_path):
    stale_draft, concurrent_draft = (
        versions.open_draft_version(spark, str(tmp_path)) for _ in range(2)
    )
    concurrent_draft.publish()
    with pytest.raises(versions.StaleDraftError):
        stale_draft.publish()


def test_publish_table_cannot_overwrite_warehouse(spark, tmp_path):
    publish_warehouse(spark, make_warehouse(spark), str(tmp_path))
    with pytest.raises(ValueError, match="holds a warehouse"):
        versions.publish_table(spark.range(1), str(tmp_path), "result")
    assert open_warehouse(spark, str(tmp_path)).order_items.count() == 1


def test_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        versions.open_draft_version(spark, str(tmp_path), "../elsewhere")


def test_fingerprint_changes_with_files_and_settings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    initial_fingerprint = storage.fingerprint(spark, str(tmp_path))
    assert storage.fingerprint(spark, str(tmp_path)) == initial_fingerprint
    assert storage.fingerprint(spark, str(tmp_path), "latin-1") != initial_fingerprint
    (tmp_path / "b.csv").write_text("1")
    assert storage.fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_discard_deletes_only_folders_created_by_current_run(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    managed_folders = storage.ManagedFolders(spark)
    for name in ("ours", "theirs"):
        managed_folders.create(str(tmp_path / name))
        managed_folders.discard(str(tmp_path / name))
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    assert Path(storage.scratch_dir(spark)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_context_manager_releases_only_its_own_intermediates_on_failure(
    spark, new_scratch
):
    outer_df = storage.materialize(spark.range(1), "outside")
    with pytest.raises(ZeroDivisionError), storage.releasing_intermediates():
        run_concurrently(
            spark, lambda: storage.materialize(outer_df, "inside"), lambda: 1 / 0
        )
    assert new_scratch() == ["outside.parquet"]
    assert outer_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_feed_validation_rejects_missing_and_non_string_columns(spark):
    feed = make_feed(spark, [line()])
    require_feed_columns(feed)
    with pytest.raises(ValueError, match="market, quantity"):
        require_feed_columns(
            feed.drop("market").withColumn("quantity", feed.quantity.cast("int"))
        )


def test_open_warehouse_keeps_its_snapshot_after_reset(spark, tmp_path):
    warehouse_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("kept")
    publish_warehouse(spark, make_warehouse(spark), warehouse_dir)
    snapshot = open_warehouse(spark, warehouse_dir)

    reset_warehouse(spark, warehouse_dir)

    assert snapshot.order_items.count() == 1
    assert open_warehouse(spark, warehouse_dir).order_items.count() == 0
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_reset_creates_empty_typed_tables_in_new_directory(spark, tmp_path):
    reset_warehouse(spark, str(tmp_path / "new"))
    for name, table in TABLES.items():
        assert spark.table(name).schema == table.schema.toNullable()
        assert spark.table(name).isEmpty()
    assert spark.table("orders").columns == spark.table("order_headers").columns
