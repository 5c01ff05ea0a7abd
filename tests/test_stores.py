from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit
from uuid import uuid4

import pytest

from legible.frames import map_parallel
from legible.jobs.tenant_export import PARTITION_COLUMN, QUARANTINE, export_by_tenant
from legible.operators.record_chains import root_labels
from legible.sources.files import SharedPath
from legible.sources.scratch import materialize, get_checkpoint_folder, temporary_tables
from legible.sources.stores import CatalogStore, FolderStore, MissingTableError
from tests.examples import REF_TYPE, expect, frame, make_ref, rows, session_setting


@pytest.fixture(params=["folder", "catalog"])
def store(request, spark, destination):
    if request.param == "folder":
        return destination
    database = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return CatalogStore(spark, database)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_round_trip_preserves_rows_with_nested_columns(spark, tmp_path, file_format):
    df = frame(
        spark,
        f"id string, up {REF_TYPE}",
        ("a", make_ref("t", None)),
        ("b", None),
        ("b", None),
    )
    FolderStore(spark, str(tmp_path), file_format).write("t", df)
    assert rows(FolderStore(spark, str(tmp_path), file_format).tables()["t"]) == rows(
        df
    )


def test_folder_store_lists_only_committed_allowlisted_tables(spark, tmp_path):
    for name in ("mine", "other"):
        FolderStore(spark, str(tmp_path)).write(name, spark.range(1))
    (tmp_path / "unfinished.parquet" / "_temporary").mkdir(parents=True)
    (tmp_path / "notes.txt").touch()
    tables = FolderStore(
        spark, str(tmp_path), only=["mine", "unfinished", "absent"]
    ).tables()
    assert list(tables) == ["mine"]
    with pytest.raises(MissingTableError, match="unfinished"):
        tables["unfinished"]


def test_failed_write_preserves_existing_table(spark, store):
    original_rows = rows(store.write("t", spark.range(3)))
    failing_df = spark.range(1000, numPartitions=20).where(
        "id < 900 OR raise_error('made-up') IS NULL"
    )
    for name in ("t", "new"):
        with pytest.raises(Exception, match="made-up"):
            store.write(name, failing_df.withColumn("other", failing_df.id))
    assert store.names() == ["t"]
    assert rows(store.read("t")) == original_rows

    assert rows(store.write("t", spark.range(1).toDF("renamed")), "renamed") == expect(
        (0,)
    )
    [old_version_path] = store.unused_folders()
    assert rows(spark.read.parquet(old_version_path)) == original_rows


def test_table_can_be_read_during_overwrite(spark, store):
    store.write("t", spark.range(3))
    store.write(
        "t", store.read("t").selectExpr("id * 2 AS id", "id % 2 AS part"), ["part"]
    )
    assert rows(store.read("t")) == expect((0, 0), (2, 1), (4, 0))


def test_retire_preserves_data_files(spark, store):
    store.write("t", spark.range(2))
    store.retire("t")
    store.retire("never_there")
    assert store.names() == []
    assert rows(spark.read.parquet(*store.unused_folders())) == expect((0,), (1,))


def test_failed_swap_rolls_back_to_previous_table(spark, destination, monkeypatch):
    destination.write("t", spark.range(1))
    original_move_to = SharedPath.move_to

    def fail_staging_move(path, target):
        if "_drafts" in str(path):
            raise OSError("made-up")
        original_move_to(path, target)

    monkeypatch.setattr(SharedPath, "move_to", fail_staging_move)
    with pytest.raises(OSError, match="made-up"):
        destination.write("t", spark.range(5))
    assert rows(destination.read("t")) == expect((0,))


def test_overwrite_does_not_drop_managed_table(spark):
    spark.sql("CREATE DATABASE managed")
    spark.range(2).write.saveAsTable("managed.t")
    CatalogStore(spark, "managed").write("t", spark.range(1))
    row_counts = (
        spark.table(f"managed.{t.name}").count()
        for t in spark.catalog.listTables("managed", "t*")
    )
    assert sorted(row_counts) == [1, 2]


def test_rejects_spark_connect_session_with_clear_error():
    with pytest.raises(TypeError, match="Spark Connect"):
        FolderStore(SimpleNamespace(), "/data")


@pytest.mark.parametrize("name", ["", "../up", "a/b", "*"])
def test_rejects_path_unsafe_table_names(spark, destination, name):
    with pytest.raises(ValueError, match="cannot be the name"):
        destination.write(name, spark.range(1))


def test_catalog_store_ignores_other_databases_and_temp_views(spark):
    for database in ("here", "elsewhere"):
        spark.sql(f"CREATE DATABASE {database}")
    CatalogStore(spark, "elsewhere").write("task", spark.range(1))
    spark.range(1).createOrReplaceTempView("only_a_view")
    assert CatalogStore(spark, "here").names() == []
    assert CatalogStore(spark, "spark_catalog.elsewhere").names() == ["task"]


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    def exists_on_disk(df):
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    preexisting_df = materialize(spark.range(1))
    with temporary_tables(spark):
        temp_dfs = map_parallel(
            spark, lambda row_count: materialize(spark.range(row_count)), [1, 2]
        )
        assert all(map(exists_on_disk, temp_dfs.values()))
    assert exists_on_disk(preexisting_df)
    assert not any(map(exists_on_disk, temp_dfs.values()))


def test_root_labels_cleans_up_intermediate_checkpoints(spark):
    chain_rows = ((str(n), make_ref("t", str(n + 1)), f"N{n}") for n in range(20))
    checkpoint_dir = SharedPath(spark, get_checkpoint_folder(spark))
    existing_checkpoints = set(checkpoint_dir.names())
    roots_df = root_labels(
        frame(spark, f"sys_id string, up {REF_TYPE}, name string", *chain_rows),
        "up",
        "name",
    )
    assert len(set(checkpoint_dir.names()) - existing_checkpoints) == 1
    assert rows(roots_df, "root_label") == {("N19",): 20}


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_folder(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_cluster_session())


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path)) / "note"
    path.publish_text("première")
    with pytest.raises(FileExistsError):
        path.publish_text("second")
    assert path.read_text() == "première"


def test_export_writes_one_partition_per_tenant_for_any_name(spark, destination):
    tenants = ["a", "A", "a\n", "7", "007", "é/..", "x" * 999]
    tenants += [QUARANTINE, "__HIVE_DEFAULT_PARTITION__"]
    display_df = frame(spark, "sys_domain string", *zip([*tenants, None, "", " \t"]))
    export_by_tenant(
        frame(spark, "sys_domain string", ("former",)), destination, "export"
    )
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        export_by_tenant(display_df, destination, "export")

    exported_df = destination.read("export")
    assert rows(exported_df, "sys_domain") == rows(display_df)
    assert len(rows(exported_df, PARTITION_COLUMN)) == len(tenants) + 1
    quarantined_df = exported_df.where(exported_df[PARTITION_COLUMN] == QUARANTINE)
    assert rows(quarantined_df, "sys_domain") == expect((None,), ("",), (" \t",))
