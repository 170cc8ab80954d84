"""Tests for output tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import array, inline, lit, raise_error, struct

from tests.comparison import assert_same_rows
from txrisk.storage.files import Folder
from txrisk.storage.outputs import PartitionSpec, publish, union_superseded
from txrisk.storage.parallel import run_concurrently
from txrisk.storage.scratch import materialize, scratch_scope, get_scratch_root
from txrisk.storage.table import WRITES_PER_COMPACTION, WriteId, Table


@pytest.fixture
def rows(spark):
    def build_df(*pairs):
        structs = (
            struct(lit(key).cast("int").alias("key"), lit(text).alias("text"))
            for key, text in pairs
        )
        return spark.range(1, numPartitions=1).select(inline(array(*structs)))

    return build_df


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table")


def test_append_is_idempotent_per_write_id(spark, tmp_path, table, rows):
    table.append(rows((1, "a")), WriteId(0)).append(
        rows((2, "b")), WriteId(0, "another writer")
    )
    Table(spark, tmp_path / "a table").append(rows((1, "a")), WriteId(0))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    assert table.next_load() == WriteId(1)


def test_upsert_matches_null_keys_and_skips_unaffected_partitions(table, rows):
    table.upsert(rows((2**25, "a"), (2, "b"), (None, "c"), (3, "d")), ["key"])
    [unaffected_file] = (
        Path(unquote(urlparse(uri).path))
        for uri in table.near(rows((2**25, ""))).inputFiles()
    )
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the file so that the upsert fails if it reads this partition.
    unaffected_file.write_bytes(b"not Parquet")
    table.upsert(rows((2, "B"), (None, "C"), (4, "E")), ["key"])
    unaffected_file.write_bytes(original_bytes)
    assert_same_rows(
        table.read(), [(2**25, "a"), (2, "B"), (None, "C"), (3, "d"), (4, "E")]
    )


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows((1, "a"))).append(rows((2, "b")).withColumn("extra", lit(7)))
    assert_same_rows(table.read(), [(1, "a", None), (2, "b", 7)])
    with pytest.raises(ValueError, match="extra is stored as int"):
        table.upsert(rows((2, "c")).withColumn("extra", lit(7.5)), ["key"])


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="power cut"):
        table.merge(
            rows((1, "b")),
            ["key"],
            lambda _, updates_df: updates_df.withColumn(
                "text", raise_error("power cut").cast("string")
            ),
        )
    assert_same_rows(table.read(), [(1, "a")])


def test_frequent_appends_trigger_compaction(spark, tmp_path, table, rows):
    for n in range(WRITES_PER_COMPACTION + 2):
        table.append(rows((n, "a")), WriteId(n))
    reloaded_df = Table(spark, tmp_path / "a table").read()
    assert_same_rows(reloaded_df.select("key"), zip(range(WRITES_PER_COMPACTION + 2)))
    assert len(reloaded_df.inputFiles()) == 3


def test_published_output_is_plain_parquet_after_rerun_or_failure(
    spark, tmp_path, rows
):
    output_path = f"{tmp_path}/out"
    publish(rows((1, "a")), output_path)
    republished_df = publish(rows((2, "b")), output_path)
    with pytest.raises(Exception, match="power cut"):
        publish(
            republished_df.withColumn("text", raise_error("power cut").cast("string")),
            output_path,
        )
    assert_same_rows(
        spark.read.parquet(output_path, recursiveFileLookup=True), [(2, "b")]
    )
    assert_same_rows(
        union_superseded(republished_df, output_path), [(1, "a"), (2, "b")]
    )


def test_partition_values_support_special_characters(tmp_path, rows):
    for values in ([(1, "a/b %2F*"), (2, "c d+e")], [(3, "c d+e")]):
        assert_same_rows(
            publish(rows(*values), tmp_path, PartitionSpec("text", "key")), values
        )


def test_cleanup_removes_only_superseded_files_from_current_run(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("not ours")
    Table(spark, tmp_path).replace(rows((0, "earlier run")))
    [previous_run_dir] = tmp_path.glob("rows-*")
    table = Table(spark, tmp_path)
    for n in range(WRITES_PER_COMPACTION + 4):
        table.replace(rows((n, "this run")))
    assert previous_run_dir.exists() and (tmp_path / "notes.txt").exists()
    assert len(list(tmp_path.glob("rows-*"))) == WRITES_PER_COMPACTION + 2


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("a/b.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("a/b.json", "other")
    assert folder.read_text("a/b.json") == "é" and folder.names("a") == ["b.json"]


def test_scratch_scope_uses_shared_root_and_cleans_up_after_worker_threads(spark):
    with scratch_scope():
        [materialized_df] = run_concurrently(
            spark, [lambda: materialize(spark.range(3))]
        )
        scratch_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(get_scratch_root(spark)).path
        )
    assert not scratch_file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
