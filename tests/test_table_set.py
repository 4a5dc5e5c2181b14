"""Tests for publishing multiple tables atomically."""

from pathlib import Path

import pytest

from eventledger.sources import files, table_set
from eventledger.sources.block_ranges import BLOCKS_PER_BUCKET, BlockRanges
from eventledger.sources.table_set import TableSet
from tests.support import executed_plan, rows, table


def make_key_value_df(spark, *values):
    return table(spark, values, "key long, value string").coalesce(1)


def test_declared_table_is_readable_when_empty(spark, tmp_path):
    with TableSet(spark, str(tmp_path)).draft() as draft:
        draft.declare("things", "key long COMMENT 'Which thing.'", "All things.")
    tables = TableSet(spark, str(tmp_path))
    assert rows(tables.read("things")) == []
    assert tables.description("things") == "All things."
    assert tables.read("things").schema["key"].metadata["comment"] == "Which thing."


def test_interrupted_run_does_not_publish_or_delete_data(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    with tables.draft() as draft:
        draft.replace("things", make_key_value_df(spark, (1, "old")))
    with pytest.raises(InterruptedError), tables.draft() as draft:
        draft.replace("things", make_key_value_df(spark, (1, "new")))
        draft.notes["cursor"] = 5
        raise InterruptedError

    for reader in (tables, TableSet(spark, str(tmp_path))):
        assert (rows(reader.read("things")), reader.notes) == ([(1, "old")], {})
    assert len(tables.unused_folders()) == 1


def test_reader_has_snapshot_isolation_and_stale_writer_is_rejected(spark, tmp_path):
    with TableSet(spark, str(tmp_path)).draft() as draft:
        draft.replace("things", make_key_value_df(spark, (1, "old")))
    stale_tables = TableSet(spark, str(tmp_path))
    with TableSet(spark, str(tmp_path)).draft(from_scratch=True) as draft:
        draft.replace("others", make_key_value_df(spark, (2, "new")))

    assert rows(stale_tables.read("things")) == [(1, "old")]
    with pytest.raises(FileExistsError), stale_tables.draft() as draft:
        draft.notes["cursor"] = 5
    assert TableSet(spark, str(tmp_path)).names() == ["others"]


def test_upsert_updates_and_deletes_without_rewriting_or_shuffling_base_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_set, "MAX_FOLDERS", 3)
    monkeypatch.setattr(table_set, "_VERSIONS_PER_FOLDER", 2)
    tables, expected, base_folders = TableSet(spark, str(tmp_path)), {}, set()
    for changes in (
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {1: "d"},
        {3: None, 4: None},
        {2: "e"},
    ):
        with tables.draft() as draft:
            draft.upsert(
                "things",
                make_key_value_df(spark, *changes.items()),
                ["key"],
                withdrawn="value IS NULL",
            )
        expected |= changes
        assert rows(tables.read("things")) == sorted(
            pair for pair in expected.items() if pair[1]
        )
        assert len(tables.folders("things")) <= 3
        base_folders.add(tables.folders("things")[0])
    assert len(base_folders) == 1 and TableSet(spark, str(tmp_path)).number == 5
    assert executed_plan(tables.read("things")).count("Exchange hashpartitioning") == 1
    assert rows(tables.read("things", among=spark.range(2, 5).toDF("key"))) == [
        (2, "e")
    ]


def test_large_upsert_key_set_is_not_broadcast_despite_small_file_size(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    key_columns = ["owner", "number"]
    with tables.draft() as draft:
        for value, ids_df in {
            "old": spark.range(10),
            "new": spark.range(4, 200_000),
        }.items():
            updates_df = ids_df.selectExpr(
                "sha1(string(id % 7)) AS owner",
                "id DIV 7 AS number",
                f"'{value}' AS value",
            )
            draft.upsert("things", updates_df, key_columns)
    assert files.get_folder_size(spark, tables.folders("things")[-1]) < 1 << 20
    counts_df = tables.read("things").groupBy("value").count()
    assert "Broadcast" not in executed_plan(counts_df)
    assert rows(counts_df) == [("new", 199_996), ("old", 4)]


def test_delete_rewrites_only_affected_files(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    with tables.draft() as draft:
        draft.append("things", make_key_value_df(spark, (1, "a"), (2, "b")))
        draft.append("things", make_key_value_df(spark, (3, "c"), (4, "d")))
        draft.append("others", make_key_value_df(spark, (3, "x")).select("key"))
    with tables.draft() as draft:
        draft.delete("things", spark.range(3, 4).toDF("key"))

    assert rows(spark.read.parquet(tables.folders("things")[-1])) == [(4, "d")]
    assert rows(
        tables.read_together(["things", "others"], "key long, value string")
    ) == [
        (1, "a", "things"),
        (2, "b", "things"),
        (3, None, "others"),
        (4, "d", "things"),
    ]


def test_appended_folders_are_compacted_and_block_ranges_prune_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_set, "MAX_FOLDERS", 3)
    tables = TableSet(spark, str(tmp_path))
    schema = "chain_id long, block_number long"
    offset = 3 * BLOCKS_PER_BUCKET
    with tables.draft() as draft:
        draft.declare("events", schema, by_blocks=True)
        for block in range(4):
            draft.append(
                "events",
                table(spark, [(1, block), (2, offset + block)], schema).coalesce(1),
            )
            draft.delete("events", table(spark, [(1, 1)], schema))
    assert len(tables.folders("events")) <= 3
    assert rows(tables.read("events")) == [
        (1, 0),
        (1, 2),
        (1, 3),
        *[(2, offset + block) for block in range(4)],
    ]

    ranges = BlockRanges.around(
        table(spark, [(2, 5), (2, 1030), (2, offset + 9), (None, 1)], schema)
    )
    assert ranges.spans == ((2, 0, 2047), (2, offset, offset + 1023))
    scan = (
        tables.read("events", blocks=ranges)
        ._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert "(block_bucket" in scan.metadata().apply("PartitionFilters")


def test_scratch_folder_uses_checkpoint_dir_and_cleanup_preserves_other_data(spark):
    retained_df = files.materialize(spark.range(3), files.new_work_path(spark, "kept"))
    with files.scratch_folder(spark, "trial") as scratch_dir:
        files.materialize(spark.range(3), scratch_dir)
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert Path(scratch_dir).parent == Path(checkpoint_dir)
    assert files.list_folder(spark, scratch_dir) == []
    assert retained_df.count() == 3
