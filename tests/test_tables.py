"""Tests for atomic table commits, incremental writes and schema enforcement on read."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from itemrank import runtime
from itemrank.runtime import create_literal_df
from itemrank.sources import schemas, tables
from itemrank.sources.commits import VersionedFolder
from itemrank.sources.connectors import (
    Connector,
    compute_input_fingerprint,
    open_table,
    read_table,
    replace_table,
    write_bucketed,
    write_table,
)
from itemrank.sources.search import BulkExport
from itemrank.sources.tables import CHANGES_PER_MERGE, Retention, Warehouse
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.stopping import InjectedFailure, inject_failure


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "key bigint, value int"
    ).coalesce(1)


def test_reader_keeps_snapshot_after_replace(warehouse, frame):
    table = warehouse["t"].replace(frame((1, 1)))
    snapshot_df = table.read()

    table.replace(frame((2, 2)))

    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 1)],
        [(2, 2)],
    )
    assert len(table.superseded()) == 1


def test_failed_commit_leaves_table_unchanged(warehouse, frame):
    table = warehouse["t"].replace(frame((1, 1)))

    with inject_failure(VersionedFolder, "write_commit"):
        with pytest.raises(InjectedFailure):
            table.replace(frame((2, 2)))
        with pytest.raises(InjectedFailure):
            table.upsert(frame((1, 2)), ["key"])

    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_rejects_duplicate_commit(warehouse):
    warehouse["t"].write_commit({"number": 1})
    with pytest.raises(FileExistsError):
        warehouse["t"].write_commit({"number": 1})


def test_upserts_are_merged_periodically_without_rewriting_base(warehouse, frame):
    table = warehouse["t"].replace(frame((0, -1), (0, -2), (9, 9), (9, 9)))
    base, latest_by_key = table.version().base, {}

    for i in range(CHANGES_PER_MERGE + 1):
        table.upsert(frame((i % 3, i)), ["key"], mark=f"upsert {i}")
        latest_by_key[i % 3] = i

    expected = [*sorted(latest_by_key.items()), (9, 9), (9, 9)]
    assert collect_sorted_rows(table.read()) == expected
    assert (table.version().base, len(table.version().changes)) == (base, 2)
    assert collect_sorted_rows(table.compact().read()) == expected
    assert not table.version().changes and table.has("upsert 0")


def test_upsert_precedence_overrides_arrival_order(warehouse, frame):
    table = warehouse["t"].replace(frame((1, 5), (2, None), (3, 1)))

    table.upsert(
        frame((1, 4), (2, 0), (3, 7), (4, None)), ["key"], precedence=["value"]
    )
    table.upsert(frame((3, 6)), ["key"], precedence=["value"])

    assert collect_sorted_rows(table.read()) == [(1, 5), (2, 0), (3, 7), (4, None)]
    with pytest.raises(ValueError, match="precedence"):
        table.upsert(frame((1, 1)), ["key"])


def test_lookup_prunes_buckets(warehouse, frame):
    table = warehouse["t"].replace(
        frame(*((key % 40, key) for key in range(80))), keyed_by="key", buckets=8
    )
    [(bucket_file,)] = table.lookup(7).select(F.input_file_name()).distinct().collect()
    other_files = [
        path
        for path in Path(table.path).rglob("*.parquet")
        if not bucket_file.endswith(str(path))
    ]
    for path in other_files:
        # Corrupt the other buckets' files so that reading any of them fails.
        path.write_text("not Parquet")

    assert len(other_files) == 7
    assert collect_sorted_rows(table.lookup(7)) == [(7, 7), (7, 47)]
    assert collect_sorted_rows(
        table.upsert(frame((7, 0), (8, 0)), ["key"]).lookup(7)
    ) == [(7, 0)]


def test_lookup_prunes_row_groups(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 30_000)
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id % 20000 AS key", "xxhash64(id) AS value"
    )
    table = warehouse["t"].replace(df, keyed_by="key")
    lookup_keys = [*range(12), 19_999]
    [path] = Path(table.path).rglob("*.parquet")
    metadata = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    corrupted_count = 0
    for key_chunk in (
        metadata.row_group(i).column(0) for i in range(metadata.num_row_groups)
    ):
        if not any(
            key_chunk.statistics.min <= key <= key_chunk.statistics.max
            for key in lookup_keys
        ):
            # Corrupt the non-matching row groups so that reading any of them fails.
            content[key_chunk.data_page_offset : key_chunk.data_page_offset + 64] = (
                b"\xff" * 64
            )
            corrupted_count += 1
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink()

    assert corrupted_count == metadata.num_row_groups - 2 > 10
    assert collect_sorted_rows(table.lookup(*lookup_keys)) == collect_sorted_rows(
        df.filter(F.col("key").isin(lookup_keys))
    )
    assert table.lookup().isEmpty()


def test_bucket_count_is_derived_from_data_size(spark, warehouse, monkeypatch):
    df = runtime.materialize(spark.range(20_000).selectExpr("xxhash64(id) AS key"))
    monkeypatch.setattr(tables, "BUCKET_BYTES", 50_000)
    assert warehouse["t"].replace(df, keyed_by="key").version().buckets == 4


def test_appends_are_idempotent_and_merged_periodically(warehouse, frame):
    table = warehouse["t"].replace(frame((0, 0)), keyed_by="key", buckets=2)

    for batch_id in [*range(CHANGES_PER_MERGE), 3]:
        table.append(frame((batch_id % 2, batch_id)), batch=("stream", batch_id))
    table.append(frame((0, 0)), mark="file").append(frame((0, 0)), mark="file")

    assert len(table.version().appended) == 2
    assert collect_sorted_rows(table.lookup(0)) == [
        (0, value) for value in (0, 0, 0, 2, 4, 6)
    ]
    assert (
        table.compact().append(frame((1, 1)), batch=("stream", 7)).read().count() == 10
    )


def test_compaction_rebuilds_base_and_deletes_only_current_run_folders(
    spark, warehouse, frame
):
    previous_base = warehouse["t"].replace(frame((0, 0)), keyed_by="key").version().base
    table = Warehouse(spark, warehouse.root, Retention(seconds=0))["t"]

    for key in range(CHANGES_PER_MERGE + 1):
        table.upsert(frame((key, 1)), ["key"]).compact_if_due()

    assert collect_sorted_rows(table.read()) == [
        (key, 1) for key in range(CHANGES_PER_MERGE + 1)
    ]
    assert len(table.version().changes) == 1 and table.superseded() == [
        table.data_folder(previous_base)
    ]


def test_replace_table_preserves_existing_files(spark, tmp_path, frame):
    connector = Connector("orc", {"path": str(tmp_path / "{table}")}).for_table("t")

    replace_table(frame((1, 1)), connector)
    snapshot_df = open_table(spark, connector)
    replace_table(frame((2, 2)), connector)

    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(open_table(spark, connector)),
    ) == ([(1, 1)], [(2, 2)])


def test_scratch_files_are_deleted_on_scope_exit(spark, frame):
    outer_df = runtime.materialize(frame((1, 1)))
    with runtime.scratch_scope():
        [inner_df] = runtime.run_concurrently(
            spark, lambda: runtime.materialize(outer_df)
        )

    assert [
        runtime.files.exists(spark, df.inputFiles()[0]) for df in (outer_df, inner_df)
    ] == [True, False]


def test_hot_key_is_written_by_multiple_tasks(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0L, id) AS key", "xxhash64(id) AS value"
    )

    hot_key_df = warehouse["t"].replace(skewed_df, keyed_by="key", buckets=4).lookup(0)

    assert hot_key_df.count() == 20_000
    assert hot_key_df.select(F.input_file_name()).distinct().count() >= 4


@pytest.mark.parametrize("file_format", ["orc", "parquet"])
def test_round_trip_widens_types_and_drops_extra_columns(spark, tmp_path, file_format):
    connector = Connector(file_format, {"path": str(tmp_path / "store")})
    narrow_df = create_literal_df(
        spark,
        [("x", 4, 2.5, 2, 1)],
        "_id string, timestamp short, score float, mid int, uid int",
    )

    write_table(narrow_df, connector)
    result_df = read_table(spark, connector, schemas.RATING)

    assert result_df.schema == schemas.RATING and collect_sorted_rows(result_df) == [
        (1, 2, 2.5, 4)
    ]


def test_enforce_schema_rejects_missing_columns_and_type_mismatches(spark):
    expected_error = (
        "uid is string, not bigint; score is missing; timestamp is bigint, not int"
    )
    with pytest.raises(schemas.SchemaMismatch, match=expected_error):
        schemas.enforce_schema(
            create_literal_df(spark, [], "uid string, mid bigint, timestamp bigint"),
            schemas.RATING,
        )


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path, frame):
    for name in ("bucketed_left", "bucketed_right"):
        write_bucketed(
            frame(*((key, key) for key in range(20))),
            name,
            str(tmp_path / name),
            "key",
            4,
        )

    joined_df = spark.table("bucketed_left").join(
        spark.table("bucketed_right").hint("merge"), "key"
    )

    assert joined_df.count() == 20 and "Exchange" not in get_query_plan(joined_df)


def test_input_fingerprint_changes_with_data_and_settings(
    spark, tmp_path, warehouse, frame
):
    input_file = tmp_path / "lines.txt"
    table = warehouse["t"].replace(frame((1, 1)))
    input_file.write_text("one")

    def get_fingerprint(settings=None):
        return compute_input_fingerprint(
            spark, str(input_file), table.path, settings=settings
        )

    fingerprints = [get_fingerprint(), get_fingerprint(), get_fingerprint(settings=2)]
    input_file.write_text("another")
    fingerprints.append(get_fingerprint())
    table.upsert(frame((1, 2)), ["key"])
    assert (
        fingerprints[0] == fingerprints[1]
        and len({*fingerprints, get_fingerprint()}) == 4
    )


def test_bulk_export_limits_documents_per_file_and_overwrites_on_rerun(spark, tmp_path):
    export = BulkExport(spark, str(tmp_path))
    movies_df = spark.range(0, 5, 1, 1).toDF("mid")

    export.replace(movies_df).replace(movies_df, index="films", documents_per_file=2)

    lines_per_file = [
        path.read_text().splitlines()
        for path in sorted(Path(export.folder()).glob("part-*"))
    ]
    assert [len(lines) for lines in lines_per_file] == [4, 4, 2]
    assert lines_per_file[2] == ['{"index":{"_index":"films","_id":"4"}}', '{"mid":4}']
    assert collect_sorted_rows(export.read()) == [
        ("films", str(mid), f'{{"mid":{mid}}}') for mid in range(5)
    ]


def test_scratch_folder_uses_shared_checkpoint_dir():
    session = mock.Mock()
    session.conf = {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    with mock.patch.object(runtime.files, "make_temporary_folder"):
        assert runtime.scratch_folder(session, "stage").startswith(
            "hdfs://shared/checkpoints/stage-"
        )

        session.conf, session.sparkContext.master = {}, "yarn"
        session.sparkContext.getCheckpointDir.return_value = None
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.scratch_folder(session, "stage")
