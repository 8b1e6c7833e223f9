"""Tests for table storage: lossless round trips, minimal file rewrites and crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    format_string,
    lit,
    raise_error,
)

from tests.builders import (
    SimulatedCrash,
    data_files,
    make_df,
    sort_rows,
    collect_sorted_rows,
    stop,
)
from wardlake.errors import TableConflictError, UnfinishedChangeError
from wardlake.storage import changes, files, layout
from wardlake.storage.catalog import STORED_SUFFIX, CatalogEntry
from wardlake.storage.partitioning import Partitioning
from wardlake.storage.queries import layout_compact
from wardlake.storage.scratch import CHECKPOINT_SETTING, Scratch, get_checkpoint_dir
from wardlake.storage.staging import Staging
from wardlake.storage.table import Table, read_table

SCHEMA = "number int, ward string"
BY_WARD = Partitioning("ward")
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        "007",
        "a/b=c",
        "100%",
        "it's \\",
        "${x}",
        "Pédiatrie\t",
        "..",
        "nul\0",
    ),
    *("__HIVE_DEFAULT_PARTITION__", "__IRREGULAR__", "long " * 200),
]


def read_table_rows(table: Table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "number", "ward")


@pytest.fixture
def table(spark, lake) -> Table:
    seeded_table = lake.table("area", "rows", BY_WARD)
    seeded_table.append(
        make_df(spark, SCHEMA, [(1, "a"), (2, "a"), (3, "b"), (4, None)])
    )
    return seeded_table


def test_edge_case_partition_values_round_trip(spark, lake):
    table = lake.table("area", "rows", BY_WARD)
    rows = list(enumerate(EDGE_CASE_VALUES))
    assert table.append(make_df(spark, SCHEMA, rows)) == len(rows)
    assert read_table_rows(table) == rows
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {table.name}")) == rows

    spark.sql(f"DROP VIEW {table.name}")
    spark.sql(f"DROP TABLE {table.name}{STORED_SUFFIX}")
    table.register()
    table.register()
    assert collect_sorted_rows(read_table(spark, table.name), "number", "ward") == rows

    changes.delete_where(table, col("number") > 0)
    assert read_table_rows(table) == rows[:1]


def test_append_evolves_schema_without_rewriting_files(spark, table):
    files_before = data_files(table)
    table.append(make_df(spark, f"{SCHEMA}, payer string", [(5, "a", "Self")]))
    assert files_before < data_files(table)
    assert collect_sorted_rows(spark.table(table.name), "payer") == [
        ("Self",),
        *[(None,)] * 4,
    ]


def test_overwrite_replaces_schema_and_partitions(spark, table):
    table.overwrite(make_df(spark, "label string, ward string", [("x", "c")]))
    assert collect_sorted_rows(table.read()) == [("x", "c")]
    assert {name.split("/")[0] for name in data_files(table)} == {"ward=c"}


def test_supports_empty_tables(spark, lake):
    for name, partitioning in (("flat", Partitioning()), ("split", BY_WARD)):
        table = lake.table("area", name, partitioning)
        assert table.overwrite(make_df(spark, SCHEMA, [])) == 0
        layout.compact(table)
        layout.cluster(table, ["number"])
        assert read_table_rows(table) == []


def test_rejects_writes_with_conflicting_schema_location_or_partitioning(
    spark, table, tmp_path
):
    with pytest.raises(TableConflictError, match="number is int"):
        table.append(make_df(spark, "number string, ward string", []))
    with pytest.raises(TableConflictError, match="registered at"):
        Table(spark, table.name, str(tmp_path / "elsewhere"), BY_WARD).overwrite(
            make_df(spark, SCHEMA, [])
        )
    with pytest.raises(TableConflictError, match="partitioned by"):
        Table(spark, table.name, table.path).overwrite(make_df(spark, SCHEMA, []))


def test_unregistered_directory_with_different_partitioning_is_not_overwritten(
    spark, table
):
    files_before = data_files(table)
    with pytest.raises(TableConflictError, match="partitioned by"):
        Table(spark, f"{table.name}_flat", table.path).overwrite(
            make_df(spark, SCHEMA, [])
        )
    assert data_files(table) == files_before


@pytest.mark.parametrize(
    "partitioning", [Partitioning(), BY_WARD], ids=["flat", "partitioned"]
)
def test_failed_overwrite_preserves_existing_rows(spark, lake, partitioning):
    table = lake.table("area", "rows", partitioning)
    table.overwrite(make_df(spark, SCHEMA, [(1, "a")]))
    failing_df = spark.range(2).select(
        raise_error(col("id").cast("string")).cast("int").alias("number")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df.withColumn("ward", lit("a")))
    assert read_table_rows(table) == [(1, "a")]


@pytest.mark.parametrize(
    "step",
    [(CatalogEntry, "empty_partitions"), (files, "move_data"), (Table, "_announce")],
)
def test_interrupted_change_fails_reads_until_next_write_recovers_it(
    spark, table, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*step, stop)
        changes.upsert(table, make_df(spark, SCHEMA, [(1, "b")]), ["number"])
    files_after_crash = data_files(table)
    for read in (table.read, lambda: read_table(spark, table.name)):
        with pytest.raises(UnfinishedChangeError):
            read()
    assert data_files(table) == files_after_crash

    table.append(make_df(spark, SCHEMA, [(5, "a")]))
    assert read_table_rows(table) == [(1, "b"), (2, "a"), (3, "b"), (4, None), (5, "a")]
    assert not list(Path(f"{table.path}.pending").rglob("*.parquet"))


def test_changed_rows_are_written_once_and_inserts_do_not_rewrite_files(
    spark, table, monkeypatch
):
    files_before = data_files(table)
    changes.upsert(table, make_df(spark, SCHEMA, [(5, "a"), (6, "c")]), ["number"])
    assert files_before < data_files(table)
    (inserted_file,) = (
        name for name in data_files(table) - files_before if name.startswith("ward=a/")
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_finish_change", stop)
        changes.delete_where(table, col("number") == 1)
    (staged_file,) = (
        f"ward=a/{path.name}" for path in Path(table.staging.rows).rglob("*.parquet")
    )
    table.recover()
    assert {name for name in data_files(table) if name.startswith("ward=a/")} == {
        staged_file,
        inserted_file,
    }


@pytest.mark.parametrize(
    "partitioning", [Partitioning(), BY_WARD], ids=["flat", "partitioned"]
)
def test_rewrites_only_files_with_updated_or_deleted_rows(spark, lake, partitioning):
    table = lake.table("area", "rows", partitioning)
    wards = [*EDGE_CASE_VALUES, "a+b", "[a]*", "a:b", "no\xa0break"]
    table.append(make_df(spark, SCHEMA, [(1, ward) for ward in wards]))
    unaffected_files = data_files(table)
    table.append(
        make_df(spark, SCHEMA, [(number, ward) for ward in wards for number in (2, 3)])
    )

    changes.upsert(table, make_df(spark, SCHEMA, [(2, "new")]), ["number"])
    assert read_table_rows(table) == sort_rows(
        [(2, "new"), *((number, ward) for ward in wards for number in (1, 3))]
    )
    changes.delete_where(table, col("number") > 1)
    assert read_table_rows(table) == sort_rows((1, ward) for ward in wards)
    assert {
        name
        for name in data_files(table)
        if pq.read_metadata(Path(table.path, name)).num_rows
    } == unaffected_files


def test_read_files_opens_only_selected_files(spark, table):
    (other_file,) = (name for name in data_files(table) if name.startswith("ward=a/"))
    table.append(make_df(spark, SCHEMA, [(5, "a")]))
    selected_files = table.files_of(
        changes.read_matching_rows(
            table, make_df(spark, "number int", [(5,)]), located=True
        )
    )
    # Deliberately corrupt the unselected file so that opening it would fail.
    Path(table.path, other_file).write_bytes(b"not a Parquet file")
    assert collect_sorted_rows(table.read_files(selected_files), "number", "ward") == [
        (5, "a")
    ]


@pytest.mark.parametrize(
    "step",
    [
        (files, "move_files"),
        (CatalogEntry, "empty_partitions"),
        (Staging, "advance"),
        (files, "move_data"),
    ],
)
def test_crash_recovery_preserves_unchanged_files(spark, table, monkeypatch, step):
    rows_before = read_table_rows(table)
    files_before = data_files(table)
    table.append(make_df(spark, SCHEMA, [(5, "a"), (5, None)]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*step, stop)
        changes.delete_where(table, col("number") == 5)
    table.recover()
    assert (read_table_rows(table), data_files(table)) == (rows_before, files_before)


def test_replace_files_rejects_missing_files(spark, table):
    files_before = data_files(table)
    with pytest.raises(TableConflictError, match="no longer holds"):
        table.replace_files(
            make_df(spark, SCHEMA, [(1, "a")]), {"ward=a/earlier.parquet": ("a",)}
        )
    assert data_files(table) == files_before


def test_rewriting_all_known_partitions_preserves_externally_added_partition(
    spark, table
):
    make_df(spark, SCHEMA, [(5, "c")]).write.parquet(
        table.path, mode="append", partitionBy="ward"
    )
    changes.delete_where(table, col("number").isin(1, 3, 4))
    assert read_table_rows(table) == [(2, "a"), (5, "c")]


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = {
        name for name in data_files(table) if name.startswith("ward=a/")
    }
    for _ in range(2):
        changes.upsert(table, make_df(spark, SCHEMA, [(3, None), (5, "c")]), ["number"])
        assert read_table_rows(table) == [
            (1, "a"),
            (2, "a"),
            (3, None),
            (4, None),
            (5, "c"),
        ]
    assert unaffected_files <= data_files(table)
    assert table.partitions() == {("a",), ("c",), (None,)}


def test_synchronize_sets_audit_columns_only_on_changed_rows(spark, lake):
    table = lake.table("area", "rows")
    scope_df = make_df(spark, "ward string", [("a",)])
    for version, source_rows in enumerate(
        ([(1, "a"), (2, "a"), (9, "b")], [(1, "a"), (3, "a")]), 1
    ):
        changes.synchronize(
            table,
            scope_df,
            make_df(spark, SCHEMA, source_rows),
            ["number"],
            {"at": lit(version)},
        )
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (3, "a", 2), (9, "b", 1)]


def test_compaction_merges_small_files_and_skips_already_compact_partitions(
    spark, table
):
    table.append(make_df(spark, SCHEMA, [(1, "a"), (5, None)]))
    rows_before = read_table_rows(table)
    unaffected_files = {
        name for name in data_files(table) if name.startswith("ward=b/")
    }
    layout.compact(table)
    assert read_table_rows(table) == rows_before
    assert len(data_files(table)) == 3
    assert unaffected_files <= data_files(table)


def test_compaction_splits_large_partition_into_files_near_target_size(spark, lake):
    table = lake.table("area", "rows", BY_WARD)
    for batch in range(6):
        table.append(
            spark.range(2000).select(
                F.hash("id", lit(batch)).alias("number"), lit("a").alias("ward")
            )
        )
    size_bytes = layout.get_file_statistics(table).first().bytes
    layout.compact(table, target_file_bytes=size_bytes // 3 + 1)
    assert len(data_files(table)) == 3
    assert table.read().count() == 12_000

    table.append(make_df(spark, SCHEMA, [(1, "a")]))
    files_before = data_files(table)
    layout.compact(table, target_file_bytes=size_bytes // 3 + 1000)
    assert data_files(table) == files_before


@pytest.mark.parametrize(
    "partitioning", [Partitioning(), BY_WARD], ids=["flat", "partitioned"]
)
def test_compaction_merges_small_files_and_skips_file_at_target_size(
    spark, lake, partitioning
):
    table = lake.table("area", "rows", partitioning)
    table.append(
        spark.range(5000).select(F.hash("id").alias("number"), lit("a").alias("ward"))
    )
    large_files = data_files(table)
    target_bytes = layout.get_file_statistics(table).first().bytes
    for number in range(3):
        table.append(make_df(spark, SCHEMA, [(number, "a")]))
    rows_before = read_table_rows(table)
    layout.compact(table, target_bytes)
    assert read_table_rows(table) == rows_before
    assert large_files < data_files(table)
    assert len(data_files(table)) == 2


def test_compaction_report_matches_source_data(spark, odd_data):
    report = layout_compact(spark, odd_data).collect()
    by_hospital = spark.read.parquet(f"{odd_data}/patient_raw.parquet").groupBy(
        "hospital_id"
    )
    expected = by_hospital.agg(
        count("*"), count_distinct("record_id"), F.max("ingestion_timestamp")
    ).collect()
    assert sort_rows(tuple(row)[:4] for row in report) == sort_rows(
        map(tuple, expected)
    )
    assert all(1 == row.files_after < row.files_before for row in report)


def test_clustering_enables_data_skipping_on_either_column(spark, lake):
    table = lake.table("area", "grid")
    grid_df = spark.range(64 * 64).select(
        (col("id") % 64).alias("x"), format_string("%02d", expr("id div 64"))
    )
    table.overwrite(
        grid_df.toDF("x", "y").union(
            make_df(spark, "x bigint, y string", [(None, None)])
        )
    )
    rows_before = collect_sorted_rows(table.read())
    layout.cluster(table, ["x", "y"], min_files=36)

    assert collect_sorted_rows(table.read()) == rows_before
    row_groups = [
        pq.read_metadata(Path(table.path, name)).row_group(0)
        for name in data_files(table)
    ]
    for column_index, filter_value in enumerate([20, "20"]):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            sum(stats.min <= filter_value <= stats.max for stats in column_stats)
            < len(row_groups) / 2
        )


def test_clustering_rejects_partition_column(table):
    with pytest.raises(ValueError, match="partition column"):
        layout.cluster(table, ["ward", "number"])


def test_scratch_is_created_under_checkpoint_dir_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        scratch_dir = Path(scratch.path.removeprefix("file:"))
        assert scratch.save(spark.range(3)).count() == 3
        assert scratch_dir.parent == Path(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not scratch_dir.exists()
    assert scratch_dir.parent.exists()


def test_checkpoint_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
