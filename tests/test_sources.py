from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from keyflow.sources import publish
from keyflow.sources.publish import (
    Append,
    Publication,
    Upsert,
    cluster_by_key,
    write_table,
)
from keyflow.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from keyflow.sources.tables import MissingColumnError, load, read_table
from tests.support import assert_rows_equal, timestamp_at, create_df

KEY_VALUE_SCHEMA = "key string, value string"


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    old_df = create_df(spark, KEY_VALUE_SCHEMA, ["a1"])
    new_df = create_df(spark, KEY_VALUE_SCHEMA, ["a2"])
    Publication(spark, str(tmp_path)).commit({"left": old_df, "right": old_df}, step=1)
    failing_df = new_df.withColumn("value", F.raise_error("stopped").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        Publication(spark, str(tmp_path)).commit(
            {"left": new_df, "right": failing_df}, step=2
        )

    tables = Publication(spark, str(tmp_path))
    snapshot_df = tables.read("left")
    assert tables.progress == {"step": 1}
    assert_rows_equal(
        tables.commit({"left": new_df, "right": new_df}).read("left"), ["a2"]
    )
    assert_rows_equal(snapshot_df, ["a1"])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Publication(spark, str(tmp_path))
    second_writer = Publication(spark, str(tmp_path))
    first_writer.commit({}, writer=1)
    with pytest.raises(FileExistsError):
        second_writer.commit({}, writer=2)


def test_upserts_are_consistent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "WRITES_BEFORE_MERGE", 2)
    tables = Publication(spark, str(tmp_path)).commit(
        {"pairs": create_df(spark, KEY_VALUE_SCHEMA, ["a0", "b0", "c0"])}
    )
    expected = dict(["a0", "b0", "c0"])
    for rows in (["a1", "b-", "d1"], ["b2", "d-"], ["a-", "x-"], ["a4"]):
        tables.commit(
            {
                "pairs": Upsert(
                    create_df(spark, KEY_VALUE_SCHEMA, rows),
                    ["key"],
                    delete_if=F.col("value") == "-",
                )
            }
        )
        expected |= dict(rows)
        assert_rows_equal(
            read_table(spark, f"{tmp_path}/pairs"),
            [row for row in expected.items() if row[1] != "-"],
        )


def test_appends_compact_without_data_loss_and_reject_schema_mismatch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publish, "WRITES_BEFORE_MERGE", 2)
    df = create_df(spark, KEY_VALUE_SCHEMA, ["a1"])
    tables = Publication(spark, str(tmp_path))
    for count in range(1, 5):
        assert_rows_equal(
            tables.commit({"log": Append(df)}).read("log"), ["a1"] * count
        )
    unused_folders = tables.unused_folders()
    assert len(unused_folders) == 2
    assert not any(
        folder in file
        for folder in unused_folders
        for file in tables.read("log").inputFiles()
    )
    with pytest.raises(ValueError, match="columns"):
        tables.commit({"log": Append(df.drop("value"))})


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "WRITES_BEFORE_MERGE", 2)
    monkeypatch.setattr(publish, "LISTED_KEYS", 3)
    large_df = spark.range(50_000).selectExpr("string(id) AS key", "'0' AS value")
    tables = Publication(spark, str(tmp_path)).commit(
        {"pairs": cluster_by_key(large_df, "key")}
    )
    base_files = set(tables.read("pairs").inputFiles())
    for rows in (["1a", "2-"], ["1b", "xb"], ["3c"], ["x-"], ["4d"]):
        tables.commit(
            {
                "pairs": Upsert(
                    create_df(spark, KEY_VALUE_SCHEMA, rows),
                    ["key"],
                    delete_if=F.col("value") == "-",
                )
            }
        )
    assert base_files < set(tables.read("pairs").inputFiles())
    assert_rows_equal(
        tables.lookup("pairs", create_df(spark, "key string", "125")), ["1b", "50"]
    )
    assert_rows_equal(
        tables.lookup("pairs", create_df(spark, "key string", "123455x")),
        ["1b", "3c", "4d", "50"],
    )


def test_retention_removes_only_superseded_versions_of_the_same_writer(spark, tmp_path):
    df = create_df(spark, KEY_VALUE_SCHEMA, ["a1"])
    other_writer_df = write_table(df, str(tmp_path), "pairs")
    tables = Publication(spark, str(tmp_path), keep_versions=2).commit({"steady": df})
    for _ in range(4):
        tables.commit({"pairs": df})
    assert (
        len(list((tmp_path / "pairs").iterdir()))
        == len(list(tmp_path.glob("_published/*.json")))
        == 3
    )
    for retained_df in (
        other_writer_df,
        tables.read("steady"),
        read_table(spark, f"{tmp_path}/pairs"),
    ):
        assert_rows_equal(retained_df, ["a1"])


@pytest.mark.parametrize("file_format", ["orc", "csv", "json"])
def test_edge_case_values_round_trip_in_each_format(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " 007 ",
        'a,"b"\\',
        "two\nlines",
        "cr\r\nlf\r",
        "null",
        "é😀",
        "#",
    ]
    rows = [
        (None, None, None),
        *[(text, date(1, 1, 1), timestamp_at(0, micros=1)) for text in texts],
    ]
    df = create_df(spark, "code string, day date, ts timestamp", rows)
    assert_rows_equal(
        write_table(df, str(tmp_path), "odd", f"odd_{file_format}", file_format), rows
    )
    tables = Publication(spark, str(tmp_path)).commit({"odd": Append(df)})
    assert all(
        file.endswith(f".{file_format}") for file in tables.read("odd").inputFiles()
    )
    assert_rows_equal(read_table(spark, f"{tmp_path}/odd"), rows * 2)
    with pytest.raises(ValueError, match="another format"):
        write_table(df, str(tmp_path), "odd", f"odd_{file_format}")


def test_catalog_table_points_to_latest_write(spark, tmp_path):
    for rows in (["a1", "b1"], ["a2"]):
        write_table(
            create_df(spark, KEY_VALUE_SCHEMA, rows),
            str(tmp_path / "it's here"),
            "pairs",
            catalog_name="published_pairs",
        )
        assert_rows_equal(read_table(spark, "published_pairs"), rows)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("prices.csv", "SKU,Depot\n00260000001,0042\n"),
        ("prices.json", '{"sku": "00260000001", "depot": "0042"}'),
    ],
)
def test_text_files_keep_leading_zeros(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    source = {"price_data": str(tmp_path / name)}
    assert_rows_equal(
        load(spark, source, "price_data", "depot", "sku"), [("0042", "00260000001")]
    )
    with pytest.raises(MissingColumnError, match="price_date"):
        load(spark, source, "price_data")


def test_csv_distinguishes_empty_string_from_null_wildcard(spark, tmp_path):
    (tmp_path / "rules.csv").write_text('blank,wildcard,quoted\n"",,"a""b"\n')
    assert_rows_equal(
        read_table(spark, str(tmp_path / "rules.csv")), [("", None, 'a"b')]
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    outer_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(spark.range(5))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
