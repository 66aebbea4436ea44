from pathlib import Path

import pytest

from quaymart.sources import storage
from quaymart.sources.catalog import BRONZE, GOLD, SILVER, MissingObjectError, Warehouse
from quaymart.sources.csv_files import read_csv, write_csv
from quaymart.sources.schemas import MissingColumnsError
from quaymart.sources.tables import create_local_dataframe
from tests.comparison import collect_sorted_rows


def test_run_folder_is_under_session_configured_directory(spark):
    base_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or storage.get_shared_folder(spark)
    assert storage.run_folder(spark, "anything").startswith(base_dir.rstrip("/"))


def test_staged_table_is_not_visible_and_does_not_block_writes(spark, warehouse):
    warehouse.stage(GOLD, "numbers", spark.range(1))
    with pytest.raises(MissingObjectError):
        warehouse.table(GOLD, "numbers")
    warehouse.replace_table(GOLD, "numbers", spark.range(2))
    warehouse.stage(GOLD, "numbers", spark.range(3))
    assert warehouse.table(GOLD, "numbers").count() == 2


def test_table_can_be_replaced_from_itself_with_new_schema(spark, warehouse):
    original_df = warehouse.replace_table(GOLD, "numbers", spark.range(3))
    updated_df = warehouse.replace_table(
        GOLD, "numbers", original_df.selectExpr("id * 2 AS twice")
    )
    assert updated_df.columns == ["twice"] and collect_sorted_rows(updated_df) == [
        (0,),
        (2,),
        (4,),
    ]
    assert [folder.rsplit("/", 1)[1] for folder in warehouse.superseded_folders()] == [
        "v000000001"
    ]


def test_session_with_empty_catalog_discovers_tables_and_views(spark, warehouse):
    warehouse.replace_table(BRONZE, "numbers", spark.range(2))
    warehouse.replace_view(
        SILVER, "negated", "SELECT -id AS id FROM {numbers}", {"numbers": BRONZE}
    )
    warehouse.replace_table(BRONZE, "numbers", spark.range(3))
    reopened = Warehouse(spark, warehouse.location, prefix=f"{warehouse.prefix}again_")
    assert reopened.objects() == [
        (BRONZE, "numbers", "table"),
        (SILVER, "negated", "view"),
    ]
    assert collect_sorted_rows(reopened.table(SILVER, "negated")) == [
        (-2,),
        (-1,),
        (0,),
    ]
    assert (
        spark.catalog.getTable(reopened.sql_name(SILVER, "negated")).tableType == "VIEW"
    )


def test_replace_table_preserves_linked_files(spark, warehouse, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    warehouse.link_table(BRONZE, "numbers", str(tmp_path / "given"))
    warehouse.replace_table(
        BRONZE, "numbers", warehouse.table(BRONZE, "numbers").limit(1)
    )
    assert spark.read.parquet(str(tmp_path / "given")).count() == 5


def test_replace_table_rejects_managed_table_not_owned_by_warehouse(spark, warehouse):
    warehouse.create_schemas()
    spark.range(4).write.saveAsTable(warehouse.sql_name(GOLD, "theirs"))
    other_warehouse = Warehouse(spark, f"{warehouse.location}-other", warehouse.prefix)
    with pytest.raises(RuntimeError, match="not an object of this warehouse"):
        other_warehouse.replace_table(GOLD, "theirs", spark.range(1))
    assert spark.table(warehouse.sql_name(GOLD, "theirs")).count() == 4


def test_new_version_reuses_partitions_from_earlier_versions(spark, warehouse):
    schema = "month string, n int"
    warehouse.replace_table(
        GOLD,
        "months",
        create_local_dataframe(spark, [("a", 1), ("b", 2), (None, 3)], schema),
        "month",
    )
    retained_partitions = {
        month: folder
        for month, folder in warehouse.partitions(GOLD, "months").items()
        if month != "b"
    }
    warehouse.commit(
        warehouse.stage(
            GOLD,
            "months",
            create_local_dataframe(spark, [("c", 30)], schema),
            "month",
            retained_partitions,
            note=[1],
        )
    )
    reopened = Warehouse(spark, warehouse.location, prefix=f"{warehouse.prefix}again_")
    assert collect_sorted_rows(reopened.table(GOLD, "months")) == [
        (None, 3),
        ("a", 1),
        ("c", 30),
    ]
    assert reopened.note(GOLD, "months") == [1]
    assert reopened.superseded_folders() == [
        f"{warehouse.location}/gold/months/v000000001/month=b"
    ]


def test_replace_with_same_schema_does_not_drop_table(spark, warehouse, monkeypatch):
    warehouse.replace_table(GOLD, "numbers", spark.range(1))
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    assert warehouse.replace_table(GOLD, "numbers", spark.range(2)).count() == 2
    assert statements and not any("DROP" in statement for statement in statements)


def test_retention_removes_only_versions_from_same_run(spark, warehouse, tmp_path):
    warehouse.replace_table(GOLD, "numbers", spark.range(1))
    reopened = Warehouse(spark, warehouse.location)
    for row_count in range(2, 6):
        reopened.replace_table(GOLD, "numbers", spark.range(row_count))
        reopened.retain(GOLD, "numbers", 2)
    assert sorted(
        int(path.name[1:]) for path in (tmp_path / "warehouse/gold/numbers").iterdir()
    ) == [1, 4, 5]
    assert reopened.table(GOLD, "numbers").count() == 5


def test_warehouse_location_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "team's data é")
    df = create_local_dataframe(spark, [(1, "a")], "n int, month string")
    assert collect_sorted_rows(warehouse.replace_table(GOLD, "plain", df)) == [(1, "a")]
    assert collect_sorted_rows(
        warehouse.replace_table(GOLD, "by_month", df, "month")
    ) == [(1, "a")]
    assert (
        collect_sorted_rows(warehouse.replace_table(GOLD, "plain", df.union(df)))
        == [(1, "a")] * 2
    )
    staged_version = warehouse.stage(
        GOLD, "by_month", df.limit(0), "month", warehouse.partitions(GOLD, "by_month")
    )
    assert collect_sorted_rows(warehouse.commit(staged_version)) == [(1, "a")]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "a,b",
        'say "x"',
        "\ttab\t",
        " pad ",
        "two\r\nlines",
        "\\",
        "#",
        "e\N{COMBINING ACUTE ACCENT}",
        None,
    ]
    rows = [
        (text, index, 0.1 + index * 1e-17 + 1e22 * (index % 2))
        for index, text in enumerate(texts)
    ]
    df = create_local_dataframe(
        spark, [*rows, ("", 99, None)], "text string, n int, x double"
    ).repartition(3)
    path = write_csv(df, str(tmp_path), "values")
    files = list(Path(path).glob("*.csv"))
    assert len(files) == 3 and all(
        file.read_bytes().startswith(b"\xef\xbb\xbftext,n,x\n") for file in files
    )
    assert set(collect_sorted_rows(read_csv(spark, path, df.schema))) == {
        *rows,
        (None, 99, None),
    }


def test_csv_export_overwrites_only_its_own_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_csv(spark.range(9), str(tmp_path), "numbers")
    exported_df = read_csv(spark, write_csv(spark.range(0), str(tmp_path), "numbers"))
    assert (
        exported_df.columns == ["id"]
        and exported_df.isEmpty()
        and (tmp_path / "notes.txt").exists()
    )


def test_read_csv_raises_on_missing_columns(spark, tmp_path):
    required_schema = create_local_dataframe(
        spark, [], "id bigint, market string, quantity int"
    ).schema
    with pytest.raises(MissingColumnsError, match="market, quantity"):
        read_csv(
            spark, write_csv(spark.range(2), str(tmp_path), "numbers"), required_schema
        )
