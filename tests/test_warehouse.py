"""Target tables: creation, name-matched appends and redacted JDBC errors."""

import datetime as dt
import os

import pytest

from panelflow.catalog import SeriesCatalog
from panelflow.sources import warehouse


def test_append_matches_columns_by_name(spark, scratch):
    cat = SeriesCatalog.of(["a", "b"])
    target = os.path.join(scratch, "t")
    assert warehouse.create_table(spark, target, cat.panel_schema())
    assert not warehouse.create_table(spark, target, cat.panel_schema())
    rows = spark.createDataFrame([(2.0, 1.0, dt.date(2024, 1, 1), 7)],
                                 "b double, a double, fecha date, panel_id bigint")
    warehouse.append_rows(spark, rows, target)
    got = warehouse.table_scan(spark, target).first()
    assert (got.panel_id, got.a, got.b) == (7, 1.0, 2.0)
    with pytest.raises(ValueError):
        warehouse.append_rows(spark, rows.drop("b"), target)


def test_catalog_tables_are_created_once(spark):
    cat = SeriesCatalog.of(["a"])
    spark.sql("DROP TABLE IF EXISTS panelflow_test_target")
    assert warehouse.create_table(spark, "panelflow_test_target", cat.panel_schema())
    assert not warehouse.create_table(spark, "panelflow_test_target", cat.panel_schema())
    types = [f.dataType.simpleString() for f in spark.table("panelflow_test_target").schema]
    assert types == ["bigint", "date", "double"]
    spark.sql("DROP TABLE panelflow_test_target")


def test_jdbc_errors_never_show_credentials():
    # Made-up credentials for the test.
    props = {"user": "loader", "password": "s3cr3t-made-up"}
    text = "login failed for jdbc:postgresql://h/db?password=s3cr3t-made-up user loader"
    clean = warehouse._redact(text, warehouse._secrets(props) + ["jdbc:postgresql://h/db"])
    assert "s3cr3t-made-up" not in clean


def test_wrong_types_are_refused_and_empty_folders_become_tables(spark, scratch):
    target = os.path.join(scratch, "empty")
    os.makedirs(target)
    assert warehouse.create_table(spark, target, spark.createDataFrame([], "a long").schema)
    with pytest.raises(ValueError, match="types"):
        warehouse.append_rows(spark, spark.createDataFrame([("1",)], "a string"), target)
    assert warehouse.table_scan(spark, target).count() == 0


def test_shuffle_partitions_are_left_alone_unless_given(spark):
    from panelflow.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "400")
        assert build_session(None).conf.get("spark.sql.shuffle.partitions") == "400"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
