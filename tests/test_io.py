"""Reading, normalizing and storing tables."""

import tempfile

import pytest
from pyspark.sql import functions as F
from tradewind.plans import layers
from tradewind.sources import (
     preview, read_table,
    row_counts, storage, write_table, write_tables,
)


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="tradewind-io-")


def test_write_table_replaces_and_round_trips(spark):
    root = _tmp()
    df = spark.createDataFrame([("a", 1), ("a", 1), ("", None)], "k string, v long")
    write_table(df, root, "bronze", "t")
    write_table(df, root, "bronze", "t")
    assert sorted(read_table(spark, root, "bronze", "t").collect()) == sorted(df.collect())


def test_preview_and_row_counts(spark):
    df = spark.range(25).withColumnRenamed("id", "x")
    shown = preview(df, 10).collect()
    assert len(shown) == 10 and len({r.x for r in shown}) == 10
    counts = {r.table_name: r.n_rows for r in row_counts({"a": df, "b": df.limit(3)}).collect()}
    assert counts == {"a": 25, "b": 3}


def test_a_write_stopped_halfway_leaves_the_old_tables(spark, tmp_path, monkeypatch):
    root, old, new = str(tmp_path), spark.range(3), spark.range(5)
    write_tables({"a": old, "b": old}, root, "gold")
    write_table(old, root, "gold", "c")
    broken = new.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_tables({"a": new, "b": broken}, root, "gold")
    count = lambda name: read_table(spark, root, "gold", name).count()
    assert [count(name) for name in "abc"] == [3, 3, 3]
    left = storage.superseded_versions(spark, root, "gold")
    assert len(left) == 2 and all("/_versions/" in folder for folder in left)
    write_tables({"a": new, "b": new}, root, "gold")
    assert [count(name) for name in "abc"] == [5, 5, 3]


def test_inferred_types_follow_the_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "whole,ZIP,gap,real,text,none,big,late,sign\n"
        "1,01042,3,1.5,NA,,9223372036854775807,2020-01-01,+5\n"
        "-2,00001,null,2e3, x ,nan,9223372036854775808,2020-01-02,7\n")
    found = layers.inferred_bronze_ingest(spark, {"t": str(tmp_path / "t.csv")}, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [
        ("t", "whole", "bigint", 2, 0), ("t", "zip", "bigint", 2, 0), ("t", "gap", "double", 2, 1), ("t", "real", "double", 2, 0),
        ("t", "text", "string", 2, 1), ("t", "none", "double", 2, 2), ("t", "big", "double", 2, 0), ("t", "late", "string", 2, 0),
        ("t", "sign", "bigint", 2, 0)]
    stored = read_table(spark, str(tmp_path), "bronze", "t")
    assert dict(stored.dtypes) == {r.column_name: r.data_type for r in found.collect()}
    rows = sorted(tuple(r)[:6] for r in stored.collect())
    assert rows == [(-2, 1, None, 2000.0, " x ", None), (1, 1042, 3.0, 1.5, None, None)]
