"""Comparing order exports and carrying the changes into the stored layers."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import five_orders, frame, ts
from tradewind.operators import silver
from tradewind.plans import changes, layers
from tradewind.sources import read_table, write_table


def test_comparison_finds_added_removed_and_changed_orders_only(spark):
    old = frame(spark, "order_headers", [
        ("same", "c", "delivered", None), ("same", "c", "delivered", None), ("gone", "c", "created", None),
        ("moved", "c", "shipped", ts("2020-01-01 00:00:00")), ("known", "c", "shipped", None), ("less", "c", "b", None), ("less", "c", "a", None)])
    new = frame(spark, "order_headers", [
        ("less", "c", "b", None), ("known", "c", "shipped", ts("2020-01-01 00:00:00")), ("moved", "c", "delivered", ts("2020-01-01 00:00:00")),
        ("same", "c", "delivered", None), ("fresh", None, "created", None), ("fresh", None, "created", None)])
    got = {tuple(r) for r in changes.compare_exports(old, new).collect()}
    assert got == {("gone", "removed", "created", None), ("fresh", "added", None, "created"),
                   ("moved", "changed", "shipped", "delivered"), ("known", "changed", "shipped", "shipped"),
                   ("less", "changed", "a", "b")}
    assert changes.compare_exports(new, new).isEmpty()


def _stored(spark, root, tables):
    for name, df in tables.items():
        write_table(df, root, "bronze", name)
    layers.write_silver_table(spark, root, root, "orders_enriched")
    layers.gold_build(spark, root, root)


def _assert_rebuilt(spark, root, tables):
    lines = silver.enrich_orders_from(tables)
    stored = layers.read_orders_enriched(spark, root)
    assert sorted(stored.collect()) == sorted(lines.select(*stored.columns).collect())
    for name, mart in layers.gold_marts(lines).items():
        kept = read_table(spark, root, "gold", name)
        assert sorted(map(str, kept.collect())) == sorted(map(str, mart.select(*kept.columns).collect())), name


def _edited(tables):
    """o1 is gone, o2 turns out canceled, o3 arrives and o4 is delivered after all."""
    headers, status = tables["order_headers"], F.col("order_status")
    return headers.where("order_id <> 'o1'").withColumns({
        "order_status": F.when(F.col("order_id") == "o2", "canceled").when(F.col("order_id") == "o4", "delivered").otherwise(status),
        "order_delivered_customer_date": F.when(F.col("order_id") == "o3", F.lit("2018-03-30 00:00:00").cast("timestamp_ntz"))
        .otherwise(F.col("order_delivered_customer_date"))})


def test_refreshed_layers_equal_a_full_rebuild(spark, tmp_path):
    tables, root = five_orders(spark), str(tmp_path)
    _stored(spark, root, tables)
    export = _edited(tables)
    found = changes.refresh_changed_orders(spark, root, export, tables)
    assert sorted((r.order_id, r.change) for r in found.collect()) == [
        ("o1", "removed"), ("o2", "changed"), ("o3", "changed"), ("o4", "changed")]
    _assert_rebuilt(spark, root, {**tables, "order_headers": export})
    releases = sorted((tmp_path / "gold" / "_releases").iterdir())
    assert changes.refresh_changed_orders(spark, root, export, tables).isEmpty()
    assert sorted((tmp_path / "gold" / "_releases").iterdir()) == releases


@pytest.mark.parametrize("step", ["write_tables", "write_table"])
def test_a_stopped_refresh_is_completed_by_the_next(spark, tmp_path, monkeypatch, step):
    tables, root = five_orders(spark), str(tmp_path)
    _stored(spark, root, tables)
    export = _edited(tables)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(changes, step, stop)
        with pytest.raises(RuntimeError):
            changes.refresh_changed_orders(spark, root, export, tables)
    assert changes.refresh_changed_orders(spark, root, export, tables).count() == 4
    _assert_rebuilt(spark, root, {**tables, "order_headers": export})
