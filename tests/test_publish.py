"""Guarded publishing of the marts."""

import pytest

from tests.fixtures import five_orders
from tradewind.operators import silver
from tradewind.plans import layers, publish
from tradewind.sources import read_table, storage


def test_incomplete_deliveries_leave_the_published_marts(spark, tmp_path, monkeypatch):
    lines, root = silver.enrich_orders_from(five_orders(spark)).cache(), str(tmp_path)
    seen = lambda: {r.mart: (r.n_rows, r.revenue) for r in layers.gold_counts(spark, root).collect()}
    assert publish.publish_marts(spark, lines.where("year_month < '2018-04'"), root)
    first = seen()
    assert not publish.publish_marts(spark, lines.where("order_id <> 'o3'"), root)
    assert not publish.publish_marts(spark, lines.where("year_month > '2018-01'"), root)
    assert seen() == first
    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_marker", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            publish.publish_marts(spark, lines, root)
    assert seen() == first
    assert publish.publish_marts(spark, lines, root) and seen() != first
    for name, mart in layers.gold_marts(lines).items():
        assert sorted(map(str, read_table(spark, root, "gold", name).collect())) == sorted(map(str, mart.collect()))
