"""Streaming jobs stopped and restarted between file arrivals end like the batch jobs."""

import tempfile

from pyspark.sql import functions as F

from tradewind.operators import gold, silver
from tradewind.schemas import SOURCE_TABLES
from tradewind.sources import load_sources, read_source
from tradewind.streaming import ingest, marts


def _arrive(spark, root, names, incoming, wave, waves=2):
    for name in names:
        df = read_source(spark, root, name)
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(waves)) == wave).write.mode("append").parquet(incoming[name])


def test_bronze_stream_restarts_without_loss_or_doubling(spark, data_root):
    root = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="tradewind-stream-")
    incoming = {n: f"{work}/in/{n}" for n in SOURCE_TABLES}
    for wave in range(2):
        _arrive(spark, root, SOURCE_TABLES, incoming, wave)
        ingest.ingest_available(spark, incoming, f"{work}/t", f"{work}/cp")
    ingest.ingest_available(spark, incoming, f"{work}/t", f"{work}/cp")
    got = {r.table_name: r.n_rows for r in ingest.streamed_counts(spark, f"{work}/t", SOURCE_TABLES).collect()}
    want = {n: read_source(spark, root, n).count() for n in SOURCE_TABLES}
    assert got == want


def test_streamed_revenue_mart_equals_batch(spark, data_root):
    root = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="tradewind-stream-")
    facts = ("order_headers", "order_items", "order_payments")
    incoming = {n: f"{work}/in/{n}" for n in facts}
    dims = load_sources(spark, root, ("customers", "products", "sellers", "category_translation"))
    for wave in range(2):
        _arrive(spark, root, facts, incoming, wave)
        marts.maintain_revenue_metrics(spark, incoming, dims, f"{work}/t", f"{work}/cp").awaitTermination()
    got = marts.read_revenue_metrics(spark, f"{work}/t")
    want = gold.revenue_metrics(silver.enrich_orders_from(load_sources(spark, root)))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_streamed_daily_orders_equal_batch(spark, data_root):
    root = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="tradewind-stream-")
    facts = ("order_headers", "order_items")
    incoming = {n: f"{work}/in/{n}" for n in facts}
    for wave in range(2):
        _arrive(spark, root, facts, incoming, wave)
        marts.maintain_daily_orders(spark, incoming, f"{work}/t", f"{work}/cp").awaitTermination()
    got = marts.read_daily_orders(spark, f"{work}/t")
    want = marts.daily_orders(read_source(spark, root, "order_headers"), read_source(spark, root, "order_items"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_lines_before_their_order_and_a_late_header_copy(spark, tmp_path):
    from tests.fixtures import five_orders, frame, money, ts

    # Made-up arrivals: o9's lines come first, then its header, then a copy of the header.
    work = str(tmp_path)
    facts = ("order_headers", "order_items", "order_payments")
    incoming = {n: f"{work}/in/{n}" for n in facts}
    dims = {k: v for k, v in five_orders(spark).items()
            if k in ("customers", "products", "sellers", "category_translation")}
    header = ("o9", "c1", "delivered", ts("2018-05-02 10:00:00"), ts("2018-05-04 10:00:00"),
              ts("2018-05-10 00:00:00"))
    arrivals = [
        {"order_items": [("o9", "p1", "s1", money("10.00"), money("1.00")),
                         ("o9", "p2", "s2", money("20.00"), money("2.00"))],
         "order_payments": [("o9", 1, "boleto", 1, money("33.00"))]},
        {"order_headers": [header]},
        {"order_headers": [header]},
    ]
    for wave in arrivals:
        for name in facts:
            frame(spark, name, wave.get(name, [])).write.mode("append").parquet(incoming[name])
        marts.maintain_revenue_metrics(spark, incoming, dims, f"{work}/t", f"{work}/cp").awaitTermination()
    got = sorted(marts.read_revenue_metrics(spark, f"{work}/t").collect())
    all_rows = {n: frame(spark, n, [r for w in arrivals for r in w.get(n, [])]) for n in facts}
    want = gold.revenue_metrics(silver.enrich_orders_from({**all_rows, **dims}))
    assert got == sorted(want.select(*marts.read_revenue_metrics(spark, f"{work}/t").columns).collect())
    assert sum(r.total_revenue for r in got) == 2 * (11 + 22)
