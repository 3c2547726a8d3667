"""Layer builds, the restartable refresh and the incremental silver merge."""

import tempfile

from pyspark.sql import functions as F

from tests.fixtures import five_orders
from tradewind.operators import silver
from tradewind.plans import jobs, layers, refresh, upsert
from tradewind.sources import read_table


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="tradewind-build-")


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_marts_reconcile_with_silver(spark, data_root):
    dest = _tmp()
    manifest = jobs.manifest_for(f"{data_root}/sf0.001")
    layers.write_bronze(spark, manifest, dest)
    silver_rows = {r.table_name: r for r in layers.silver_build(spark, dest, dest).collect()}
    marts = {r.mart: r for r in layers.gold_build(spark, dest, dest).collect()}
    revenue = silver_rows["orders_enriched"].revenue
    assert {m: r.revenue for m, r in marts.items()} == {m: revenue for m in marts}


def test_refresh_resumes_a_stopped_run_and_reruns_replace(spark, data_root):
    manifest = jobs.manifest_for(f"{data_root}/sf0.001")
    dest = _tmp()
    stopped = refresh.refresh(spark, manifest, dest, until="silver")
    assert refresh.current_run(spark, dest) is None
    resumed = refresh.refresh(spark, manifest, dest)
    assert resumed == stopped
    root = refresh.current_root(spark, dest)
    first = _counts(refresh.run_counts(spark, root))
    assert len(first) == 13
    again = refresh.end_to_end_refresh(spark, manifest, dest)
    assert _counts(again) == first
    assert refresh.current_run(spark, dest) != stopped


def test_refresh_equals_in_memory_result(spark, data_root):
    root = f"{data_root}/sf0.001"
    dest = _tmp()
    refresh.refresh(spark, jobs.manifest_for(root), dest)
    stored = read_table(spark, refresh.current_root(spark, dest), "gold", "revenue_metrics")
    direct = jobs.revenue_mart(spark, root)
    assert sorted(stored.collect()) == sorted(direct.select(*stored.columns).collect())


def test_merge_batches_equals_rebuild_and_replay_is_harmless(spark):
    tables = five_orders(spark)
    dims = {n: tables[n] for n in ("customers", "products", "sellers", "category_translation")}
    root = _tmp()
    months = F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7)
    batches = []
    for m in ("2018-01", "2018-03", "2018-04"):
        part = tables["order_headers"].where(months == m)
        ids = part.select("order_id")
        batches.append({"order_headers": part,
                        "order_items": tables["order_items"].join(ids, "order_id", "left_semi"),
                        "order_payments": tables["order_payments"].join(ids, "order_id", "left_semi")})
    for b in batches + batches[-1:] + batches[:1]:
        upsert.merge_orders(spark, root, b, dims)
    merged = upsert.silver_snapshot(spark, root)
    full = silver.enrich_orders_from(tables).select(*merged.columns)
    assert sorted(merged.collect()) == sorted(full.collect())


def test_merge_replaces_a_changed_order(spark):
    tables = five_orders(spark)
    dims = {n: tables[n] for n in ("customers", "products", "sellers", "category_translation")}
    root = _tmp()
    everything = {n: tables[n] for n in ("order_headers", "order_items", "order_payments")}
    upsert.merge_orders(spark, root, everything, dims)
    changed = tables["order_headers"].where("order_id = 'o1'").withColumn("order_status", F.lit("canceled"))
    upsert.merge_orders(spark, root, {"order_headers": changed,
                                      "order_items": tables["order_items"].where("order_id = 'o1'"),
                                      "order_payments": tables["order_payments"].where("order_id = 'o1'")}, dims)
    ids = sorted(r.order_id for r in upsert.silver_snapshot(spark, root).collect())
    assert ids == ["o2", "o3", "o5"]


def _batch(tables):
    return {name: tables[name] for name in ("order_headers", "order_items", "order_payments")}


def test_merge_after_a_first_batch_without_delivered_orders(spark):
    tables, root = five_orders(spark), tempfile.mkdtemp(prefix="tradewind-merge-")
    canceled = {name: df.where("order_id = 'o4'") for name, df in _batch(tables).items()}
    upsert.merge_orders(spark, root, canceled, tables)
    assert upsert.silver_snapshot(spark, root).count() == 0
    upsert.merge_orders(spark, root, _batch(tables), tables)
    assert upsert.silver_snapshot(spark, root).count() == silver.enrich_orders_from(tables).count()


def test_a_merge_stopped_while_publishing_is_completed_by_the_next(spark, monkeypatch):
    tables, root = five_orders(spark), tempfile.mkdtemp(prefix="tradewind-merge-")
    upsert.merge_orders(spark, root, _batch(tables), tables)

    def stopped(replacement, path, emptied):
        # The month's folder is gone when the merge stops, as in a stopped overwrite.
        replacement.where("false").drop("year_month").write.mode("overwrite").parquet(f"{path}/year_month=2018-03")
        raise RuntimeError("stopped")

    one = {name: df.where("order_id = 'o2'") for name, df in _batch(tables).items()}
    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_publish", stopped)
        try:
            upsert.merge_orders(spark, root, one, tables)
        except RuntimeError:
            pass
    other = {name: df.where("order_id = 'o5'") for name, df in _batch(tables).items()}
    upsert.merge_orders(spark, root, other, tables)
    assert upsert.silver_snapshot(spark, root).count() == silver.enrich_orders_from(tables).count()
