"""Chances of late deliveries."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import five_orders
from tradewind.operators import lateness
from tradewind.sources import load_sources

CUT = "2023-03-01"


def _stored(features, folder):
    features.write.parquet(str(folder))
    return features.sparkSession.read.parquet(str(folder))


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_sources(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def chances(tables, tmp_path_factory):
    features = _stored(lateness.purchase_features(tables), tmp_path_factory.mktemp("lateness") / "features")
    return lateness.late_delivery_chances(features, CUT).cache()


def test_held_out_orders_are_ranked_and_calibrated(chances, tables):
    headers = tables["order_headers"].where(
        "order_status = 'delivered' and order_delivered_customer_date is not null and order_estimated_delivery_date is not null")
    known = headers.select("order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    rows = chances.where("held_out").join(known.distinct(), "order_id").collect()
    late, timely = ([r.p_late for r in rows if r.late == side] for side in (True, False))
    above = sum((a > b) + (a == b) / 2 for a in late for b in timely)
    assert len(late) >= 50 and above / (len(late) * len(timely)) > 0.78
    assert abs(sum(r.p_late for r in rows) / len(rows) - len(late) / len(rows)) < 0.03


def test_every_order_with_a_purchase_time_has_one_chance(chances, tables):
    placed = tables["order_headers"].where("order_purchase_timestamp is not null").select("order_id").distinct().count()
    figures = chances.agg(F.count("p_late"), F.count_distinct("order_id"), F.min("p_late"), F.max("p_late")).first()
    assert figures[0] == figures[1] == placed and 0 <= figures[2] < figures[3] <= 1


def test_later_events_change_no_chance(chances, tables, tmp_path):
    later = F.col("order_purchase_timestamp") >= F.lit(CUT).cast("timestamp_ntz")
    headers = tables["order_headers"].withColumns({
        "order_status": F.when(later, "shipped").otherwise(F.col("order_status")),
        "order_delivered_customer_date": F.when(~later, F.col("order_delivered_customer_date"))})
    features = _stored(lateness.purchase_features({**tables, "order_headers": headers}), tmp_path / "features")
    changed = lateness.late_delivery_chances(features, CUT)
    assert changed.exceptAll(chances).isEmpty()


def test_orders_that_teach_nothing_give_one_share(spark):
    features = lateness.purchase_features(five_orders(spark)).cache()
    got = {r.order_id: r.p_late for r in lateness.late_delivery_chances(features, "2018-02-01").collect()}
    assert got == {f"o{k}": pytest.approx(1 / 3) for k in range(1, 6)}
