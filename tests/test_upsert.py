"""A merge into silver moves about as much as its batch holds."""

from tests.fixtures import five_orders
from tradewind.plans import upsert


def test_whole_tables_are_cut_to_a_batch_without_a_shuffle(spark):
    tables = five_orders(spark)
    batch = tables["order_headers"].where("order_id = 'o1'")
    wanted = [r.customer_id for r in batch.collect()]
    cut = upsert._rows_of(tables["customers"], batch, "customer_id")
    assert "hashpartitioning" not in cut._jdf.queryExecution().executedPlan().toString()
    assert sorted(cut.collect()) == sorted(tables["customers"].where(tables["customers"].customer_id.isin(wanted)).collect())
    assert wanted and cut.count() < tables["customers"].count()
