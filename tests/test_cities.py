"""City spellings, made up for the tests."""

from pyspark.sql import functions as F

from tests.fixtures import frame, rows
from tradewind.operators import cities


def test_spellings_of_one_city_share_the_most_used_one(spark):
    customers = frame(spark, "customers", [
        ("c1", "São Paulo", "SP"), ("c2", "São Paulo", "SP"), ("c3", " sao  paulo ", "SP"), ("c4", None, "SP"),
        ("c5", "Santos", "SP"), ("c6", "santos", "SP"), ("c7", "SANTOS", "RJ"), ("c8", "", "SP")])
    sellers = frame(spark, "sellers", [("s1", "SAO PAULO", "SP"), ("s2", "Sa\u0303o Paulo", "SP"), ("s3", "Santa", "SP")])
    got = rows(cities.canonical_cities(customers, sellers), "city", "canonical_city", "n_rows")
    assert got == sorted([
        ("São Paulo", "São Paulo", 2), (" sao  paulo ", "São Paulo", 1), ("SAO PAULO", "São Paulo", 1),
        ("Sa\u0303o Paulo", "São Paulo", 1), ("Santos", "santos", 1), ("santos", "santos", 1),
        ("SANTOS", "santos", 1), ("Santa", "Santa", 1), ("", "", 1)])


def test_a_canonical_spelling_stays_as_it_is(spark, data_root):
    source = f"{data_root}/sf0.001"
    customers, sellers = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("customers", "sellers"))
    first = cities.canonical_cities(customers, sellers)
    named = first.select(F.explode(F.expr("array_repeat(canonical_city, int(n_rows))")).alias("customer_city"))
    again = cities.canonical_cities(named, sellers.where("false"))
    assert again.where("city != canonical_city").isEmpty()
    assert first.agg(F.sum("n_rows")).first()[0] == (
        customers.where("customer_city is not null").count() + sellers.where("seller_city is not null").count())
