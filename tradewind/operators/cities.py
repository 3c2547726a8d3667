"""One spelling per city, so that figures per city are not split by case, accents or stray blanks."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Latin letters that carry marks, and the letter below the marks of each.
MARKED = "".join(c for c in map(chr, [*range(0xDF, 0x250), *range(0x1E00, 0x1F00)])
                 if c.islower() and len(unicodedata.normalize("NFD", c)) > 1)
PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in MARKED)


def clean_spelling(city: Column) -> Column:
    """The spelling without white space at its ends and with one blank for each inner run of it."""
    return F.trim(F.regexp_replace(city, r"(?U)\s+", " "))


def folded(spelling: Column) -> Column:
    """The spelling in lower case and without marks on letters, single characters or combining ones."""
    return F.translate(F.regexp_replace(F.lower(spelling), r"\p{M}+", ""), MARKED, PLAIN)


def canonical_cities(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every distinct city spelling with its rows in both tables and the spelling to use instead.

    Spellings that differ only in case, marks on letters or white space are one
    city. The cleaned spelling with most rows stands for it; among equals the
    last in code point order, which prefers lower case and accented letters.
    Rows are counted per spelling first, so a city holding most rows is small here.
    """
    given = customers.select(F.col("customer_city").alias("city")).unionByName(
        sellers.select(F.col("seller_city").alias("city")))
    counted = given.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"))
    cleaned = counted.withColumn("spelling", clean_spelling(F.col("city")))
    cleaned = cleaned.withColumn("key", folded(F.col("spelling")))
    of_spelling = F.sum("n_rows").over(Window.partitionBy("key", "spelling"))
    best = F.max(F.struct("spelling_rows", "spelling")).over(Window.partitionBy("key"))
    return cleaned.withColumn("spelling_rows", of_spelling).select(
        "city", best["spelling"].alias("canonical_city"), "n_rows")
