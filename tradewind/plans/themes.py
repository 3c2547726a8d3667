"""What customers praise and complain about in each product category.

All commented reviews of a category are read by a text generator, in a tree of calls:
comments are packed whole into prompts of bounded size, each prompt gets a summary, and
summaries are merged, a bounded number at a time, until one is left. Every level is
stored before the next is built, so the calls of finished levels are never repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.operators import narrative, silver
from tradewind.session import new_work_dir
from tradewind.sources.storage import read_table, write_table

THEMES_TABLE = "review_themes"
PROMPT_CHARS = 20_000
PROMPTS_PER_SLOT = 8
MERGED_SUMMARIES = 10

COMMENTS_TEXT = ("Below are customer reviews of one product category of an online shop, with their scores from 1 to 5. "
                 "Say briefly what these customers praise and what they complain about.")
SUMMARIES_TEXT = ("Below are notes on what customers of one product category praise and complain about, each from other "
                  "reviews. Merge them into one short text.")
_SEPARATOR = "\n---\n"
_PROMPT_KEYS = ("category_key", "part")


def reviews_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct commented reviews, once for each English category among their order's products.

    ``product_category_name_english`` is NULL for products that are missing, unknown or
    without an English category, and for orders without lines.
    """
    categories = items.select("order_id", "product_id").join(
        silver.clean_products(products, translation), "product_id", "left").select(
        "order_id", "product_category_name_english").distinct()
    return silver.clean_reviews(reviews).distinct().join(categories, "order_id", "left")


def _keyed(reviews: DataFrame) -> DataFrame:
    """A text key per category that tells NULL from any name."""
    name = F.col("product_category_name_english")
    return reviews.withColumn("category_key", F.coalesce(F.concat(F.lit("="), name), F.lit("")))


def _comment_prompts(reviews: DataFrame) -> DataFrame:
    """Pack comments into prompts of ``PROMPT_CHARS`` characters, and at most one comment more.

    A large category is first dealt over slots of a few prompts each, so no task or
    window ever holds all of its comments.
    """
    text = F.concat(F.lit("Score "), F.coalesce(F.col("review_score").cast("string"), F.lit("unknown")), F.lit(": "),
                    "review_comment_message")
    notes = reviews.select("category_key", "review_id", "order_id", text.alias("text"))
    slots = notes.groupBy("category_key").agg(
        F.ceil(F.sum(F.length("text")) / (PROMPT_CHARS * PROMPTS_PER_SLOT)).alias("slots"))
    dealt = notes.join(slots, "category_key").withColumn(
        "slot", F.pmod(F.xxhash64("review_id", "order_id", "text"), F.col("slots")))
    before = Window.partitionBy("category_key", "slot").orderBy("review_id", "order_id", "text").rowsBetween(
        Window.unboundedPreceding, -1)
    place = F.floor(F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)) / PROMPT_CHARS)
    part = F.concat_ws("-", F.col("slot").cast("string"), place.cast("string"))
    return _prompts(dealt.withColumn("part", part), COMMENTS_TEXT)


def _summary_prompts(summaries: DataFrame) -> DataFrame:
    """Deal each category's summaries to prompts of ``MERGED_SUMMARIES`` on average."""
    groups = summaries.groupBy("category_key").agg(F.ceil(F.count(F.lit(1)) / MERGED_SUMMARIES).alias("groups"))
    part = F.pmod(F.xxhash64("part"), F.col("groups")).cast("string")
    dealt = summaries.join(groups, "category_key").select("category_key", part.alias("part"), F.col("insights").alias("text"))
    return _prompts(dealt, SUMMARIES_TEXT)


def _prompts(notes: DataFrame, request: str) -> DataFrame:
    texts = F.array_join(F.sort_array(F.collect_list("text")), _SEPARATOR)
    return notes.groupBy(*_PROMPT_KEYS).agg(F.concat(F.lit(request + _SEPARATOR), texts).alias("prompt"))


def review_themes(spark: SparkSession, reviews: DataFrame, complete: Callable[[str, int], str], dest: str,
                  max_tokens: int = 500, parallel_calls: int = 32) -> DataFrame:
    """Summarise the reviews of each category with ``complete(prompt, max_tokens) -> str`` and store the result.

    ``reviews`` comes from :func:`reviews_by_category`. Returns the stored table: per
    category, NULL being one of its own, ``reviews`` (distinct review and order),
    ``avg_review_score`` over them, ``summary`` and ``error``. A category for which any
    call fails gets that call's error and no summary; the others are not affected.
    """
    work = new_work_dir(spark, "review-themes")
    _keyed(reviews).write.parquet(f"{work}/reviews")
    notes = spark.read.parquet(f"{work}/reviews")
    prompts, failed, level = _comment_prompts(notes), None, 0
    while True:
        path = f"{work}/level-{level}"
        narrative.generate_insights(prompts, complete, _PROMPT_KEYS, max_tokens, parallel_calls).drop("prompt").write.parquet(path)
        made = spark.read.parquet(path)
        errors = made.where("error is not null").groupBy("category_key").agg(F.min("error").alias("error"))
        failed = errors if failed is None else failed.unionByName(errors)
        left = made.join(errors, "category_key", "left_anti")
        most = left.groupBy("category_key").count().agg(F.max("count")).first()[0] or 0
        single = left.join(left.groupBy("category_key").count().where("count = 1"), "category_key", "left_semi")
        done = single if level == 0 else done.unionByName(single)
        if most <= 1:
            break
        prompts, level = _summary_prompts(left.join(single, "category_key", "left_anti")), level + 1
    pairs = notes.groupBy("product_category_name_english", "category_key", "review_id", "order_id").agg(
        F.min("review_score").alias("review_score"))
    figures = pairs.groupBy("product_category_name_english", "category_key").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"))
    themes = figures.join(done.select("category_key", F.col("insights").alias("summary")), "category_key", "left").join(
        failed, "category_key", "left").drop("category_key")
    write_table(themes, dest, "gold", THEMES_TABLE)
    return read_table(spark, dest, "gold", THEMES_TABLE)
