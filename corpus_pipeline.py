"""From raw documents to training files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is stored
before the next stage reads it. ``root`` holds the tables that stages learn from or
compare with. All stages but the last return the columns of ``documents``; the mix adds
``mix_copy``, which tells the copies of a document apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import contamination, near_dedup, queries, source_mix, token_files, toxicity
from tradewind.session import new_work_dir

ORDER_SEED = 29


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, root))
    return scored.where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_per_group(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated to the sources' target weights, in random order."""
    return source_mix.mix_sources(docs).select(*docs.columns, "mix_copy")


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of all documents in random order, each copy at a place of its own, described as read back."""
    folder = new_work_dir(spark, "pipeline-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    order = F.xxhash64(F.lit(ORDER_SEED), "mix_copy", "doc_id", "text")
    index = token_files.write_token_files(spark, docs, tokenizer, folder, order=order)
    return token_files.token_file_digest(index, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    folder = new_work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, root)
        made.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{number}")
    return docs
