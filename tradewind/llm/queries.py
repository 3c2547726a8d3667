"""The corpus operators as queries over a folder of Parquet tables.

``root`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings``.
Classifiers and the language model learn from some documents, told by a checksum of
their id, so that every result can be judged on those held out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import (contamination, hash_forest, hidden_markov, language_id, near_dedup, quality_rules,
                           source_mix, token_counts, token_files, toxicity)
from tradewind.session import new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(folds: int, fold: int) -> str:
    return f"crc32(cast(doc_id as string)) % {folds} = {fold}"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_model(spark: SparkSession, root: str) -> toxicity.RecurrentScorer:
    """The toxicity network, taught by labelled documents outside the held-out fifth."""
    labels = _table(spark, root, "labels").select("doc_id", "toxic").where(f"not ({_held_out(5, 0)})")
    return toxicity.fit_toxicity(_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = _table(spark, root, "documents").selectExpr("doc_id", f"{_held_out(5, 0)} as held_out", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, root)).select("doc_id", "held_out", "score", "predicted")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under the hidden Markov model and under word counts."""
    return hidden_markov.score_texts(spark, _table(spark, root, "documents"), _held_out(7, 2))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return contamination.contaminations(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates at a similarity of 0.85."""
    return near_dedup.near_duplicates(spark, _table(spark, root, "documents"), 0.85)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.token_counts(docs, _tokenizer("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, root, "documents").selectExpr("doc_id", f"{_held_out(4, 2)} as held_out", "text", "lang")
    model = language_id.fit_languages(docs.where("not held_out"))
    return language_id.predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, root, "embeddings")
    return hash_forest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated so that a source's share follows the square root of its size."""
    return source_mix.mix_sources(_table(spark, root, "documents"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to sequence files and describe them as read back."""
    folder = new_work_dir(spark, "token-files")
    index = token_files.write_token_files(
        spark, _table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), folder)
    return token_files.token_file_digest(index, folder)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the newest policy."""
    judged = quality_rules.apply_policy(quality_rules.quality_ledger(_table(spark, root, "documents")))
    base = quality_rules.rule_mask(quality_rules.BASE_RULES)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(base) != 0).alias("base_failed"), "kept", "failures")
