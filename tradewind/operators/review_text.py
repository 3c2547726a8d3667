"""Learning from review comments: score prediction and negative-review flags.

Both jobs use only the comment text, folded to lower case and trimmed. Words
are hashed into a sparse vector weighted by inverse document
frequency, and a logistic regression is fitted with Spark ML, whose
gradient steps are distributed aggregates over the training rows.

A fifth of the distinct review ids is held out by a hash of the id, so the
split never looks at scores and every copy of a review lands on the same
side. Every commented review gets a prediction; ``held_out`` marks the rows
the model did not learn from.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5
HASH_FEATURES = 1 << 16
MIN_DOC_FREQ = 2
# Fitting ends at the tolerance; the step limit only guards against a fit that never settles.
TOLERANCE = 1e-5
MAX_ITER = 500


def holdout_flag(review_id: Column) -> Column:
    """True for the fifth of review ids kept out of training, chosen by hash."""
    return F.pmod(F.xxhash64(review_id), F.lit(HOLDOUT_BUCKETS)) == 0


def comment_examples(reviews: DataFrame) -> DataFrame:
    """Distinct (review_id, order_id) rows with normalized text, score and split."""
    return (
        reviews.select("review_id", "order_id", "review_score",
                       F.lower(F.trim(F.col("review_comment_message"))).alias("text"))
        .dropDuplicates(["review_id", "order_id"])
        .withColumn("held_out", holdout_flag(F.col("review_id")))
    )


def _text_features() -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\W+", minTokenLength=1),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DOC_FREQ),
    ]


def _fit(examples: DataFrame, label: Column, family: str):
    train = (
        examples.where(~F.col("held_out") & label.isNotNull())
        .withColumn("label", label.cast("double"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    model = Pipeline(stages=_text_features() + [
        LogisticRegression(featuresCol="features", labelCol="label", family=family,
                           maxIter=MAX_ITER, tol=TOLERANCE, regParam=0.01, elasticNetParam=0.0)
    ]).fit(train)
    train.unpersist()
    return model


def negative_review_detection(reviews: DataFrame) -> DataFrame:
    """Probability that each commented review is negative (score 1 or 2).

    ``reviews`` are the cleaned, commented reviews.
    """
    examples = comment_examples(reviews)
    model = _fit(examples, (F.col("review_score") <= 2), "binomial")
    scored = model.transform(examples)
    return scored.select(
        "review_id", "order_id",
        vector_to_array("probability")[1].alias("p_negative"),
        "held_out",
    )


def review_score_prediction(reviews: DataFrame) -> DataFrame:
    """Predicted score 1 to 5 for each commented review.

    A five-class model gives a probability per score; the prediction is the
    median of that distribution, the choice that minimizes absolute error.
    """
    examples = comment_examples(reviews)
    model = _fit(examples, F.col("review_score"), "multinomial")
    scored = model.transform(examples).withColumn("p", vector_to_array("probability"))
    cumulative = [sum((F.coalesce(F.col("p")[k], F.lit(0.0)) for k in range(1, s + 1)), F.lit(0.0))
                  for s in range(1, 6)]
    median = F.coalesce(*[F.when(c >= 0.5, F.lit(s)) for s, c in enumerate(cumulative, start=1)], F.lit(5))
    return scored.select("review_id", "order_id", median.cast("int").alias("predicted_score"), "held_out")
