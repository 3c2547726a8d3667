"""Review themes: every comment is read whole, in many tasks, and failures stay in their category."""

import re

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.fixtures import frame
from tradewind.plans import themes


def _read_back(prompt: str, max_tokens: int) -> str:
    """A made-up generator that answers with every review number it was given and its own task."""
    if "broken" in prompt:
        raise RuntimeError("no answer")
    task = f"t{TaskContext.get().partitionId()}"
    return " ".join(sorted(set(re.findall(r"<\d+>|\bt\d+\b", prompt)) | {task}))


def _tables(spark, comments: int):
    # Made-up comments, each with a number and an end mark, one far longer than a prompt.
    rows = [(f"r{k}", f"o{k % 50}", 1 + k % 5, f"<{k}> " + "x" * (k % 90), None) for k in range(comments)]
    rows += [("long", "o1", 1, "<9999>" + "y" * 5000 + "<8888>", None), ("r0", "o0", 1, "<0> ", None), ("bad", "sad", 2, "broken", None),
             ("none", "no lines", 3, "<7777>", None), ("silent", "o2", 5, None, None)]
    items = [(f"o{k}", p, "s", None, None) for k in range(50) for p in ("toy", "toy2")] + [("o1", "odd", "s", None, None), ("sad", "soap", "s", None, None)]
    return (frame(spark, "order_reviews", rows), frame(spark, "order_items", items),
            frame(spark, "products", [("toy", "t"), ("toy2", "t"), ("soap", "s"), ("odd", "unknown")]),
            frame(spark, "category_translation", [("t", "toys"), ("s", "soaps")]))


def test_every_comment_reaches_the_generator_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(themes, "PROMPT_CHARS", 300)
    monkeypatch.setattr(themes, "MERGED_SUMMARIES", 3)
    reviews = themes.reviews_by_category(*_tables(spark, 400))
    got = {r.product_category_name_english: r for r in themes.review_themes(spark, reviews, _read_back, str(tmp_path)).collect()}
    assert set(got) == {"toys", "soaps", None}
    toys = got["toys"]
    assert set(re.findall(r"<(\d+)>", toys.summary)) == {str(k) for k in range(400)} | {"9999", "8888"}
    assert len(set(re.findall(r"\bt\d+\b", toys.summary))) > 4
    assert toys.reviews == 401 and abs(toys.avg_review_score - (400 * 3 + 1) / 401) < 1e-9 and toys.error is None
    assert got["soaps"].summary is None and "no answer" in got["soaps"].error
    # o1 holds a product without English category besides its toys.
    odd = [k for k in range(400) if k % 50 == 1]
    assert got[None].reviews == len(odd) + 2 and "<7777>" in got[None].summary


def test_prompts_stay_bounded(spark, monkeypatch):
    monkeypatch.setattr(themes, "PROMPT_CHARS", 300)
    reviews = themes._keyed(themes.reviews_by_category(*_tables(spark, 300))).where("review_id <> 'long'")
    prompts = themes._comment_prompts(reviews)
    assert prompts.agg(F.max(F.length("prompt"))).first()[0] < len(themes.COMMENTS_TEXT) + 300 * 3


def test_no_reviews_give_an_empty_table(spark, tmp_path):
    reviews = themes.reviews_by_category(*_tables(spark, 3)).where("false")
    assert themes.review_themes(spark, reviews, _read_back, str(tmp_path)).count() == 0
