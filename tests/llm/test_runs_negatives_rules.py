"""Periodic runs, hard negatives and quality rules against plain versions."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tradewind.llm import hard_negatives, periodic_runs, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            stretch = words[start:start + length]
            if j > i and length >= max(24, 3 * q) and all(stretch[r:] != stretch[:-r] for r in range(1, q)):
                found.append((start, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "x " * 23, "x " * 24, " a b a b" * 20, "a\x0bb\x0cc " * 9]
    for _ in range(400):
        words = []
        for _ in range(draw.randint(1, 6)):
            letters = "abcdefghijklmnopqrstuvwxyz"[:draw.choice([1, 2, 3, 26])]
            period = draw.choices(letters, k=draw.choice([1, 2, 5, 8, 15, 16, 17, 20, 32, 33, 40]))
            words += (period * draw.randint(1, 9))[:draw.randint(1, 170)]
        texts.append(draw.choice([" ", "\n\t"]).join(words))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = periodic_runs.periodic_runs(docs)
    figures = {r.doc_id: r for r in periodic_runs.summarize_runs(found).collect()}
    periods = Counter()
    for row in found.collect():
        words = re.findall(WORD, texts[row.doc_id] or "")
        runs = plain_runs(words)
        assert row.n_words == len(words) and [tuple(run) for run in row.runs] == runs
        assert row.collapsed == " ".join(
            w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        own = figures[row.doc_id]
        assert (own.n_runs, own.start, own.length, own.period) == (len(runs), *best)
        periods.update(q > 16 for _, _, q in runs)
    assert periods[True] > 50 and periods[False] > 100
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0


def test_long_repetitive_texts_stay_cheap(spark):
    words = 300_000
    docs = spark.createDataFrame([(1, "x " * words), (2, " ".join(str(k % 90_000) for k in range(words)))],
                                 "doc_id long, text string")
    got = {r.doc_id: [tuple(run) for run in r.runs] for r in periodic_runs.periodic_runs(docs).collect()}
    assert got == {1: [(0, words, 1)], 2: [(0, words, 90_000)]}


def plain_negatives(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> set[tuple]:
    found = set()
    for a in anchors:
        label, own = rows[a]
        scores = {k: int(np.dot(own, v)) for k, (_, v) in rows.items() if k != a}
        order = sorted(scores, key=lambda k: (-scores[k], k))
        for p in [k for k in order if rows[k][0] == label][:5]:
            fits = [k for k in order if rows[k][0] != label and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found |= {(a, p, rank, k, scores[p], scores[k]) for rank, k in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("block_values", [40, 2_000_000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    draw = np.random.default_rng(5)
    centers = draw.standard_normal((6, 8))
    points = centers[draw.integers(0, 6, 400)] + 0.4 * draw.standard_normal((400, 8))
    points[50:80] = points[20]
    labels = draw.integers(0, 3, 400)
    labels[300] = 9
    rows = [(k, v.tolist(), int(label), "x") for k, (v, label) in enumerate(zip(points, labels))]
    odd = [(1000, None, 1), (1020, [float("nan")] * 8, 1), (1040, [None] * 8, 1), (1060, [1.0], 1), (1080, [1.0] * 8, None),
           (1100, [1e300] * 8, 1), (None, [1.0] * 8, 1), (1120, [float("inf")] * 8, 1), (1140, [], 1), (20, points[20].tolist(), int(labels[20]))]
    vectors = spark.createDataFrame(rows + [(*r, "x") for r in odd], "vec_id long, embedding array<double>, label int, rank string")
    got = hard_negatives.hard_negatives(spark, vectors, "vec_id % 20 = 0").collect()
    whole = {k: (label, [int(np.floor(256 * x)) for x in v]) for k, v, label, _ in rows}
    want = plain_negatives(whole, list(range(0, 400, 20)))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100
    for none in ("false", "vec_id = 1000", "vec_id % 20 = 1"):
        assert hard_negatives.hard_negatives(spark, vectors.where(none), "vec_id % 20 = 0").count() == 0


def test_score_bounds_hold_and_skip_distant_rows():
    draw = np.random.default_rng(1)
    parts = (256 * (np.repeat(draw.standard_normal((4, 16)), 100, axis=0) + 0.1 * draw.standard_normal((400, 16)))).astype(int)
    norms = np.linalg.norm(parts, axis=1)
    directions = hard_negatives.reference_directions(parts[::40].astype(float))
    rows = hard_negatives.Rows.__new__(hard_negatives.Rows)
    rows.parts, rows.norms = parts, norms
    rows.angles = np.arccos(np.clip(parts @ directions.T / norms[:, None], -1, 1))
    skipped = 0
    for k in range(0, 400, 7):
        low, high = rows.bounds(np.arange(400), rows, k)
        scores = parts @ parts[k]
        assert (low <= scores).all() and (scores <= high).all()
        skipped += (high < np.sort(scores)[-20]).sum()
    assert skipped > 0.5 * 400 * len(range(0, 400, 7))


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c.isalpha() for c in text), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_equal_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", "\n \n", "a b c d e", "a b c d e a b c d e", "x " * 40, "é😀 #$ 1\x0b2\n\né😀 #$ 1\x0b2\n", "語" * 50]
    for _ in range(200):
        size, sort = draw.randint(1, 80), draw.choice(["ab", "abcdefgh", "abcdefghijklmnopqrstuvwxyz#|7"])
        texts.append("".join(c + draw.choice([" ", " ", "\n", "\t\r"]) for c in draw.choices(sort, k=size)))
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, failures int")
    ledger = quality_rules.quality_ledger(docs)
    for row in ledger.collect():
        assert tuple(row[name] for name in quality_rules.MEASURES) == plain_measures(texts[row.doc_id]), texts[row.doc_id]
        assert bool(row.failures & 1) == (row.n_words < 10)
        assert bool(row.failures & 2) == (100 * row.n_repeat_words > 20 * row.n_words)
    assert quality_rules.quality_ledger(docs.where("false")).count() == 0


def test_policies_and_ablations_read_the_stored_bits(spark):
    few, passages, symbols = (1 << quality_rules.RULES[n].bit for n in ("few_words", "repeated_passages", "many_symbols"))
    rows = [("a", 0)] * 5 + [("a", few)] * 3 + [("a", few | symbols)] * 2 + [("b", symbols)] + [("b", passages | few)] * 4
    ledger = spark.createDataFrame(rows, "source string, failures long")
    assert quality_rules.apply_policy(ledger, 1).where("kept").count() == 6
    assert quality_rules.apply_policy(ledger, 2).where("kept").count() == 5
    got = {r.rule: (r.n_docs, r.n_failed, r.n_failed_alone, r.n_kept) for r in quality_rules.policy_ablation(ledger, 2).collect()}
    assert got["few_words"] == (15, 9, 3, 5) and got["repeated_passages"] == (15, 4, 0, 5) and got["many_symbols"] == (15, 3, 1, 5)
    by_source = {(r.source, r.rule): r.n_failed_alone for r in quality_rules.policy_ablation(ledger, 1, ("source",)).collect()}
    assert by_source == {("a", "few_words"): 5, ("a", "repeated_passages"): 0, ("b", "few_words"): 0, ("b", "repeated_passages"): 0}
    assert len({rule.bit for rule in quality_rules.RULES.values()}) == len(quality_rules.RULES)
