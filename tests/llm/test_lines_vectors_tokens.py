"""Lines, vectors, language-model scores and token files against plain versions."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tradewind.llm import hash_forest, hidden_markov, token_files
from tradewind.session import new_work_dir


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(line: str, edits: int, draw: random.Random) -> str:
    chars = list(line)
    for _ in range(edits):
        at = draw.randrange(len(chars) + 1)
        chars[at:at + draw.randint(0, 1)] = draw.choice(["", "q", "é"])
    return "".join(chars)


def test_vector_search_recall_ties_and_unusable_vectors(spark):
    points = np.random.default_rng(3).standard_normal((1500, 16)) * np.linspace(0.5, 2, 1500)[:, None]
    rows = [(k, v.tolist()) for k, v in enumerate(points)] + [(1500 + k, points[40].tolist()) for k in range(30)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = hash_forest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20).collect()
    all_points = np.array([v for _, v in rows[:1530]])
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 1530, 20))
    hits = 0
    for query, answers in found.items():
        scores = (all_points * all_points[query]).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(1530), -scores)) if k != query][:20]
        hits += len(set(order) & {v for _, v, _ in answers})
        assert [rank for rank, _, _ in sorted(answers)] == list(range(1, 21))
        assert all(abs(scores[v] - s) < 1e-9 for _, v, s in answers)
    assert hits / (20 * len(found)) >= 0.9
    assert hash_forest.nearest_vectors(vectors.where("false"), vectors, 20).count() == 0


@pytest.mark.parametrize("size", [1, 15, 21, 25, 30])
def test_small_tables_give_every_query_all_its_neighbours(size):
    for seed in range(20):
        points = np.random.default_rng(seed).standard_normal((size, 8))
        forest = hash_forest.HashForest(np.arange(size), points, float(np.linalg.norm(points, axis=1).max()))
        assert all(len(rows) >= min(21, size) for rows in forest.search(points, 21))


def test_forward_recursion_sums_over_all_state_paths():
    draw = np.random.default_rng(2)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(draw.random(shape))
    n = hidden_markov.STATES
    model = hidden_markov.HiddenMarkov(share(n), share(n, n), share(n, 5).T)
    words = np.array([1, 4, 0, 2])
    total = sum(
        model.start[a] * model.emits[1, a] * model.moves[a, b] * model.emits[4, b] * model.moves[b, c] * model.emits[0, c]
        * model.moves[c] @ model.emits[2] for a in range(n) for b in range(n) for c in range(n))
    got = model.log10(np.append(words, words[:1]), np.array([0, 4, 5]))
    assert got[0] == pytest.approx(math.log10(total)) and got[1] == pytest.approx(math.log10(model.start @ model.emits[1]))
    likelihoods = []
    unigram = np.full(5, 0.2)
    for _ in range(5):
        likelihoods.append(model.log10(words, np.array([0, 4]))[0])
        model = model.updated(model.expected(np.tile(words, 500), np.arange(0, 2001, 4)), unigram)
    assert likelihoods == sorted(likelihoods)


def test_language_model_counts_with_near_and_far_words(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "NEAR_WORDS", 20)
    monkeypatch.setattr(hidden_markov, "SYMBOLS", 8)
    draw = random.Random(1)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(draw.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " \n", "W1 w1", "x " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = hidden_markov.score_texts(spark, docs, "doc_id % 5 = 0").collect()
    tokens = {k: (t or "").lower().split() + [""] for k, t in enumerate(texts)}
    counts = Counter(w for k, t in tokens.items() if k % 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert r.score < 0
    assert hidden_markov.score_texts(spark, docs.where("false"), "true").count() == 0


def test_token_files_give_back_every_id(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {5: "Hello there, it's 12½ o'clock \n\n  now", 2: None, 9: "", 7: "a <|endoftext|> b", 1: "été " * 3000, 3: " x　y "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    folder = new_work_dir(spark, "token-test")
    index = token_files.write_token_files(spark, docs, path, folder, length=64)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_files.token_file_digest(index, folder).collect()}
    for doc_id in sorted(texts):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        r = got[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = index.where("doc_id = 1").first()
    ids, mask = token_files.TokenFile(folder, first.file).sequence(0)
    assert len(ids) == len(mask) == 64 and mask.all()
    assert token_files.token_file_digest(
        token_files.write_token_files(spark, docs.where("false"), path, f"{folder}-none"), f"{folder}-none").count() == 0


def test_a_stop_after_a_known_word_needs_no_new_encoding(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        encoder = token_files.WordEncoder(source.read())
    encoder.encode(["so hello there, it's été"])
    encoded, ids_of = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: encoded.extend(texts) or ids_of(texts))
    text = "so hello, there it's, été."
    assert encoder.encode([text]) == ids_of([text])
    assert [t for t in encoded if t] == ["so"]


def test_training_files_hold_the_mix_in_random_order(spark):
    rows = [(k, f"text {k}", "small" if k < 10 else "large") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    written = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    ids = [r.doc_id for r in written]
    assert Counter(ids) == Counter(r.doc_id for r in mixed.collect())
    copies = sum(n - 1 for n in Counter(ids).values())
    assert copies > 40 and sum(a == b for a, b in zip(ids, ids[1:])) < copies / 10
    assert 0.4 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.6
