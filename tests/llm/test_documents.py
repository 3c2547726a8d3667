"""Document operators against brute force, on small texts made up for the tests."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.llm import contamination, language_id, near_dedup, source_mix, token_counts, toxicity
from tradewind.llm.components import connected_components
from tradewind.session import new_work_dir

WORDS = [f"w{k}" for k in range(400)]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars string, score string"


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(base: str, edits: int, seed: int) -> str:
    words, draw = base.split(), random.Random(seed)
    for k in range(edits):
        words[draw.randrange(len(words))] = f"x{seed}-{k}"
    return " ".join(words)


def documents(spark, texts):
    """Texts with ids from 0, and columns whose names clash with those of results."""
    rows = [(k, t, "a" if k % 3 else None, "en", None, "own") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = text(1, 150)
    texts = [None, "", " \n\t ", "one two", "ONE  two", text(2, 40_000), base, base.upper(), text(3, 60)]
    texts += [edited(base, k % 6, k) for k in range(120)]
    return texts + [text(k, 30) for k in range(40, 60)]


def shingles(value):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (value or "").encode().lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(sets, percent):
    parent = list(range(len(sets)))

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return [top(k) for k in range(len(sets))]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, odd_texts, percent):
    got = near_dedup.near_duplicates(spark, documents(spark, odd_texts), percent / 100).collect()
    sets = [shingles(t) for t in odd_texts]
    want = components(sets, percent)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (k, len(sets[k]), want[k], want[k] == k) for k in range(len(sets))]


def test_near_duplicates_of_repeated_rows_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = near_dedup.near_duplicates(spark, rows)
    assert got.where("component_id = 1").count() == 4 and got.where("kept").count() == 3
    assert near_dedup.keep_one_per_group(spark, rows).count() == 2
    assert near_dedup.near_duplicates(spark, rows.where("false")).count() == 0


def test_sketch_coordinates_all_fill_and_estimate_similarity():
    draw = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    sketches = near_dedup.similarity_sketches([draw[:2000], draw[500:2500], draw[:1]])
    assert (sketches != np.iinfo(np.uint64).max).all()
    assert abs((sketches[0] == sketches[1]).mean() - 1500 / 2500) < 0.15


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2)]
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long"), new_work_dir(spark, "test"))
    assert {r.id: r.component for r in got.collect()} == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)}


def test_contaminations_equal_brute_force(spark, odd_texts):
    items = [(k, text(900 + k, n)) for k, n in enumerate((5, 12, 40, 80))]
    items += [(9, "not there"), (8, None), (7, " "), (6, "w7 w8"), (6, "One\tTWO"), (5, "x3-0"), (4, "w1 w2 w3 w4"), (10, "x3-0")]
    texts = odd_texts + ["w1  w2 W3 w4", "w1 w2 w3", "w0 w1 w2 w3 w4 w5 w6"] + [f"{text(5, 3000)} {edited(t, k, k)} {text(6, 500)}" for k, (_, t) in enumerate(items[:4])]
    found = contamination.contaminations(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    want = set()
    for item, value in items[:4]:
        own = shingles(value)
        want |= {(k, item) for k, t in enumerate(texts) if 5 * len(own & shingles(t)) >= 4 * len(own)}
    for item, value in items[4:]:
        own = (value or "").lower().split()
        for k, t in enumerate(texts):
            words = (t or "").lower().split()
            if own and any(words[at:at + len(own)] == own for at in range(len(words))):
                want.add((k, item))
    assert {item for _, item in want} >= {0, 4, 5, 6, 10} and {(r.doc_id, r.item_id) for r in found.collect()} == want
    clean = contamination.without_contaminated(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert clean.count() == len(texts) - len({doc for doc, _ in want})
    assert contamination.contaminations(documents(spark, texts), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_mix_reaches_target_weights_and_repeats_exactly(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.expr("case when id < 5000 then 'big' when id < 5990 then 'small' end").alias("source"))
    weights = {"big": 0.25, "small": 0.75}
    mixed = source_mix.mix_sources(docs, weights, total=8000)
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(sizes) == {"big", "small"} and abs(sizes["big"] - 2000) < 200 and abs(sizes["small"] - 6000) < 350
    again = source_mix.mix_sources(docs.repartition(7), weights, total=8000)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    assert source_mix.mix_sources(docs.where("false")).isEmpty()
    assert source_mix.mix_sources(docs).where("source is null").count() > 0
    own = docs.withColumns({name: F.lit("own") for name in ("mix_parts", "mix_order", "mix_count", "mix_salt")})
    twice = source_mix.mix_sources(source_mix.mix_sources(own))
    assert twice.columns == [*own.columns, "mix_rate", "mix_copy"] and twice.where("mix_parts = 'own'").count() > 4000
    large = source_mix.mix_sources(docs.where("doc_id < 20"), total=20 * 300).groupBy("doc_id").count()
    assert large.count() == 20 and 250 < large.agg(F.avg("count")).first()[0] < 350


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "kalo mira tuna sopi", "bb": "schwer grund pflicht ober"}
    rows = [(k, " ".join(random.Random(k).choices(kinds[lang].split(), k=20)), lang)
            for k, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 40"))
    got = language_id.predict_languages(docs.where("doc_id >= 40"), model)
    assert got.where("lang = lang_pred").count() == 20
    own = language_id.predict_languages(docs.selectExpr("text", "'own' as predicted", "'old' as score"), model)
    assert own.columns == ["text", "predicted", "lang_pred", "score"] and own.where("predicted = 'own' and score > 0").count() == 60
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("Ж",)], "text string")
    assert [r.lang_pred for r in language_id.predict_languages(odd, model).collect()][:3] == ["und"] * 3
    assert language_id.fit_languages(docs.where("false")) is None
    assert language_id.predict_languages(docs.limit(1), None).first().lang_pred == "und"


def test_toxicity_finds_planted_words_in_held_out_texts():
    # Made-up words stand in for insults.
    bad = ["grobal", "snirk", "vuddle"]
    texts, labels = [], []
    for k in range(400):
        words = text(k, 40 + k % 200).split()
        if k % 3 == 0:
            for word in random.Random(k).sample(bad, 2):
                words.insert(random.Random(k).randrange(len(words)), word)
        texts.append(" ".join(words))
        labels.append(int(k % 3 == 0))
    net = toxicity.train(texts[:300], np.array(labels[:300]))
    import pyarrow as pa
    scores = net.score(pa.array(texts[300:] + [None, "", text(9, 30_000)]))
    assert ((scores[:100] >= 0.5) == np.array(labels[300:])).mean() > 0.9
    assert scores[100] == scores[101] and ((scores >= 0) & (scores <= 1)).all()


def test_token_counts_equal_plain_dynamic_programming(tmp_path):
    import pyarrow as pa
    scores = {bytes([b]): -20.0 for b in range(256)} | {b"\x01": -3.0, b"\x01ab": -4.0, b"abc": -5.0, b"c": -2.0,
                                                        "é".encode(): -3.0, b"ab": -3.5, b"a": -4.0, b"b": -4.0}
    trie = token_counts.PieceTrie(scores)

    def plain(word):
        marked = b"\x01" + word
        best = [(0.0, 0)]
        for end in range(1, len(marked) + 1):
            options = [(best[k][0] + scores[marked[k:end]], -best[k][1] - 1) for k in range(end) if marked[k:end] in scores]
            score, count = max(options)
            best.append((score, -count))
        return best[-1][1]

    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcéz", k=draw.randint(1, 9))) for _ in range(30)) for _ in range(20)]
    texts += [None, "", " \n ", "a" * 5000]
    got = token_counts.count_text_tokens(trie, pa.array(texts)).tolist()
    assert got == [sum(plain(w) for w in (t or "").encode().split()) for t in texts]


def test_checksum_folds_agree_with_sql(spark):
    rows = spark.range(50).select("id", F.expr("crc32(cast(id as string)) % 7").alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 7 for r in rows)
