"""What is held out teaches nothing: other labels or texts there leave all other results as they are."""

import random
import zlib

import pytest

from tradewind.llm import queries

KINDS = {"aa": "kalo mira tuna sopi", "bb": "schwer grund pflicht ober"}


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def stored(spark, folder, changed):
    """160 made-up documents, and their labels; ``changed(doc_id)`` tells which get another text, language and label."""
    documents, labels = [], []
    for k in range(160):
        lang = ("aa", "bb")[k % 2]
        text = " ".join(random.Random(k).choices(KINDS[lang].split(), k=12))
        if changed(k):
            lang = "cc"
        documents.append((k, text, lang, "made up"))
        labels.append((k, (k + changed(k)) % 2))
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("query, folds, fold", [(queries.document_languages, 4, 2), (queries.toxicity_scores, 5, 0)])
def test_held_out_labels_are_not_learned(spark, tmp_path, query, folds, fold):
    plain = sorted(query(spark, stored(spark, tmp_path / "plain", lambda k: False)).collect())
    other = sorted(query(spark, stored(spark, tmp_path / "other", lambda k: held_out(k, folds, fold))).collect())
    assert plain == other
    assert {r.doc_id for r in plain if r.held_out} == {k for k in range(160) if held_out(k, folds, fold)}
    taught = sorted(query(spark, stored(spark, tmp_path / "taught", lambda k: not held_out(k, folds, fold))).collect())
    assert plain != taught


def test_held_out_texts_teach_the_language_model_nothing(spark, tmp_path):
    root = stored(spark, tmp_path / "plain", lambda k: False)
    plain = {r.doc_id: r for r in queries.language_model_scores(spark, root).collect()}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = [k for k in range(160) if held_out(k, 7, 2)]
    docs.selectExpr("doc_id", f"if(doc_id in ({', '.join(map(str, out))}), 'new words', text) as text").write.parquet(
        f"{tmp_path}/other/documents.parquet")
    other = {r.doc_id: r for r in queries.language_model_scores(spark, f"{tmp_path}/other").collect()}
    assert {k for k, r in plain.items() if r.held_out} == set(out)
    assert all(r.train_tokens == 13 * (160 - len(out)) for r in other.values())
    assert all(other[k].n_known == 1 for k in out)
    for k in set(plain) - set(out):
        assert other[k].score == pytest.approx(plain[k].score) and other[k].base_score == plain[k].base_score
