"""Cross-parsing against a plain greedy parse, and accuracy on held-out labels."""

from __future__ import annotations

import numpy as np

from kerbside.llm import language


def greedy_phrases(text: str, known: str) -> int:
    """Phrases of a text cut into the longest strings that occur in ``known``."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in known:
            end += 1
        count, at = count + 1, end
    return count


def test_phrase_counts_match_a_plain_parse():
    samples = {"a": ["the cat sat on the mat, the end"], "b": ["le chat est sur la table la la la"]}
    parser = language.CrossParser(samples)
    texts = ["The  CAT, on 7 tables!", "la la la le chat", "zzz é x", "?", "the " * 300]
    symbols = [parser.normalise(t) for t in texts]
    as_text = lambda codes: "".join(map(chr, codes))
    known = [as_text(parser.normalise(samples[lang][0])) for lang in parser.langs]
    want = [[sum(greedy_phrases(as_text(s)[i : i + language.BLOCK], k) for i in range(0, len(s), language.BLOCK)) for k in known] for s in symbols]
    assert parser.phrases(symbols).tolist() == want


def test_texts_without_letters_and_unlearned_languages(spark):
    labelled = [(i, f"{w} {w} text number {i}", lang, "c") for i in range(60) for w, lang in (("north", "xx"), ("süd", "yy"))]
    odd = [(900, None, None, "c"), (901, "", None, "c"), (902, "12 !? 34", "xx", "c"), (903, "süd " * 50_000, None, "c"), (None, "north", None, "c")]
    docs = spark.createDataFrame(labelled + odd, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs).collect()}
    assert [got[i][0] for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "yy", "xx"]
    assert all(0 <= s <= 1 for _, s in got.values())
    unlabelled = docs.withColumn("lang", docs.lang.substr(0, 0)).where("false")
    assert {r.lang_pred for r in language.identify_languages(docs, unlabelled).collect()} == {"und"}
    assert language.identify_languages(unlabelled).count() == 0


def test_accuracy_on_held_out_documents(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    labels = dict(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang").collect())
    rows = [r for r in language.document_languages(spark, source).collect()]
    assert len(rows) == len(labels)
    judged = [r.lang_pred == labels[r.doc_id] for r in rows if r.held_out and labels[r.doc_id]]
    assert len(judged) > 200 and np.mean(judged) > 0.97
