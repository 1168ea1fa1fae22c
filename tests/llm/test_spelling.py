"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from kerbside.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    """word: (form, root, n, n_near, form_n)."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(rows) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


def test_groups_match_a_comparison_of_all_words(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 11))) for _ in range(900)}
    words |= {"a" * n for n in range(6, 30)} | {"ab" * 40, "ab" * 40 + "a", "b" + "ab" * 40, "x" * 3000, "x" * 2999 + "y", "lonely", "lonelyness"}
    counts = {w: rng.choice([5, 6, 30, 31, 200, 5000]) for w in words}
    assert found(spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"))) == plain(counts)


def test_words_are_counted_as_written_and_with_slips(spark):
    text = "Straße, STRASSE strasse-strasse x1strasse; Éclair éclair tiny " * 40
    docs = [(i, text) for i in range(30)] + [(None, "strasse"), (77, None), (78, ""), (79, "letters" * 20_000)]
    counts = Counter()
    for doc_id, body in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", body or ""):
            run = run.translate({c: c + 32 for c in range(65, 91)})
            code = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if code % 7 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    frame = spark.createDataFrame([(i, t, "w") for i, t in docs], "doc_id long, text string, word string")
    assert dict(spelling.word_counts(frame, slip_rate=7).collect()) == want
    assert dict(spelling.word_counts(frame, slip_rate=0).collect())["strasse"] == 30 * 40 * 4 + 1
    assert spelling.group_spellings(spelling.word_counts(frame.where("false"))).count() == 0


def test_whole_table(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    counts = dict(spelling.word_counts(spark.read.parquet(f"{source}/documents.parquet")).collect())
    assert found(spelling.spelling_variants(spark, source)) == plain(counts)
