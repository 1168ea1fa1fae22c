"""Exact round trips of the token shards, and the ids against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbside.llm import tokens


@pytest.mark.parametrize("seed", range(4))
def test_grammar_round_trip(seed):
    rng = np.random.default_rng(seed)
    docs = [rng.zipf(1.3, n) % 500 for n in rng.integers(1, 3000, 30)] + [np.full(5000, 7), np.array([2])] * 3
    sizes = np.array([len(d) for d in docs])
    g = tokens.compress(np.concatenate(docs), sizes)
    assert tokens.expand(g.symbols, g.terminals, g.rules, g.lengths).tolist() == np.concatenate(docs).tolist()
    assert len(g.symbols) < 0.7 * sizes.sum() and len(g.rules) == len(g.lengths)
    assert all(len(tokens.expand(np.array([g.terminals + i], dtype=np.uint32), g.terminals, g.rules, g.lengths)) == n for i, n in enumerate(g.lengths))
    shard = {"terminals": g.terminals, "first_symbol": g.first_symbol.tolist(), "symbols": g.symbols.astype("<u4").tobytes(),
             "rules": g.rules.astype("<u4").tobytes(), "lengths": g.lengths.astype("<u4").tobytes()}
    for place, doc in enumerate(docs):
        assert tokens.read_document(shard, place).tolist() == doc.tolist()
        for _ in range(5):
            a, b = sorted(rng.integers(0, len(doc) + 1, 2))
            assert tokens.read_document(shard, place, a, b).tolist() == doc[a:b].tolist()


def expected(rows, file):
    tokenizer, start, out = Tokenizer.from_file(file), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1] or "")):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_odd_texts_in_every_tokenizer(spark, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [None, "", " \t\n", "It's  THE end of été, isn't it?", "a\x1cb \x0b c\x00d", "<|endoftext|> x <|ENDOFTEXT|>y", "İSTANBUL ΣΑΣ ß 漢字かな", "...'s!! 12345 don't", "word " * 30_000]
    rng = random.Random(2)
    rows = [(i * 7 % 50, t) for i, t in enumerate(texts * 3)] + [(100 + i, "".join(rng.choices("ab é,.'s\n", k=200))) for i in range(40)] + [(None, "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int").repartition(5)
    assert sorted(map(tuple, tokens.tokenised(docs, file).collect()), key=lambda r: r[1]) == expected(rows, file)
    assert tokens.tokenised(docs.limit(0), file).count() == 0


def test_corpus_tokens_over_many_small_shards(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    tokens.write_token_shards(docs, str(tmp_path / "shards"), tokens.default_tokenizer(), shard_tokens=3000)
    found = tokens.read_token_shards(spark, str(tmp_path / "shards")).collect()
    assert sorted(((r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in found), key=lambda r: r[1]) == expected(rows, tokens.default_tokenizer())
