"""Fingerprints, the Gray-order index and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from kerbside.llm import simhash


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Least id reachable by links of 3 bits or less; ``prints`` maps id to bits."""
    group = {}
    for start in sorted(prints):
        if start in group:
            continue
        todo = [start]
        group[start] = start
        while todo:
            at = todo.pop()
            for other in prints:
                if other not in group and (prints[at] ^ prints[other]).bit_count() <= 3:
                    group[other] = start
                    todo.append(other)
    return group


def test_fingerprint_of_odd_texts():
    for text in [None, "", " \t ", "One", "one two", "Ärger ÄRGER x y z", "a b c a b c a b c", "x " * 70_000]:
        assert simhash.fingerprint(text.encode() if text else None) == slow_fingerprint(text), text


def test_any_two_close_words_agree_on_a_mask():
    rng = random.Random(1)
    masks = simhash.agreeing_masks(3)
    for _ in range(2000):
        flips = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(flips & m == 0 for m in masks)


def test_index_connects_what_brute_force_connects():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 6, dtype=np.uint64)
    bits = centre[rng.integers(0, 6, 900)]
    for _ in range(4):
        bits = bits ^ (np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64))
    group = np.sort(rng.integers(0, 5, 900))
    root = simhash.GrayIndex(group, bits).roots(3)
    want = {}
    for g in range(5):
        want |= slow_groups({int(i): int(bits[i]) for i in np.flatnonzero(group == g)})
    assert {i: int(r) for i, r in enumerate(root)} == want


def test_groups_of_documents_with_copies_nulls_and_clashing_columns(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 5, 80, 600]))) for _ in range(60)]
    for i in range(0, 60, 3):  # copies with one word changed
        words = texts[i].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", texts[0], texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == slow_groups(prints)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
