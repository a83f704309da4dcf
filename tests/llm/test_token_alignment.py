"""Token alignment against whole texts encoded at once and pairs counted by hand."""

import os
import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest

from tickwise.llm import token_alignment
from tickwise.llm.perfect_hash import PerfectHash, slice_bits

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
LETTERS = [*" \n\t\x1c\x85\xa0　ab1!'sé<|\r", "▁", "<|endoftext|>", "<s>", "'s", "  ", "\U0001f600", "<0x0A>", "word", " the", "=="]


def groups_by_hand(text, vocabularies):
    a, b, bytes_a, bytes_b = vocabularies
    whole = (" " + text).encode()
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    parts = [[t[i] for i in x] for t, x in zip((bytes_a, bytes_b), ids)]
    if not text or any(b"".join(p) != whole for p in parts):
        return []
    ends = [[*accumulate(map(len, p))] for p in parts]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    inside = lambda x, e, low, high: [i for i, end in zip(x, e) if low < end <= high]
    return [[inside(x, e, low, high) for x, e in zip(ids, ends)] for low, high in zip([0, *cuts], cuts)]


def expected(texts):
    vocabularies = token_alignment.vocabularies(token_alignment.Tokenizers())
    groups = [groups_by_hand(t, vocabularies) for t in texts]
    links = [[x for a, b in g for x in product(a, b)] for g in groups]
    held = Counter(x for found in links for x in set(found))
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    written = [";".join("|".join(",".join(map(str, ids)) for ids in part) for part in g) for g in groups]
    rows = [
        (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(x), sum(held[p] == highest[p[0]] for p in x), sum(held[p] for p in x), w)
        for g, x, w in zip(groups, links, written)
    ]
    return rows, held


@needs_tokenizers
def test_alignment_matches_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", 1 << 26)
    monkeypatch.setattr(token_alignment, "FAN", 2)
    rng = random.Random(5)
    texts = ["", "a", "a  b", "the same text", "the same text", " ", "x" * 5000, "word " * 2000]
    texts += ["".join(rng.choices(LETTERS, k=rng.randrange(1, 30))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t or None, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(7)
    want, held = expected(texts)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    assert got == dict(enumerate(want))
    counted = token_alignment.pair_counts(token_alignment.pair_vectors(docs)).collect()
    assert {(r.a, r.b): r.n_docs for r in counted} == held


@needs_tokenizers
def test_counts_are_right_when_looked_up_in_several_passes(spark, monkeypatch):
    texts = ["one two three", "two three four", "three, four!", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = token_alignment._parts
    monkeypatch.setattr(token_alignment, "_parts", lambda vectors: [p[i : i + 3] for p in parts(vectors) for i in range(0, len(p), 3)])
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    assert got == dict(enumerate(expected([t or "" for t in texts])[0]))


@needs_tokenizers
def test_texts_may_end_where_a_block_is_full(spark):
    texts = ["one two", "ab " * (token_alignment.BLOCK // 3 + 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.n_a for r in token_alignment.align_tokens(docs).collect()}
    a = token_alignment.vocabularies(token_alignment.Tokenizers())[0]
    assert got == {i: len(a.encode(" " + t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


@needs_tokenizers
def test_empty_tables_align_to_nothing(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(6).integers(0, 1 << 32, 50_000).astype(np.uint32))
    of = keys % 5
    numbers = PerfectHash.join(7, [(s, *slice_bits(keys[of == s])) for s in (3, 0, 4, 1, 2)]).numbers(of, keys)
    assert sorted(numbers) == list(range(len(keys)))
    assert sorted(numbers[of == 3]) == list(range((of == 3).sum()))
    assert PerfectHash.join(1, []).numbers(np.zeros(2, int), keys[:2]).tolist() == [-1, -1]


@needs_tokenizers
def test_pairs_are_gathered_from_each_word_once():
    aligner = token_alignment.Aligner(token_alignment.Tokenizers())
    once, all_words = aligner.words(["one two one"], distinct=True)[0], aligner.words(["one two one"])[0]
    assert sorted(once) == sorted(set(all_words)) and len(all_words) == 3
