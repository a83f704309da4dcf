"""Ranked search against scores of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tickwise.llm import ranked_search
from tickwise.llm.text import stored

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def by_hand(docs, queries, limit):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    found = set()
    for q, text in queries:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * len(counts) // total
            weight = lambda w: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1)))
            scores.append((-sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(terms(text)) if w in c), i))
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:limit], 1)}
    return found


@pytest.mark.parametrize("shard_words", [ranked_search.SHARD_WORDS, 3000])
def test_search_matches_all_scores(spark, monkeypatch, shard_words):
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", shard_words)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "éa", "ÀB", "x_y", "don't"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    made = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, made(rng.randrange(1, 200))) for i in range(1500)]
    docs += [(2000 + i, docs[i][1].upper()) for i in range(50)]  # ties
    docs += [(3000, None), (3001, ""), (3002, "--- !"), (3003, "w299 " * 400 + "w0 " * 70_000)]
    queries = [(i, made(rng.randrange(1, 12))) for i in range(40)] + [(50, None), (51, "?"), (52, "nowhere"), (53, "w299 w0")]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = ranked_search.search_documents(rows, asked, limit=10)
    assert {tuple(r) for r in got.select("item_id", "rank", "doc_id", "score").collect()} == by_hand(docs, queries, 10)


def test_blocks_that_cannot_qualify_are_not_read(spark, monkeypatch):
    docs = [(i, "common " * (1 + i % 3) + ("rare " * 5 if i < 20 else "")) for i in range(5000)]
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).first()
    arrays = {n: ranked_search.np.frombuffer(index[n], t) for n, t in ranked_search.ARRAYS.items()}
    common, rare = (int(ranked_search.term_hashes(w)[0]) for w in ("common", "rare"))
    shard = ranked_search.Shard(arrays, ranked_search.Corpus(5000, index.n_terms, {common: 1, rare: 5000}))
    read = []
    postings = shard.postings
    monkeypatch.setattr(shard, "postings", lambda blocks, weight: read.append((weight, len(blocks))) or postings(blocks, weight))
    assert len(shard.best(ranked_search.np.array([common, rare], "uint64"), 10, 0)) == 10
    assert read == [(5000, 1), (1, 1)]


def test_empty_tables_and_odd_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), ("k", "a b"), ("k", "a b"), ("j", "c")], "doc_id string, text string")
    queries = spark.createDataFrame([(None, "b")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in ranked_search.search_documents(docs, queries).orderBy("rank").collect()] == [(1, "k"), (2, "k"), (3, None)]
    assert ranked_search.search_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.search(stored(ranked_search.build_index(docs)), queries.limit(0)).count() == 0
