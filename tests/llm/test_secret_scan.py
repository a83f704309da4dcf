"""Secret scan against Python's regular expressions, and on strings that no model has seen."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tickwise.llm import secret_scan

PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def by_hand(text):
    found = [(m.start(), i, m.end()) for i, (_, p, g, least) in enumerate(PATTERNS) for m in p.finditer(text or "") if len(m.group(g)) >= least]
    return [(PATTERNS[i][0], start, end) for start, i, end in sorted(found)]


def identifiers(rng, n):
    words = "get set user name file path count value index order total line page item list map first last update create remove read write".split()
    return ["".join(w if i == 0 else w.title() for i, w in enumerate(rng.choices(words, k=rng.randrange(3, 7)))) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    plain = spark.createDataFrame([(w, False) for w in identifiers(random.Random(1), 2000)] + [(None, True), ("x", None)], "value string, secret boolean")
    return secret_scan.train(plain.union(secret_scan.random_strings(spark, 1000).withColumn("secret", F.lit(True))))


def test_known_forms_match_python(spark, model):
    # All keys and passwords here are made up for the test.
    rng = random.Random(2)
    pieces = ["password", "TOKEN", "api_key", "apikey", " = ", ": '", '"', "AKIA", "ABCDEFGH23456789", "0123456789abcdef", "é", "\U0001f511", " ", "\n", "secret:token:aaaaaaaaaaaa", "hunter2hunter2"]
    texts = [None, "", "token=" + "a" * 12, "token=" + "a" * 11, "AKIA" + "Z" * 13, "AKIA" + "Z" * 14, "ſecret=abcdefabcdef12"]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(300)]
    texts.append("é password = abcdefghijkl\n" * 3000)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(2, texts[2], 1)], "doc_id long, text string, secrets int")
    rows = secret_scan.find_secrets(docs, model).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert [tuple(s) for s in r.secrets if s.kind != "random"] == by_hand(texts[r.doc_id]), texts[r.doc_id][:80]
    assert secret_scan.find_secrets(docs.limit(0), model).count() == 0


def test_unseen_random_strings_are_found_and_identifiers_left(spark, model):
    rng = random.Random(3)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in range(500)]
    plain = identifiers(random.Random(4), 500)
    docs = spark.createDataFrame([(i, f"é {w} end") for i, w in enumerate(keys + plain)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs, model).collect()}
    assert sum(("random", 2, 26) in found[i] for i in range(500)) >= 495
    assert sum(found[i] != [] for i in range(500, 1000)) == 0


def test_a_string_within_a_known_secret_is_reported_once(spark, model):
    key = "q7ZkP0xVb3LmT9sRw2YhNc5J"  # made up for the test
    docs = spark.createDataFrame([(1, f"token = {key} and {key}")], "doc_id long, text string")
    assert [tuple(s) for s in secret_scan.find_secrets(docs, model).first().secrets] == [("assign", 0, 32), ("random", 37, 61)]
