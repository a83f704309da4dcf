"""Find secrets in texts: by the forms of known ones, and by how random a string looks.

Patterns find assigned passwords and tokens, access key ids and long hexadecimal strings.
All other long strings are judged by two character Markov models, one of random strings and
one of ordinary identifiers: the logarithm of the ratio of the likelihoods they give a string
says how much more it looks like the first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.text import bound

#: Kind -> pattern, and how many characters its last group needs.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Every text with a span of KINDS matches this faster pattern.
HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{16}"

ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"
#: Strings that the Markov models judge.
STRING = r"[A-Za-z0-9+/_-]{16,}"
#: Shorter ordinary words teach what identifiers look like, too.
IDENTIFIER = r"[A-Za-z0-9+/_-]{8,}"

SPAN = "array<struct<start: long, kind: int, end: long>>"


def _running(values: Column) -> Column:
    """0 and the running sums of ``values``, summed by blocks so that long arrays aren't copied for each."""
    sums = lambda xs: F.aggregate(xs, F.array(F.lit(0).cast("long")), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
    starts = lambda xs: F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / 64).cast("int"))
    blocks = bound(values, lambda xs: F.transform(starts(xs), lambda i: sums(F.slice(xs, i * 64 + 1, F.lit(64)))))

    def joined(blocks: Column) -> Column:
        added = lambda before: F.transform(blocks, lambda b, i: bound(F.get(before, i), lambda n: F.transform(F.slice(b, F.lit(2), F.lit(64)), lambda x: x + n)))
        return F.flatten(bound(sums(F.transform(blocks, lambda b: F.element_at(b, -1))), added))

    return F.concat(F.array(F.lit(0).cast("long")), bound(blocks, joined))


def spans(text: Column, pattern: str, group: int = 0, least: int = 0, kind: int = 0) -> Column:
    """SPAN of each match of ``pattern`` whose ``group`` has ``least`` characters or more, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else F.transform(found, F.length)
    gaps = F.transform(F.split(text, pattern), F.length)

    def placed(sums: Column) -> Column:
        ends, parts = sums["ends"], sums["parts"]

        def span(end: Column, i: Column) -> Column:
            start = (end - F.get(parts["lengths"], i)).alias("start")
            return F.when(F.get(parts["sized"], i) >= least, F.struct(start, F.lit(kind).alias("kind"), end.alias("end")))

        return F.filter(F.transform(F.slice(ends, F.lit(2), F.size(ends)), span), lambda s: s.isNotNull())

    def of_parts(parts: Column) -> Column:
        steps = F.zip_with(parts["lengths"], F.slice(parts["gaps"], F.lit(1), F.size(parts["lengths"])), lambda n, gap: (n + gap).cast("long"))
        return bound(F.struct(_running(steps).alias("ends"), parts.alias("parts")), placed)

    parts = F.struct(F.transform(found, F.length).alias("lengths"), gaps.alias("gaps"), sized.alias("sized"))
    none = F.array().cast(SPAN)
    return F.when(text.rlike(pattern), bound(parts, of_parts)).otherwise(none).cast(SPAN)


def _transitions(value: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    places = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    return bound(places, lambda p: F.zip_with(F.slice(p, F.lit(1), F.size(p) - 1), F.slice(p, F.lit(2), F.size(p) - 1), lambda a, b: a * len(ALPHABET) + b))


def random_strings(spark: SparkSession, each: int = 5000) -> DataFrame:
    """``value``: ``each`` random strings in each of the usual encodings of keys, the same ones every time."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    encoded = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    forms = [digest, F.upper(digest), encoded, F.translate(encoded, "+/", "-_"), F.upper(F.regexp_replace(encoded, "[+/]", ""))]
    return spark.range(each).select(F.explode(F.array(*forms)).alias("value"))


def ordinary_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """``value``: the long strings of all texts that hold nothing of KINDS."""
    return docs.where(~F.col(text).rlike(HINT)).select(F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))).alias("value"))


def train(samples: DataFrame, value: str = "value", secret: str = "secret") -> list[float]:
    """The log-likelihood ratio of each pair of characters, from labelled strings.

    Every pair counts half an occurrence more than it has, so none is impossible. Strings and
    labels that are NULL, and characters outside ALPHABET, teach nothing.
    """
    known = samples.where(F.col(value).rlike(f"^[{ALPHABET}]{{2,}}$") & F.col(secret).isNotNull())
    pairs = known.select(F.col(secret).alias("secret"), F.explode(_transitions(F.col(value))).alias("pair")).groupBy("secret", "pair").count()
    size = len(ALPHABET)
    counts = {True: [0.5] * size**2, False: [0.5] * size**2}
    for r in pairs.collect():  # at most two rows for each pair of characters
        counts[r.secret][r.pair] += r["count"]
    totals = {k: [sum(c[i * size : (i + 1) * size]) for i in range(size)] for k, c in counts.items()}
    share = lambda label, pair: math.log(counts[label][pair] / totals[label][pair // size])
    return [share(True, p) - share(False, p) for p in range(size**2)]


def randomness(value: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of a string over ALPHABET: above 0 it looks random, below 0 ordinary."""
    ratios = F.split(F.lit(" ".join(f"{x:.6f}" for x in model)), " ").cast("array<double>")
    return F.aggregate(_transitions(value), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def find_secrets(docs: DataFrame, model: list[float], key: str = "doc_id", text: str = "text", evidence: float = 8.0) -> DataFrame:
    """``key`` and ``secrets`` of every row: ``kind``, ``start`` and ``end`` of each secret, in order.

    Positions count code points, and ``end`` is the first one after the secret. Besides the
    KINDS, strings of 16 characters or more are ``random`` secrets if the log-likelihood ratio is
    above ``evidence``; those that lie within another secret are left out. NULL and empty
    texts have none. Repeated rows are judged alike.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*[spans(whole, *rule, kind=i) for i, rule in enumerate(KINDS.values())])
    known = F.when(whole.rlike(HINT), found).otherwise(F.array().cast(SPAN))
    strings = F.regexp_extract_all(whole, F.lit(STRING), F.lit(0))
    judged = docs.select(F.col(key), whole.alias("_text"), known.alias("_known"), F.transform(strings, lambda s: randomness(s, model) > evidence).alias("_random"))
    looks = F.filter(F.transform(spans(F.col("_text"), STRING, kind=len(KINDS)), lambda s, i: F.when(F.get("_random", i), s)), lambda s: s.isNotNull())
    new = F.filter(looks, lambda s: ~F.exists("_known", lambda k: (k["start"] <= s["start"]) & (k["end"] >= s["end"])))
    added = F.when(F.exists("_random", lambda x: x), new).otherwise(F.array().cast(SPAN))
    names = F.array(*map(F.lit, [*KINDS, "random"]))
    named = lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return judged.select(key, F.transform(F.array_sort(F.concat("_known", added)), named).alias("secrets"))
