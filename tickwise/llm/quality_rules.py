"""Quality rules whose thresholds are certified to reject few good documents.

A rule rejects a document when one of its signals (a share between 0 and 1)
exceeds its cutoff. Cutoffs are chosen on labelled documents, separately for each
stratum. Joint settings of all signals are tested in a fixed sequence, from those that
reject least to those that reject most. A setting is certified when an exact binomial
test, and so that of every setting before it, rejects the hypothesis that it discards
more than the allowed share of good documents. Each sequence has the full level of its
stratum; only the strata share the level (Bonferroni), so all certified settings hold
together with the stated confidence. Of these, the one that separates bad from good
documents best is used. A stratum with too few labels to certify anything keeps all
its documents.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import WORD_SPACE, bound, characters_of, saved, stored, words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Signal name -> candidate cutoffs.
CUTOFFS = {
    "symbol_share": [0.01, 0.02, 0.05, 0.1, 0.2, 0.4],
    "capital_share": [0.1, 0.2, 0.3, 0.5, 0.7, 0.9],
    "duplicate_line_share": [0.1, 0.2, 0.3, 0.5, 0.7, 0.9],
    "repeated_word_share": [0.1, 0.15, 0.2, 0.3, 0.4],
}


def repeated_words(w: Column) -> Column:
    """How many of the words lie in a 3-word window that occurs twice or more in ``w``.

    Windows are compared by 64-bit hashes within one text.
    """

    def covered(ranked: Column) -> Column:
        def shared(row: Column, k: Column) -> Column:
            before, after = F.get(ranked, k - 1), F.get(ranked, k + 1)
            return F.coalesce(before["h"] == row["h"], F.lit(False)) | F.coalesce(after["h"] == row["h"], F.lit(False))

        spans = F.transform(F.filter(ranked, shared), lambda r: F.array(r["i"], r["i"] + 1, r["i"] + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    def count(grams: Column) -> Column:
        ranked = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(bound(ranked, covered))

    grams = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    )
    return F.when(F.size(w) < 4, F.lit(0)).otherwise(bound(grams, count))


def text_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts and shares that quality rules use.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` are counts over the whole text; a NULL text counts as empty.
    """
    t = F.coalesce(F.col(text), F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("repeated"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("dup"))

    lines = F.filter(F.split(t, "\n"), lambda x: F.length(F.translate(x, WORD_SPACE, "")) > 0)
    chars = F.length(F.translate(t, WORD_SPACE, ""))
    rest = [c for c in docs.columns if c != text]
    counted = docs.select(
        *rest,
        bound(words(t), of_words).alias("_w"),
        bound(lines, of_lines).alias("_l"),
        chars.cast("long").alias("word_chars"),
        characters_of(t, SYMBOLS).cast("long").alias("n_symbols"),
        characters_of(t, CAPITALS).cast("long").alias("_capitals"),
    )
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    return counted.select(
        *rest,
        F.col("_w.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("_l.dup").cast("long").alias("n_dup_lines"),
        F.col("_w.repeated").alias("n_repeat_words"),
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("_capitals"), F.col("word_chars")).alias("capital_share"),
        share(F.col("_l.dup"), F.col("_l.n")).alias("duplicate_line_share"),
        share(F.col("_w.repeated"), F.col("_w.n")).alias("repeated_word_share"),
    )


def _ln_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 9, stepped back; exact to about 1e-13."""
    z = n + F.lit(9.0)
    series = (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    series = series + 1 / (1260 * z * z * z * z * z)
    return series - reduce(lambda a, b: a + b, [F.ln(n + float(k)) for k in range(1, 9)])


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p).

    Terms further than twelve standard deviations below ``k`` are left out;
    together they are under 1e-20 of the sum.
    """
    below = F.ceil(12 * F.sqrt(n * p * (1 - p)) + 40)

    def term(i: Column) -> Column:
        choose = _ln_factorial(n) - _ln_factorial(i) - _ln_factorial(n - i)
        return F.exp(choose + i * math.log(p) + (n - i) * math.log(1 - p))

    terms = F.sequence(F.greatest(F.lit(0).cast("long"), k - below), k)
    return F.least(F.lit(1.0), F.aggregate(terms, F.lit(0.0), lambda total, i: total + term(i)))


def certified_cutoffs(
    labelled: DataFrame,
    stratum: str,
    good: str,
    cutoffs: dict[str, list[float]] = CUTOFFS,
    max_false_rejection: float = 0.02,
    confidence: float = 0.95,
) -> DataFrame:
    """Per stratum, the chosen cutoff of each signal, or NULL where it has none.

    All rules together discard at most ``max_false_rejection`` of a stratum's good
    documents. Each step of the sequence lowers one cutoff; steps that catch no further
    bad document are left out. Good labels have no part in this, as the tests require.
    Rows with a NULL label or stratum are left out.
    """
    known = labelled.where(F.col(good).isNotNull())
    falling = {s: sorted(cs, reverse=True) for s, cs in cutoffs.items()}
    steps = [(s, cs[i], cs[i - 1] if i else 1.0) for i in range(max(map(len, falling.values()))) for s, cs in falling.items() if i < len(cs)]
    catches = [F.count_if(~F.col(good) & (F.col(s) > c) & (F.col(s) <= above)) > 0 for s, c, above in steps]
    useful = stored(known.groupBy(stratum).agg(F.array(*catches).alias("_useful")))
    level = (1 - confidence) / max(1, useful.count())

    rejects = [F.when(F.col("_useful")[i] & (F.col(s) > c), i) for i, (s, c, _) in enumerate(steps)]
    first = known.join(useful, stratum).select(stratum, good, "_useful", F.least(*rejects).alias("_first"))
    rejected = lambda i, ok: F.count_if((F.col("_first") <= i) & (F.col(good) == F.lit(ok)))
    tests = [F.struct(F.lit(i).alias("step"), rejected(i, True).alias("k"), rejected(i, False).alias("bad")) for i in range(len(steps))]
    counts = first.groupBy(stratum, "_useful").agg(F.count_if(F.col(good)).alias("n"), F.array(*tests).alias("tests"))
    rows = counts.select(stratum, "_useful", "n", F.explode("tests").alias("t"))
    gain = F.col("t.bad") - F.col("t.k")
    certified = (gain > 0) & (binomial_tail(F.col("t.k"), F.col("n"), max_false_rejection) <= level)
    best = rows.groupBy(stratum, "_useful").agg(F.max(F.when(certified, F.struct(gain.alias("gain"), (-F.col("t.step")).alias("back")))).alias("best"))
    chosen = best.select(stratum, "_useful", (-F.col("best")["back"]).alias("_last"))
    lowest = lambda s: F.array_min(F.array(*[F.when(F.col("_useful")[i] & (F.col("_last") >= i), c) for i, (t, c, _) in enumerate(steps) if t == s]))
    return chosen.select(stratum, *[lowest(s).alias(f"{s}_cutoff") for s in cutoffs])


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    stratum: str = "lang",
    good: str = "quality",
    min_words: int = 50,
    max_false_rejection: float = 0.02,
    confidence: float = 0.95,
) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in
    repeated 3-word windows. Other documents are kept unless a signal exceeds its
    stratum's certified cutoff. ``labels`` holds ``key`` and ``good`` (1 for good,
    0 for bad); conflicting labels of one key count as bad. NULL strata form a
    stratum of their own. Empty inputs give an empty result or keep all rows.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = saved(
        text_signals(docs.select(key, F.coalesce(stratum, F.lit("")).alias("_stratum"), "text")).withColumn("base_failed", base)
    )
    marks = labels.where(F.col(key).isNotNull()).groupBy(key).agg((F.min(good) > 0).alias("_good"))
    labelled = scored.where(~F.col("base_failed")).join(marks, key)
    rules = certified_cutoffs(labelled, "_stratum", "_good", CUTOFFS, max_false_rejection, confidence)
    broken = reduce(lambda a, b: a | b, [F.coalesce(F.col(s) > F.col(f"{s}_cutoff"), F.lit(False)) for s in CUTOFFS])
    return scored.join(rules, "_stratum", "left").select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~broken).alias("kept"), *CUTOFFS,
    )
