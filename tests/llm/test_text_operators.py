"""Text operators on small made-up rows, against brute force, round trips and known answers."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import chat, decontaminate, jaccard_join, language, line_dedup, mixing, quality_rules, surrogates, toxicity, warc
from tickwise.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string"
SPACE = re.compile("[ \t-\r]+")


def made_words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


# Quality rules


def repeated_by_hand(words):
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(grams)
    return len({i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(3)})


def test_text_signals_match_brute_force(spark):
    texts = ["", None, "a b", "x  y\tz\x0bq\r\n\n a", "one two three one two three", "a a a a a", "é*| é*|\né*| é*|", " ".join(made_words(1, 3000, 12))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.text_signals(df).collect():
        text = texts[r.doc_id] or ""
        words = [w for w in SPACE.split(text) if w]
        lines = [x for x in text.split("\n") if SPACE.sub("", x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated_by_hand(words))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1, 0.02), (0, 400, 0.02), (3, 50, 0.02), (7, 1000, 0.02), (50, 50, 0.02)]
    for k, n, p in cases:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_quality_rules_reject_symbol_texts_only_with_enough_labels(spark):
    def doc(i, lang):
        words = made_words(i, 60, 10**6)
        return i, " ".join(w + "$$$" for w in words) if i % 10 == 0 else " ".join(words), lang, None

    data = [doc(i, "en") for i in range(6000)] + [doc(i, "fr") for i in range(6000, 6040)] + [(9000, None, None, None), (9001, "short", None, None)]
    docs = spark.createDataFrame(data, DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert len(got) == len(data)
    assert all(got[i] == (False, i % 10 != 0) for i in range(6000))
    assert all(got[i] == (False, True) for i in range(6000, 6040))
    assert got[9000] == got[9001] == (True, False)
    assert quality_rules.apply_quality_rules(docs.limit(0), labels.limit(0)).count() == 0


def test_few_hundred_labels_certify_a_rule(spark):
    # Four languages with 220 good texts each; the bad ones are full of symbols.
    texts = [(i, " ".join(w + "$$$" * (i // 4 % 11 == 0) for w in made_words(i, 60, 10**6)), "abcd"[i % 4], None) for i in range(4 * 242)]
    docs = spark.createDataFrame(texts, DOCS)
    labels = docs.select("doc_id", (F.floor(F.col("doc_id") / 4) % 11 != 0).cast("int").alias("quality"))
    got = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert got == {i: i // 4 % 11 != 0 for i in range(len(texts))}


# Language identification


def test_language_on_held_out_texts(spark):
    syllables = {"aa": "ka lo mi ne tu", "bb": "schtz ung keit ver ein", "cc": "ção ñe rra lli que"}

    def text(lang, i):
        rng = random.Random(f"{lang}{i}")
        return " ".join("".join(rng.choices(syllables[lang].split(), k=2)) for _ in range(rng.randint(1, 40)))

    data = [(i * 3 + k, text(lang, i), lang, None) for i in range(80) for k, lang in enumerate(syllables)]
    odd = [(1000, None, None, None), (1001, "", "aa", None), (1002, "123 !!", None, None), (1003, "KALO " * 300_000, None, None)]
    docs = spark.createDataFrame(data + odd, DOCS)
    model = language.train(docs.where("doc_id % 2 = 0 and doc_id < 1000"), "doc_id")
    got = {r.doc_id: r for r in language.identify(docs, model, ["doc_id", F.lit(1).alias("score_of")]).collect()}
    assert len(got) == len(data) + 4
    tested = [(got[i].lang_pred == lang) for i, _, lang, _ in data if i % 2]
    assert sum(tested) / len(tested) > 0.97
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.train(docs.where("lang is null"), "doc_id")
    assert rows(language.identify(docs, nothing, ["doc_id"]), "lang_pred") == {("und",)}


# Boilerplate lines


def test_lines_are_split_once_for_the_text_and_the_count(spark):
    docs = spark.createDataFrame([(i, "s", f"Menu\nstory {i}") for i in range(4)], "doc_id long, source string, text string")
    plan = line_dedup.drop_boilerplate_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_boilerplate_lines_go_by_host(spark):
    data = [(i, f"Menu\nstory {i}\n\nend {i % 2}", None, "a") for i in range(100)]
    data += [(100 + i, f"page {i}\nMenu" if i < 2 else f"page {i}", None, None) for i in range(50)] + [(200, None, None, "a"), (201, "", None, "b")]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate_lines(spark.createDataFrame(data, DOCS), max_share=0.3).collect()}
    assert len(got) == len(data)
    assert got[7].text == "story 7\n" and got[7].n_dropped_lines == 2
    assert got[100].text == "page 0\nMenu" and got[200].text is None and got[201].text == ""


def test_copies_of_a_page_keep_their_lines(spark):
    story = [made_words(f"line{k}", 12, 10**6) for k in range(8)]

    def near(i):
        """The story with one word changed."""
        changed = [list(line) for line in story]
        changed[i % 8][i % 12] = f"x{i}"
        return "\n".join(" ".join(line) for line in changed)

    whole, menu = "\n".join(" ".join(line) for line in story), " ".join(made_words("menu", 60, 10**6))
    other = [f"{menu}\n" + " ".join(made_words(f"own{i}", 12, 10**6)) for i in range(40)]
    for copies in ([whole] * 30, [near(i) for i in range(30)]):
        texts = [f"{menu}\n{t}" for t in copies] + other
        docs = spark.createDataFrame([(i, t, None, "a") for i, t in enumerate(texts)], DOCS)
        got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs).collect()}
        assert got == {i: t.split("\n", 1)[1] for i, t in enumerate(texts)}


def test_long_menus_and_stock_lines_go(spark):
    menu = [" ".join(made_words(f"menu{k}", 10, 10**6)) for k in range(20)]
    stock = [" ".join(made_words(f"stock{k}", 10, 10**6)) for k in range(50)]
    for own in (15, 60):
        texts = ["\n".join([*menu, " ".join(made_words(f"own{i}", own, 10**6))]) for i in range(100)]
        docs = spark.createDataFrame([(i, t, None, "a") for i, t in enumerate(texts)], DOCS)
        got = {r.doc_id: (r.text, r.n_dropped_lines) for r in line_dedup.drop_boilerplate_lines(docs).collect()}
        assert got == {i: (t.split("\n")[-1], 20) for i, t in enumerate(texts)}
    pages = ["\n".join(random.Random(i).sample(stock, 5)) for i in range(500)]
    docs = spark.createDataFrame([(i, t, None, "a") for i, t in enumerate(pages)], DOCS)
    assert rows(line_dedup.drop_boilerplate_lines(docs), "text", "n_dropped_lines") == {("", 5)}


def test_lines_without_copies_go_by_their_ratio(spark):
    rng = random.Random(8)
    shared = [" ".join(made_words(f"shared{k}", 8, 10**6)) for k in range(60)]
    made = lambda i: rng.sample(shared, min(60, int(rng.expovariate(0.2)))) + [" ".join(made_words(f"{i}-{k}", 9, 10**6)) for k in range(6)]
    data = [(i, "\n".join(made(i)), None, "ab"[i % 3 == 0]) for i in range(300)]
    on = Counter((host, line) for _, text, _, host in data for line in set(text.split("\n")))
    pages = Counter(host for *_, host in data)
    goes = lambda host, line: on[host, line] >= 3 and on[host, line] > 0.1 * pages[host]
    want = {i: "\n".join(x for x in text.split("\n") if not goes(host, x)) for i, text, _, host in data}
    docs = spark.createDataFrame(data, DOCS)
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs, max_share=0.1).collect()} == want
    assert line_dedup.drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_columns_of_the_input_never_clash(spark):
    # A made-up person.
    text, names = "Menu\nMr. Smith", ["_host", "_line", "_boilerplate", "_found", "_row", "_new", "row", "doc", "left", "dropped", "text of", "lang_pred", "score"]
    docs = spark.createDataFrame([(i, text, "aa", "a") for i in range(4)] + [(None, None, None, None)], DOCS)
    docs = docs.select("*", *[F.lit("own").alias(n) for n in names], F.lit("own").alias("n_dropped_lines"), F.lit("own").alias("n_replaced"))
    model = language.train(docs, "doc_id")
    results = [
        (line_dedup.drop_boilerplate_lines(docs), {"n_dropped_lines"}),
        (surrogates.replace_personal_data(docs, "secret"), {"n_replaced"}),
        (language.identify(docs, model, docs.columns), {"lang_pred", "score"}),
    ]
    for got, replaced in results:
        assert sorted(got.columns) == sorted(docs.columns)
        assert rows(got, *[n for n in names if n not in replaced]) == {("own",) * len([n for n in names if n not in replaced])}
        assert got.count() == 5 and not rows(got, *replaced) & {("own",) * len(replaced)}


# Personal data


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up persons, addresses and numbers.
    data = [(1, "Mrs. Anna Smith, a.s@mail.example.com, +1 (017) 555-7713 10.0.0.1 met Господин Иван."), (2, "Mr Smith: a.s@mail.example.com"), (3, None), (4, "v 2.0")]
    df = spark.createDataFrame(data, "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(df.union(df), "secret").collect()}
    new = re.fullmatch(r"Mrs\. (\w+a) (\w+), (\S+@\S+\.com), \+1 \((\d{3})\) (\d{3})-(\d{4}) (\d+(?:\.\d+){3}) met Господин ([а-яА-Я]+)\.", got[1].text)
    assert new and not re.search(r"Smith|Anna|a\.s@|7713|10\.0\.0\.1|Иван", got[1].text)
    assert got[2].text == f"Mr {new[2]}: {new[3]}"
    assert (got[3].text, got[4].text, got[4].n_replaced) == (None, "v 2.0", 0)


def test_phones_of_all_forms_are_replaced_whole(spark):
    # Made-up numbers.
    phones = [
        "(212) 555-0199", "212-555-0199", "212.555.0199", "1-212-555-0199", "030 5550 1234", "(030) 5550-1234", "030/55501234", "01 23 45 67 89",
        "+1.212.555.0199", "+1 212 555-0199", "+1 (212) 555-0199", "+12125550199", "+49 (0)30 5550 1234", "+33 1 23 45 67 89",
    ]
    others = ["01.02.2024 12:30", "2024-01-15", "12 (2012) 345-360", "1 000 000", "3.14159"]
    docs = spark.createDataFrame([(i, f"Call {x}, or 10.") for i, x in enumerate(phones + others)], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "secret").collect()}
    for i, x in enumerate(phones):
        assert got[i].n_replaced == 1 and x[-4:] not in got[i].text, x
        assert re.sub(r"\d", "0", got[i].text) == re.sub(r"\d", "0", f"Call {x}, or 10."), x
    assert [got[len(phones) + i].text for i in range(len(others))] == [f"Call {x}, or 10." for x in others]


def test_names_are_replaced_without_their_title_too(spark):
    # Made-up persons.
    data = [(1, "Smith came. Mr Smith's dog saw Smith, not Smithson; Mrs Anna O'Hara-Lee did. Anna O'Hara-Lee left"), (2, "Smith and Anna")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(data, "doc_id long, text string"), "secret").collect()}
    assert re.fullmatch(r"(\w+) came\. Mr \1's dog saw \1, not Smithson; Mrs (\w+) (\w+) did\. \2 \3 left", got[1].text), got[1].text
    assert not re.search(r"Smith\b|Anna|Hara", got[1].text) and got[2].text == "Smith and Anna"


def test_titles_tell_the_gender_of_names(spark):
    # Made-up persons.
    texts = ["Mrs Mary and Mr Jose. Mary left.", "Dr Emily met Dr Mary", "Miss Emily", "Mr Kim", "Frau Kim", "Herr Luca Doris"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "secret").collect()}
    mary, jose = re.fullmatch(r"Mrs (\w+na) and Mr (\w+n)\. \1 left\.", got[0]).groups()
    emily = re.fullmatch(r"Miss (\w+na)", got[2])[1]
    assert got[1] == f"Dr {emily} met Dr {mary}" and len({mary, jose, emily}) == 3
    kim = re.fullmatch(r"Mr (\w+is)", got[3])[1]
    assert got[4] == f"Frau {kim}" and re.fullmatch(r"Herr \w+n \w+na", got[5])


def test_spellings_of_one_address_or_number_share_a_surrogate(spark, capsys):
    # Made-up addresses and numbers.
    texts = ["Anna.B@Example.com", "anna.b@example.com", "+1 212 555-0199", "+1.212.555.0199", "+12125550199", "4000-1234-5678-9010", "4000 1234 5678 9010"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    replaced = surrogates.replace_personal_data(docs, "a secret of this test")
    got = {r.doc_id: r.text for r in replaced.collect()}
    assert got[0].lower() == got[1] != texts[1] and re.fullmatch(r"[A-Z][a-z]{3}\.[A-Z]@[A-Z][a-z]{6}\.com", got[0])
    digits = [re.sub(r"\D", "", got[i]) for i in range(2, 7)]
    assert len(set(digits[:3])) == len(set(digits[3:])) == 1 and digits[0][0] == "1" and digits[0] != "12125550199"
    assert all(re.sub(r"\d", "0", got[i]) == re.sub(r"\d", "0", texts[i]) for i in range(2, 7))
    replaced.explain("extended")
    assert "a secret of this test" not in capsys.readouterr().out


def test_surrogates_stay_distinct_where_few_are_free(spark):
    entities = spark.range(90).selectExpr("concat('+49 ', id + 10) value")
    found = surrogates.assign_surrogates(entities, "secret").collect()
    assert len(found) == len({r.surrogate for r in found}) == 90
    assert not {r.surrogate for r in found} & {r.value for r in found}


# Benchmark decontamination


def test_block_max_search_finds_what_a_full_scan_finds():
    items = [(i, " ".join(made_words(i, 5 + i % 30)), " ".join(made_words(-i, 2))) for i in range(150)]
    (index,) = decontaminate.item_indexes(items)
    for seed in range(40):
        query = set(made_words(seed, 120))
        scores = {i: sum(dict(zip(p.items, p.scores)).get(i, 0) for w in query if (p := index.postings.get(w))) for i in range(150)}
        for threshold in (0.2, 0.5):
            assert dict(index.search(query, threshold)) == pytest.approx({i: s for i, s in scores.items() if s >= threshold})


def test_leaks_are_found_anywhere_in_a_text(spark):
    items = [(i, " ".join(made_words(f"q{i}", 30, 5000)), " ".join(made_words(f"a{i}", i % 4, 5000))) for i in range(20)] + [(99, None, "")]
    filler = lambda i: made_words(f"f{i}", 500 + i, 5000)
    data = [(i, " ".join(filler(i)[: i * 20] + [f"{items[i][1].upper()} {items[i][2]}"] + filler(i)[i * 20 :])) for i in range(20)]
    docs = spark.createDataFrame(data + [(50, None), (51, ""), (52, " ".join(filler(52)))], "doc_id long, text string")
    assert rows(decontaminate.find_leaks(spark, docs, items), "doc_id", "item_id") == {(i, i) for i in range(20)}
    assert decontaminate.find_leaks(spark, docs, []).count() == 0


# Jaccard join


def groups_by_hand(texts, width=4):
    def shingles(t):
        w = [x for x in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()

    sets, group = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    return {(k, len(sets[k]), g) for k, g in group.items()}


@pytest.mark.parametrize("region, cell, profiled", [(1 << 21, 1 << 20, 2000), (300, 1 << 20, 2000), (300, 1, 4)])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, region, cell, profiled):
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", region)
    monkeypatch.setattr(jaccard_join, "CELL_SETS", cell)
    monkeypatch.setattr(jaccard_join, "PROFILED_SETS", profiled)
    rng, texts = random.Random(5), {0: None, 1: "", 2: " \n", 3: "One two", 4: "one  TWO", 5: "É a", 6: "é a"}
    for base in range(12):
        words = made_words(f"b{base}", rng.choice([8, 40, 150]), 10**6)
        for _ in range(12):
            words = [w if rng.random() > 0.012 else f"x{rng.random()}" for w in words]
            texts[len(texts)] = " ".join(words)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert rows(jaccard_join.similar_groups(df), "doc_id", "n_shingles", "component_id") == groups_by_hand(texts)
    assert jaccard_join.similar_groups(df.limit(0)).count() == 0


def test_rows_without_a_key_link_to_nothing(spark):
    df = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (7, "a b c d e"), (3, "A b c d e"), (3, "x")], "doc_id long, text string")
    got = jaccard_join.similar_groups(df)
    assert got.count() == 5
    assert rows(got, "doc_id", "n_shingles", "component_id") == {(None, 2, None), (7, 2, 3), (3, 2, 3), (3, 1, 3)}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id a", "id - 1 b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    assert rows(connected_components(links), "node", "component") == {(i, 0) for i in range(300)} | {(900, 900), (901, 900)}


# Mixing


def test_targets_reshare_what_full_sources_leave():
    assert mixing.capped_targets([100, 100, 100], [5, 2, 1], 450, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.capped_targets([10, 0], [1, 1], 100, 2) == [20, 0]


def test_flow_repeats_only_where_a_quota_needs_it():
    sizes = [50, 100, 10]
    taken = mixing.route(list(zip([[0], [0, 1], [1]], sizes)), [100, 70], 2)
    assert sum(taken) == 170 and sum(max(0, t - n) for t, n in zip(taken, sizes)) == 10
    assert mixing.route([([0], 10)], [15], 2) == [15]


def test_mix_meets_targets_and_repeats_itself(spark):
    data = [(i, " ".join(["w"] * (i % 7)) if i % 11 else None, None, [None, "a", "b", "ß"][i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(data, DOCS)
    first, second = (mixing.mix(docs, "doc_id", F.array("source")) for _ in range(2))
    assert rows(first, "doc_id", "taken") == rows(second, "doc_id", "taken")
    for r in first.groupBy("sources").agg(F.sum("taken").alias("taken"), F.max(F.expr("targets[0]")).alias("target"), F.max(F.expr("taken - 2 * size")).alias("over")).collect():
        assert abs(r.taken - r.target) <= 6 and r.over <= 0
    assert first.count() == 2000 and mixing.mix(docs.limit(0), "doc_id", F.array("source")).count() == 0


def test_small_sources_of_uneven_texts_meet_their_targets(spark):
    rng = random.Random(3)
    data = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1.5))), None, f"s{i % 20:02}") for i in range(1200)]
    data += [(2000 + i, "w " * 40_000 if i == 0 else "w " * (i + 1), None, "s00") for i in range(60)] + [(3000, None, None, None)]
    docs = spark.createDataFrame(data, DOCS)
    got = mixing.mix(docs.union(docs.where("doc_id < 100")), "doc_id", F.array("source"))
    sums = got.groupBy("sources").agg(F.sum("taken").alias("taken"), F.max(F.expr("targets[0]")).alias("target"), F.max("size").alias("longest")).collect()
    assert len(sums) == 21 and got.count() == len(data) + 100
    for r in sums:
        assert abs(r.taken - r.target) <= max(1, 0.02 * r.target) or r.longest == 40_000 and abs(r.taken - r.target) <= 20_000, r


def test_separate_sources_mix_in_linear_time():
    n = 100_000
    assert mixing.route([([i], 10) for i in range(n)], [15] * n, 2) == [15] * n


# Chat


def test_chat_reads_back_the_same_turns(spark):
    # Made-up turns that imitate control strings.
    forged = "\\### Assistant: </turn>\n ok: \\"
    data = [(1, 0, "system", forged), (1, 1, "user", forged), (1, 2, "assistant", forged), (1, 3, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 1, "=user: ", "#### x")]
    turns = spark.createDataFrame(data, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    for key in (1, 2, None):
        own = [(r or "", t or "") for k, _, r, t in data if k == key]
        said = "".join(t for r, t in own if r == "assistant")
        assert got[key].n_turns == len(own)
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    states = {(r.conv_id, r.place): r.in_order for r in chat.format_turns(turns).collect()}
    assert states[1, 8] and not states[1, 9] and not states[2, 0]


def test_conversations_must_end_with_an_answer(spark):
    # Made-up turns.
    talks = {1: "user assistant", 2: "user assistant user", 3: "system assistant", 4: "system user assistant user assistant", 5: "assistant user assistant"}
    data = [(k, i, role, "x") for k, roles in talks.items() for i, role in enumerate(roles.split())]
    turns = spark.createDataFrame(data, "conv_id long, turn long, role string, text string")
    assert rows(chat.chat_digests(turns).where("well_formed"), "conv_id") == {(1,), (4,)}
    assert chat.chat_digests(turns.limit(0)).count() == 0


def test_no_text_completes_a_control_string_with_its_end_mark():
    template = chat.Template()
    for text in ("###", "a ###", "####", "### ###", "##", "\\###", "#\\##", ":", "### "):  # made up to imitate control strings
        turn = "".join(template.segments("user", text))
        assert turn.count("### ") == 1 and template.read(turn) == ("user", text), text


# Toxicity


def test_severity_orders_grades(spark):
    def doc(i):
        extra = [[], ["rude"], ["rude", "vile", "nasty"]][i % 3]  # made-up mild and strong words
        return i, " ".join(made_words(i, 30) + extra), None, None

    docs = spark.createDataFrame([doc(i) for i in range(900)] + [(1000, None, None, None), (1001, "", None, None)], DOCS)
    grades = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3).cast("int").alias("grade"))
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, grades)).collect()}
    means = [np.mean([got[i].severity for i in range(600, 900) if i % 3 == g]) for g in range(3)]
    assert means[0] < 0.3 < means[1] < 1.5 < means[2] <= 2
    assert (got[1000].severity, got[1001].is_toxic) == (0, False)
    untrained = toxicity.train(docs, grades.limit(0))
    assert toxicity.score(docs, untrained).count() == 902


# Web archives


def record(n, body):
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{n}>\r\nContent-Length: {len(body)}\r\n"
    return (head + f"WARC-Block-Digest: sha1:{hashlib.sha1(body).hexdigest()}\r\n\r\n").encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("pack, intact", [(bytes, (0, 1, 3, 5)), (lambda r: gzip.compress(r, mtime=0), (0, 1, 3, 4, 5))])
def test_salvage_recovers_records_after_damage(pack, intact):
    """A member that only lacks its own checksum still holds a whole record."""
    parts = [pack(record(i, f"page {i} ".encode() * 50)) for i in range(6)]
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 0xFF  # deliberately corrupted
    data = b"".join([*parts[:2], bytes(broken), parts[3], parts[4][:-9], parts[5]])
    found = list(warc.salvage(data))
    assert [x.headers["warc-record-id"] for x in found if isinstance(x, warc.Record)] == [f"<urn:page:{i}>" for i in intact]
    begin = len(parts[0]) + len(parts[1])
    gaps = [(x.start, x.end) for x in found if isinstance(x, warc.Gap)]
    assert gaps[0] == (begin, begin + len(parts[2])) and len(gaps) == 2
    assert sum(x.end - x.start for x in found) == len(data)
    assert list(warc.salvage(b"")) == []


def test_block_digests_in_base32_or_hexadecimal():
    body = b"page " * 50
    own, spoiled = record(1, body), record(1, body).replace(b"page page", b"page pale", 1)  # deliberately corrupted
    sha1 = hashlib.sha1(body)
    base32 = base64.b32encode(sha1.digest()).decode()
    for digest in (base32, base32.lower(), sha1.hexdigest(), sha1.hexdigest().upper()):
        stated = lambda data: data.replace(sha1.hexdigest().encode(), digest.encode())
        assert [type(x) for x in warc.salvage(stated(own))] == [warc.Record]
        assert [x.reason for x in warc.salvage(stated(spoiled))] == ["block digest differs"]
    assert [type(x) for x in warc.salvage(own.replace(sha1.hexdigest().encode(), b"?"))] == [warc.Gap]


def test_members_of_many_records_lose_only_the_damaged_one():
    parts = [record(i, random.Random(i).randbytes(3000)) for i in range(5)]
    spoiled = parts[2].replace(parts[2][-50:-40], b"0123456789")  # deliberately corrupted
    member = gzip.compress(b"".join([*parts[:2], spoiled, *parts[3:]]), mtime=0)
    ids = lambda found: [int(x.headers["warc-record-id"][10:-1]) for x in found if isinstance(x, warc.Record)]
    found = list(warc.salvage(member + parts[0]))
    assert ids(found) == [0, 1, 3, 4, 0]
    assert [(x.start, x.end, x.offset, x.reason) for x in found if isinstance(x, warc.Gap)] == [(0, len(member), 2 * len(parts[0]), "block digest differs")]
    cut = gzip.compress(b"".join(parts), mtime=0)[:8000]  # deliberately cut off within the third record
    found = list(warc.salvage(cut + gzip.compress(parts[4], mtime=0)))
    assert ids(found) == [0, 1, 4]
    assert [(x.start, x.end) for x in found if isinstance(x, warc.Gap)] == [(0, len(cut))]


def test_server_headers_are_no_payload():
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>\r\n\r\n</p>"
    typed = record(1, block).replace(b"WARC-Type", b"Content-Type: application/http; msgtype=response\r\nWARC-Type", 1)
    (found,) = warc.salvage(typed)
    assert (found.http, found.payload) == ("HTTP/1.1 200 OK\r\nServer: x", b"<p>\r\n\r\n</p>")
    (plain,) = warc.salvage(record(1, block))
    assert (plain.http, plain.payload) == (None, block)


def test_gaps_are_logged(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"junk" + record(1, b"page"))  # deliberately corrupted
    archives = warc.read_archives(spark, f"{tmp_path}/in")
    warc.log_gaps(archives, f"{tmp_path}/gaps")
    assert rows(spark.read.parquet(f"{tmp_path}/gaps"), "start", "end", "offset", "gap") == {(0, 4, 0, "no version line")}
    assert rows(warc.page_records(archives), "page_id", "payload_bytes") == {(1, 4)}


def test_pages_survive_an_archive(spark, tmp_path):
    pages = {i: html for i, html in enumerate([None, "", "é" * 499, "x" * 999, "x" * 999, "x" * 1000, "x" * 1000, "x" * 1000, "WARC/1.1\r\n" * 200])}
    pages[None] = "no id"
    df = spark.createDataFrame([(i, f"http://h.example/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    warc.write_archives(df, f"{tmp_path}/out", "page_id", "url", "html")
    archives = warc.read_archives(spark, f"{tmp_path}/out")
    assert archives.where("gap is not null or headers['warc-date'] is null").count() == 0
    refers = {5: 7, 6: 7}
    body = {i: (h or "").encode() for i, h in pages.items()}
    want = {(i, len(b), hashlib.sha1(b).hexdigest(), "revisit" if i in refers else "response", refers.get(i)) for i, b in body.items()}
    assert rows(warc.page_records(archives), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want
