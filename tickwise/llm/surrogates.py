"""Replace personal data in texts by keyed surrogates of the same kind.

Entities are found by patterns. A name that follows a title is then found wherever
else it stands in the same text, with or without one. Each entity gets a surrogate that follows from a secret
key: numbers and codes keep their length and punctuation, addresses keep their form,
and names keep their script and gender, which titles tell before endings do. The same
entity has the same surrogate everywhere, however an address is capitalized or a number
is spaced, and two entities never share one: claims to surrogates are compared over
the whole corpus, and all but one of the claimants of a surrogate draw again.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import bound, fields, saved

#: Titles that introduce a name, by the gender that they tell.
TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Madame", "Mme", "Frau", "Señora", "Sra", "Госпожа", "Κυρία"],
    "male": ["Mr", "Monsieur", "Herr", "Señor", "Sr", "Господин", "Κύριος"],
    "any": ["Dr", "Prof"],
}
ALL_TITLES = [t for titles in TITLES.values() for t in titles]
#: Women's names mostly end in a vowel of this kind; these common names don't follow that.
FEMALE_ENDING = "[aeаяαη]$"
OTHER_FEMALE = ["Carmen", "Doris", "Elizabeth", "Ingrid", "Isabel", "Karen", "Margaret", "Raquel", "Ruth", "Susan", "Любовь"]
OTHER_MALE = ["George", "Joshua", "Luca", "Mike", "Philippe", "Pierre", "Steve", "Илья", "Никита"]
#: Syllables of made-up names, and their last letters for women, men and names of both, by script.
SYLLABLES = {
    "latin": "ba bel da den fa gar ka lan lo mar mo nor ra ren sa sol ta tor va win",
    "cyrillic": "ба бел ва вин гор да ден ка лан ло мар мо нор ра рен са сол та тор фа",
    "greek": "βα γα δα κα λα λο μα μο να νορ πα ρα ρεν σα σολ τα τορ φα χα ψα",
}
ENDINGS = {"latin": ("na", "n", "is"), "cyrillic": ("на", "н", "ис"), "greek": ("να", "ν", "ις")}
#: Country codes of phone numbers have one or two digits where they begin so, else three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

TITLED = rf"\b(?:{'|'.join(ALL_TITLES)})\.? "
NAME = r"\p{Lu}\p{L}*+(?:(?!['’]s(?!\p{L}))['’-]\p{L}++)*+"
#: Phone numbers without a country code: ten digits as 3-3-4, or a leading 0 and nine digits or more, but no date.
NATIONAL = [
    r"(?:1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"(?=\(?0(?:[ ()./-]{0,2}\d){8})(?!\d\d[ ./-]\d\d[ ./-](?:19|20)\d\d(?!\d))(?:\(0\d{1,4}\) ?|0\d{1,4}[ ./-])\d{2,8}(?:[ ./-]\d{2,8}){0,4}",
]
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "phone": r"\+(?=(?:[ ()./-]{0,2}\d){7})\d{1,3}(?:[ .-]?\(\d{1,5}\))?(?:[ .-]?\d(?=[ .-]))?(?:[ ./-]?\d{2,8}){1,4}(?![./-]?\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "number": r"(?<![\p{L}\d])(?:\d{3}-\d{2}-\d{4}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{9,19})(?![\p{L}\d])",
    "code": r"(?<![\p{L}\d_-])(?=[A-Za-z_-]*+\d)[A-Za-z0-9_-]{16,}(?![\p{L}\d])",
    "national phone": rf"(?<![\p{{L}}\d])(?:{'|'.join(NATIONAL)})(?![./-]?\d)",
    "name": rf"(?=\p{{Lu}}[\p{{L}}'’-])(?<={TITLED}|{TITLED}\p{{Lu}}[\p{{L}}'’-]{{1,20}} ){NAME}",
}
ENTITY = "|".join(PATTERNS.values())
#: Every text with an entity matches this much faster pattern.
HINT = rf"[0-9@]|(?=[{''.join(sorted({t[0] for t in ALL_TITLES}))}])(?:{'|'.join(ALL_TITLES)})\.? \p{{Lu}}"


def kind_of(value: Column) -> Column:
    """The kind of an entity, from its own characters."""
    return (
        F.when(value.contains("@"), "email")
        .when(value.startswith("+"), "phone")
        .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
        .when(value.rlike(r"^[\d ()./-]+$"), "number")
        .when(value.rlike(r"\d"), "code")
        .otherwise("name")
    )


def entity_of(value: Column) -> Column:
    """What all spellings of an entity share: addresses in lower case, numbers without what parts their digits.

    A number with a country code is another entity than one without.
    """
    kind = kind_of(value)
    return F.when(kind == "email", F.lower(value)).when(kind.isin("phone", "number"), F.regexp_replace(value, r"[^+\d]", "")).otherwise(value)


def spelled_like(value: Column, new: Column) -> Column:
    """The surrogate ``new`` of an entity, spelled as the mention ``value`` of it is."""
    kind, characters = kind_of(value), F.split(value, "")
    upper = lambda c, i: F.when(F.get(characters, i).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)
    cased = F.array_join(F.transform(F.split(new, ""), upper), "")
    digits = F.regexp_replace(new, r"\D", "")
    before = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i), r"\D", ""))
    spaced = F.array_join(F.transform(characters, lambda c, i: F.when(c.rlike(r"\d"), F.substr(digits, before(i) + 1, F.lit(1))).otherwise(c)), "")
    longer = F.substr(digits, F.length(F.regexp_replace(value, r"\D", "")) + 1, F.length(digits))
    return F.when(kind == "email", cased).when(kind.isin("phone", "number"), F.concat(spaced, longer)).otherwise(new)


def _with_mentions(found: Column) -> Column:
    """The pattern of all entities of a text, other mentions of the names ``found`` in it included."""
    names = F.array_distinct(F.filter(found, lambda x: ~x.rlike(r"[\d@]") & (F.length(x) > 1)))
    longest_first = F.transform(F.sort_array(F.transform(names, lambda x: F.struct(F.length(x), x.alias("name"))), asc=False), lambda x: x["name"])
    mentions = F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}\d])(?:"), F.array_join(longest_first, "|"), F.lit(r")(?![\p{L}\d])"))
    return F.when(F.size(names) > 0, mentions).otherwise(ENTITY)


def _scrambled(value: Column, draws: Column) -> Column:
    """``value`` with each letter and digit replaced by another of its kind."""

    span = F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)  # hexadecimal stays so

    def change(c: Column, i: Column) -> Column:
        draw = F.get(draws, i % 64)
        pick = lambda pool, n: F.substr(F.lit(pool), draw % n + 1, F.lit(1))
        letter = F.when(c.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", span)).otherwise(pick("abcdefghijklmnopqrstuvwxyz", span))
        return F.when(c.rlike("[0-9]"), pick("0123456789", F.lit(10))).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), change), "")


def _name(value: Column, gender: Column, draws: Column, length: Column) -> Column:
    """A made-up name of ``length`` syllables in the script of ``value`` and of its gender, guessed from ``value`` where NULL."""
    guessed = F.when(value.isin(OTHER_FEMALE) | (value.rlike(FEMALE_ENDING) & ~value.isin(OTHER_MALE)), "female").otherwise("male")
    told = F.coalesce(gender, guessed)

    def ending(female: str, male: str, both: str) -> Column:
        return F.when(told == "female", female).when(told == "male", male).otherwise(both)

    def made(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script].split()))
        body = F.transform(F.sequence(F.lit(1), length), lambda i: F.get(syllables, F.get(draws, i % 64) % 20))
        return F.initcap(F.concat(F.array_join(body, ""), ending(*ENDINGS[script])))

    return F.when(value.rlike(r"\p{IsCyrillic}"), made("cyrillic")).when(value.rlike(r"\p{IsGreek}"), made("greek")).otherwise(made("latin"))


def surrogate(value: Column, gender: Column, attempt: Column, key: Column) -> Column:
    """What an entity claims at its ``attempt``-th draw, from 0.

    From the eighth draw on, surrogates grow longer, so that a free one is always found.
    """
    digest = F.sha2(F.concat_ws("\x1f", key, value, attempt.cast("string")), 512)
    byte = lambda hexadecimal, i: F.conv(F.substr(hexadecimal, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
    draws = bound(digest, lambda d: F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: byte(d, i)))
    return bound(draws, lambda d: _drawn(value, gender, attempt, d))


def _drawn(value: Column, gender: Column, attempt: Column, draws: Column) -> Column:
    kind, more = kind_of(value), F.repeat(F.lit("0"), F.greatest(F.lit(0), attempt - 7))
    fixed = F.regexp_extract(value, COUNTRY, 0)
    end = F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0)).otherwise("")
    middle = F.substr(value, F.length(fixed) + 1, F.length(value) - F.length(fixed) - F.length(end))
    octets = F.transform(F.slice(draws, 1, 4), lambda x: (x % 254 + 1).cast("string"))
    return (
        F.when(kind == "name", _name(value, gender, draws, 2 + attempt))
        .when((kind == "ip") & (attempt < 8), F.array_join(octets, "."))
        .otherwise(F.concat(fixed, _scrambled(F.concat(middle, more), draws), end))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(value, surrogate)`` for each distinct ``value``: no surrogate twice, none a real entity.

    A column ``gender`` (``female``, ``male`` or ``both``) sets that of a name's surrogate.
    Each kind of entity has its own secret, made from ``key``. The secrets are rows of a
    table, so neither plans nor event logs show them.
    """
    kinds = ["email", "phone", "ip", "number", "code", "name"]
    secrets = entities.sparkSession.createDataFrame([(k, hmac.digest(key.encode(), k.encode(), "sha256").hex()) for k in kinds], "kind string, secret string")

    def draw(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("kind", kind_of(F.col("value"))).join(F.broadcast(secrets), "kind")
        return keyed.select("value", "gender", "attempt", surrogate(F.col("value"), F.col("gender"), F.col("attempt"), F.col("secret")).alias("surrogate"))

    gender = F.max("gender") if "gender" in entities.columns else F.lit(None).cast("string")
    entities = saved(entities.groupBy("value").agg(gender.alias("gender")))
    claims = saved(draw(entities.withColumn("attempt", F.lit(0))))
    while True:
        owners = claims.groupBy("surrogate").agg(F.min(F.struct(-F.col("attempt"), "value"))["value"].alias("owner"), F.count(F.lit(1)).alias("n"))
        real = entities.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        contested = owners.join(real, "surrogate", "left").where("n > 1 or real")
        losers = saved(
            claims.join(contested, "surrogate").where("real or value <> owner").select("value", "gender", (F.col("attempt") + 1).alias("attempt"))
        )
        if losers.isEmpty():
            return claims.select("value", "surrogate")
        claims = saved(claims.join(losers, "value", "left_anti").union(draw(losers)))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", row: str = "doc_id") -> DataFrame:
    """``docs`` with surrogates in ``text``, and the number of entities replaced.

    ``key`` is the secret that surrogates follow from. Texts without entities stay as
    they are, and a NULL text stays NULL. A name has the gender that its titles tell
    anywhere in ``docs``; one with titles of both gets a surrogate that fits both. Only texts with entities are shuffled. A
    column ``n_replaced`` of ``docs`` is replaced.
    """
    whole = F.col("doc")[text]
    entities = F.when(whole.rlike(HINT), F.regexp_extract_all(whole, F.lit(ENTITY), F.lit(0)))
    found = docs.select(F.struct("*").alias("doc")).withColumn("_found", F.coalesce(entities, F.array().cast("array<string>")))
    found = found.withColumn("_pattern", _with_mentions(F.col("_found")))
    mentioned = F.col("_pattern") != ENTITY
    found = found.withColumn("_found", F.when(mentioned, F.regexp_extract_all(whole, F.col("_pattern"), F.lit(0))).otherwise(F.col("_found")))
    found = found.withColumn("_row", F.when(F.size("_found") > 0, F.sha2(F.concat_ws("\x1f", F.col("doc")[row].cast("string"), whole), 256)))
    columns = [c for c in docs.columns if c != "n_replaced"]
    titled = lambda gender: F.regexp_extract_all(whole, F.lit(rf"\b(?:{'|'.join(TITLES[gender])})\.? ({NAME})"), F.lit(1))
    named = found.where(F.size("_found") > 0).select("_row", "_found", *[F.when(mentioned, titled(g)).alias(g) for g in ("female", "male")])
    told = [F.coalesce(F.array_contains(g, F.col("value")), F.lit(False)).alias(g) for g in ("female", "male")]
    places = saved(named.select("_row", "female", "male", F.posexplode("_found").alias("at", "value")).select("_row", "at", "value", *told).distinct())
    mentions = places.groupBy("value").agg(F.max("female").alias("female"), F.max("male").alias("male")).withColumn("entity", entity_of(F.col("value")))
    gender = F.when(F.col("female") & F.col("male"), "both").when(F.col("female"), "female").when(F.col("male"), "male")
    mentions = saved(mentions.select("value", "entity", gender.alias("gender")))
    drawn = assign_surrogates(mentions.select(F.col("entity").alias("value"), "gender"), key).withColumnRenamed("value", "entity")
    names = mentions.join(drawn, "entity").select("value", spelled_like(F.col("value"), F.col("surrogate")).alias("surrogate"))
    new = places.join(names, "value").groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate")))["surrogate"].alias("_new"))
    gaps = F.when(F.col("_pattern") != ENTITY, F.split(whole, F.col("_pattern"))).otherwise(F.split(whole, ENTITY))
    filled = F.array_join(F.zip_with(gaps, F.col("_new"), lambda gap, s: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(s, F.lit("")))), "")
    changed = found.where(F.size("_found") > 0).join(new, "_row")

    def out(df: DataFrame, new_text: Column) -> DataFrame:
        shown = [new_text.alias(text) if c == text else column for c, column in zip(columns, fields("doc", columns))]
        return df.select(*shown, F.size("_found").cast("long").alias("n_replaced"))

    return out(found.where(F.size("_found") == 0), whole).union(out(changed, filled))
