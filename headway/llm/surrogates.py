"""Replacing personal data by keyed surrogates of the same type, gender, script and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.common import documents, let, store

SURROGATE_KEY = "corpus-surrogates"

TITLES = {
    "male": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Господин"],
    "female": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Señora", "Госпожа"],
    "neutral": ["Dr", "Prof"],
}
# Given names by script and gender; family names are built from the syllables below.
GIVEN_NAMES = {
    ("latin", "male"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Leon", "Martin", "Oscar"],
    ("latin", "female"): ["Alice", "Clara", "Emma", "Helena", "Julia", "Laura", "Marta", "Sofia"],
    ("latin", "neutral"): ["Alex", "Andrea", "Charlie", "Kim", "Robin", "Sam", "Sascha", "Toni"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
    ("cyrillic", "female"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("cyrillic", "neutral"): ["Женя", "Лера", "Паша", "Саша", "Слава", "Тоня", "Шура", "Юля"],
}
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru", "sa", "te", "vi", "wo", "za", "li"],
    "cyrillic": ["ба", "де", "фи", "го", "ку", "ла", "ме", "ни", "по", "ру", "са", "те", "ви", "во", "за", "ли"],
}

_TITLE = "(?:" + "|".join(t for group in TITLES.values() for t in group) + ")"
_NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
# The whole-match pattern of each kind, in order of preference.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\w)",
    "identity": r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    "person": rf"(?<![\p{{L}}]){_TITLE}\.?\x20{_NAME}(?:\x20{_NAME})?",
}
ANY_ENTITY = "|".join(PATTERNS.values())
_FULL_NAME = rf"^{_NAME}\x20{_NAME}$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def describe(mentions: DataFrame) -> DataFrame:
    """Add ``kind``, ``entity``, ``gender`` and ``script`` to the distinct ``mention`` strings.

    ``entity`` is what mentions of one thing share: a phone number's last ten
    digits however written, an address in lower case, a name without title.
    """
    mention = F.col("mention")
    kind = F.coalesce(*[F.when(mention.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()],
                      F.when(mention.rlike(_FULL_NAME), "person").otherwise("card"))
    name = F.regexp_replace(mention, rf"^{_TITLE}\.?\x20", "")
    gender = F.coalesce(
        *[F.when(mention.rlike(f"^(?:{'|'.join(t)})\\b"), F.lit(g)) for g, t in TITLES.items()], F.lit("neutral")
    )
    return mentions.withColumn("kind", kind).select(
        "mention", "kind",
        F.when(F.col("kind").isin("email", "address"), F.lower(mention)).when(F.col("kind") == "person", F.lower(name))
        .when(F.col("kind") == "phone", F.right(_digits(mention), F.lit(10))).otherwise(_digits(mention)).alias("entity"),
        F.when(F.col("kind") == "person", gender).otherwise("").alias("gender"),
        F.when(F.col("kind") != "person", "").when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
        .alias("script"),
    )


def settle_genders(mentions: DataFrame) -> DataFrame:
    """Persons whose titles leave the gender open get the one that their other titles tell, if they agree."""
    same = Window.partitionBy("kind", "entity")  # the few ways to write one thing
    told = F.when(F.col("gender") != "neutral", F.col("gender"))
    least, greatest = F.min(told).over(same), F.max(told).over(same)
    return mentions.withColumn("gender", F.when((F.col("gender") == "neutral") & (least == greatest), least).otherwise(F.col("gender")))


def _pick(values: list[str], digest: Column, at: int) -> Column:
    """One of 8 or 16 values by a hexadecimal digit of ``digest``."""
    number = F.conv(F.substring(digest, at, 1), 16, 10).cast("int") % len(values)
    return F.get(F.array(*map(F.lit, values)), number)


def _checked(digits: Column) -> Column:
    """``digits`` followed by their Luhn check digit."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when((n - i) % 2 == 0, doubled).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)
    return F.concat(digits, ((10 - total % 10) % 10).cast("string"))


def propose(entities: DataFrame, attempt: int, key: str) -> DataFrame:
    """Add a keyed ``surrogate`` to every entity; another ``attempt`` gives another one."""
    entity, kind = F.col("entity"), F.col("kind")

    def keyed(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), *parts, F.lit(attempt)), 256)

    digest = keyed(kind, entity)
    digits = F.translate(digest, "abcdef", "012345")
    lead = F.translate(digits, "01", "23")  # numbers do not start with 0 or 1
    letters = F.translate(digest, "0123456789", "ghjkmnpqrs")
    octets = [F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int") for i in range(4)]
    mailbox, host = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    shaped = F.array_join(F.transform(F.split(mailbox, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, i % 64 + 1, F.lit(1))
    ).when(c.rlike(r"\p{L}"), F.substring(letters, i % 64 + 1, F.lit(1))).otherwise(c)), "")

    def person() -> Column:
        given, _, family = (F.regexp_extract(entity, r"^(?:(\S+)( ))?(\S+)$", i) for i in (1, 2, 3))
        family_digest, chosen = keyed(F.lit("family"), family), None
        for script, parts in SYLLABLES.items():
            surname = F.initcap(F.concat(*[_pick(parts, family_digest, i) for i in range(1, 6)]))
            for gender in TITLES:
                first = F.when(given != "", F.concat(_pick(GIVEN_NAMES[script, gender], digest, 1), F.lit(" ")))
                full = F.concat(F.coalesce(first, F.lit("")), surname)
                match = (F.col("script") == script) & (F.col("gender") == gender)
                chosen = F.when(match, full) if chosen is None else chosen.when(match, full)
        return chosen

    card = _checked(F.concat(F.substring(entity, 1, 1), F.substring(digits, F.lit(2), F.length(entity) - 2)))
    return entities.withColumn(
        "surrogate",
        F.when(kind == "email", F.concat(shaped, F.lit("@"), F.translate(
            F.substring(keyed(F.lit("host"), host), 1, 8), "0123456789", "ghjkmnpqrs"), F.lit(".example")))
        .when(kind == "address", F.concat_ws(".", octets[0] % 223 + 1, octets[1], octets[2], octets[3] % 254 + 1))
        .when(kind == "phone", F.concat(F.substring(lead, 1, 1), F.substring(digits, 2, 2), F.substring(lead, 4, 1),
                                        F.substring(digits, 5, 6)))
        .when(kind == "identity", F.concat(F.lit("9"), F.substring(digits, 2, 8)))
        .when(kind == "card", card).otherwise(person()),
    )


def assign_surrogates(entities: DataFrame, key: str = SURROGATE_KEY) -> DataFrame:
    """One ``surrogate`` for each distinct entity, unlike every other surrogate and every real entity.

    Entities whose proposal is taken, or occurs in the corpus itself, get
    another one in the next round, until none is left.
    """
    same = ["kind", "entity", "gender", "script"]
    # names count as different if their titles tell the gender apart, so "Mr" and "Mrs Smith" stay a family
    taken_by = lambda name: F.lower(F.concat_ws("|", "gender", name)).alias("taken")
    real = entities.select("kind", taken_by("entity")).distinct()
    left, done, attempt = entities.select(same).distinct(), None, 0
    while done is None or not left.isEmpty():
        taken = real if done is None else real.union(done.select("kind", taken_by("surrogate")))
        tried = propose(left, attempt, key).select("*", taken_by("surrogate"))
        free = tried.join(taken, ["kind", "taken"], "left_anti")
        winners = free.groupBy("kind", "taken").agg(F.min(F.struct(*same[1:], "surrogate")).alias("w"))
        new = store(winners.select("kind", "w.*"), "surrogates")
        done = new if done is None else done.union(new)
        left = left.join(new, same, "left_anti")
        attempt += 1
    return done


def _written(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the mention: its separators, country code or title stay."""
    digits = F.length(_digits(mention))
    kept = digits - F.length(surrogate)

    def fill(c: Column, i: Column) -> Column:
        at = F.length(_digits(F.substring(mention, F.lit(1), i + 1))) - kept
        return F.when(c.rlike("[0-9]") & (at > 0), F.substring(surrogate, at, F.lit(1))).otherwise(c)

    title = F.regexp_extract(mention, rf"^{_TITLE}\.?\x20", 0)
    return (
        F.when(kind.isin("email", "address"), surrogate).when(kind == "person", F.concat(title, surrogate))
        .otherwise(F.array_join(F.transform(F.split(mention, ""), fill), ""))
    )


def replace_entities(docs: DataFrame, key: str = SURROGATE_KEY) -> DataFrame:
    """The documents with the personal data in ``text`` replaced; all columns are kept.

    One entity has one surrogate in the whole corpus, and different entities
    have different ones.  A full name that a text gives with a title is also
    replaced where it stands there without one.  Texts without personal data, empty and null ones
    stay as they are; repeated rows are changed alike; an empty table stays
    empty.
    """
    has = F.coalesce(F.col("text").rlike("[0-9@]|" + _TITLE) & F.col("text").rlike(ANY_ENTITY), F.lit(False))
    found = docs.where(has).withColumn("_text_id", F.sha2("text", 256))
    pairs = found.select(
        "_text_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY_ENTITY), F.lit(0)))).alias("mention")
    )
    title = rf"^{_TITLE}\.?\x20"
    untitled = pairs.where(F.col("mention").rlike(title)).select("_text_id", F.regexp_replace("mention", title, "").alias("mention"))
    pairs = store(pairs.union(untitled.where(F.col("mention").rlike(_FULL_NAME))).distinct(), "mentions")
    mentions = store(settle_genders(describe(pairs.select("mention").distinct())), "described-mentions")
    chosen = assign_surrogates(mentions, key)
    written = mentions.join(chosen, ["kind", "entity", "gender", "script"]).select(
        "mention", _written(F.col("mention"), F.col("kind"), F.col("surrogate")).alias("surrogate")
    )
    by_text = pairs.join(written, "mention").groupBy("_text_id").agg(
        F.map_from_entries(F.collect_list(F.struct("mention", "surrogate"))).alias("_surrogates"),
        F.array_join(F.collect_list(F.when(F.col("mention").rlike(_FULL_NAME), F.col("mention"))), "|").alias("_names"),
    )
    names = F.concat(F.lit(ANY_ENTITY + r"|(?<!\p{L})(?:"), "_names", F.lit(r")(?!\p{L}|-\p{L})"))
    entities = F.when(F.col("_names") == "", ANY_ENTITY).otherwise(names)

    def rebuilt(m: Column) -> Column:
        parts = F.arrays_zip(
            F.split("text", entities, -1).alias("gap"), F.regexp_extract_all("text", entities, F.lit(0)).alias("hit"),
        )
        return F.array_join(F.flatten(F.transform(parts, lambda p: F.array(
            p["gap"], F.when(p["hit"].isNotNull(), F.element_at(m, p["hit"])).otherwise("")))), "")

    changed = found.join(by_text, "_text_id").withColumn("text", let(F.col("_surrogates"), rebuilt))
    return docs.where(~has).unionByName(changed.select(docs.columns))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates in place of personal data."""
    return replace_entities(documents(spark, folder)).select("doc_id", "text")
