"""Personal data replaced by surrogates of the same type, with DataFrame functions only.

Mail addresses, network addresses, phone, card and social security numbers, access keys and names after a
title are found by one pattern. A name found so is replaced wherever else it stands in the same text, as a
capitalised word with or without a title. Every distinct entity gets one surrogate for the whole corpus, drawn from a
keyed digest, so mentions of one entity still refer to one entity and the key's holder can repeat the
run. A surrogate keeps type, length and separators, and a name keeps script, and gender where all its titles
agree on one. A number counts as a card only if it begins like one and its check digit is right, and its surrogate has a right one too.
Names that never follow a title are not found. Surrogates are checked against each other and against all entities found; on a collision a further one is drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAME = r"\p{Lu}[\p{L}'’-]{1,30}"
#: titles of women, of men, and of either
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Г-жа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин|Г-н"
EITHER = "Dr|Prof|Доктор"
MAIL = r"(?<![\p{L}\p{M}\p{N}_.+-])[\p{L}\p{M}\p{N}_.+-]++@[\p{L}\p{M}\p{N}_-]+(?:\.[\p{L}\p{M}\p{N}_-]+)+"
_HEX = "[0-9a-fA-F]{1,4}"
NETWORK = (r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
           rf"|(?<![\p{{L}}\d:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[a-fA-F:]*\d)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\p{{L}}\d:])")
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d.])(?:4\d{12}|[2-6]\d{13,18}|[2-6]\d{3}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|3\d{3}[ -]\d{6}[ -]\d{5})(?!\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d(?:[ .-]?\d){7,13}(?!\d)|(?<![\d.-])(?:\d[.-])?\d{3}[.-]\d{3}[.-]\d{4}(?![\d.-])"
#: numbers dialled within a country, which begin with 0
TRUNK = r"0(?<![\p{L}\d.,+/-]0)(?:\d{1,4}[ /-]\d{5,8}|\d{2,4}[ /-]\d{3,4}[ -]\d{2,4}|\d(?:[ .-]\d{2}){4})(?![.-]?\d)"
KEY = r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|(?:AKIA|ghp_|sk-|pk-|xox[abp]-)[A-Za-z0-9_-]{12,})(?![A-Za-z0-9])"
NAMED = rf"(?<!\p{{L}})(?:{FEMALE}|{MALE}|{EITHER})\.?(?: {_NAME}){{1,3}}"
ENTITY = "|".join([MAIL, NETWORK, SOCIAL, CARD, PHONE, TRUNK, KEY, NAMED])
#: entities and all capitalised words; a word ends where an entity begins
ENTITY_OR_WORD = rf"{ENTITY}|(?<!\p{{L}})\p{{Lu}}(?:(?!{ENTITY})[\p{{L}}'’-]){{1,30}}"
#: what may follow a name within a word
TAIL = "(['’][sS]|['’-]+)$"

#: syllables and endings (woman, man, either) from which names are made
LATIN = ["ba be bo da de do fa fe ga ge ka ke ko la le li lo ma me mi mo na ne no ra re ri ro sa se ta te".split(), ["lina", "nia", "rissa", "tte"], ["nard", "rik", "ton", "vin"], ["ber", "ley", "man", "sen"]]
CYRILLIC = ["ба бе бо да де до фа фе га ге ка ке ко ла ле ли ло ма ме ми мо на не но ра ре ри ро са се та те".split(), ["лина", "ния", "рисса", "тта"], ["нард", "рик", "тон", "вин"], ["бер", "лей", "ман", "сен"]]


def _byte(stream: Column, at: Column) -> Column:
    return F.conv(F.substring(stream, F.pmod(at, F.lit(60)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _alike(value: Column, stream: Column, latin: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Digits for digits, and letters of the same case for letters, Cyrillic ones for Cyrillic; other characters stay."""
    cyrillic = "абвгдежзийклмнопрстуфхцчшщъыьэюя"

    def one(c: Column, i: Column) -> Column:
        pick = lambda signs: F.substring(F.lit(signs), F.pmod(_byte(stream, i), F.lit(len(signs))) + 1, F.lit(1))
        return (F.when(c.between("0", "9"), pick("0123456789")).when(c.between("a", "z"), pick(latin)).when(c.between("A", "Z"), pick(latin.upper()))
                .when(c < "\x7f", c).when(c.between("а", "џ"), pick(cyrillic)).when(c.between("Ѐ", "Я"), pick(cyrillic.upper()))
                .when(c.rlike(r"\p{Lu}"), pick(latin.upper())).when(c.rlike(r"\p{L}"), pick(latin)).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), one), "")


def _valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _number(value: Column, stream: Column) -> Column:
    """Other digits. Cards keep their first digit, which tells the issuer's kind, and a right check digit; a leading 0 stays."""
    drawn = _alike(value, stream)
    body = F.concat(F.left(value, F.lit(1)), F.substring(drawn, F.lit(2), F.length(value) - 2))
    card = F.transform(F.array(body), lambda b: F.filter(F.array(*[F.concat(b, F.lit(d)) for d in "0123456789"]), _valid)[0])[0]
    return (F.when(F.length(value).between(13, 19) & _valid(value), card)
            .when(value.startswith("0"), F.concat(F.lit("0"), F.substring(drawn, F.lit(2), F.length(value)))).otherwise(drawn))


def _name(kind: Column, value: Column, stream: Column, draw: Column) -> Column:
    def made(parts) -> Column:
        syllables, *endings = [F.array(*map(F.lit, x)) for x in parts]
        pick = lambda words, at, n: F.get(words, F.pmod(_byte(stream, at), F.lit(n)))
        body = F.array_join(F.transform(F.sequence(F.lit(0), 1 + draw), lambda i: pick(syllables, i, len(parts[0]))), "")
        end = F.when(kind == "woman", pick(endings[0], F.lit(50), 4)).when(kind == "man", pick(endings[1], F.lit(50), 4)).otherwise(pick(endings[2], F.lit(50), 4))
        return F.concat(body, end)
    return F.when(value.rlike(r"\p{IsCyrillic}"), made(CYRILLIC)).otherwise(made(LATIN))


def surrogate(kind: Column, value: Column, key: str, draw: Column) -> Column:
    """The surrogate of an entity at its given draw; a later draw gives another one. Names are in lower case."""
    digest = lambda part: F.sha2(F.concat_ws("|", F.lit(key), kind, value, draw.cast("string"), F.lit(part)), 256)
    stream = F.concat(digest("a"), digest("b"))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (1 + F.pmod(_byte(stream, i), F.lit(254))).cast("string")), ".")
    mail = F.concat(_alike(F.substring_index(value, "@", 1), stream), F.lit("@"), F.substring(F.translate(digest("c"), "0123456789", "ghijklmnop"), 1, 8),
                    F.lit(".example."), F.when(value.rlike(r"\.(com|net|org)$"), F.substring_index(value, ".", -1)).otherwise("com"))
    hexed = F.when(value.rlike("^[0-9a-f]+$"), F.substring(stream, F.lit(1), F.length(value))).when(
        value.rlike("^[0-9A-F]+$"), F.upper(F.substring(stream, F.lit(1), F.length(value))))
    prefix = F.regexp_extract(value, r"^(AKIA|ghp_|sk-|pk-|xox[abp]-)", 1)
    secret = F.coalesce(hexed, F.concat(prefix, _alike(F.substring(value, F.length(prefix) + 1, F.length(value)), stream)))
    return (F.when(kind == "mail", mail).when(kind == "network", F.when(value.contains(":"), _alike(value, stream, "abcdef")).otherwise(octets))
            .when(kind == "number", _number(value, stream))
            .when(kind == "key", secret).otherwise(_name(kind, value, stream, draw)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each entity (kind, value), different from all others and from every entity."""
    known = entities.select("kind", "value").distinct().checkpoint()
    done, draw, open_ = None, 0, known
    while not open_.isEmpty():
        drawn = open_.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, F.lit(draw))).withColumn("late", F.lit(1))
        drawn = drawn.join(known.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate", "late")
        everyone = drawn if done is None else drawn.union(done.withColumn("late", F.lit(0)))
        first = everyone.groupBy("kind", "surrogate").agg(F.min(F.struct("late", "value")).alias("first")).select("kind", "surrogate", "first.value")
        done = first.select("kind", "value", "surrogate").checkpoint()
        open_, draw = known.join(done, ["kind", "value"], "left_anti").checkpoint(), draw + 1
    return known.withColumn("surrogate", F.lit("")) if done is None else done


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the text with surrogates, and n_replaced.

    Null texts stay null. Rows may repeat, share an id or have none. Numbers that differ only in separators
    are one entity, as are addresses and names that differ in case, and names that differ in the form of an
    apostrophe. n_replaced counts a title with its names as one. Other columns are not read.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    keyed = rows.withColumns({"k1": F.xxhash64("id", "text"), "k2": F.xxhash64("text", F.lit(1))})
    pattern = F.when(text.rlike(NAMED), F.lit(ENTITY_OR_WORD)).otherwise(F.lit(ENTITY))
    marked = keyed.select("k1", "k2", F.posexplode(F.regexp_extract_all(text, pattern, F.lit(0))).alias("at", "found"))
    found, mention = F.col("found"), F.col("mention")
    title = F.regexp_replace(F.substring_index(found, " ", 1), r"\.$", "")
    kind = (F.when(found.contains("@"), "mail").when(found.rlike(f"^(?:{NETWORK})$"), "network")
            .when(found.rlike(f"^(?:{CARD})$") & ~_valid(F.regexp_replace(found, "[ -]", "")), "word")  # an order number, say
            .when(found.rlike(r"^[\d+(][\d ()/.-]*$") & (F.length(found) < 32), "number").when(found.rlike(f"^(?:{KEY})$"), "key")
            .when(~found.contains(" "), "word")
            .when(title.rlike(f"^(?:{FEMALE})$"), "woman").when(title.rlike(f"^(?:{MALE})$"), "man").otherwise("either"))
    titled = F.col("kind").isin("woman", "man", "either")  # each name after the title is an entity
    parts = F.when(titled, F.slice(F.split("found", " "), 2, 9)).otherwise(F.array("found"))
    bare = F.regexp_replace(mention, TAIL, "")
    plain = (F.when(F.col("kind") == "number", F.regexp_replace(mention, r"\D", "")).when(F.col("kind").isin("mail", "network"), F.lower(mention))
             .when(titled | (F.col("kind") == "word"), F.lower(F.translate(bare, "’", "'"))).otherwise(mention))
    mentions = (marked.dropDuplicates(["k1", "k2", "at"]).withColumn("kind", kind)
                .select("k1", "k2", "at", "kind", F.when(titled, F.concat(F.substring_index("found", " ", 1), F.lit(" "))).otherwise("").alias("title"),
                        F.posexplode(parts).alias("part", "mention")).withColumn("value", plain).checkpoint())
    names, words = mentions.where(titled), mentions.where("kind = 'word'")
    woman, man = F.max(F.col("kind") == "woman"), F.max(F.col("kind") == "man")
    genders = names.groupBy("value").agg(F.when(woman & ~man, "woman").when(man & ~woman, "man").otherwise("either").alias("kind"))
    others = mentions.where(~titled & (F.col("kind") != "word"))
    given = assign_surrogates(others.select("kind", "value").union(genders.select("kind", "value")), key)
    in_text = names.select("k1", "k2", "value").distinct()
    entities = others.union(names.union(words.join(in_text, ["k1", "k2", "value"], "left_semi").select(mentions.columns)).withColumn("kind", F.lit("name")))
    chosen = entities.join(given.withColumn("kind", F.when(titled, "name").otherwise(F.col("kind"))), ["kind", "value"])
    laid_out = F.aggregate(F.split("mention", ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("i")), lambda a, c: F.when(
        c.between("0", "9"), F.struct(F.concat(a["out"], F.substring(F.col("surrogate"), a["i"], F.lit(1))).alias("out"), (a["i"] + 1).alias("i")))
        .otherwise(F.struct(F.concat(a["out"], c).alias("out"), a["i"].alias("i"))))["out"]
    cased = F.when(bare == F.upper(bare), F.upper("surrogate")).otherwise(F.initcap("surrogate"))
    put = (F.when(F.col("kind") == "number", laid_out).when(F.col("kind") == "name", F.concat(cased, F.regexp_extract(mention, TAIL, 1)))
           .otherwise(F.col("surrogate")))
    whole = chosen.groupBy("k1", "k2", "at", "title").agg(F.sort_array(F.collect_list(F.struct("part", put.alias("put")))).alias("names"))
    replaced = whole.select("k1", "k2", "at", F.concat("title", F.array_join("names.put", " ")).alias("put"), F.lit(1).alias("new"))
    same = words.join(in_text, ["k1", "k2", "value"], "left_anti").select("k1", "k2", "at", mention.alias("put"), F.lit(0).alias("new"))
    by_text = replaced.union(same).groupBy("k1", "k2").agg(F.sort_array(F.collect_list(F.struct("at", "put"))).alias("puts"), F.sum("new").alias("n"))
    pieces = F.zip_with(F.split("text", pattern, -1), F.concat(F.col("puts.put"), F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    return keyed.join(by_text, ["k1", "k2"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("puts").isNull(), text).otherwise(F.array_join(pieces, "")).alias("text"),
        F.coalesce(F.col("n").cast("int"), F.lit(0)).alias("n_replaced"))
