"""Replaces personal data in texts by surrogates of the same kind and form.

All steps are DataFrame expressions.  Every different entity of the corpus gets
one surrogate, derived from a secret key, so that mentions that referred to the
same person or address still do and different ones stay apart.  Numbers are the
same with any separators, and names are replaced part by part.  Letters become
letters of the same script, kind and case, digits become digits, and titles,
country codes and top-level domains stay; a first name that is known for a
gender is replaced by one of the same gender.

Names are found after a title; elsewhere in that document, their surname is
replaced too, with the parts of names before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm.tables import stored

_WORD = r"[\p{L}\p{M}\p{N}._%+-]"
_TITLE = r"(?:Mr|Mrs|Ms|Mx|Miss|Dr|Prof|Professor|Sir|Herr|Frau|Señora?|Monsieur|Madame)\b\.?"
# Small words inside names.
_PARTICLE = "(?:van|von|de|der|den|del|della|di|da|do|dos|du|la|le|ten|ter|zu|zur|al|el|bin|ibn)"
# A word with inner capitals, hyphens and apostrophes, but without a genitive's 's, or an initial.
_NAME = (r"(?:(?:\p{Ll}{1,2}['’-])?\p{Lu}(?:[\p{L}\p{M}]|-(?=\p{L})|['’](?=\p{L})(?!s(?![\p{L}\p{M}])))++"
         r"|\p{Lu}\.)")
#: Kind -> pattern; where two kinds could match, the first one does.  Groups repeat possessively
#: or a few times only: others go one call deeper with each repetition, and a long word ends the process.  Most begin with a look
#: at the next character, which rules out nearly all places at little cost.
PATTERNS = {
    "email": rf"(?<!{_WORD}){_WORD}++@[\p{{L}}\p{{M}}\p{{N}}-]+(?:\.[\p{{L}}\p{{M}}\p{{N}}-]+)++",
    "ip": r"(?=\d)(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "iban": r"(?=[A-Z]{2}\d)(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?=\d)(?<![\p{L}\p{N}])(?:\d{4}[ -]?){3}\d{4}(?![\p{L}\p{N}])",
    "card_15": r"(?=3)(?<![\p{L}\p{N}])3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?![\p{L}\p{N}])",
    "social_security": r"(?=\d)(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": r"(?=[+(\d])(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\p{N})",
    "foreign_phone": r"(?=\+)(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\p{N})",
    "secret": r"(?=[0-9a-fA-F]{32})(?<![\p{L}\p{N}])(?=[a-fA-F]*\d)[0-9a-fA-F]{32,64}(?![\p{L}\p{N}])",
    "person": rf"(?=[DFHMPS])(?<!\p{{L}})(?:{_TITLE} ){{1,9}}(?:{_PARTICLE} )*+{_NAME}(?: (?:{_PARTICLE} )*+{_NAME})*+",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
# Start and end that a surrogate keeps: country code and top-level domain.
_KEPT = (r"^(\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|)"
         r"(.*?)(\.[\p{L}\p{M}]+|)$")
_SEPARATORS = " .()-"
# Letters and digits change within their row.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñ",
             "αεηιουω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ")
# First and last code point of scripts with thousands of letters.
LARGE_SCRIPTS = ((0x3400, 0x4DB5), (0x4E00, 0x9FEF), (0xAC00, 0xD7A3), (0x20000, 0x2A6D6))
# Other letters change within this many code points, which hardly ever hold two scripts.
_NEIGHBOURS = 32
#: Attempts at a surrogate of the entity's length; each further one is longer by one more character.
SAME_LENGTH_ATTEMPTS = 4
HEXADECIMAL = ("0123456789", "abcdef")
FIRST_NAMES = {
    "female": ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Paula", "Sofia"),
    "male": ("Adam", "Daniel", "David", "Felix", "Jonas", "Lucas", "Martin", "Oscar", "Peter", "Simon"),
}


def _from_code(code: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def _case(character: Column) -> Column:
    """Tells capitals, small letters, letters without case and digits apart; null for all else."""
    kinds = (r"\p{Lu}", r"\p{Ll}", r"\p{L}", r"\p{N}")
    return F.coalesce(*(F.when(character.rlike(kind), F.lit(i)) for i, kind in enumerate(kinds)))


def _neighbour(character: Column, draw: Column) -> Column:
    """A letter or digit of the same script and case, found by code point; other characters stay."""
    code = F.ascii(character)
    first = code - code % _NEIGHBOURS
    near = F.filter(F.transform(F.sequence(first, first + _NEIGHBOURS - 1), _from_code),
                    lambda other: (_case(other) == _case(character)) & (other != character))
    out = F.coalesce(F.get(near, F.pmod(draw, F.greatest(F.size(near), F.lit(1))).cast("int")), F.lit("x"))
    for low, high in LARGE_SCRIPTS:
        out = F.when(code.between(low, high), _from_code(F.pmod(draw, F.lit(high - low + 1)) + low)).otherwise(out)
    return F.when((code > 127) & _case(character).isNotNull(), out).otherwise(character)


def _other_character(character: Column, draw: Column, alphabets: tuple[str, ...]) -> Column:
    """A letter or digit of the same alphabet or script and case; other and empty characters stay."""
    lower = F.lower(character)
    out = _neighbour(character, draw)
    for alphabet in alphabets:
        place = F.instr(F.lit(alphabet), lower)
        new = F.substring(F.lit(alphabet), (place - 1 + F.pmod(draw, F.lit(len(alphabet)))).cast("int")
                          % len(alphabet) + 1, F.lit(1))
        out = F.when((place > 0) & (character != ""), F.when(character == lower, new).otherwise(F.upper(new))).otherwise(out)
    return out


def _replaced(core: Column, seed: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    # As an array's only element, the seed is computed once and not for each letter.
    letters = lambda own: F.transform(F.split(core, ""), lambda c, i: _other_character(c, F.xxhash64(own, i), alphabets))
    return F.array_join(F.flatten(F.transform(F.array(seed), letters)), "")


def _address(entity: Column, seed: Column) -> Column:
    octets = F.transform(F.split(entity, r"\."),
                         lambda _, i: F.pmod(F.xxhash64(seed, i), F.lit(254)).cast("int") + 1)
    return F.array_join(octets.cast("array<string>"), ".")


def _lengthened(core: Column, more: int) -> Column:
    """``core`` with its last letter or digit repeated; one is added if it has none."""
    last = F.regexp_extract(core, r"([\p{L}\p{N}])[^\p{L}\p{N}]*$", 1)
    return F.concat(core, F.repeat(F.when(last == "", "a").otherwise(F.lower(last)), F.lit(more))) if more else core


def _is_a(kind: str, entity: Column) -> Column:
    return entity.rlike(f"^(?:{PATTERNS[kind]})$")


def surrogate(entity: Column, key: Column, attempt: int) -> Column:
    """The entity's surrogate under a key; another one for each attempt.

    Late attempts give longer ones, so that some attempt gives one that is free.
    """
    more = max(0, attempt + 1 - SAME_LENGTH_ATTEMPTS)
    seed = F.sha2(F.concat_ws("\n", key, F.lit(str(attempt)), entity), 256)
    start, core, end = (F.regexp_extract(entity, _KEPT, i) for i in (1, 2, 3))
    core = _lengthened(core, more)
    return (F.when(_is_a("ip", entity), _address(F.concat(entity, F.lit(".0" * more)), seed))
            .when(_is_a("secret", entity), _replaced(_lengthened(entity, more), seed, HEXADECIMAL))
            .otherwise(F.concat(start, _replaced(core, seed), end)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate`` for each different ``entity``.

    No surrogate is an entity of the corpus or serves two entities: of those
    that clash, the smallest entity keeps its surrogate and the others try
    again, until none is left.  Surrogates get longer when short ones run out.
    """
    secrets = _secrets(entities.sparkSession, key)
    pending = entities.select("entity").distinct()
    known = pending.select(F.col("entity").alias("taken"))
    settled, attempt = [], 0
    while attempt == 0 or not pending.isEmpty():
        tried = pending.crossJoin(secrets).select("entity", surrogate(F.col("entity"), F.col("secret"), attempt).alias("surrogate"))
        free = tried.join(known, F.col("surrogate") == F.col("taken"), "left_anti")
        own = stored(free.groupBy("surrogate").agg(F.min("entity").alias("entity"))
                     .select("entity", "surrogate"), "surrogates")
        settled.append(own)
        pending = stored(pending.join(own, "entity", "left_anti"), "clashing")
        known = known.unionByName(own.select(F.col("surrogate").alias("taken")))
        attempt += 1
    return reduce(DataFrame.unionByName, settled)


def _exchanged(words: Iterable[str], key: str) -> dict[str, str]:
    """Each word's successor in an order that depends on the key."""
    order = sorted(words, key=lambda word: hashlib.sha256(f"{key}\n{word}".encode()).digest())
    return dict(zip(order, order[1:] + order[:1]))


_INITIALS = "".join(ALPHABETS[1:]).upper()


def _secrets(spark: SparkSession, key: str) -> DataFrame:
    """One row with the key and what follows from it: ``secret``, ``initials`` (those that replace
    ``_INITIALS``) and ``first_names``.  Plans, which Spark writes to its logs, show only
    the names of these columns."""
    initials, names = {}, {}
    for alphabet in ALPHABETS[1:]:
        initials |= _exchanged(alphabet.upper(), key)
    for group in FIRST_NAMES.values():
        names |= _exchanged(group, key)
    row = key, "".join(initials[letter] for letter in _INITIALS), names
    return F.broadcast(spark.createDataFrame([row], "secret string, initials string, first_names map<string,string>"))


def _common_part(part: Column) -> Column:
    """What becomes of a part that many names share: titles and particles stay, initials and
    known first names are exchanged among themselves.  Null for other parts."""
    initial = F.call_function("translate", part, F.lit(_INITIALS), F.col("initials"))
    return (F.when(part.rlike(f"^(?:{_TITLE}|{_PARTICLE})$"), part)
            .when(part.rlike(r"^\p{Lu}\.$") & (initial != part), initial)
            .otherwise(F.try_element_at("first_names", part)))


def _is_name(mention: Column) -> Column:
    return ~mention.rlike(r"[@\d]")


def _with_surnames(mentions: Column) -> Column:
    """A pattern for personal data and the surnames in ``mentions``, alone or after other
    parts of these names; null if there are none."""
    names = F.transform(F.filter(mentions, _is_name), lambda name: F.split(name, " "))
    any_of = lambda parts: F.regexp_replace(F.regexp_replace(
        F.array_join(F.sort_array(F.array_distinct(parts), asc=False), "|"), r"\.", r"\\."), "['’]", "['’]")
    surnames = F.filter(F.transform(names, lambda parts: F.element_at(parts, -1)), lambda part: ~part.endswith("."))
    return F.when(F.size(surnames) > 0, F.concat(
        F.lit(ANY + r"|(?<![\p{L}\p{M}\p{N}])(?:(?:"), any_of(F.flatten(names)), F.lit(") ){0,9}(?:"), any_of(surnames),
        F.lit(r")(?![\p{L}\p{M}\p{N}])")))


def _in_form(number: Column, digits: Column) -> Column:
    """``digits`` with the separators of ``number``; further digits follow at the end."""
    plain = lambda text: F.translate(text, _SEPARATORS, "")
    formed = F.transform(F.split(number, ""), lambda c, i: F.when(plain(c) == "", c).otherwise(
        F.substring(digits, F.length(plain(F.substring(number, F.lit(1), i + 1))), F.lit(1))))
    return F.concat(F.array_join(formed, ""), F.substring(digits, F.length(plain(number)) + 1, F.length(digits)))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``: how many mentions.

    All other columns stay; one named ``n_replaced`` is overwritten.  Texts
    without personal data, null and empty ones included, stay as they are.
    Equal rows stay equal.  Mail addresses that differ in case are one entity, and
    so are numbers that differ in separators.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"),
                        F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("mentions"))
    none = F.coalesce(F.size("mentions") < 1, F.lit(True))
    of_doc = lambda text, count: [*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns),
                                  count.alias("n_replaced")]
    # The search takes most of the time, so all documents are stored with what it found.
    pattern = F.col("pattern")
    found = stored(found.withColumn("pattern", _with_surnames(F.col("mentions"))).withColumn(
        "mentions", F.when(pattern.isNotNull(), F.regexp_extract_all("doc.text", pattern, F.lit(0)))
        .otherwise(F.col("mentions"))), "mentions")
    clean = found.where(none).select(*of_doc(F.col("doc.text"), F.lit(0)))
    marked = found.where(~none)

    # The surrogates of a text depend only on its list of mentions, and few lists differ.
    part, new = F.col("part"), F.col("surrogate")
    is_name, is_mail, is_address = _is_name(part), part.contains("@"), _is_a("ip", part)
    parts = (marked.select("mentions").distinct()
             .select("mentions", F.posexplode("mentions").alias("place", "mention"))
             .select("mentions", "place", F.posexplode(
                 F.when(_is_name(F.col("mention")), F.split("mention", " ")).otherwise(F.array("mention"))).alias("at", "part"))
             .crossJoin(_secrets(docs.sparkSession, key))
             .select("mentions", "place", "at", "part", F.when(is_name, _common_part(part)).alias("new")))
    single = parts.where("new is null").drop("new").withColumn(
        "entity", F.when(is_mail, F.lower(part)).when(is_name, F.translate(part, "’", "'"))
        .when(is_address, part).otherwise(F.translate(part, _SEPARATORS, "")))
    formed = (F.when(is_mail, F.when(F.upper(part) == part, F.upper(new)).otherwise(new))
              .when(is_name, F.when(part.contains("’"), F.translate(new, "'", "’")).otherwise(new))
              .when(is_address | (part == F.col("entity")), new).otherwise(_in_form(part, new)))
    replaced_parts = single.join(surrogate_table(single, key), "entity").select(
        "mentions", "place", "at", "part", formed.alias("new"))
    # Parts of a mention are joined by spaces, and mentions, which hold no line break, by line breaks.
    joined = F.array_join(F.transform("new", lambda x: F.concat(F.when(x["at"] == 0, "\n").otherwise(" "), x["new"])), "")
    lists = (replaced_parts.unionByName(parts.where("new is not null")).groupBy("mentions")
             .agg(F.array_sort(F.collect_list(F.struct("place", "at", "new"))).alias("new"))
             .select("mentions", F.split(F.substring(joined, F.lit(2), F.length(joined)), "\n").alias("new")))
    between = F.split("doc.text", F.coalesce(pattern, F.lit(ANY)), -1)
    text = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = marked.join(lists, "mentions").select(*of_doc(text, F.size("mentions")))
    return clean.unionByName(replaced)
