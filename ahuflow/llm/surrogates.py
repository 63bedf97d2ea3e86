"""Personal data replaced by surrogates of the same kind and form.

Everything here is DataFrame and SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ahuflow.llm.tables import stored

#: Titles that announce a name, by gender; names after the last group may be either.
TITLES = {
    "m": "Mr|Herrn?|Monsieur|Señor|Sr|Signor|Господин",
    "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа",
    "n": "Dr|Prof|Доктор",
}
#: Given names by script and gender.
GIVEN = {
    "latin": {"m": ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul"],
              "f": ["Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
              "n": ["Alex", "Andrea", "Charlie", "Dana", "Jamie", "Kim", "Luca", "Morgan", "Noel", "Robin", "Sam", "Taylor"]},
    "cyrillic": {"m": ["Антон", "Борис", "Виктор", "Иван", "Олег", "Павел"],
                 "f": ["Анна", "Вера", "Дарья", "Ирина", "Мария", "Ольга"],
                 "n": ["Женя", "Саша", "Валя", "Слава", "Паша", "Шура"]},
}
#: Syllables of invented surnames by script.
SYLLABLES = {"latin": "ba ber dan del fan gor hal kin lan mar nor pel ros sten tor val".split(),
             "cyrillic": "ба вел гор дан зор ка лен мар нов пет рос сан тол фед хар шин".split()}

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_IP = r"(?<![A-Za-z0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[A-Za-z0-9])"
#: Book numbers of 13 digits are no cards.
_CARD = r"(?<![A-Za-z0-9+])(?!97[89](?:[ -]?[0-9]){10}(?![ -]?[0-9]))[0-9](?:[ -]?[0-9]){12,18}(?![A-Za-z0-9])"
#: Country codes, the longer ones last.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[035789]|9[679])[0-9])"


def _digits(least: int, most: int) -> str:
    """So many further digits in any grouping."""
    return rf"(?:[   ./()-]{{0,3}}[0-9]){{{least},{most}}}"


#: After a country code a number has its country's count of digits; an area's leading 0 may stand in brackets.
_ABROAD = (r"(?<![A-Za-z0-9+])(?:\+|00[ ]?)(?:[17]" + _digits(10, 10) + r"|(?:33|34)(?: ?\(0\))?" + _digits(9, 9)
           + r"|44(?: ?\(0\))?" + _digits(9, 10) + r"|49(?: ?\(0\))?" + _digits(6, 11)
           + rf"|(?![17]|3[34]|4[49]){_COUNTRY}" + _digits(6, 12) + r")(?![A-Za-z0-9])")
#: Words before a number that say it is one to call.
_CALL = (r"(?<=(?i:tel|phone|fax|mobile|cell|call|contact|telefon|handy|mobil|fon|anruf|tél|téléphone|portable|appelez|teléfono|telefono"
         r"|móvil|llame|llamar)[^\p{L}0-9]{0,3})")
_ZERO = r"\(?0[1-9]" + _digits(7, 10)
_NINE = (r"[6-9][0-9](?:[0-9]{7}|[0-9]([ .-])[0-9]{3}\1[0-9]{3}|[0-9]([ .-])[0-9]{2}\2[0-9]{2}\2[0-9]{2}"
         r"|([ .-])[0-9]{3}\3[0-9]{2}\3[0-9]{2})")
#: British, French and German numbers start with 0, Spanish ones have nine digits; dates and fractions are neither.
#: Digits without the groups of such a number may count or name anything, unless a word before them tells.
_HOME = (r"(?<![A-Za-z0-9+(])(?<![0-9][.,])(?![0-9]{2}[./-][0-9]{2}[./-][0-9]{4}(?![0-9]))"
         rf"(?:(?!0[0-9]{{8,11}}(?![ ./()-]{{0,3}}[0-9])){_ZERO}|{_CALL}(?:{_ZERO}|{_NINE}))(?![.,]?[0-9])(?![A-Za-z])")
_PHONE = (r"(?<![A-Za-z0-9+(])(?![01][0-9]{9}(?![0-9]))(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
          r"(?![A-Za-z0-9])")
_TITLE = rf"(?:{'|'.join(TITLES.values())})(?!\p{{L}})\.? "
#: A word of a name; what follows an apostrophe belongs to it if it is more than a letter.
_WORD = rf"(?!{_TITLE})\p{{Lu}}(?=[\p{{L}}'-])\p{{L}}*+(?:['-]\p{{L}}{{2,}}+)*+"
#: A title, up to three given names or initials, and the surname with what may stand before it.
_NAME = (rf"(?<!\p{{L}}){_TITLE}(?:\p{{Lu}}\. ?|{_WORD} ){{0,3}}(?:(?:v[ao]n|de[lnrs]?|la|di|da|zu) )*+{_WORD}")
#: One look at the next character rules out all kinds of numbers, or names, at most places of a text.
PATTERN = rf"{_EMAIL}|(?=[0-9+(])(?:{_IP}|{_ABROAD}|{_CARD}|{_PHONE}|{_HOME})|(?=[{''.join(sorted({t[0] for g in TITLES.values() for t in g.split('|')}))}]){_NAME}"


def _kind(found: Column) -> Column:
    """What a match is."""
    return (F.when(found.contains("@"), "email").when(found.rlike(r"^\p{L}"), "name")
            .when(found.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "ip")
            .when(found.rlike(r"^(?!00 ?[1-9])\d(?:[ -]?\d){12,18}$"), "card").otherwise("phone"))


def _surname(name: Column) -> Column:
    return F.regexp_extract(name, r"[\p{L}'-]+$", 0)


def _given(name: Column) -> Column:
    """The first given name or initial of a mention, or nothing."""
    return F.regexp_extract(F.regexp_replace(name, f"^{_TITLE}", ""), r"^\p{Lu}(?:\.(?=.)|[\p{L}'-]++(?= ))", 0)


def _later_mentions(found: Column) -> Column:
    """A further alternative for the pattern: the surnames of a text's titled names, with their given names or initials."""
    names = F.filter(found, lambda m: m.rlike(f"^{_TITLE}"))
    words = F.flatten(F.transform(names, lambda m: F.regexp_extract_all(F.regexp_replace(m, f"^{_TITLE}", ""),
                                                                      F.lit(r"\p{Lu}[\p{L}'-]+(?= )"), F.lit(0))))
    given = F.array_join(F.array_distinct(F.concat(F.array(F.lit(r"\p{Lu}\.")), words)), "|")
    surnames = F.array_join(F.array_distinct(F.transform(names, _surname)), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(r"|(?<![\p{L}'-])(?=\p{Lu})(?:(?:"), given, F.lit(") ?){0,3}(?:"), surnames,
                                              F.lit(r")(?!\p{L})"))).otherwise("")


def _persons(names: DataFrame) -> DataFrame:
    """``(row, place, mention)`` of names with the ``kind`` and ``value`` of the person meant.

    Within a text an initial stands for the first given name that begins with it, and a
    surname alone for the first person who bears it.  Any title that tells the gender
    counts for all mentions of a person.
    """
    def over(*keys: str):
        return Window.partitionBy("row", *keys).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    gender = F.when(F.col("mention").rlike(rf"^(?:{TITLES['m']})(?!\p{{L}})\.? "), "m") \
        .when(F.col("mention").rlike(rf"^(?:{TITLES['f']})(?!\p{{L}})\.? "), "f")
    given = F.lower(_given(F.col("mention")))
    full = F.when(~F.col("given").endswith(".") & (F.col("given") != ""), F.col("given"))
    read = names.select("row", "place", "mention", F.lower(_surname(F.col("mention"))).alias("surname"), given.alias("given"), gender.alias("gender")) \
        .withColumn("initial", F.left("given", F.lit(1)))
    known = read.withColumn("person", F.when(F.col("given") != "", F.coalesce(
        full, F.first(full, ignorenulls=True).over(over("surname", "initial")), F.col("given"))))
    value = F.concat_ws(" ", F.coalesce("person", F.first("person", ignorenulls=True).over(over("surname"))), "surname")
    script = F.when(F.col("surname").rlike(r"\p{IsCyrillic}+$"), "cyrillic").otherwise("latin")
    own = F.coalesce(F.first("gender", ignorenulls=True).over(over("value")), F.lit("n"))
    return known.withColumn("value", value).select("row", "place", "mention", F.concat_ws("-", F.lit("name"), script, own).alias("kind"), "value")


def _value(found: Column, kind: Column) -> Column:
    """What the mentions of one entity have in common."""
    return (F.when(kind.isin("email", "ip"), F.lower(found))
            .when(kind == "phone", F.regexp_replace(F.regexp_replace(found, r"^00 ?(?=[1-9])|\(0\)", "+"), r"(?!^\+)\D", ""))
            .otherwise(F.regexp_replace(found, r"\D", "")))


def _draw(seed: Column, i: Column, below: int) -> Column:
    """Number ``i`` of the numbers that a keyed seed gives."""
    return F.pmod(F.xxhash64(seed, i), F.lit(below)).cast("int")


def _recoded(value: Column, seed: Column, keep: Column | int = 0) -> Column:
    """Letters become letters and digits digits, from place ``keep`` on; the rest stays."""
    def one(c: Column, i: Column) -> Column:
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), _draw(seed, i, 26) + 1, F.lit(1))
        return (F.when(i < keep, c).when(c.rlike(r"\d"), _draw(seed, i, 10).cast("string"))
                .when(c.rlike(r"\p{L}"), letter).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), one), "")


def _check_digit(digits: Column) -> Column:
    """The last digit that makes a card number valid after ``digits``."""
    def worth(c: Column, i: Column) -> Column:
        n = c.cast("int") * (1 + (i + 1) % 2)
        return F.when(n > 9, n - 9).otherwise(n)
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _pick(options: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), number + 1)


def _invented(syllables: list[str], seed: Column, attempt: Column) -> Column:
    """An invented surname, longer with each attempt, so there are always enough of them."""
    return F.array_join(F.transform(F.sequence(F.lit(1), attempt + 3),
                                    lambda i: _pick(syllables, _draw(seed, i, len(syllables)))), "")


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate for an entity in the form that ``_value`` gives; each attempt draws anew."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string")).cast("binary"), 256)
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    ending = F.regexp_extract(domain, r"\.[^.]+$", 0)
    email = F.concat(_recoded(local, seed), F.lit("@"),
                     _recoded(F.regexp_replace(domain, r"\.[^.]+$", ""), F.concat(seed, F.lit("@"))), ending)
    ip = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (1 + _draw(seed, i, 254)).cast("string")), ".")
    body = F.regexp_replace(value, r"\d$", "")
    drawn = _recoded(body, seed, 1)
    valid = _check_digit(body) == F.right(value, F.lit(1))
    card = F.concat(drawn, F.when(valid, _check_digit(drawn)).otherwise(_draw(seed, F.lit(99), 10).cast("string")))
    # The country code stays, or what marks a number as national; area and exchange codes never start with 0 or 1.
    own = F.length(F.regexp_extract(value, rf"^(?:\+{_COUNTRY}|0|[6-9](?=[0-9]{{8}}$))", 0))
    phone = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(i < own, c).when(
        (i == own) | (i == own + 3), (2 + _draw(seed, i, 8)).cast("string")).otherwise(_draw(seed, i, 10).cast("string"))), "")
    result = F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone)
    for script, genders in GIVEN.items():
        surname = _invented(SYLLABLES[script], seed, attempt)
        for gender, names in genders.items():
            full = F.when(value.contains(" "), F.concat(F.lower(_pick(names, _draw(seed, F.lit(0), len(names)))), F.lit(" "),
                                                        surname)).otherwise(surname)
            result = result.when(kind == f"name-{script}-{gender}", full)
    return result


def _fitted(found: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the form of one mention: its punctuation, case and title."""
    # What a number has besides its digits is kept: 00 for + and an area's 0 in brackets.
    abroad = F.when(kind == "phone", F.regexp_extract(found, r"^00 ?(?=[1-9])", 0)).otherwise("")
    body = F.regexp_replace(F.substr(found, F.length(abroad) + 1), r"\(0\)", "(\x01)")
    shape = F.split(F.regexp_replace(body, r"\d", "0"), "0", -1)
    digits = F.split(F.ltrim(surrogate, F.lit("+")), "")
    filled = F.concat(abroad, F.translate(F.array_join(
        F.zip_with(shape, digits, lambda s, d: F.concat(s, F.coalesce(d, F.lit("")))), ""), "\x01", "0"))
    given, last = _given(found), F.substring_index(surrogate, " ", -1)
    first = F.when(given == "", "").when(given.endswith("."), F.concat(F.upper(F.left(surrogate, F.lit(1))), F.lit(". "))) \
        .otherwise(F.concat(F.initcap(F.substring_index(surrogate, " ", 1)), F.lit(" ")))
    name = F.concat(F.regexp_extract(found, f"^{_TITLE}", 0), first,
                    F.when(_surname(found) == F.upper(_surname(found)), F.upper(last)).otherwise(F.initcap(last)))
    return (F.when(kind.isin("card", "phone"), filled).when(kind.startswith("name"), name)
            .when((found == F.upper(found)) & (found != F.lower(found)), F.upper(surrogate)).otherwise(surrogate))


def assign(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct ``(kind, value)``, no two alike and none a value that occurs.

    Surrogates depend on the key and the entity alone.  Where two entities draw the same
    one, or one draws another's value, all but one of them draw again until none clash.
    """
    trial = entities.select("kind", "value", F.lit(0).alias("attempt"), F.lit(False).alias("settled"))
    while True:
        drawn = trial.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key))
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct(~F.col("settled"), "value")).alias("owner"))
        real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = stored(drawn.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").select(
            "kind", "value", "surrogate", "attempt",
            ((F.col("owner.value") == F.col("value")) & F.col("real").isNull()).alias("settled")), "surrogates")
        if checked.where("not settled").isEmpty():
            return checked.select("kind", "value", "surrogate")
        trial = checked.withColumn("attempt", F.col("attempt") + F.when(F.col("settled"), 0).otherwise(1)).drop("surrogate")


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts replaced; all columns and rows stay.

    E-mail and IP addresses, card and phone numbers and names after a title are found, and
    later mentions of such a person by surname, with or without given names or initials.
    All mentions of a person in a text get one surrogate; second given names are left out.
    One entity has the same surrogate in every text, however it is punctuated, and no two
    entities share one.  Surrogates keep the form: digits for digits, the top-level
    domain, country code and first card digit, a valid check digit, the title's gender and
    the name's script.  Texts without personal data pass as they are and are never
    shuffled; null texts stay null.  Whole texts are read, however long, and an empty table
    gives an empty result.
    """
    text = F.col(f"whole.{text_col}")
    packed = docs.select(F.struct("*").alias("whole"))
    has = F.coalesce(text.rlike(PATTERN), F.lit(False))
    first = packed.where(has).select("whole", F.monotonically_increasing_id().alias("row"),
                                     F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("first"))
    pattern = F.concat(F.lit(PATTERN), F.col("later"))
    hits = stored(first.withColumn("later", _later_mentions(F.col("first"))).select(
        "whole", "row", "later", F.when(F.col("later") == "", F.col("first"))
        .otherwise(F.regexp_extract_all(text, pattern, F.lit(0))).alias("found")), "texts-with-entities")
    found = hits.select("row", F.posexplode("found").alias("place", "mention")).withColumn("kind", _kind(F.col("mention")))
    others = found.where("kind <> 'name'").withColumn("value", _value(F.col("mention"), F.col("kind")))
    mentions = stored(others.unionByName(_persons(found.where("kind = 'name'"))), "mentions")
    known = assign(stored(mentions.select("kind", "value").distinct(), "entities"), key)
    filled = mentions.join(known, ["kind", "value"]).select(
        "row", F.struct("place", _fitted(F.col("mention"), F.col("kind"), F.col("surrogate")).alias("new")).alias("new"))
    ordered = filled.groupBy("row").agg(F.array_sort(F.collect_list("new")).alias("news"))
    between = F.split(text, pattern, -1)
    joined = F.array_join(F.zip_with(between, F.col("news.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = hits.join(ordered, "row").select(F.col("whole").withField(text_col, joined).alias("whole"))
    return packed.where(~has).unionByName(changed).select("whole.*")
