"""Replaces personal data in texts by keyed surrogates of the same kind and format.

Found are e-mail addresses, telephone numbers, IPv4 addresses, payment card
numbers, IBANs, US social security numbers, passwords and tokens after their
label, and names after a form of address with their other mentions in the same
text.  Every distinct value of a kind gets one surrogate across the corpus, so
mentions of the same person or account still
belong together; a surrogate that another value has, or that itself occurs as
a real value, is drawn again.  All steps are built-in expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callscore.llm.storage import stored
from callscore.sources.tables import read_table

KEY_CONF = "spark.callscore.surrogateKey"

# Forms of address by the gender they tell.
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "госпожа", "Г-жа", "г-жа", "Κυρία")
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "господин", "Г-н", "г-н", "Κύριος")
EITHER = ("Dr", "Prof")

NAME_KINDS = ("given_f", "given_m", "given", "surname")
_NAME = r"\p{Lu}[\p{L}'’-]++"
_TITLE = rf"(?:{'|'.join(FEMALE + MALE + EITHER)})\.? "
_SECRET = r"(?i:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)[\"']?\s?[:=]\s?[\"']?+"
# Up to the closing quote; without one up to the next white space.
_SECRET_VALUE = (
    r"(?:(?<=\")(?:\\.|[^\"\\\r\n]){6,}+(?=\")|(?<=')(?:\\.|[^'\\\r\n]){6,}+(?=')"
    r"|(?:(?<![\"'])|(?<=\")(?![^\"\r\n]*+\")|(?<=')(?![^'\r\n]*+'))\S{6,}+)")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_IP = rf"(?<![\p{{N}}.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\p{{N}})"
_SSN = r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\d-])"
_LOCAL_PHONE = r"(?<![\p{N}-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
_PHONE_GROUP = r"(?:[ .-]?\(?\d{1,4}\)?)"
# A telephone number ends where a number written like a card begins.
_BEFORE_CARD = r"(?=[ -](?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d|[ -]\d{4}(?!\d)))"
PATTERNS = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    rf"(?<![\p{{L}}\p{{N}}]){_SECRET}{_SECRET_VALUE}",
    rf"(?<![\p{{L}}\p{{N}}]){_TITLE}{_NAME}(?: {_NAME}){{0,2}}",
    r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    _IP,
    rf"\+\d{{1,3}}(?:{_PHONE_GROUP}{{2,5}}?{_BEFORE_CARD}|{_PHONE_GROUP}{{2,5}}(?!\d))",
    r"(?<![\p{N}+])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
    _SSN,
    _LOCAL_PHONE,
    # Numbers side by side, in which _card_pieces looks for cards.
    rf"(?<!\p{{N}})\d(?:(?:[ -](?!{_IP}|{_SSN}|{_LOCAL_PHONE}))?\d){{12,}}+",
)
ANY = "|".join(PATTERNS)
#: What every match has; most texts don't, and this is much quicker to find out.
HINT = rf"[0-9@:=]|(?=[DFHMPSГгΚ])(?<![\p{{L}}\p{{N}}]){_TITLE}"

# Letters for words that aren't names: Latin, Cyrillic and Greek.
LETTERS = ("bcdfghjkmnprstvz", "бвгджзклмнпрстфх", "βγδζθκλμνξπρστφχ")
# Syllables that surrogate names are made of, and the endings of given names by gender.
SYLLABLES = {
    "latin": "ba be do fa ga ka la le ma mi no ra ro sa ta vi",
    "cyrillic": "ба бе до фа га ка ла ле ма ми но ра ро са та ви",
    "greek": "βα βε δο φα γα κα λα λε μα μι νο ρα ρο σα τα βι",
}
ENDINGS = {
    "latin": {"given_f": "na", "given_m": "n", "given": "ri", "surname": "s"},
    "cyrillic": {"given_f": "на", "given_m": "н", "given": "ри", "surname": "к"},
    "greek": {"given_f": "νη", "given_m": "ς", "given": "ρι", "surname": "κης"},
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D+", "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Card checksum; of the digits from the right, counted from 0, those at places of parity ``doubled`` count twice."""
    places = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(
        i % 2 == doubled, 2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d)


def _piece(shown: Column, kind: Column | str | None = None, value: Column | None = None) -> Column:
    kind = kind if isinstance(kind, Column) else F.lit(kind).cast("string")
    value = F.lit(None).cast("string") if value is None else value
    return F.struct(kind.alias("kind"), value.alias("value"), shown.alias("shown"))


def _name_pieces(found: Column) -> Column:
    """The form of address as it is; then each name with its role, the last being the surname."""
    title = F.regexp_extract(found, rf"^{_TITLE}", 0)
    names = F.split(F.regexp_replace(found, rf"^{_TITLE}", ""), " ")
    given = F.when(title.rlike(f"^(?:{'|'.join(FEMALE)})\\b"), "given_f").when(
        title.rlike(f"^(?:{'|'.join(MALE)})\\b"), "given_m").otherwise("given")
    ending = r"(?:['’][sS])?['’-]*$"  # as in "Smith's"

    def tagged(name: Column, i: Column) -> Column:
        bare = F.regexp_replace(name, ending, "")
        return F.array(_piece(F.when(i > 0, " ").otherwise("")),
                       _piece(bare, F.when(i == F.size(names) - 1, "surname").otherwise(given), F.lower(bare)),
                       _piece(F.regexp_extract(name, ending, 0)))

    return F.concat(F.array(_piece(title)), F.flatten(F.transform(names, tagged)))


def _with_mentions(pieces: Column) -> Column:
    """``pieces`` of a text with every capitalised mention of its names tagged, and one kind for each name.

    A name is a given name if it is one anywhere in the text, and neutral if
    forms of address of both genders stand before it.
    """
    def names(*kinds: str) -> Column:
        return F.array_distinct(F.transform(F.filter(pieces, lambda piece: piece["kind"].isin(*kinds)), lambda piece: piece["value"]))

    def tagged(known: Column) -> Column:
        # Of names that begin alike the longer one comes first.
        words = F.array_join(F.sort_array(known["all"], asc=False), "|")
        pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?=\p{Lu})(?iu:"), words, F.lit(r")(?![\p{L}\p{N}])"))

        def kind(name: Column) -> Column:
            female, male = F.array_contains(known["given_f"], name), F.array_contains(known["given_m"], name)
            return F.when(female & ~male, "given_f").when(male & ~female, "given_m").when(
                female | F.array_contains(known["given"], name), "given").otherwise("surname")

        def named(shown: Column) -> Column:
            shown = F.coalesce(shown, F.lit(""))
            return _piece(shown, F.when(shown != "", kind(F.lower(shown))), F.lower(shown))

        def mentions(piece: Column) -> Column:
            gaps, found = F.split(piece["shown"], pattern, -1), F.regexp_extract_all(piece["shown"], pattern, F.lit(0))
            return _bound(F.struct(gaps.alias("gaps"), found.alias("found")), lambda parts: F.flatten(F.transform(
                parts["gaps"], lambda gap, i: F.array(_piece(gap), named(F.get(parts["found"], i))))))

        return F.flatten(F.transform(pieces, lambda piece: F.when(piece["kind"].isNull(), mentions(piece)).when(
            piece["kind"].isin(*NAME_KINDS), F.array(named(piece["shown"]))).otherwise(F.array(piece))))

    known = F.struct(names(*NAME_KINDS).alias("all"), *(names(kind).alias(kind) for kind in NAME_KINDS[:3]))
    return F.when(F.exists(pieces, lambda piece: F.coalesce(piece["kind"].isin(*NAME_KINDS), F.lit(False))), _bound(known, tagged)).otherwise(pieces)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (_luhn_sum(digits, 1) % 10 == 0)


def _card_pieces(found: Column) -> Column:
    """Cards among numbers side by side, such as a card and its expiry date; the other numbers stay.

    A card is one number or several in a row, all but the last of four digits
    or more; the fewest that pass the checksum count.  Without any, all
    numbers together may be a card in an unusual spelling.
    """
    def split(numbers: Column) -> Column:
        def joined(start: Column, count: Column) -> Column:
            return F.array_join(F.slice(numbers, start + 1, count), "")

        def passes(run: Column) -> Column:
            return run.rlike(r"^[ -]?(?:\d{4,19}[ -])*\d{1,19}$") & _is_card(_digits(run))

        sizes = F.array(*map(F.lit, range(1, 6)))
        runs = F.transform(numbers, lambda _, i: F.struct(
            i.alias("at"), F.get(F.filter(sizes, lambda n: passes(joined(i, n))), F.lit(0)).alias("size")))
        start = F.struct(F.lit(0).alias("end"), F.array(_piece(F.lit(""))).alias("pieces"))
        return F.aggregate(F.filter(runs, lambda run: run["size"].isNotNull()), start, lambda done, run: F.when(
            run["at"] < done["end"], done).otherwise(F.struct(
                (run["at"] + run["size"]).alias("end"),
                F.concat(done["pieces"], F.array(
                    _piece(joined(done["end"], run["at"] - done["end"])),
                    _piece(joined(run["at"], run["size"]), "card", _digits(joined(run["at"], run["size"]))))).alias("pieces"))),
            lambda done: F.concat(done["pieces"], F.array(_piece(joined(done["end"], F.size(numbers))))))

    whole = F.array(_piece(found, F.when(_is_card(_digits(found)), "card"), _digits(found)))
    cards = _bound(F.regexp_extract_all(found, F.lit(r"[ -]?\d+"), F.lit(0)), split)
    return _bound(cards, lambda pieces: F.when(F.size(pieces) > 2, pieces).otherwise(whole))


def _secret_pieces(found: Column) -> Column:
    """The label, the secret and the punctuation after it; signs alone, as in ``password: ******``, are a mask and stay."""
    label = F.regexp_extract(found, f"^{_SECRET}", 0)
    value = F.regexp_replace(found, f"^{_SECRET}", "")
    secret = F.regexp_extract(value, r"(?s)^.*[\p{L}\p{N}](?:[^\p{L}\p{N}]*[^\p{L}\p{N}\"'.,;:!?)\]}>])?", 0)
    return F.array(_piece(label), _piece(secret, F.when(secret != "", "secret"), secret), _piece(F.substring(value, F.length(secret) + 1, F.length(value))))


def _pieces(found: Column) -> Column:
    """What a match consists of: parts to replace, with their kind, and parts that stay."""
    return (
        F.when(found.rlike(f"^{_SECRET}"), _secret_pieces(found))
        .when(found.contains("@"), F.array(_piece(found, "email", F.lower(found))))
        .when(found.rlike(f"^{_TITLE}"), _name_pieces(found))
        .when(found.rlike("^[A-Z]"), F.array(_piece(found, "iban", F.regexp_replace(found, " ", ""))))
        .when(found.rlike(r"^\d+\.\d+\.\d+\.\d+$"), F.array(_piece(found, "ip", found)))
        .when(found.rlike(r"^\d{3}-\d{2}-\d{4}$"), F.array(_piece(found, "ssn", _digits(found))))
        .when(found.rlike(r"^[+(]|^\d{3}[.-]\d{3}[.-]\d{4}$"), F.array(_piece(found, "phone", _digits(found))))
        .otherwise(_card_pieces(found)))


def _like(value: Column, stream: Column) -> Column:
    """``value`` with letters and digits exchanged for others of the same script, class and case; the rest stays."""
    hexadecimal = value.rlike("^[0-9]*[a-f][0-9a-f]*$")
    latin, cyrillic, greek = (F.translate(stream, "0123456789abcdef", letters) for letters in LETTERS)
    numbers = F.translate(stream, "abcdef", "135790")

    def at(text: Column, i: Column) -> Column:
        return F.substring(text, i % 64 + 1, F.lit(1))

    def letter(c: Column, i: Column) -> Column:
        return F.when(c.rlike(r"\p{IsCyrillic}"), at(cyrillic, i)).when(c.rlike(r"\p{IsGreek}"), at(greek, i)).otherwise(at(latin, i))

    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(hexadecimal, at(stream, i)).when(
        c.rlike(r"\d"), at(numbers, i)).when(c.rlike(r"\p{Lu}"), F.upper(letter(c, i))).when(
        c.rlike(r"\p{L}"), letter(c, i)).otherwise(c)), "")


def _check_digits(country: Column, account: Column) -> Column:
    """The two digits that make an IBAN of this country and account pass its checksum."""
    signs = F.split(F.concat(account, country, F.lit("00")), "")
    rest = F.aggregate(signs, F.lit(0), lambda total, c: F.when(
        c.rlike("[0-9]"), total * 10 + c.cast("int")).otherwise(total * 100 + F.ascii(c) - 55) % 97)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _surrogate(key: str, attempt: int) -> Column:
    """The surrogate of column ``value`` of column ``kind``, drawn from a keyed hash."""
    kind, value = F.col("kind"), F.col("value")
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, F.lit(str(attempt))), 256)
    numbers = F.translate(stream, "abcdef", "135790")
    size = F.length(value)

    def byte(i: int) -> Column:
        return F.conv(F.substring(stream, 2 * i % 64 + 1, 2), 16, 10).cast("int")

    # Later attempts get a longer local part, so short addresses don't run out.
    local = F.concat(_like(F.substring_index(value, "@", 1), stream), F.substring(F.translate(stream, "0123456789", "ghjkmnpqrs"), 33, 2 * attempt))
    email = F.concat(local, F.lit("@"), F.element_at(F.array(*map(F.lit, ("example.com", "example.net", "example.org"))), byte(20) % 3 + 1))
    kept = F.greatest(size - 10, F.lit(0))  # the country's prefix
    phone = F.concat(F.substring(value, F.lit(1), kept), F.translate(F.substring(numbers, 1, 1), "01", "23"), F.substring(numbers, F.lit(2), size - kept - 1))
    body = F.concat(F.substring(value, 1, 1), F.substring(numbers, F.lit(2), size - 2))
    card = F.concat(body, ((10 - _luhn_sum(body, 0) % 10) % 10).cast("string"))
    ip = F.concat_ws(".", (byte(0) % 223 + 1).cast("string"), *(byte(i).cast("string") for i in (1, 2, 3)))
    # Later attempts get longer, as few letters and digits among other signs run out.
    secret = F.concat(_like(value, stream), F.substring(F.translate(stream, "0123456789", "ghjkmnpqrs"), 33, 2 * attempt))
    account = _like(F.expr("substring(value, 5)"), stream)
    iban = F.concat(F.substring(value, 1, 2), _check_digits(F.substring(value, 1, 2), account), account)

    def name(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script].split()))
        parts = [F.element_at(syllables, byte(i) % 16 + 1) for i in range(3 + attempt)]
        ending = reduce(lambda done, item: done.when(kind == item[0], item[1]), ENDINGS[script].items(), F.when(F.lit(False), ""))
        return F.concat(*parts, ending)

    person = F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(value.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin"))
    return (F.when(kind == "email", email).when(kind == "phone", phone).when(kind == "card", card).when(kind == "ip", ip)
            .when(kind == "iban", iban).when(kind == "secret", secret).when(kind == "ssn", _like(value, stream)).otherwise(person))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``values`` (distinct ``kind`` and ``value``) with a ``surrogate`` each, no two of a kind alike.

    Where several values draw the same surrogate the first in order keeps it
    and the others draw again, as do values whose surrogate occurs as a value.
    """
    assigned, waiting, attempt = None, values, 0
    real = values.select("kind", F.col("value").alias("surrogate"))
    while True:
        drawn = waiting.withColumn("surrogate", _surrogate(key, attempt))
        place = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value"))
        drawn = drawn.withColumn("place", place).where("place = 1").drop("place").join(real, ["kind", "surrogate"], "left_anti")
        if assigned is not None:
            drawn = drawn.join(assigned, ["kind", "surrogate"], "left_anti")
        drawn = stored(drawn.select("kind", "value", "surrogate"), "surrogates")
        assigned = drawn if assigned is None else assigned.union(drawn)
        waiting = stored(waiting.join(drawn, ["kind", "value"], "left_anti"), "waiting")
        if waiting.isEmpty():
            return assigned
        attempt += 1


def _as_shown(shown: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the way the value was written: separators of numbers, case of names."""
    filled = F.aggregate(F.split(surrogate, ""), F.regexp_replace(shown, "[A-Z0-9]", "\x00"), lambda done, digit: F.overlay(
        done, digit, F.instr(done, "\x00"), F.lit(1)))
    return (F.when(kind.isin("phone", "card", "ssn", "iban"), filled)
            .when(kind.isin(*NAME_KINDS), F.when(shown == F.upper(shown), F.upper(surrogate)).otherwise(F.initcap(surrogate)))
            .otherwise(surrogate))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in column ``text`` exchanged for surrogates; all columns stay.

    The same ``key`` and corpus give the same surrogates.  Texts without
    personal data, null and empty ones included, are returned as they are.
    Numbers without a part that passes the card checksum aren't cards and stay.
    """
    names = docs.columns
    private = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ANY), F.lit(False))
    matches = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    found = docs.where(private).select(F.struct(*names).alias("document"), F.split("text", ANY, -1).alias("gaps"), matches.alias("matches"))
    rest = F.element_at("gaps", -1)
    pieces = F.concat(F.flatten(F.transform("matches", lambda match, i: F.concat(
        F.array(_piece(F.get("gaps", i))), _pieces(match)))), F.array(_piece(rest)))
    found = found.select("document", pieces.alias("pieces"))
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "document", _with_mentions(F.col("pieces")).alias("pieces")), "found")

    values = found.select("row", F.posexplode("pieces").alias("at", "piece")).where("piece.kind is not null")
    values = values.select("row", "at", "piece.*")
    assigned = assign_surrogates(stored(values.select("kind", "value").distinct(), "values"), key)
    shown = values.join(assigned, ["kind", "value"]).select("row", "at", _as_shown(F.col("shown"), F.col("kind"), F.col("surrogate")).alias("text"))
    changes = shown.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("at", "text"))).alias("changes"))
    text = F.array_join(F.transform("pieces", lambda piece, i: F.coalesce(F.col("changes")[i], piece["shown"])), "")
    changed = found.join(changes, "row", "left").withColumn("new", text)
    changed = changed.select(*(F.col("new").alias("text") if c == "text" else F.col("document")[c].alias(c) for c in names))
    return docs.where(~private).unionByName(changed)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on.

    Without the setting a random one is drawn and kept for the session, so
    that nobody can test guesses against the surrogates; they then differ
    from session to session.
    """
    if spark.conf.get(KEY_CONF, None) is None:
        spark.conf.set(KEY_CONF, secrets.token_hex(32))
    return spark.conf.get(KEY_CONF)


def documents_with_surrogates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_table(spark, base_dir, "documents", ["doc_id", "text"]), surrogate_key(spark))
