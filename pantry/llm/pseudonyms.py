"""Format-preserving pseudonyms for personal data, in native Spark expressions only.

Card numbers that pass their check digit, phone numbers, network addresses and valid dates are
permuted within their own format by a keyed Feistel network; mail names and secrets become keyed
letters of the same length.  Equal values get equal pseudonyms under one key, so documents stay
linked, and without the key nothing leads back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: Dates that can be permuted: this many days squared, from the first one on.
FIRST_DATE, DATE_SIDE = "1900-01-01", 270

#: Cards may be written in groups; a group too many is told from the card by the check digit.
CARD = (r"[0-9]{4}[ \u00A0.-]?(?:[0-9]{4}[ \u00A0.-]?[0-9]{4}[ \u00A0.-]?[0-9]{1,4}"
        r"(?:[ \u00A0.-]?[0-9]{1,3})?|[0-9]{6}[ \u00A0.-][0-9]{4,5})(?![0-9])")
PLAIN_CARD = r"[0-9]{13,19}(?![0-9])"
#: With area code in North America, with country code, and with a leading zero elsewhere.
PHONE = (r"(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
         r"|\+1[ .-]?[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
         r"|\+[2-9](?:[ .()/-]{0,3}[0-9]){6,14}"
         r"|\(?0[0-9]{1,4}(?:\) ?|[ ./-])[0-9](?:[ .-]?[0-9]){5,8})(?![0-9])")
COUNTRY = (r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
           r"|0|1(?=[0-9]{10}$))")
ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.]*[0-9])"
_MIDDLE = r"(?:-[0-9]{1,2}-|/[0-9]{1,2}/|\.[0-9]{1,2}\.)"
DATE = rf"(?:[0-9]{{4}}{_MIDDLE}[0-9]{{1,2}}|[0-9]{{1,2}}{_MIDDLE}[0-9]{{4}})(?![0-9]|[./-][0-9])"
MAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
KEY = r"AKIA[0-9A-Z]{16}(?![0-9A-Z])|[0-9a-f]{40}(?![0-9a-f])"
#: Numbers start after anything but a letter, a digit or the whole part of a decimal number.
START = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
PRIVATE = (rf"(?<![A-Za-z0-9._%+-]){MAIL}|password=[^\s\"]++|(?<![A-Za-z0-9])(?:{KEY})"
           rf"|{START}(?:{PLAIN_CARD}|{ADDRESS}|(?<![0-9][/-]){DATE}|{PHONE})")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def permute(left: Column, right: Column, sides: tuple[Column | int, Column | int], key: str
            ) -> Column:
    """A keyed permutation of pairs with ``left`` below sides[0] and ``right`` below sides[1].

    An alternating Feistel network with modular addition: each round shifts one side by a
    keyed digest of the other, which can be undone, so different pairs stay different.
    Returns a struct of ``left`` and ``right``.
    """
    a, b = (F.lit(s).cast("long") if isinstance(s, int) else s for s in sides)

    def shift(value: Column, turn: Column, side: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), turn, a, b, value), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), side)

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, (state["left"] + shift(state["right"], i, a)) % a)
            .otherwise(state["left"]).alias("left"),
            F.when(even, state["right"])
            .otherwise((state["right"] + shift(state["left"], i, b)) % b).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def luhn_sum(digits: Column) -> Column:
    """Check sum of a digit string whose last digit is the check digit."""
    def weigh(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)
    each = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(each, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0)))


def _digits(value: Column, length: Column | int) -> Column:
    return F.lpad(value.cast("string"), length, "0")


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; what stands between them stays."""
    return F.array_join(F.transform(F.split(value, "[0-9]", -1), lambda gap, i: F.concat(
        gap, F.substr(digits, i + 1, F.lit(1)))), "")


def _mixed(digits: Column, key: str) -> Column:
    """A keyed permutation of the digit strings of one length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    sides = (F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), size - half).cast("long"))
    return _let(permute(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, size - half),
                        sides, key),
                lambda m: F.concat(_digits(m["left"], half), _digits(m["right"], size - half)))


def _card(value: Column, key: str) -> Column:
    """The first digit stays, the inner ones are permuted, the check digit is made anew."""
    body = _let(_only_digits(value), lambda d: F.concat(
        F.substring(d, 1, 1), _mixed(F.substr(d, F.lit(2), F.length(d) - 2), key)))
    return _let(body, lambda b: _refilled(value, F.concat(
        b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string"))))


def _phone(value: Column, key: str) -> Column:
    """The country code or leading zero stays, so one number keeps one pseudonym however written."""
    def changed(number: Column) -> Column:
        return _let(F.regexp_extract(number, COUNTRY, 0), lambda code: F.concat(
            _only_digits(code), _mixed(F.substr(number, F.length(code) + 1, F.length(number)), key)))
    return _let(_let(F.regexp_replace(value, "[^0-9+]", ""), changed), lambda digits: _refilled(value, digits))


def _address(value: Column, key: str) -> Column:
    def joined(parts: Column, i: int) -> Column:
        return F.get(parts, F.lit(i)).cast("long") * 256 + F.get(parts, F.lit(i + 1)).cast("long")
    mixed = _let(F.split(value, r"\."),
                 lambda p: permute(joined(p, 0), joined(p, 2), (65536, 65536), key))
    return _let(mixed, lambda m: F.concat_ws(".", *[
        x.cast("string") for side in ("left", "right")
        for x in (F.floor(m[side] / 256), m[side] % 256)]))


def _date(value: Column, key: str) -> Column:
    """Another date in the same order; the day comes first where both readings are dates."""
    parts = F.split(value, "[./-]")

    def changed(order: tuple[int, int, int]) -> Column:
        day = F.datediff(F.try_to_date(F.concat_ws("-", *[F.get(parts, F.lit(i)) for i in order]),
                                       "yyyy-M-d"), F.lit(FIRST_DATE).cast("date"))
        mixed = permute(F.floor(day / DATE_SIDE), day % DATE_SIDE, (DATE_SIDE, DATE_SIDE), key)

        def written(date: Column) -> Column:
            new = dict(zip(order, (F.year(date), F.month(date), F.dayofmonth(date))))
            texts = [new[i].cast("string") for i in range(3)]
            return F.concat(*[x for i, t in enumerate(texts) for x in (
                F.lpad(t, F.greatest(F.length(t), F.length(F.get(parts, F.lit(i)))), "0"),
                *([F.regexp_extract(value, "[./-]", 0)] if i < 2 else []))])
        return F.when(day.between(0, DATE_SIDE ** 2 - 1), _let(_let(mixed, lambda m: F.date_add(
            F.lit(FIRST_DATE).cast("date"), (m["left"] * DATE_SIDE + m["right"]).cast("int"))),
            written))
    return F.coalesce(F.when(value.rlike("^[0-9]{4}"), changed((0, 1, 2))).otherwise(
        F.coalesce(changed((2, 1, 0)), changed((2, 0, 1)))), value)


def _letters(value: Column, key: str) -> Column:
    """Keyed letters, as many as ``value`` has characters."""
    digest = F.translate(F.sha2(F.concat_ws(":", F.lit(key), value), 256),
                         "0123456789", "ghijklmnop")
    return F.substr(F.repeat(digest, F.ceil(F.length(value) / 64).cast("int")), F.lit(1),
                    F.length(value))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PRIVATE``; a number that fails its check stays as it is."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")
    return (F.when(whole(MAIL), F.concat(_letters(F.substring_index(value, "@", 1), key), F.lit("@"),
                                         F.substring_index(value, "@", -1)))
            .when(whole(PLAIN_CARD), F.when(luhn_sum(value) % 10 == 0, _card(value, key)).otherwise(value))
            .when(whole(DATE), _date(value, key))
            .when(whole(ADDRESS), F.when(F.forall(F.split(value, r"\."),
                                                  lambda p: p.cast("int") < 256),
                                         _address(value, key)).otherwise(value))
            .when(whole(PHONE), _phone(value, key))
            .when(value.startswith("password="), F.concat(
                F.lit("password="), _letters(F.substr(value, F.lit(10)), key)))
            .otherwise(_letters(value, key)))


def _around_cards(text: Column) -> Column:
    """``text`` cut into structs of a card that passes its check digit and the ``gap`` before it.

    Each place where a card could start is tried in turn, so numbers next to a card do not hide
    it.  The last struct has no card.
    """
    start = rf"{START}(?={CARD})"
    padded = F.concat(F.lit("\n"), text)  # no place to cut at the very beginning
    # The text before the first place comes without a candidate.
    tried = F.arrays_zip(F.split(padded, start, -1).alias("piece"), F.concat(
        F.array(F.lit("")), F.regexp_extract_all(padded, F.lit(rf"{START}(?=({CARD}))"), F.lit(1))
    ).alias("card"))

    def valid(card: Column) -> Column:
        shorter = F.regexp_extract(card, r"^(.*[0-9])[ \u00A0.-][0-9]{1,4}$", 1)
        return F.get(F.filter(F.array(card, shorter), lambda c: _let(_only_digits(c), lambda d: (
            F.length(d) >= 13) & (luhn_sum(d) % 10 == 0))), F.lit(0))

    def step(state: Column, x: Column) -> Column:
        def taken(card: Column) -> Column:
            skip = F.coalesce(F.length(card), state["skip"])
            rest = F.substr(x["piece"], skip + 1, F.length(x["piece"]))
            return F.struct(
                F.when(card.isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(
                    F.struct(state["gap"].alias("gap"), card.alias("card"))))).alias("done"),
                F.when(card.isNull(), F.concat(state["gap"], rest)).otherwise(rest).alias("gap"),
                F.greatest(skip - F.length(x["piece"]), F.lit(0)).alias("skip"))
        return _let(F.when(state["skip"] == 0, valid(x["card"])), taken)

    first = F.struct(F.array().cast("array<struct<gap: string, card: string>>").alias("done"),
                     F.lit("").alias("gap"), F.lit(0).alias("skip"))
    cut = F.aggregate(tried, first, step, lambda s: F.concat(s["done"], F.array(F.struct(
        s["gap"].alias("gap"), F.lit(None).cast("string").alias("card")))))
    return F.transform(cut, lambda x, i: F.struct(
        F.when(i == 0, F.substr(x["gap"], F.lit(2), F.length(x["gap"]))).otherwise(x["gap"])
        .alias("gap"), x["card"].alias("card")))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the personal data in ``text_col``; other columns stay.

    Cards and phone numbers may be written with spaces, dots and hyphens, dates as numbers with
    a year of four digits first or last; separators stay.  Dates with the month in words or a
    year of two digits are not replaced.

    Adds ``pseudonyms`` array<string>, the values put in, in order of appearance.  A NULL text
    stays NULL, with an empty array.
    """
    text = F.col(text_col)
    names = [c for c in docs.columns if c not in (text_col, "pseudonyms")]

    def replaced(part: Column) -> Column:
        """The text and the pseudonyms of a gap and the card after it."""
        gap = part["gap"]
        found = F.when(gap.rlike(PRIVATE), F.regexp_extract_all(gap, F.lit(PRIVATE), F.lit(0)))
        changed = F.coalesce(F.transform(found, lambda v: pseudonym(v, key)),
                             F.array().cast("array<string>"))

        def rebuilt(values: Column) -> Column:
            return F.when(F.size(values) == 0, gap).otherwise(F.array_join(F.transform(
                F.split(gap, PRIVATE, -1),
                lambda x, i: F.concat(x, F.coalesce(F.get(values, i), F.lit("")))), ""))
        card = F.when(part["card"].isNotNull(), _card(part["card"], key))
        return _let(F.struct(changed.alias("values"), card.alias("card")), lambda new: F.struct(
            F.concat(rebuilt(new["values"]), F.coalesce(new["card"], F.lit(""))).alias("text"),
            F.concat(new["values"], F.array_compact(F.array(new["card"]))).alias("values")))

    whole = F.array(F.struct(text.alias("gap"), F.lit(None).cast("string").alias("card")))
    parts = F.transform(F.when(text.rlike(START + CARD), _around_cards(text)).otherwise(whole),
                        replaced)
    return docs.select(*names, text.alias("_old"), parts.alias("_new")).select(
        *names, F.when(F.col("_old").isNotNull(), F.array_join("_new.text", "")).alias(text_col),
        F.flatten("_new.values").alias("pseudonyms"))
