"""Replaces personal data in texts by format-preserving pseudonyms.

Numbers and dates are recognised by their form, validated (a card number by its
check digit, an address by its bytes, a date by the calendar), and then permuted
with a key within their own format by a Feistel network: a card number becomes
another valid card number, a date another date. The permutation is one-to-one, so
equal values stay equal in all documents and different ones stay different. What
looks alike but isn't valid stays as it is. A date with slashes is read as day and
month, or as month and day where only that is a date, and keeps its order. Mail addresses and long hexadecimal
secrets have no such format; a keyed hash takes their place.

Everything runs as Spark expressions. Texts without a digit or an at sign skip
the search.

Defined results for odd rows: NULL and empty texts stay as they are with a count
of 0; repeated rows get the same pseudonyms; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
#: 400 years of the Gregorian calendar have 189 x 773 days.
FIRST_DAY, DAY_HIGH, DAY_LOW = "1800-01-01", 189, 773
LATE_STEPS = 64

FORMS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,}+(?![\p{L}\p{N}])",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![./-]?\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4})(?!\d)",
    "phone": r"(?<!\d)\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,6}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?!-?\d)",
}
ANY_FORM = "|".join(f"(?:{p})" for p in FORMS.values())


def keyed_number(key: str, label: str, value: Column) -> Column:
    """A non-negative number that only the key's holder can derive from the value."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")


def permuted(high: Column, low: Column, n_high: Column | int, n_low: Column | int, key: str, label: str) -> Column:
    """A struct (h, l) that is a keyed permutation of (high, low) within 0..n_high-1 and 0..n_low-1.

    The steps run through a fold, so that each round's result is computed once.
    """
    n_high, n_low = (x.cast("long") if isinstance(x, Column) else F.lit(x).cast("long") for x in (n_high, n_low))

    def step(pair: Column, k: Column) -> Column:
        h = F.pmod(pair["h"] + keyed_number(key, label, F.concat_ws("/", F.lit("h"), k.cast("string"), pair["l"].cast("string"))), n_high)
        return F.struct(h.alias("h"), pair["l"].alias("l"))

    def other(pair: Column, k: Column) -> Column:
        low_ = F.pmod(pair["l"] + keyed_number(key, label, F.concat_ws("/", F.lit("l"), k.cast("string"), pair["h"].cast("string"))), n_low)
        return F.struct(pair["h"].alias("h"), low_.alias("l"))

    start = F.struct(high.cast("long").alias("h"), low.cast("long").alias("l"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start, lambda pair, k: F.when(k % 2 == 1, step(pair, k)).otherwise(other(pair, k)))


def permuted_digits(digits: Column, key: str, label: str) -> Column:
    """Another string of as many digits."""
    n = F.length(digits)
    n_high = F.floor(n / 2).cast("int")
    high, low = F.substr(digits, F.lit(1), n_high), F.substr(digits, n_high + 1)
    power = lambda k: F.rpad(F.lit("1"), k + 1, F.lit("0")).cast("long")
    pair = permuted(high, low, power(n_high), power(n - n_high), key, label)
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["h"].cast("string"), n_high, F.lit("0")), F.lpad(p["l"].cast("string"), n - n_high, F.lit("0"))))[0]


def luhn_sum(digits: Column, doubled: int) -> Column:
    """The check sum of card digits; from the right, places with this parity (0 for the last) are doubled."""
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == doubled, F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int") + 1)).otherwise(c.cast("int"))),
        F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))


def in_form(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn, everything between them kept."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    is_digit = lambda c: c.between("0", "9")
    return F.aggregate(F.split(value, ""), start, lambda s, c: F.struct(
        F.concat(s["text"], F.when(is_digit(c), F.substr(digits, s["at"], F.lit(1))).otherwise(c)).alias("text"),
        (s["at"] + is_digit(c).cast("int")).alias("at")), lambda s: s["text"])


def calendar_day(number: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))


def permuted_day(day: Column, key: str) -> Column:
    """Another day, both as numbers from the first day on."""
    pair = permuted(F.floor(day / DAY_LOW), day % DAY_LOW, DAY_HIGH, DAY_LOW, key, "date")
    return F.transform(F.array(pair), lambda p: p["h"] * DAY_LOW + p["l"])[0]


def permuted_late_day(day: Column, key: str) -> Column:
    """For a day after the 12th of its month another such day.

    The permutation is repeated until it meets one, which keeps it one-to-one. A
    step misses with a chance of 0.4, so all ``LATE_STEPS`` never do in practice.
    """
    return F.aggregate(F.sequence(F.lit(1), F.lit(LATE_STEPS)), day.cast("long"), lambda at, k: F.when(
        (k == 1) | (F.dayofmonth(calendar_day(at)) <= 12), permuted_day(at, key)).otherwise(at))


def moved_date(value: Column, form: str, move: Callable[[Column], Column]) -> Column:
    """The date that ``move`` makes of a date in this form, or NULL if it isn't one."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    return F.transform(F.array(day), lambda d: F.when(d.between(0, DAY_HIGH * DAY_LOW - 1), F.date_format(calendar_day(move(d)), form)))[0]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or NULL if it isn't valid personal data."""
    once = lambda x, f: F.transform(F.array(x), f)[0]  # computes x once for an expression that uses it often
    digits = F.regexp_replace(value, r"\D", "")
    is_form = lambda name: value.rlike(rf"\A(?:{FORMS[name]})\z")
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    address = once(octets, lambda o: F.when(F.forall(o, lambda x: x <= 255), once(
        permuted(o[0] * 256 + o[1], o[2] * 256 + o[3], 1 << 16, 1 << 16, key, "address"),
        lambda p: F.concat_ws(".", F.shiftright(p["h"], 8), p["h"] % 256, F.shiftright(p["l"], 8), p["l"] % 256))))
    area, group, serial = (F.substr(digits, F.lit(a), F.lit(n)).cast("int") for a, n in ((1, 3), (4, 2), (6, 4)))
    # Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999.
    social = F.when((area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0), once(
        permuted(area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key, "social"),
        lambda p: F.format_string("%03d-%02d-%04d", p["h"] + 1 + (p["h"] >= 665).cast("int"), F.floor(p["l"] / 9999) + 1, p["l"] % 9999 + 1)))
    card = F.when(luhn_sum(digits, 1) % 10 == 0, once(
        permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card"),
        lambda d: in_form(value, F.concat(d, ((10 - luhn_sum(d, 0) % 10) % 10).cast("string")))))
    n_fixed = F.greatest(F.length(digits) - 10, F.lit(0))
    phone = F.when(F.length(digits).between(10, 15), in_form(value, F.concat(
        F.substr(digits, F.lit(1), n_fixed), permuted_digits(F.substr(digits, n_fixed + 1), key, "phone"))))
    dates = F.lit(None).cast("string")
    for shape, form in ((r"\d{4}-", "yyyy-MM-dd"), (r"\d{2}/", "dd/MM/yyyy"), (r"\d{2}\.", "dd.MM.yyyy")):
        dates = F.when(value.rlike(rf"\A{shape}"), moved_date(value, form, lambda d: permuted_day(d, key))).otherwise(dates)
    dates = F.coalesce(dates, F.when(value.rlike(r"\A\d{2}/"), moved_date(value, "MM/dd/yyyy", lambda d: permuted_late_day(d, key))))
    hashed = lambda label, x: F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), x), 512)
    secret = F.substr(F.repeat(hashed("secret", F.lower(value)), F.ceil(F.length(value) / 128).cast("int")), F.lit(1), F.length(value))
    return (
        F.when(value.contains("@"), F.concat(F.lit("u"), F.substring(hashed("mail", F.lower(value)), 1, 16), F.lit("@mail.invalid")))
        .when(is_form("address"), address).when(is_form("social"), social).when(is_form("date"), dates)
        .when(is_form("card"), F.coalesce(card, F.when(F.length(value) >= 32, secret))).when(is_form("phone"), phone).when(is_form("secret"), secret)
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_pseudonyms`` with how many there are."""
    names = [c for c in docs.columns if c != "n_pseudonyms"]
    searched = F.col("text").rlike("[0-9@]")
    found = F.when(searched, F.regexp_extract_all("text", F.lit(ANY_FORM), 0))
    prepared = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"), found.alias("values"), F.when(searched, F.split("text", ANY_FORM, -1)).alias("between"))
    prepared = prepared.withColumn("new", F.transform("values", lambda v: pseudonym(v, key)))
    woven = F.concat(F.col("between")[0], F.array_join(F.transform(
        "new", lambda v, i: F.concat(F.coalesce(v, F.col("values")[i]), F.col("between")[i + 1])), ""))
    text = F.when(F.size("values") > 0, woven).otherwise(F.col("document.text"))
    return prepared.select(
        *[(text if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in names],
        F.coalesce(F.size(F.filter("new", lambda v: v.isNotNull())), F.lit(0)).cast("long").alias("n_pseudonyms"),
    )
