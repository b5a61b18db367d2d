"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Values found in a text are checked (card numbers by their check digit, dates by the
calendar, octets by their range) and permuted inside their format by a keyed Feistel
network. A permutation gives equal values equal pseudonyms in every document, and
different values different ones, without a table of what was replaced. All of it is
built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An even number, so that both halves of a value end where they began.
ROUNDS = 6

EMAIL = r"(?<![\w.+-])[A-Za-z0-9._+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\w.-])(?:\d{1,3}\.){3}\d{1,3}(?![\w-]|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\w/-]|\.\d)"
CARD = r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"
PHONE = (
    r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
    r"|(?<![\w.+-])\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d)?(?:[ .-]?\d{2,4}){2,5}(?![\w-])"
)
#: All formats; where several fit at one place, the first one counts. Two phone numbers in
#: a row can look like a card number, so phone numbers come first.
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, PHONE, CARD))

#: Days from 1900-01-01 to 2099-12-31 are 17 times 4297.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1900-01-01", 17, 4297
#: Most permutations in a row until a date has a day above 12 again. Six in ten dates have
#: one, so a longer way has a chance below 1e-20 over all days.
LONGEST_WAY = 64


def _digest(key: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), step.cast("string"), half.cast("string")), 256)


def permuted_pair(high: Column, low: Column, highs: int, lows: int, key: str) -> Column:
    """A keyed permutation of pairs below (highs, lows), as a struct of both numbers."""

    def step(pair: Column, i: Column) -> Column:
        shift = F.conv(F.substring(_digest(key, i, F.when(i % 2 == 0, pair["low"]).otherwise(pair["high"])), 1, 12), 16, 10)
        return F.when(
            i % 2 == 0, F.struct(((pair["high"] + shift.cast("long")) % highs).alias("high"), pair["low"].alias("low"))
        ).otherwise(F.struct(pair["high"].alias("high"), ((pair["low"] + shift.cast("long")) % lows).alias("low")))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permuted_text(text: Column, key: str) -> Column:
    """A keyed permutation of texts of one shape: letters and digits stay in their kind
    and place, and all other characters stay as they are."""

    def shifted(half: Column, digest: Column) -> Column:
        def character(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(digest, (i * 2 % 62 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")
            out = c
            for first, last in (("0", "9"), ("a", "z"), ("A", "Z")):
                size = ord(last) - ord(first) + 1
                moved = F.char((F.ascii(c) - ord(first) + by) % size + ord(first))
                out = F.when(c.between(first, last), moved).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), character), "")

    def step(pair: Column, i: Column) -> Column:
        return F.struct(
            pair["right"].alias("left"), shifted(pair["left"], _digest(key, i, pair["right"])).alias("right")
        )

    middle = (F.length(text) / 2).cast("int")
    start = F.struct(
        F.substring(text, F.lit(1), middle).alias("left"), F.substring(text, middle + 1, F.length(text)).alias("right")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda p: F.concat(p["left"], p["right"]))


def luhn_sum(number: Column, skip: int) -> Column:
    """The check sum of a number's digits; from the right, digits at ``skip`` + 1, + 3, ... are doubled."""
    digits = F.filter(F.split(F.reverse(number), ""), lambda c: c.between("0", "9"))

    def value(c: Column, i: Column) -> Column:
        twice = c.cast("int") * F.when((i + skip) % 2 == 1, 2).otherwise(1)
        return twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b)


def _email(v: Column, key: str) -> Column:
    return F.concat(permuted_text(F.substring_index(v, "@", 1), key), F.lit("@"), F.substring_index(v, "@", -1))


def _address(v: Column, key: str) -> Column:
    octet = [F.split_part(v, F.lit("."), F.lit(i + 1)).cast("int") for i in range(4)]
    new = permuted_pair(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], 65536, 65536, key)
    text = F.transform(
        F.array(new), lambda p: F.concat_ws(
            ".", *((p[half] / 256).cast("int").cast("string") if big else (p[half] % 256).cast("string")
                   for half in ("high", "low") for big in (True, False))
        )
    )
    return F.when(F.greatest(*octet) < 256, text[0]).otherwise(v)


def _date(v: Column, key: str, form: str, above: int = 0) -> Column:
    """Another date in the same form. With ``above``, dates with a later day of the month
    are permuted among themselves."""
    first = F.lit(FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        new = permuted_pair(F.floor(day / DAYS_LOW), day % DAYS_LOW, DAYS_HIGH, DAYS_LOW, key)
        return F.transform(F.array(new), lambda p: (p["high"] * DAYS_LOW + p["low"]).cast("int"))[0]

    def settled(day: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(F.date_add(first, day)) > above, day).otherwise(moved(day))

    day = F.datediff(F.try_to_timestamp(v, F.lit(form)).cast("date"), first)
    new = F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_WAY)), moved(day), settled) if above else moved(day)
    return F.when((day >= 0) & (day < DAYS_HIGH * DAYS_LOW), F.date_format(F.date_add(first, new), form)).otherwise(v)


def _digits(v: Column) -> Column:
    return F.regexp_replace(v, r"\D", "")


def _in_form(v: Column, digits: Column) -> Column:
    """``v`` with other digits; what stands between them stays."""
    return F.array_join(
        F.zip_with(F.split(v, r"\d", -1), F.split(digits, ""), lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))), ""
    )


def _card(v: Column, key: str) -> Column:
    form = r"^(\d{6})(\d*)\d$"
    payload = F.concat(F.regexp_extract(_digits(v), form, 1), permuted_text(F.regexp_extract(_digits(v), form, 2), key))
    whole = F.transform(F.array(payload), lambda p: F.concat(p, ((10 - luhn_sum(p, 1) % 10) % 10).cast("string")))
    return F.when(luhn_sum(v, 0) % 10 == 0, _in_form(v, whole[0])).otherwise(v)


def _phone(v: Column, key: str) -> Column:
    form = r"^(\d+?)(\d{1,6})$"
    new = F.concat(F.regexp_extract(_digits(v), form, 1), permuted_text(F.regexp_extract(_digits(v), form, 2), key))
    return _in_form(v, new)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PERSONAL`` found; unchanged if it isn't valid.

    E-mail addresses keep their domain, card numbers their first six digits and a right
    check digit, phone numbers all but their last six digits. Dates with slashes start with
    the day, or with the month where only that is a date. Spaces and hyphens between digits stay and
    make no difference: a number written in two ways gets the same new digits.
    """
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(value, key, "yyyy-MM-dd"))
        .when(value.rlike(r"^\d{2}/(?:0\d|1[0-2])/\d{4}$"), _date(value, key, "dd/MM/yyyy"))
        .when(value.rlike(r"^\d{2}/\d{2}/\d{4}$"), _date(value, key, "MM/dd/yyyy", above=12))
        .when(value.rlike(r"^\d[\d -]{12,}$"), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replaces personal values in a text column by pseudonyms.

    Adds ``n_personal``, the number of values found, and keeps all other columns. NULL
    texts stay NULL and count 0 values. The key is part of the query plan, so whoever may read plans
    or event logs of the job can reverse its pseudonyms.
    """
    text = F.col(text_column)
    found = docs.withColumn("_found", F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    between = F.split(text, PERSONAL, -1)
    new = F.array_append(F.transform("_found", lambda v: pseudonym(v, key)), F.lit(""))
    whole = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, b)), "")
    return found.withColumns(
        {
            text_column: F.when(F.size("_found") > 0, whole).otherwise(text),
            "n_personal": F.when(text.isNull(), 0).otherwise(F.size("_found")),
        }
    ).drop("_found")
