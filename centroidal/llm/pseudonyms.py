"""Format-preserving pseudonyms for personal data in texts.

Each value is validated and then permuted within its own format by a keyed Feistel network: a
card number becomes another number with a right check digit, a date another date, an address another
address.  The permutation depends on the key and the value alone, so equal values stay
linked across documents and different values stay different.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.sources.tables import table

ROUNDS = 8
#: From 1900-01-01 to 2105-12-31 there are 285 * 264 days.
FIRST_DAY, DAY_HIGH, DAY_LOW = "1900-01-01", 285, 264

EMAIL = r"[A-Za-z0-9._%+\-]{1,64}@[A-Za-z0-9\-]+\.[A-Za-z0-9.\-]*[A-Za-z0-9\-]"
IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
ADDRESS = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4}"
SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
PHONE = (r"\+[0-9]{1,3}[ .\-]?\(?[0-9]{1,4}\)?(?:[ .\-]?[0-9]{3,4}[ .\-]?[0-9]{3,4}|(?:[ .\-][0-9]{2}){4})"
         r"|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}")
CARD = r"[0-9]{13,19}|[0-9]{4}([ \-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ \-][0-9]{6}[ \-][0-9]{5}"
NAMES = r"(?i:password|secret|token|api_key)"
#: What follows a credential's name: 12 characters or more, or 6 and more with a digit.
AFTER_NAME = (rf"(?<={NAMES}[\x22\x27]? {{0,2}}[=:] {{0,2}}[\x22\x27]?)"
              r"(?:[A-Za-z0-9_\-]{12,}|(?=[A-Za-z_\-]{0,11}[0-9])[A-Za-z0-9_\-]{6,11})")
KINDS = [EMAIL, IBAN, ADDRESS, DATE, SOCIAL, PHONE, CARD.replace(r"([ \-])", r"[ \-]").replace(r"\1", r"[ \-]"),
         r"AKIA[A-Z0-9]{16}"]
BEFORE, BEHIND = r"(?<![A-Za-z0-9._%+\-]|[0-9]/)", r"(?![A-Za-z0-9]|[.\-/][0-9])"
#: The only group holds a credential after its name; other kinds would take just a part of some.
VALUES = f"{BEFORE}{EMAIL}{BEHIND}|({AFTER_NAME})|{BEFORE}(?:{'|'.join(KINDS[1:])}){BEHIND}"
#: Every text with a value has one of these.
SIGNS = f"[0-9@]|AKIA|{NAMES}"


def _pad(key: str, step: Column, text: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), text), 512)


def permute_characters(value: Column, key: str) -> Column:
    """Shift each ASCII letter and digit within its own class; every other character stays.

    The halves of the value take turns: one is shifted by amounts hashed from the other, which
    can be undone with the key.  A value of one character is shifted by a hash of the key alone.
    """
    def shifted(half: Column, pad: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(pad, 1 + 3 * F.pmod(i, F.lit(42)), F.lit(3)), 16, 10).cast("int")
            turn = lambda first, size: F.char(first + F.pmod(F.ascii(c) - first + by, F.lit(size)))
            return (F.when(c.between("0", "9"), turn(48, 10)).when(c.between("a", "z"), turn(97, 26))
                    .when(c.between("A", "Z"), turn(65, 26)).otherwise(c))
        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("a"),
                      F.substring(value, middle + 1, F.length(value)).alias("b"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, lambda s, step: F.struct(
        s["b"].alias("a"), shifted(s["a"], _pad(key, step, s["b"])).alias("b")))
    return F.concat(done["a"], done["b"])


def permute_pair(high: Column, low: Column, sizes: tuple[int, int], key: str) -> Column:
    """A keyed permutation of the pairs ``(a < sizes[0], b < sizes[1])``."""
    def turn(s: Column, step: Column) -> Column:
        by = lambda x: F.conv(F.substring(_pad(key, step, x.cast("string")), 1, 12), 16, 10).cast("bigint")
        odd = step % 2 == 1
        return F.struct(F.when(odd, F.pmod(s["a"] + by(s["b"]), F.lit(sizes[0]))).otherwise(s["a"]).alias("a"),
                        F.when(odd, s["b"]).otherwise(F.pmod(s["b"] + by(s["a"]), F.lit(sizes[1]))).alias("b"))
    start = F.struct(high.cast("bigint").alias("a"), low.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits from the right, where every other one, from ``doubled`` on, counts double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        F.pmod(i, F.lit(2)) == doubled, F.pmod(d.cast("int") * 2 - 1, F.lit(9)) + F.when(d == "0", -8).otherwise(1)
    ).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda s, x: s + x)


def card_pseudonym(value: Column, key: str) -> Column:
    """Another number with a right check digit; numbers that fail the check stay."""
    only = lambda x: F.regexp_replace(x, "[^0-9]", "")
    payload = permute_characters(F.substring(value, F.lit(1), F.length(value) - 1), key)
    check = F.pmod(10 - luhn_sum(only(payload), 0), F.lit(10)).cast("string")
    return F.when(luhn_sum(only(value), 1) % 10 == 0, F.concat(payload, check)).otherwise(value)


def _mod97(text: Column) -> Column:
    numbers = F.transform(F.split(text, ""), lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(numbers, F.lit(0), lambda s, x: F.pmod(F.when(x > 9, s * 100).otherwise(s * 10) + x, F.lit(97)))


def iban_pseudonym(value: Column, key: str) -> Column:
    """Another account of the same country with right check digits; invalid ones stay."""
    country, packed = F.substring(value, 1, 2), lambda x: F.regexp_replace(x, " ", "")
    account = permute_characters(F.substring(value, F.lit(5), F.length(value)), key)
    check = F.lpad((98 - _mod97(F.concat(packed(account), country, F.lit("00")))).cast("string"), 2, "0")
    valid = _mod97(F.concat(packed(F.substring(value, F.lit(5), F.length(value))), F.substring(value, 1, 4))) == 1
    return F.when(valid, F.concat(country, check, account)).otherwise(value)


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IPv4 address; numbers over 255 mean that it is none, and stay."""
    part = lambda n: F.get(F.split(value, r"\."), F.lit(n)).cast("int")
    new = permute_pair(part(0) * 256 + part(1), part(2) * 256 + part(3), (65536, 65536), key)
    text = F.concat_ws(".", *[f.cast("string") for h in ("a", "b") for f in (F.floor(new[h] / 256), new[h] % 256)])
    return F.when(F.greatest(*map(part, range(4))) <= 255, text).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day from 1900 to 2105 in the same notation; impossible and other days stay.

    With slashes, the month comes first unless only the day can.
    """
    def within(layout: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(layout)).cast("date")
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        new = permute_pair(F.floor(number / DAY_LOW), F.pmod(number, F.lit(DAY_LOW)), (DAY_HIGH, DAY_LOW), key)
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (new["a"] * DAY_LOW + new["b"]).cast("int"))
        return F.when(number.between(0, DAY_HIGH * DAY_LOW - 1), F.date_format(moved, layout))
    layouts = {"-": ["yyyy-MM-dd"], r"\.": ["dd.MM.yyyy"], "/": ["MM/dd/yyyy", "dd/MM/yyyy"]}
    made = F.lit(None).cast("string")
    for mark, forms in layouts.items():
        made = F.when(value.rlike(mark), F.coalesce(*map(within, forms))).otherwise(made)
    return F.coalesce(made, value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value, by its kind."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    plain = lambda x: permute_characters(x, key)
    name = F.substring_index(value, "@", 1)
    code = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?=[ .\-(]))?", 0)
    return (F.when(value.contains("@"), F.concat(plain(name), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(is_a(ADDRESS), address_pseudonym(value, key)).when(is_a(DATE), date_pseudonym(value, key))
            .when(is_a(KINDS[6]), card_pseudonym(value, key)).when(is_a(IBAN), iban_pseudonym(value, key))
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), plain(F.substring(value, F.lit(5), F.length(value)))))
            .otherwise(F.concat(code, plain(F.substring(value, F.length(code) + 1, F.length(value))))))


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced, and ``n_replaced`` values counted.

    Covered are mail and IPv4 addresses, phone, card, account and social security numbers, dates, and
    credentials, whose names may be in any case.  Values that fail validation stay as they are, except after a credential's
    name, and count as found only when they changed.  Null texts stay
    null with a count of 0; all other columns, repeated rows and the text around the values stay.
    """
    text = F.col(column)
    matches = lambda group: F.regexp_extract_all(text, F.lit(VALUES), F.lit(group))
    found = F.when(text.rlike(SIGNS), F.arrays_zip(matches(0).alias("old"), matches(1).alias("credential")))
    made = docs.withColumn("_found", found)
    pairs = F.transform("_found", lambda v: F.struct(v["old"].alias("old"), v["credential"].alias("credential"),
                                                     pseudonym(v["old"], key).alias("new")))
    # A credential may look like a number that fails validation.
    pairs = F.transform(pairs, lambda v: F.struct(v["old"].alias("old"), F.when(
        (v["credential"] != "") & (v["new"] == v["old"]), permute_characters(v["old"], key)).otherwise(v["new"]).alias("new")))
    made = made.withColumn("_found", F.when(F.size("_found") > 0, pairs))
    # The texts between the values, each followed by its value's pseudonym.
    joined = F.array_join(F.zip_with(F.split(text, VALUES), "_found", lambda gap, v: F.concat(
        gap, F.coalesce(v["new"], F.lit("")))), "")
    return made.withColumns({
        column: F.when(F.col("_found").isNotNull(), joined).otherwise(text),
        "n_replaced": F.coalesce(F.size(F.filter("_found", lambda v: v["old"] != v["new"])), F.lit(0)),
    }).drop("_found")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data under pseudonyms."""
    return pseudonymise(table(spark, data_dir, "documents"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret ``spark.centroidal.pseudonymKey``.

    Without one, a random key is drawn for this run alone: values stay linked within its result, and nobody can
    undo them or link them to another run's.
    """
    return spark.conf.get("spark.centroidal.pseudonymKey", None) or secrets.token_hex(32)
