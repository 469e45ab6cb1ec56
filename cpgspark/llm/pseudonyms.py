"""Pseudonyms for personal numbers and dates that keep their format.

Card numbers, phone numbers, IP addresses and dates are found by pattern,
validated, and replaced by others of the same format through a keyed Feistel
permutation. Equal values get equal pseudonyms in all documents, so links
between documents survive, and different values never meet. Without the key
they can't be traced back; with it they can, as a permutation has an inverse.

* Card numbers of 13 to 19 digits must pass the Luhn check; so do their pseudonyms.
* Phone numbers keep their country code, and all numbers their punctuation. Without a
  country code, numbers like (555) 555-1234 and Chinese mobile numbers are known.
* Chinese identity numbers must hold a date and end in the right check digit; so do their pseudonyms.
* IP addresses must have four numbers up to 255.
* Dates, also with a time after them, must exist and lie in the 400 years from FIRST_DAY, whose days are permuted.

E-mail addresses and hexadecimal secrets of 32 digits or more have no number to
permute: a keyed digest stands for the secret, or for the part of the address
before the ``@``. That part begins where its characters do, also in the middle of
a text without white space, and may have any length.

Numbers that fail validation stay. A null text stays null. All work consists of
built-in column functions; documents are neither moved nor collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.llm.common import let

ROUNDS = 8  # even, so that both halves end where they began
FIRST_DAY = "1800-01-01"
DAYS = (627, 233)  # their product is the number of days in 400 years

CARD = r"(?:\d[ -]?){12,18}\d"
PHONE = r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}"
LOCAL_PHONE = r"\(\d{3}\) ?\d{3}-\d{4}"
MOBILE = r"1[3-9]\d{9}"
IDENTITY = r"\d{17}[\dXx]"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}"
SECRET = r"[0-9a-f]{32,}+|[0-9A-F]{32,}+"
# scripts written without spaces: their words before an address in Latin letters are not part of it
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
NAME = rf"[\p{{L}}\p{{M}}\p{{N}}._%+=\&~!$^\-&&[^{UNSPACED}]]"
# each run of characters is tried from its start only, so the time grows with the text's length alone
MAIL = rf"(?:(?<!{NAME}){NAME}++|(?<![{UNSPACED}])[{UNSPACED}]++)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
FOUND = (
    rf"{MAIL}|(?<![\w+.-])(?:(?:{DATE})(?=T\d\d:\d\d)|"
    rf"(?:{SECRET}|{DATE}|{ADDRESS}|{PHONE}|{LOCAL_PHONE}|{IDENTITY}|{CARD}|{MOBILE})(?![\w-]|\.\d))"
)


def _secret_number(key: str, tweak: str, round_: Column, value: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), round_.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, tweak: str, back: bool = False) -> Column:
    """Permutes pairs of numbers below ``sizes``; ``back`` undoes it. Returns a struct (l, r)."""
    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    size = lambda i: F.when(i % 2 == 0, sizes[0]).otherwise(sizes[1])

    def forth_step(a: Column, i: Column) -> Column:
        return F.struct(a["r"].alias("l"), F.pmod(a["l"] + _secret_number(key, tweak, i, a["r"]), size(i)).cast("bigint").alias("r"))

    def back_step(a: Column, i: Column) -> Column:
        return F.struct(F.pmod(a["r"] - F.pmod(_secret_number(key, tweak, i, a["l"]), size(i)), size(i)).cast("bigint").alias("l"), a["l"].alias("r"))

    rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(rounds, start, back_step if back else forth_step)


def permute_digits(digits: Column, key: str, tweak: str = "digits", back: bool = False) -> Column:
    """Another string of as many digits, up to 36."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("decimal(20,0)").cast("bigint")
    left = F.coalesce(F.substring(digits, F.lit(1), half).try_cast("bigint"), F.lit(0))
    halves = feistel(left, F.substring(digits, half + 1, rest).cast("bigint"), (power(half), power(rest)), key, tweak, back)
    return let(halves, lambda h: F.concat(F.lpad(h["l"].cast("string"), half, "0"), F.lpad(h["r"].cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """Sum of digits, every second one from the right doubled; a multiple of 10 if valid."""
    reversed_ = F.reverse(digits)
    term = lambda i: F.substring(reversed_, i, F.lit(1)).cast("int") * (2 - i % 2)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: (a + term(i) - F.when(term(i) > 9, 9).otherwise(0)).cast("int"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _filled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order."""
    char = lambda i: F.substring(form, i, F.lit(1))
    nth = lambda i: F.length(_digits(F.substring(form, F.lit(1), i)))
    chars = F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.when(char(i).rlike("[0-9]"), F.substring(digits, nth(i), F.lit(1))).otherwise(char(i)))
    return F.array_join(chars, "")


def _card(text: Column, key: str) -> Column:
    def permuted(digits: Column) -> Column:
        payload = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        checked = let(payload, lambda p: F.concat(p, F.pmod(-luhn_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, checked)

    return let(let(_digits(text), permuted), lambda d: F.when(d.isNotNull(), _filled(text, d)))


def _phone(text: Column, key: str) -> Column:
    country = F.length(F.regexp_extract(text, r"^\+(\d{1,3}?)(?:[ (-]|\d{7})", 1))
    return let(_digits(text), lambda d: F.when(F.length(d).between(8, 15), _filled(text, F.concat(
        F.substring(d, F.lit(1), country), permute_digits(F.substring(d, country + 1, F.length(d)), key, "phone")))))


def _local_phone(text: Column, key: str) -> Column:
    return let(_digits(text), lambda d: _filled(text, permute_digits(d, key, "phone")))


def _mobile(text: Column, key: str) -> Column:
    return F.concat(F.substring(text, 1, 2), permute_digits(F.substring(text, 3, 9), key, "mobile"))


def _identity_check(digits: Column) -> Column:
    """The last character of an identity number, from the 17 digits before it (ISO 7064, modulus 11)."""
    total = F.aggregate(F.sequence(F.lit(1), F.lit(17)), F.lit(0), lambda a, i: ((a + F.substring(digits, i, F.lit(1)).cast("int")) * 2 % 11).cast("int"))
    return let(F.pmod(12 - total, F.lit(11)), lambda c: F.when(c == 10, "X").otherwise(c.cast("string")))


def _identity(text: Column, key: str) -> Column:
    """Place, birth date and serial number are permuted each by itself."""
    day = F.datediff(F.try_to_timestamp(F.substring(text, 7, 8), F.lit("yyyyMMdd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    new = F.concat(permute_digits(F.substring(text, 1, 6), key, "place"), let(day, lambda d: _day(d, "yyyyMMdd", key)), permute_digits(F.substring(text, 15, 3), key, "serial"))
    valid = _identity_check(text) == F.upper(F.substring(text, 18, 1))
    return F.when(valid, let(new, lambda n: F.concat(n, _identity_check(n))))


def _identity_or_card(text: Column, key: str) -> Column:
    return F.coalesce(_identity(text, key), F.when(text.rlike("[0-9]$"), _card(text, key)))


def _address(text: Column, key: str) -> Column:
    def permuted(parts: Column) -> Column:
        moved = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (F.lit(65536), F.lit(65536)), key, "address")
        numbers = let(moved, lambda m: F.concat_ws(".", *[F.floor(m[h] / 256 if k == 0 else m[h] % 256).cast("string") for h in ("l", "r") for k in (0, 1)]))
        return F.when(F.forall(parts, lambda x: x <= 255), numbers)

    return let(F.transform(F.split(text, r"\."), lambda x: x.cast("int")), permuted)


def _day(day: Column, pattern: str, key: str) -> Column:
    moved = feistel(F.floor(day / DAYS[1]), day % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key, "date")
    number = let(moved, lambda m: (m["l"] * DAYS[1] + m["r"]).cast("int"))
    new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), number), pattern)
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), new)


def _date(text: Column, key: str) -> Column:
    forms = ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d{4}/", "yyyy/MM/dd"), (r"\.", "dd.MM.yyyy"), ("^../", "dd/MM/yyyy"), ("^../", "MM/dd/yyyy"))

    def replaced(shape: str, pattern: str) -> Column:
        day = F.datediff(F.try_to_timestamp(text, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        return F.when(text.rlike(shape), let(day, lambda d: _day(d, pattern, key)))

    return F.coalesce(*[replaced(*form) for form in forms])


def _digest(text: Column, key: str, length: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("digest"), text), 256)
    return F.substring(F.repeat(digest, F.ceil(length / 64).cast("int")), F.lit(1), length)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a found value, or null if it fails validation."""
    kinds: tuple[tuple[str, Callable[[Column, str], Column]], ...] = (
        (DATE, _date), (ADDRESS, _address), (PHONE, _phone), (LOCAL_PHONE, _local_phone), (MOBILE, _mobile), (IDENTITY, _identity_or_card), (CARD, _card),
    )
    name = F.substring_index(value, "@", 1)
    out = F.when(value.contains("@"), F.concat(_digest(name, key, F.lit(12)), F.substring(value, F.length(name) + 1, F.length(value))))
    out = out.when(value.rlike(f"^(?:{SECRET})$"), _digest(value, key, F.length(value)))
    for pattern, replace in kinds:
        out = out.when(value.rlike(f"^(?:{pattern})$"), replace(value, key))
    return out


def pseudonymized(text: Column, key: str) -> Column:
    """Struct of the text with pseudonyms and the number of values replaced."""

    def replaced(values: Column) -> Column:
        new = F.transform(values, lambda v: pseudonym(v, key))
        return let(new, lambda n: F.struct(
            F.array_join(F.zip_with(F.split(text, FOUND), F.zip_with(n, values, lambda a, b: F.coalesce(a, b)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "").alias("text"),
            F.size(F.array_compact(n)).alias("n"),
        ))

    unchanged = F.struct(text.alias("text"), F.lit(0).alias("n"))
    return let(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)), lambda v: F.when(F.size(v) > 0, replaced(v)).otherwise(unchanged))


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced`` values per text."""
    changed = docs.withColumn("_changed", pseudonymized(F.col("text"), key))
    return changed.withColumns({"text": F.col("_changed.text"), "n_replaced": F.coalesce("_changed.n", F.lit(0))}).drop("_changed")


def run_pseudonyms(spark: SparkSession, base: str, key: str = "example key") -> DataFrame:
    """Every document with pseudonyms for the personal values in its text."""
    return with_pseudonyms(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), key)
