"""Format-preserving pseudonyms for personal data, in Spark SQL expressions only.

Every value found is mapped by a keyed Feistel permutation onto another value of its own format:
digits stay digits, letters keep their case, separators stay in place, card numbers keep a valid
check digit, dates stay valid dates and addresses valid addresses. The map is one-to-one, so equal
values stay equal across documents and different ones stay different, and it depends on the value
alone, not on how it is written: the same phone number or card with other separators gets the same
digits. Without the key the values cannot be recovered.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
_EDGE, _END = r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])"

#: What counts as a value of each kind. Cards, addresses and dates are validated after the match.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,126}\.[A-Za-z]{2,}",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{16})"
              r"(?<=(?i:token|secret|password|passwd|api[_-]?key)[\"']? {0,3}[:=] {0,3}[\"']?)[A-Za-z0-9_-]++",
    "address": _EDGE + r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)" + _END,
    "date": _EDGE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})" + _END,
    "social": _EDGE + r"\d{3}-\d{2}-\d{4}(?!-?\d)" + _END,
    "card": _EDGE + r"(?:\d{13,19}|\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})" + _END,
    "phone": r"(?<![A-Za-z0-9+])(?:\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})" + _END,
}
#: Values start where no letter or digit stands before. Addresses and secrets are only sought at the start of
#: a run of their characters, and all others begin with a digit, + or (, so no run is scanned more than once.
ANY = (r"(?<![A-Za-z0-9])(?:" + PATTERNS["email"] + "|" + PATTERNS["secret"] + "|(?=[0-9+(])(?:"
       + "|".join(v for k, v in PATTERNS.items() if k not in ("email", "secret")) + "))")
#: Every value holds a digit or an @, or follows the sign of an assignment.
_HINT = "[0-9@=:]"
_DATE_FORMS = {r"\d{4}-.*": "yyyy-MM-dd", r".*/.*": "dd/MM/yyyy", r"\d\d\..*": "dd.MM.yyyy"}
#: 28 years from 1901 to 2099 always have 10,227 = 21 x 487 days.
_CYCLE, _FIRST_DAY = 10_227, "1901-01-01"


def _noise(key: str, kind: str, step: Column, value: Column) -> Column:
    """60 keyed pseudo-random bits that depend on ``value``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Keyed permutation of the pairs below (``left_size``, ``right_size``), as a struct (l, r)."""
    def step(s: Column, i: Column) -> Column:
        first = i % 2 == 0
        noise = _noise(key, kind, i, F.when(first, s["r"]).otherwise(s["l"]))
        return F.struct(F.when(first, (s["l"] + noise) % left_size).otherwise(s["l"]).alias("l"),
                        F.when(first, s["r"]).otherwise((s["r"] + noise) % right_size).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    moved = permute(F.left(digits, half), F.right(digits, rest), size(half), size(rest), key, kind)
    return _with(moved, lambda m: F.concat(
        F.lpad(m["l"].cast("string"), half, "0"), F.lpad(m["r"].cast("string"), rest, "0")))


def _shift(text: Column, noise: Column) -> Column:
    """Each letter and digit moved within its own alphabet by an amount drawn from ``noise``."""
    def move(c: Column, i: Column) -> Column:
        by = F.conv(F.substr(noise, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int")
        code = F.ascii(c)
        turn = lambda first, size: F.char((code - first + by) % size + first)
        return (F.when(c.between("0", "9"), turn(48, 10)).when(c.between("a", "z"), turn(97, 26))
                .when(c.between("A", "Z"), turn(65, 26)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), move), "")


def _permute_letters(text: Column, key: str, kind: str) -> Column:
    """Another string with letters, digits and signs in the same positions."""
    half = F.floor(F.length(text) / 2).cast("int")

    def step(s: Column, i: Column) -> Column:
        by = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), s["r"]), 512)
        return F.struct(s["r"].alias("l"), _shift(s["l"], by).alias("r"))

    start = F.struct(F.left(text, half).alias("l"), F.right(text, F.length(text) - half).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: F.concat(s["l"], s["r"]))


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    def place(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.left(shape, i + 1), r"\D", ""))
        return F.when(c.between("0", "9"), F.substr(digits, before, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(shape, ""), place), "")


def _check_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right doubled, the last one left as it is."""
    def value(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when((F.length(digits) - i) % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(digits, ""), value), F.lit(0), lambda total, v: total + v)


def _with(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _card(found: Column, key: str) -> Column:
    def renew(digits: Column) -> Column:
        body = _permute_digits(F.left(digits, F.length(digits) - 1), key, "card")
        full = _with(body, lambda b: F.concat(b, F.pmod(-_check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(_check_sum(digits) % 10 == 0, _refill(found, full)).otherwise(found)

    return _with(F.regexp_replace(found, r"\D", ""), renew)


def _phone(found: Column, key: str) -> Column:
    """The first digit of a number with a country code stays, all others are permuted."""
    def renew(digits: Column) -> Column:
        head = F.when(found.startswith("+"), 1).otherwise(0)
        return _refill(found, F.concat(F.left(digits, head), _with(
            F.right(digits, F.length(digits) - head), lambda rest: _permute_digits(rest, key, "phone"))))

    return _with(F.regexp_replace(found, r"\D", ""), renew)


def _address(found: Column, key: str) -> Column:
    def renew(parts: Column) -> Column:
        moved = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(1 << 16), F.lit(1 << 16), key, "address")
        new = _with(moved, lambda m: F.concat_ws(".", F.floor(m["l"] / 256), m["l"] % 256, F.floor(m["r"] / 256), m["r"] % 256))
        return F.when(F.array_max(parts) < 256, new).otherwise(found)

    return _with(F.transform(F.split(found, r"\."), lambda p: p.cast("int")), renew)


def _date(found: Column, key: str) -> Column:
    """Another day of the same 28 years; impossible dates and years before 1901 or after 2099 stay."""
    def renew(form: str) -> Column:
        def move(day: Column) -> Column:
            place = F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
            moved = permute(F.floor(place % _CYCLE / 487), place % 487, F.lit(21), F.lit(487), key, "date")
            new = _with(moved, lambda m: F.date_add(F.lit(_FIRST_DAY).cast("date"), (
                F.floor(place / _CYCLE) * _CYCLE + m["l"] * 487 + m["r"]).cast("int")))
            return F.when(F.year(day).between(1901, 2096), F.date_format(new, form)).otherwise(found)

        return F.coalesce(_with(F.try_to_timestamp(found, F.lit(form)).cast("date"), move), found)

    out = found
    for shape, form in _DATE_FORMS.items():
        out = F.when(found.rlike(f"^{shape}$"), renew(form)).otherwise(out)
    return out


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one matched value; values that fail validation are returned unchanged."""
    whole = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    digits = _with(F.regexp_replace(found, r"\D", ""), lambda d: _refill(found, _permute_digits(d, key, "social")))
    email = F.concat(_permute_letters(F.substring_index(found, "@", 1), key, "email"), F.lit("@"),
                     F.substring_index(found, "@", -1))
    return (F.when(found.contains("@"), email).when(whole("address"), _address(found, key))
            .when(whole("date"), _date(found, key)).when(whole("social"), digits).when(whole("card"), _card(found, key))
            .when(whole("phone"), _phone(found, key)).otherwise(_permute_letters(found, key, "secret")))


def pseudonymise(text: Column, key: str) -> Column:
    """A struct of ``text`` with all personal values replaced and ``replaced``, how many there were.

    Null stays null with 0 replaced. Texts without personal values are returned as they are.
    """
    def rebuild(found: Column) -> Column:
        new = F.transform(found, lambda m: pseudonym(m, key))
        changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x))
        joined = F.concat(F.array_join(F.zip_with(F.slice(F.split(text, ANY), 1, F.size(found)), new, lambda a, b: F.concat(a, b)), ""),
                          F.element_at(F.split(text, ANY), -1))
        return F.struct(F.when(F.size(found) == 0, text).otherwise(joined).alias("text"), changed.cast("long").alias("replaced"))

    found = F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))
    return _with(found, rebuild)


def pseudonymise_texts(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col`` and all other columns unchanged.

    Whole texts are scanned, however long. Null and empty texts stay as they are, and repeated rows give
    repeated results.
    """
    return docs.withColumn(text_col, pseudonymise(F.col(text_col).cast("string"), key)["text"])


def permutation_key() -> str:
    """The secret in ``TIDEMARK_PSEUDONYM_KEY``, or a random one that nobody knows after the run.

    With a random key equal values are linked within the run only.
    """
    return os.environ.get("TIDEMARK_PSEUDONYM_KEY") or secrets.token_hex(32)


def private_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All ``documents`` with personal data replaced: ``doc_id``, ``text`` and ``replaced`` (values changed)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", F.inline(F.array(pseudonymise(F.col("text"), key or permutation_key()))))
