"""Replace personal identifiers by keyed pseudonyms of the same format.

Every validated number or date is an index into the set of all valid values of its format, and a
Feistel network keyed by a secret permutes that set.  Equal values therefore get equal pseudonyms
in all documents, different values never share one, and a pseudonym passes the checks that the
original passed.  All of it is column expressions that run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.llm.rows import column_named, unused_name

ROUNDS = 8
#: What each kind looks like; a match that fails its check (card digit, octet, calendar) stays.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?<![\w+.])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "date": r"(?<![\w.-])(?:(?:19|20)\d{2}-\d{2}-\d{2}|\d{2}\.\d{2}\.(?:19|20)\d{2})(?!\w|-\d)",
}
_ANY = "|".join(PATTERNS.values())
#: Days from 1900-01-01 to 2099-12-31 are 17 * 4297, which the network permutes as a pair.
_FIRST_DAY, _DAY_SIDES = "1900-01-01", (17, 4297)


def pseudonymize(documents: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """Replace e-mail names, phone, card and social security numbers, IPv4 addresses and dates.

    Keeps all rows and columns; ``text_col`` holds the new text and ``count_col`` (replaced if it
    exists) the number of values exchanged.  Texts without such values, empty and NULL texts stay
    as they are, with a count of 0; repeated rows get equal results.  The permutations depend on ``key`` alone; it appears in
    query plans, so keep plans and event logs as private as the key.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text_col, found_col = column_named(documents, text_col), unused_name(documents, "found")
    text = F.col(text_col)
    hits = F.regexp_extract_all(text, F.lit(f"({_ANY})".replace(r"\1", r"\2")), F.lit(1))
    found = F.when(text.rlike(_ANY), F.transform(hits, lambda hit: F.struct(hit.alias("old"), _pseudonym(hit, key).alias("new"))))
    columns = [c for c in documents.columns if c.lower() != count_col.lower()]
    marked = documents.select(*columns, found.alias(found_col))
    between = F.split(text, _ANY, -1)
    joined = F.array_join(F.transform(between, lambda part, i: F.concat(
        part, F.coalesce(F.get(F.col(found_col)["new"], i), F.lit("")))), "")
    changed = F.size(F.filter(found_col, lambda f: f["old"] != f["new"]))
    return marked.select(
        *(F.when(F.col(found_col).isNull(), text).otherwise(joined).alias(c) if c == text_col else F.col(c) for c in columns),
        F.when(F.col(found_col).isNull(), 0).otherwise(changed).alias(count_col))


def _pseudonym(hit: Column, key: str) -> Column:
    digits = F.regexp_replace(hit, r"\D", "")
    octets = F.split(hit, r"\.")
    number = lambda i: F.get(octets, F.lit(i)).cast("bigint")
    day = F.when(hit.rlike(r"^\d{4}-"), hit).otherwise(
        F.concat_ws("-", F.substring(hit, 7, 4), F.substring(hit, 4, 2), F.substring(hit, 1, 2))).try_cast("date")
    is_kind = lambda kind: hit.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(hit.contains("@"), _permute_name(hit, key))
        .when(is_kind("date"), F.coalesce(_permute_day(hit, day, key), hit))
        .when(is_kind("address"), F.when((number(0) < 256) & (number(1) < 256) & (number(2) < 256) & (number(3) < 256),
                                         _permute_address(number, key)).otherwise(hit))
        .when(is_kind("social"), F.coalesce(_permute_social(digits, key), hit))
        .when(is_kind("phone"), _refill(hit, F.concat(
            F.substring(digits, F.lit(1), F.length(digits) - 10), _permute_digits(F.right(digits, F.lit(10)), "phone", key))))
        .when(_luhn_sum(digits) % 10 == 0, _refill(hit, _permute_card(digits, key)))
        .otherwise(hit))


def _feistel(left: Column, right: Column, sides: tuple[Column | int, Column | int], kind: str, key: str) -> Column:
    """Permute the pairs (left, right) of numbers below ``sides``: each round shifts one half by a
    keyed hash of the other, which can be undone, so no two pairs meet."""

    def turn(pair: Column, step: Column) -> Column:
        def shifted(half: str, other: str, side: Column | int) -> Column:
            digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), step, pair[other]).cast("binary"), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            return F.pmod(pair[half] + F.pmod(shift, side), side)

        odd = step % 2 == 1
        side = lambda i: sides[i] if isinstance(sides[i], Column) else F.lit(sides[i]).cast("bigint")
        return F.struct(F.when(odd, shifted("l", "r", side(0))).otherwise(pair["l"]).alias("l"),
                        F.when(~odd, shifted("r", "l", side(1))).otherwise(pair["r"]).alias("r"))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _permute_digits(digits: Column, kind: str, key: str) -> Column:
    """Permute the digit strings of one length (at most 18)."""
    cut = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - cut
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    halves = _feistel(F.substring(digits, F.lit(1), cut), F.substring(digits, cut + 1, rest),
                      (power(cut), power(rest)), kind, key)
    return _joined(halves, lambda p: F.concat(F.lpad(p["l"].cast("string"), cut, "0"),
                                              F.lpad(p["r"].cast("string"), rest, "0")))


def _joined(pair: Column, write) -> Column:
    """Bind ``pair`` once and write it as text."""
    return F.get(F.transform(F.array(pair), write), F.lit(0))


def _permute_card(digits: Column, key: str) -> Column:
    """Permute all but the check digit and compute the check digit anew."""
    body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), "card", key)
    return _joined(body, lambda b: F.concat(b, F.pmod(-_luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))


def _luhn_sum(digits: Column) -> Column:
    def part(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda total, p: total + p)


def _permute_address(number, key: str) -> Column:
    pair = _feistel(number(0) * 256 + number(1), number(2) * 256 + number(3), (65536, 65536), "address", key)
    return _joined(pair, lambda p: F.concat_ws(".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256))


def _permute_day(hit: Column, day: Column, key: str) -> Column:
    place = F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
    pair = _feistel(F.floor(place / _DAY_SIDES[1]), place % _DAY_SIDES[1], _DAY_SIDES, "date", key)
    new = _joined(pair, lambda p: F.date_add(F.lit(_FIRST_DAY).cast("date"), (p["l"] * _DAY_SIDES[1] + p["r"]).cast("int")))
    return F.when(day.isNotNull(), F.when(hit.rlike(r"^\d{4}-"), F.date_format(new, "yyyy-MM-dd"))
                  .otherwise(F.date_format(new, "dd.MM.yyyy")))


def _permute_social(digits: Column, key: str) -> Column:
    """Valid numbers have an area of 1 to 899 without 666, a group from 1 and a serial from 1."""
    area, group, serial = (F.substring(digits, a, n).cast("int") for a, n in ((1, 3), (4, 2), (6, 4)))
    place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    pair = _feistel(place, serial - 1, (898 * 99, 9999), "social", key)

    def write(p: Column) -> Column:
        index = F.floor(p["l"] / 99)
        parts = ((index + F.when(index >= 665, 2).otherwise(1), 3), (p["l"] % 99 + 1, 2), (p["r"] + 1, 4))
        return F.concat_ws("-", *(F.lpad(v.cast("string"), n, "0") for v, n in parts))

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, _joined(pair, write))


def _refill(hit: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones."""
    place = lambda i: F.length(F.regexp_replace(F.substring(hit, F.lit(1), i + 1), r"\D", ""))
    return _joined(digits, lambda new: F.array_join(F.transform(
        F.split(hit, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(new, place(i), F.lit(1))).otherwise(c)), ""))


def _permute_name(email: Column, key: str) -> Column:
    """Permute letters and digits before the @; each keeps its place and kind."""
    name, domain = F.substring_index(email, "@", 1), F.substring_index(email, "@", -1)
    cut = F.floor(F.length(name) / 2).cast("int")

    def turn(pair: Column, step: Column) -> Column:
        def shifted(half: str, other: str) -> Column:
            stream = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), step, pair[other]).cast("binary"), 512)

            def move(char: Column, place: Column) -> Column:
                shift = F.conv(F.substring(stream, place % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
                turned = lambda first, size: F.char(F.ascii(F.lit(first)) + (F.ascii(char) - F.ascii(F.lit(first)) + shift) % size)
                return (F.when(char.rlike("[a-z]"), turned("a", 26)).when(char.rlike("[A-Z]"), turned("A", 26))
                        .when(char.rlike("[0-9]"), turned("0", 10)).otherwise(char))

            return F.array_join(F.transform(F.split(pair[half], ""), move), "")

        odd = step % 2 == 1
        return F.struct(F.when(odd, shifted("l", "r")).otherwise(pair["l"]).alias("l"),
                        F.when(~odd, shifted("r", "l")).otherwise(pair["r"]).alias("r"))

    start = F.struct(F.substring(name, F.lit(1), cut).alias("l"), F.substring(name, cut + 1, F.length(name)).alias("r"))
    pair = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return _joined(pair, lambda p: F.concat(p["l"], p["r"], F.lit("@"), domain))
