"""Replace personal data by pseudonyms of the same format.

Card, account, phone and social security numbers, IP addresses and dates are permuted
within their format by a keyed Feistel network: a card stays a valid card, a date a
valid date, and equal values get equal pseudonyms in every document, so that links
between documents survive.  E-mail addresses, secret tokens and access keys have no
numeric range; they get keyed digests in their own format.  Numbers that fail
validation (a wrong check digit, an octet over 255, an impossible date) aren't personal
data and stay.  A card number is also found among other numbers, if it has at most five
groups of digits.  Account numbers (IBAN) are those of the countries in ``IBAN_LENGTHS``.

Phone numbers are found with a country code, with an area code in brackets or after a
0, and in the form 212-555-0187; ten digits without any mark are not.  Dates are found
in digits with hyphens, slashes or dots, the year first or last; months in words are not,
nor are short forms such as 1.2.24, which could be versions.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
COUNTRY = "(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
_LOCAL = r"[2-9][0-9]{2}[ .-][2-9][0-9]{2}[ .-][0-9]{4}(?![0-9])"
_PHONES = "|".join([
    r"\+?1?[ .-]?\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    rf"(?:\+?1[ .-])?{_LOCAL}",
    r"\+1(?:[ .-]?[0-9]){10}",
    rf"(?:\+(?!1){COUNTRY}|00(?!1){COUNTRY}(?=[ ./(-]))(?:[ ./-]?\([0-9]{{1,5}}\))?(?:[ ./-]?[0-9]){{6,12}}",
    r"\(0[1-9][0-9]{0,3}\)(?:[ ./-]?[0-9]){5,9}",
    r"(?=[0-9]{2,5}[ ./-])0[1-9](?:[ ./-]?[0-9]){7,9}",
])
_DATES = "|".join(rf"(?<![0-9]|[0-9]{s})(?:[0-9]{{4}}{s}[0-9]{{1,2}}{s}[0-9]{{1,2}}|[0-9]{{1,2}}{s}[0-9]{{1,2}}{s}[0-9]{{4}}{short})(?![0-9]|{s}[0-9])"
                  for s, short in (("-", ""), ("/", "|[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"), (r"\.", r"|[0-9]{2}\.[0-9]{1,2}\.[0-9]{2}")))
#: Characters of an account number by country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27,
    "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27,
    "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
}
_IBANS = "|".join(f"{country}[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}" for country, length in IBAN_LENGTHS.items())
_SSN = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9]|-[0-9])"
_HEX = "[0-9A-Fa-f]{1,4}"
_KEYS = "|".join(["A[KS]IA[0-9A-Z]{16}", "[spr]k[-_](?=[A-Za-z_-]*+[0-9])[0-9A-Za-z_-]{20,}", "gh[a-z]_[0-9A-Za-z]{36,}", "xox[a-z]-[0-9A-Za-z-]{10,}"])
#: A name of a kind and what it looks like.  A match begins where its first run of characters does.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "key": f"(?<![0-9A-Za-z])(?:{_KEYS})(?![0-9A-Za-z])",
    "iban": f"(?<![0-9A-Za-z])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS})(?![0-9A-Za-z])",
    "ssn": _SSN,
    "ipv6": rf"(?<![0-9A-Za-z:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![0-9A-Za-z]|:[0-9A-Fa-f:])",
    "dotted card": r"(?<![0-9.])[0-9]{4}(?:\.[0-9]{4}){3}(?![0-9]|\.[0-9])",
    "date": f"(?:{_DATES})",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "phone": rf"(?<![\p{{L}}\p{{N}}]|[0-9][.-])(?:{_PHONES})(?![0-9])",
}
# A row of numbers with blanks or hyphens; dates, phone and social security numbers in it stand for themselves.
KINDS["card"] = r"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?:[ -](?!%s|%s|%s)[0-9]++)*+" % (KINDS["date"], _LOCAL, _SSN)
PATTERN = "|".join(KINDS.values())
_FIRST_DAY, _DAYS = "1900-01-01", 73049


def feistel(left: Column, right: Column, size_left: Column, size_right: Column, key: str, rounds: int = ROUNDS) -> Column:
    """Permute pairs of numbers below the two sizes; returns (l, r).

    Rounds add a keyed digest of one half to the other half, in turn.
    """
    def digest(k, half):
        return F.conv(F.substr(F.sha2(F.concat_ws(":", F.lit(key), k, size_left, size_right, half), 256), F.lit(1), F.lit(15)), 16, 10).cast("long")

    def step(s, k):
        even = k % 2 == 0
        return F.struct(F.when(even, s["l"]).otherwise((s["l"] + digest(k, s["r"])) % size_left).alias("l"),
                        F.when(even, (s["r"] + digest(k, s["l"])) % size_right).otherwise(s["r"]).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), step)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permute_digits(digits: Column, key: str) -> Column:
    """Another number with as many digits, from 2 to 36."""
    half = F.floor(F.char_length(digits) / 2).cast("int")
    rest = F.char_length(digits) - half
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    mixed = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(rest), key)
    return _let(mixed, lambda m: F.concat(F.lpad(m["l"].cast("string"), half, "0"), F.lpad(m["r"].cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """Sum by the card check; a valid number's is a multiple of ten."""
    value = lambda x, i: x * (1 + i % 2) - F.when((i % 2 == 1) & (x > 4), 9).otherwise(0)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: value(c.cast("int"), i)), F.lit(0), lambda a, x: a + x)


def _fill(shape: Column, digits: Column) -> Column:
    """Put the digits in the places of the digits of ``shape``."""
    place = lambda i: F.char_length(_digits(F.substr(shape, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(digits, place(i), F.lit(1))).otherwise(c)), "")


def _is_card(digits: Column) -> Column:
    return F.char_length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0)


def _card(match: Column, key: str) -> Column:
    """A row of numbers with its card numbers replaced: the whole row, or else those inside it."""
    def other(d):
        body = permute_digits(F.substr(d, F.lit(1), F.char_length(d) - 1), key)
        return _let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    replaced = lambda text: _let(_digits(text), lambda d: _fill(text, other(d)))
    inner = _let(F.regexp_extract_all(match, F.lit("[0-9]+[ -]?"), F.lit(0)), lambda g: _inner_cards(g, replaced))
    return _let(_digits(match), lambda d: F.when(_is_card(d), replaced(match)).when(match.rlike("[ -]"), inner).otherwise(match))


def _inner_cards(groups: Column, replaced) -> Column:
    """The joined ``groups`` of digits, with each run of them that is a card number replaced."""
    text = lambda a, b: F.array_join(F.slice(groups, a + 1, b - a), "")
    # The best run from each group on: one that looks like a common card goes before a longer one.
    likely = lambda d: d.rlike("^(?:[2-6][0-9]{15}|3[0-9]{13,14})$")
    run = lambda a, b: _let(_digits(text(a, b)), lambda d: F.when(_is_card(d), F.struct(likely(d).alias("likely"), b.alias("b"), a.alias("a"))))
    best = F.transform(groups, lambda _, a: F.array_max(F.transform(F.sequence(a + 1, F.least(a + 5, F.size(groups))), lambda b: run(a, b))))

    def taken(found):
        # A run gives way to a likelier one that begins inside it.
        gives_way = lambda x: ~x["likely"] & F.exists(F.slice(found, x["a"] + 2, x["b"] - x["a"] - 1), lambda y: F.coalesce(y["likely"], F.lit(False)))
        free = F.filter(found, lambda x: x.isNotNull() & ~gives_way(x))
        last = lambda t: F.coalesce(F.get(t, F.size(t) - 1)["b"], F.lit(0))
        return F.aggregate(free, F.slice(free, 1, 0), lambda t, x: F.when(x["a"] >= last(t), F.concat(t, F.array(x))).otherwise(t))

    def spliced(t):
        end = lambda k: F.coalesce(F.get(t, k)["b"], F.lit(0))
        return F.concat(F.array_join(F.transform(t, lambda x, k: F.concat(text(end(k - 1), x["a"]), replaced(text(x["a"], x["b"])))), ""),
                        text(end(F.size(t) - 1), F.size(groups)))

    return _let(_let(best, taken), spliced)


def _phone(match: Column, key: str) -> Column:
    """The country code and a leading 0 stay; the rest is the same in every way to write a number."""
    kept = F.regexp_extract(F.regexp_replace(match, "[^0-9+]", ""), rf"^(?:(?:\+|00){COUNTRY}0?|0|1(?=[0-9]{{10}}$))?", 0)
    # Numbers that could be dialled stay so: the permutation goes on until it finds one.
    dialled = lambda x: F.when(x.rlike("^[2-9][0-9]{2}[2-9][0-9]{6}$"), 2).when(x.rlike("^[1-9]"), 1).otherwise(0)
    other = lambda d: F.aggregate(F.sequence(F.lit(1), F.lit(40)), permute_digits(d, key),
                                  lambda v, _: F.when(dialled(v) == dialled(d), v).otherwise(permute_digits(v, key)))
    return _let(_digits(kept), lambda k: _let(F.substr(_digits(match), F.char_length(k) + 1), lambda d: _fill(match, F.concat(k, other(d)))))


def _ip(match: Column, key: str) -> Column:
    number = lambda p, i: F.get(p, F.lit(i)).cast("int")
    text = lambda m: F.concat_ws(".", *(F.floor(m[h] / d).cast("long") % 256 for h in "lr" for d in (256, 1)))
    return _let(F.split(match, r"\."), lambda p: F.when(F.forall(p, lambda x: x.cast("int") < 256), _let(
        feistel(number(p, 0) * 256 + number(p, 1), number(p, 2) * 256 + number(p, 3), F.lit(65536), F.lit(65536), key), text)).otherwise(match))


def _ipv6(match: Column, key: str) -> Column:
    """All eight groups written out; both halves are permuted, so addresses of one network stay together."""
    groups = lambda text: F.filter(F.split(text, ":"), lambda g: g != "")
    zeros = lambda head, tail: F.array_repeat(F.lit("0"), 8 - F.size(head) - F.size(tail))
    whole = _let(F.split(match, "::"), lambda p: _let(groups(p[0]), lambda head: _let(
        groups(F.coalesce(F.get(p, F.lit(1)), F.lit(""))), lambda tail: F.concat(head, zeros(head, tail), tail))))

    def other(g):
        word = lambda k: F.conv(F.concat(F.get(g, F.lit(k)), F.lpad(F.get(g, F.lit(k + 1)), 4, "0")), 16, 10).cast("long")
        size = F.lit(2 ** 32)
        halves = F.transform(F.array(*(feistel(word(k), word(k + 2), size, size, key) for k in (0, 4))), lambda m: F.concat_ws(
            ":", *(F.lower(F.hex(F.floor(m[h] / d).cast("long") % 65536)) for h in "lr" for d in (65536, 1))))
        return F.array_join(halves, ":")

    return _let(whole, lambda g: F.when((F.size(g) == 8) & match.rlike("[0-9]"), other(g)).otherwise(match))


def _ssn(match: Column, key: str) -> Column:
    """The permutation goes on until the number could have been issued."""
    shaped = lambda d: F.regexp_replace(d, "^(...)(..)", "$1-$2-")
    once = lambda d: permute_digits(d, key)
    return shaped(F.aggregate(F.sequence(F.lit(1), F.lit(60)), once(_digits(match)), lambda v, _: F.when(shaped(v).rlike(_SSN), v).otherwise(once(v))))


def _mod97(text: Column) -> Column:
    """Remainder by 97 of a number whose letters count as 10 to 35."""
    step = lambda r, c: F.when(c.rlike("[0-9]"), r * 10 + c.cast("int")).otherwise(r * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(text, ""), F.lit(0), lambda r, c: F.coalesce(step(r, c), r))


def _iban(match: Column, key: str) -> Column:
    """Country and letters stay, the digits change, and the check digits fit again."""
    text = F.regexp_replace(match, " ", "")
    country, account = F.substr(text, F.lit(1), F.lit(2)), F.substr(text, F.lit(5))
    check = lambda new: F.lpad((98 - _mod97(F.concat(_fill(account, new), country, F.lit("00")))).cast("string"), 2, "0")
    digits = _digits(account)
    valid = (_mod97(F.concat(account, F.substr(text, F.lit(1), F.lit(4)))) == 1) & (F.char_length(digits) > 1)
    return F.when(valid, _let(permute_digits(digits, key), lambda new: _fill(match, F.concat(check(new), new)))).otherwise(match)


def _date(match: Column, key: str) -> Column:
    """Another day from 1900 to 2099, written in the same way.

    The day is permuted until it exists and, as the one before, does or doesn't come
    after the 12th; so the order of day and month reads the same.  Where both orders
    are possible the day comes first.  Short years are 1950 to 2049; days in and outside
    these years stay apart, so a day gets the same pseudonym with a short and a full year.
    """
    first = F.lit(_FIRST_DAY).cast("date")
    # 73,049 days lie below 271 x 270.
    once = lambda n: _let(feistel(F.floor(n / 270), n % 270, F.lit(271), F.lit(270), key), lambda m: m["l"] * 270 + m["r"])
    date = lambda n: F.date_add(first, n.cast("int"))
    late = lambda n: F.day(date(n)) > 12

    short = lambda n: F.year(date(n)).between(1950, 2049)

    def other(n):
        fits = lambda v: (v < _DAYS) & (late(v) == late(n)) & (short(v) == short(n))
        return F.aggregate(F.sequence(F.lit(1), F.lit(200)), once(n), lambda v, _: F.when(fits(v), v).otherwise(once(v)))

    def written(p):
        part = lambda k: F.get(p, F.lit(k))
        year_first, month_first = F.char_length(part(0)) == 4, part(1).cast("int") > 12
        year = F.when(year_first, part(0)).otherwise(part(2))
        full = F.when(F.char_length(year) == 4, year).when(year < "50", F.concat(F.lit("20"), year)).otherwise(F.concat(F.lit("19"), year))
        month = F.when(year_first | ~month_first, part(1)).otherwise(part(0))
        day = F.when(year_first, part(2)).when(month_first, part(1)).otherwise(part(0))
        number = F.datediff(F.try_to_date(F.concat_ws("-", full, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd"), first)
        padded = (F.char_length(month) == 2) & (F.char_length(day) == 2)

        def text(d):
            two = lambda x: F.when(padded, F.lpad(x.cast("string"), 2, "0")).otherwise(x.cast("string"))
            y, m, t = F.right(F.year(d).cast("string"), F.char_length(year)), two(F.month(d)), two(F.day(d))
            ordered = F.when(year_first, F.array(y, m, t)).when(month_first, F.array(m, t, y)).otherwise(F.array(t, m, y))
            return F.array_join(F.transform(ordered, lambda x, k: F.when(k > 0, F.concat(sign, x)).otherwise(x)), "")

        sign = F.regexp_extract(match, "[./-]", 0)
        return _let(number, lambda n: F.when((n >= 0) & (n < _DAYS), _let(date(other(n)), text)).otherwise(match))

    return _let(F.split(match, "[./-]"), written)


def pseudonym(match: Column, key: str) -> Column:
    """What to write instead of a match of ``PATTERN``."""
    whole = lambda kind: match.rlike(f"^(?:{KINDS[kind]})$")
    digest = lambda: F.sha2(F.concat(F.lit(key), F.lower(match)), 512)
    secret = F.substr(digest(), F.lit(1), F.char_length(match))
    prefix = F.regexp_extract(match, "^(?:A[KS]IA|[a-z]+[-_])", 0)
    token = F.when(match == F.upper(match), F.upper(digest())).otherwise(digest())
    return (F.when(F.contains(match, F.lit("@")), F.concat(F.lit("user-"), F.substr(digest(), F.lit(1), F.lit(16)), F.lit("@example.invalid")))
            .when(whole("secret"), F.when(match == F.upper(match), F.upper(secret)).otherwise(secret))
            .when(whole("key"), F.concat(prefix, F.rpad(token, F.char_length(match) - F.char_length(prefix), token)))
            .when(whole("iban"), _iban(match, key))
            .when(whole("ssn"), _ssn(match, key))
            .when(whole("ipv6"), _ipv6(match, key))
            .when(whole("date"), _date(match, key))
            .when(whole("ip"), _ip(match, key))
            .when(whole("phone"), _phone(match, key))
            .otherwise(_card(match, key)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its texts, and ``n_replaced``, how many there are.

    Null and empty texts stay as they are, with 0.  All other columns are kept.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    # A text without digits or @ has nothing to search for.
    worth = text.rlike("[0-9@]|[A-Fa-f]{32}")
    parts = F.split(text, PATTERN, -1)
    spliced = lambda new: F.array_join(F.transform(parts, lambda p, i: F.concat(p, F.coalesce(F.get(new, i), F.lit("")))), "")
    done = _let(found, lambda m: _let(F.transform(m, lambda x: pseudonym(x, key)), lambda new: F.struct(
        F.when(F.size(m) > 0, spliced(new)).otherwise(text).alias("text"),
        F.size(F.filter(F.arrays_zip(m.alias("m"), new.alias("n")), lambda z: z["m"] != z["n"])).cast("long").alias("n"))))
    return (docs.withColumn("_pii", F.when(worth, done).otherwise(F.struct(text.alias("text"), F.lit(0).cast("long").alias("n"))))
            .withColumn(text_col, F.col("_pii.text")).withColumn("n_replaced", F.col("_pii.n")).drop("_pii"))
