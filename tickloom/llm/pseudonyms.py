"""Format-preserving pseudonyms for personal data, in column expressions alone.

Patterns find candidates at every start, each kind's own test validates them, and only then are
overlaps settled. A valid value is written as digits with a radix per place, permuted by a keyed
Feistel network, and written back into the same layout with fresh check digits. The map is
one-to-one and depends on nothing but the secret, so equal values stay linked across documents and
runs without a shuffle or table, and it can be undone.

The network follows the alternating form of FFX (Bellare, Rogaway and Spies, 2010) with SHA-256 as
its mixing function. It is not a certified FF1 implementation.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.expressions import split_chars, indices, let, cumulative_sums
from tickloom.llm.spans import split_on_matches, part

FEISTEL_ROUNDS = 10
# A permuted value that is not valid, such as 31 April, is permuted again. At most one in ten is.
MAX_CYCLE_WALK_STEPS = 24
FIRST_YEAR, YEARS = 1900, 200
PHONE_DIGITS = 9
NUMBER_START = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
NUMBER_END = r"(?![0-9A-Za-z]|\.[0-9])"
# The countries of the IBAN registry, by the length of their numbers.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class PiiFormat:
    """A kind of personal data.

    ``places`` gives the (digit, radix) pairs to permute, and ``render`` puts digits back. If a
    kind's length is ``open_ended``, a value may end after any group of its pattern's match.
    """

    valid: Callable[[Column], Column]
    places: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]
    open_ended: bool = False


def _radix_digit(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("long").alias("digit"), F.lit(radix).cast("long").alias("radix")
    )


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<long>")


def _encode_decimal_digits(digits: Column) -> Column:
    return F.transform(digits, lambda digit: _radix_digit(digit, 10))


def _replace_matches(value: Column, parts: Column, pattern: str = "[0-9]") -> Column:
    """``value`` with the matches of ``pattern`` replaced by ``parts``, in order."""
    pairs = F.zip_with(
        F.split(value, pattern), parts, lambda gap, part: F.concat_ws("", gap, part)
    )
    return F.array_join(pairs, "")


def _extract_alphanumerics(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9A-Za-z]"), 0)


def _alphabet_for(symbol: Column) -> Column:
    digit = F.when(symbol <= "9", string.digits)
    return digit.when(symbol <= "Z", string.ascii_uppercase).otherwise(
        string.ascii_lowercase
    )


def _encode_alphanumerics(value: Column) -> Column:
    """Each digit among the digits, and each letter among those of its case."""

    def place(symbol: Column) -> Column:
        return _radix_digit(
            F.position(symbol, _alphabet_for(symbol)) - 1,
            F.length(_alphabet_for(symbol)),
        )

    return F.transform(_extract_alphanumerics(value), place)


def _render_alphanumerics(value: Column, digits: Column) -> Column:
    def symbol(old: Column, digit: Column) -> Column:
        return F.substr(_alphabet_for(old), digit.cast("int") + 1, F.lit(1))

    return _replace_matches(
        value, F.zip_with(_extract_alphanumerics(value), digits, symbol), "[0-9A-Za-z]"
    )


def _luhn_remainder(digits: Column) -> Column:
    def weigh(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    weighted = F.transform(F.reverse(digits), weigh)
    return (
        F.aggregate(weighted, F.lit(0).cast("long"), lambda total, term: total + term)
        % 10
    )


def _is_valid_card(value: Column) -> Column:
    """Three digits after four groups that are valid alone are no part of the number."""
    digits = _extract_numbers(value)
    ends_sooner = value.rlike(r"[ -]\d{3}$") & (
        _luhn_remainder(F.slice(digits, 1, 16)) == 0
    )
    return (_luhn_remainder(digits) == 0) & ~ends_sooner


def _render_card(value: Column, middle: Column) -> Column:
    body = F.concat(F.slice(_extract_numbers(value), 1, 1), middle)
    check = F.pmod(-_luhn_remainder(F.array_append(body, 0)), 10)
    return _replace_matches(value, F.array_append(body, check))


def _extract_bban(value: Column) -> Column:
    return F.substr(value, F.lit(5))


def _iban_remainder(value: Column) -> Column:
    symbols = _extract_alphanumerics(
        F.concat(_extract_bban(value), F.substring(value, 1, 4))
    )
    numbers = F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda rest, n: (rest * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _is_valid_iban(value: Column) -> Column:
    """A country that is not in the registry may have any length."""
    compact = F.replace(value, F.lit(" "))
    unfit = (
        f"({names.replace(' ', '|')})(?!.{{{n - 2}}}$)"
        for n, names in IBAN_COUNTRIES.items()
    )
    fits = ~compact.rlike(f"^({'|'.join(unfit)})") & F.substring(value, 3, 2).between(
        "02", "98"
    )
    return fits & (_iban_remainder(value) == 1)


def _render_iban(value: Column, digits: Column) -> Column:
    account = _render_alphanumerics(_extract_bban(value), digits)
    unchecked = F.concat(F.substring(value, 1, 2), F.lit("00"), account)
    return F.overlay(
        unchecked, F.format_string("%02d", 98 - _iban_remainder(unchecked)), 3
    )


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _encode_ssn(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value, "[0-9]+")[i] for i in range(3))
    area = area - 1 - (area > 666).cast("int")
    return F.array(
        _radix_digit(area, 898),
        _radix_digit(serial - 1, 9999),
        _radix_digit(group - 1, 99),
    )


def _render_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, digits[2] + 1, digits[1] + 1)


def _is_valid_ipv4(value: Column) -> Column:
    return (F.array_max(_extract_numbers(value, "[0-9]+")) <= 255) & ~value.rlike(
        r"\b0[0-9]"
    )


def _octet_lower_bound(octet: Column) -> Column:
    return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _encode_octet(octet: Column) -> Column:
    """An octet among those with as many digits."""
    radix = F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    return _radix_digit(octet - _octet_lower_bound(octet), radix)


def _render_ipv4(value: Column, digits: Column) -> Column:
    octets = F.zip_with(
        _extract_numbers(value, "[0-9]+"),
        digits,
        lambda old, new: _octet_lower_bound(old) + new,
    )
    return _replace_matches(value, octets, "[0-9]+")


def _date_field_order(value: Column) -> Column:
    """Which of a date's numbers are its year, month and day.

    Where either could come first, the month does between slashes, and otherwise the day.
    """
    first, second = (_extract_numbers(value, "[0-9]+")[i] for i in range(2))
    month_first = (first <= 12) & (value.contains("/") | (second > 12))
    order = F.when(value.rlike(r"^\d{4}"), F.lit([0, 1, 2]))
    return order.when(month_first, F.lit([2, 0, 1])).otherwise(F.lit([2, 1, 0]))


def _with_date_fields(
    value: Column, body: Callable[[Column, Column, Column], Column]
) -> Column:
    fields = F.transform(
        _date_field_order(value), lambda i: _extract_numbers(value, "[0-9]+")[i]
    )
    return let(fields, lambda bound: body(bound[0], bound[1], bound[2]))


def _is_valid_date(year: Column, month: Column, day: Column) -> Column:
    date = F.format_string("%04d-%02d-%02d", year, month, day).try_cast("date")
    return year.between(FIRST_YEAR, FIRST_YEAR + YEARS - 1) & date.isNotNull()


def _date_field_lower_bound(number: Column) -> Column:
    """Months and days stay below 10, from 10 to 12, or above, so every layout reads as before."""
    return F.when(number < 10, 1).when(number <= 12, 10).otherwise(13)


def _encode_date(year: Column, month: Column, day: Column) -> Column:
    def in_range(number: Column) -> Column:
        radix = F.when(number < 10, 9).when(number <= 12, 3).otherwise(19)
        return _radix_digit(number - _date_field_lower_bound(number), radix)

    decade = _radix_digit(F.floor((year - FIRST_YEAR) / 10), YEARS // 10)
    return F.array(decade, _radix_digit(year % 10, 10), in_range(month), in_range(day))


def _render_date(value: Column, digits: Column) -> Column:
    def fields(_: Column, month: Column, day: Column) -> Column:
        year = FIRST_YEAR + 10 * digits[0] + digits[1]
        return F.array(
            year,
            _date_field_lower_bound(month) + digits[2],
            _date_field_lower_bound(day) + digits[3],
        )

    new = F.map_from_arrays(
        _date_field_order(value), _with_date_fields(value, fields).cast("array<string>")
    )
    old = F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    padded = F.transform(old, lambda number, i: F.lpad(new[i], F.length(number), "0"))
    return _replace_matches(value, padded, "[0-9]+")


def _render_phone(value: Column, digits: Column) -> Column:
    old = _extract_numbers(value)
    return _replace_matches(
        value, F.concat(F.slice(old, 1, F.size(old) - PHONE_DIGITS), digits)
    )


def _email_local_part(value: Column) -> Column:
    return F.substring_index(value, "@", 1)


def _render_email(value: Column, digits: Column) -> Column:
    domain = F.substring_index(value, "@", -1)
    return F.concat_ws(
        "@", _render_alphanumerics(_email_local_part(value), digits), domain
    )


PII_FORMATS = {
    "email": PiiFormat(
        lambda value: _email_local_part(value).rlike("[0-9A-Za-z]"),
        lambda value: _encode_alphanumerics(_email_local_part(value)),
        _render_email,
    ),
    "iban": PiiFormat(
        _is_valid_iban,
        lambda value: _encode_alphanumerics(_extract_bban(value)),
        _render_iban,
        open_ended=True,
    ),
    "card": PiiFormat(
        _is_valid_card,
        lambda value: _encode_decimal_digits(
            _extract_numbers(value, "(?<=.)[0-9](?=.)")
        ),
        _render_card,
        open_ended=True,
    ),
    "ssn": PiiFormat(_is_valid_ssn, _encode_ssn, _render_ssn),
    "ipv4": PiiFormat(
        _is_valid_ipv4,
        lambda value: F.transform(_extract_numbers(value, "[0-9]+"), _encode_octet),
        _render_ipv4,
    ),
    "date": PiiFormat(
        lambda value: _with_date_fields(value, _is_valid_date),
        lambda value: _with_date_fields(value, _encode_date),
        _render_date,
    ),
    "phone": PiiFormat(
        lambda value: ~value.startswith("+0"),
        lambda value: _encode_decimal_digits(
            F.slice(_extract_numbers(value), -PHONE_DIGITS, PHONE_DIGITS)
        ),
        _render_phone,
    ),
}


def _with_number_boundaries(pattern: str) -> str:
    return f"{NUMBER_START}(?:{pattern}){NUMBER_END}"


_EMAIL_PATTERN = r"(?<![\p{L}0-9._+-])[\p{L}0-9._+-]++@[0-9A-Za-z-]{1,63}(?:\.[0-9A-Za-z-]{1,63}){1,8}"
_IBAN_PATTERN = _with_number_boundaries(r"[A-Z]{2}\d\d(?: ?[0-9A-Z]){11,30}")
# Up to 15 digits after a plus sign are a phone number.
_CARD_PATTERN = _with_number_boundaries(
    r"(?!(?<=\+)[1-9]\d{12,14}(?!\d))"
    r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}(?:[ -]\d{3})?|[ -]\d{6}[ -]\d{4,5})"
)
_DATE_PATTERNS = [rf"\d{{4}}{mark}\d\d?{mark}\d\d?" for mark in "-/"]
_DATE_PATTERNS += [rf"\d\d?[{mark}]\d\d?[{mark}]\d{{4}}" for mark in "-/."]

# Each kind's patterns, by precedence. Two kinds come twice: an IBAN of a registered country, and a
# card that begins like those of the large issuers, beat numbers around them that pass by chance.
PII_PATTERNS = (
    ("email", _EMAIL_PATTERN),
    (
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?={'|'.join(' '.join(IBAN_COUNTRIES.values()).split())}){_IBAN_PATTERN}",
    ),
    ("card", rf"(?=[3-6])(?<!\d[-/]){_CARD_PATTERN}"),
    ("ssn", _with_number_boundaries(r"\d{3}-\d\d-\d{4}")),
    ("ipv4", _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}")),
    ("date", rf"{NUMBER_START}(?:{'|'.join(_DATE_PATTERNS)})(?:(?=T\d)|{NUMBER_END})"),
    ("iban", _IBAN_PATTERN),
    ("card", _CARD_PATTERN),
    (
        "phone",
        _with_number_boundaries(
            r"(?:\+\d[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
    ),
    ("phone", _with_number_boundaries(r"\+\d(?:[ -]?\d){9,14}")),
)


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Replace each valid value of these ``kinds`` by another valid one of the same layout.

    Cards keep their first digit, IBANs their country, phone numbers all but their last nine digits,
    and e-mail addresses their domain and any letters beyond ASCII. Dates stay within 1900 to 2099,
    and keep whether their month and day are below 10 or above 12. Candidates that fail their test,
    such as a wrong check digit or 30 February, are left alone and hide no other. Of two valid
    values that overlap, the one earlier in ``LAYOUTS``, or else in the text, is replaced.

    Returns one row per input row: ``doc_id``, the new ``text``, and ``findings``, the ``kind``,
    ``pseudonym`` and ``start`` (in characters, from 0) of each replacement in order. A null text
    stays null and has no findings. A key derived from ``secret`` is part of the query plan, so
    guard event logs like the secret itself.
    """
    return _rewrite_texts(_with_detected_parts(docs, kinds), secret, kinds, direction=1)


def depseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Sequence[str] = tuple(PII_FORMATS),
    findings: str | None = None,
) -> DataFrame:
    """Undo ``pseudonymize`` with the same secret and kinds, giving ``doc_id`` and ``text``.

    Given the name of its column of ``findings``, this is always exact. Without, the pseudonyms are
    searched for again, which goes wrong where one happens to form another valid value with the
    digits right beside it.
    """
    if findings is None:
        parted = _with_detected_parts(docs, kinds)
    else:
        parted = docs.select(
            "doc_id", "text", _split_at_findings(F.col(findings)).alias("parts")
        )
    return _rewrite_texts(parted, secret, kinds, direction=-1).drop("findings")


def feistel_permute(places: Column, key: Column, direction: int = 1) -> Column:
    """Permute (digit, radix) pairs into digits of the same radices; direction -1 is the inverse.

    Even and odd places are the two halves. Each step adds a keyed hash of one half to the other.
    """

    def step(digits: Column, number: Column) -> Column:
        resting = F.filter(digits, lambda _, i: i % 2 != number % 2).cast(
            "array<string>"
        )
        seed = F.sha2(F.concat_ws(",", key, F.size(digits), number, resting), 256)

        def shifted(seed: Column, digit: Column, i: Column) -> Column:
            noise = F.conv(
                F.substring(F.sha2(F.concat_ws(",", seed, i), 256), 1, 15), 16, 10
            )
            moved = F.pmod(digit + direction * noise.cast("long"), places[i]["radix"])
            return F.when(i % 2 == number % 2, moved).otherwise(digit)

        return let(
            seed, lambda bound: F.transform(digits, lambda d, i: shifted(bound, d, i))
        )

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::direction]), places["digit"], step
    )


def _text_as_string() -> Column:
    return F.col("text").cast("string")


def _with_detected_parts(docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Each text's ``parts``: its valid values and what lies between. Null if it can hold none."""
    whole = F.when(
        _text_as_string().rlike("[0-9@]"), F.array(part(None, _text_as_string()))
    )
    parted = docs.select("doc_id", "text", whole.alias("parts"))
    for kind, pattern in PII_PATTERNS:
        if kind in kinds:
            form = PII_FORMATS[kind]
            parts = split_on_matches(
                F.col("parts"), kind, pattern, form.valid, form.open_ended
            )
            parted = parted.withColumn("parts", parts)
    return parted


def _split_at_findings(findings: Column) -> Column:
    """The text cut at its findings."""
    ends = F.transform(
        findings, lambda each: each["start"] + F.length(each["pseudonym"])
    )
    gaps = F.array_prepend(ends, 0), F.array_append(
        findings["start"], F.length(_text_as_string())
    )

    def between(text: Column) -> Column:
        return F.zip_with(
            *gaps, lambda a, b: F.array_join(F.slice(text, a + 1, b - a), "")
        )

    def pair(gap: Column, finding: Column) -> Column:
        return F.array(part(None, gap), part(finding["kind"], finding["pseudonym"]))

    return F.flatten(
        F.zip_with(let(split_chars(_text_as_string()), between), findings, pair)
    )


def _pseudonymize_value(
    value: Column, form: PiiFormat, key: Column, direction: int
) -> Column:
    def walk(current: Column, step: Column) -> Column:
        digits = let(
            form.places(current), lambda places: feistel_permute(places, key, direction)
        )
        permuted = let(digits, lambda bound: form.render(current, bound))
        return F.when((step > 0) & form.valid(current), current).otherwise(permuted)

    return F.aggregate(indices(F.lit(MAX_CYCLE_WALK_STEPS)), value, walk)


def _rewrite_texts(
    parted: DataFrame, secret: str, kinds: Sequence[str], direction: int
) -> DataFrame:
    if not secret or not kinds or set(kinds) - set(PII_FORMATS):
        raise ValueError(f"give a secret, and kinds from {', '.join(PII_FORMATS)}")

    def replace(old: Column) -> Column:
        def as_kind(kind: str) -> Column:
            key = F.lit(hashlib.sha256(f"{kind}:{secret}".encode()).hexdigest())
            new = _pseudonymize_value(old["text"], PII_FORMATS[kind], key, direction)
            return F.when(old["kind"] == kind, new)

        return part(old["kind"], F.coalesce(*map(as_kind, kinds), old["text"]))

    def finding(new: Column, end: Column) -> Column:
        start = (end - F.length(new["text"])).alias("start")
        return F.struct(
            new["kind"].alias("kind"), new["text"].alias("pseudonym"), start
        )

    replaced = parted.withColumn("parts", F.transform("parts", replace))
    ends = cumulative_sums(F.transform("parts.text", lambda text: F.length(text)))
    findings = F.filter(
        F.zip_with("parts", ends, finding), lambda each: each["kind"].isNotNull()
    )
    text = F.when(
        F.isnotnull("text"),
        F.coalesce(F.array_join("parts.text", ""), _text_as_string()),
    )
    results = {"text": text, "findings": F.coalesce(findings, F.array())}
    return replaced.withColumns(results).drop("parts")
