"""Tests that pseudonyms are format-preserving, valid, consistent and reversible.

All PII and secrets in this module are synthetic test data.
"""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_sorted_tuples,
    create_corpus_df,
    make_edge_case_documents,
    has_python_udf,
)
from tickloom.llm.pseudonyms import feistel_permute, pseudonymize, depseudonymize

SECRET = "test secret"
PII_SAMPLES = {
    "email": ["Jo.Doe_7@mail.example.com", "élise+x@example.org"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ssn": ["123-45-6789", "667-01-0001"],
    "ipv4": ["192.0.2.17", "255.255.0.0"],
    "date": ["2020-02-29", "02/29/2020", "29.02.2020", "1900-01-01", "2099-12-31"],
    "phone": ["+1 (017) 555-0199", "017-555-0199", "+44 20 7946 0958"],
}
INVALID_PII_TEXT = (
    "4111111111111112, 2021-02-29, 13/13/2020, 1899-12-31, 666-12-3456, 256.1.1.1, 1.2.3.4.5, "
    "01.2.3.4, DE88370400440532013000, a4111111111111111, 12345, me@home"
)


def is_valid_luhn(value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def is_valid_iban(value):
    return (
        int("".join(str(int(c, 36)) for c in (value[4:] + value[:4]) if c != " ")) % 97
        == 1
    )


def get_format_mask(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def test_pseudonyms_preserve_format_and_are_consistent(spark):
    values = [
        (kind, value) for kind, samples in PII_SAMPLES.items() for value in samples
    ]
    rows = [(i, f"see {value}, or ({value}).") for i, (_, value) in enumerate(values)]
    result_df = pseudonymize(
        create_corpus_df(spark, [*rows, (99, INVALID_PII_TEXT)]), SECRET
    )
    *replaced_rows, unchanged_row = result_df.orderBy("doc_id").collect()
    assert (unchanged_row.text, unchanged_row.findings) == (
        INVALID_PII_TEXT,
        [],
    ) and not has_python_udf(result_df)

    pseudonyms = {}
    for (kind, value), row in zip(values, replaced_rows, strict=True):
        pseudonyms[value] = pseudonym = row.findings[0].pseudonym
        starts = len("see "), len(f"see {value}, or (")
        assert row.findings == [(kind, pseudonym, start) for start in starts]
        assert row.text == f"see {pseudonym}, or ({pseudonym})."
        assert pseudonym != value and get_format_mask(pseudonym) == get_format_mask(
            value
        )
    assert all(is_valid_luhn(pseudonyms[value]) for value in PII_SAMPLES["card"])
    assert all(is_valid_iban(pseudonyms[value]) for value in PII_SAMPLES["iban"])
    assert all(IPv4Address(pseudonyms[value]) for value in PII_SAMPLES["ipv4"])
    assert pseudonyms["4111111111111111"] == pseudonyms["4111 1111 1111 1111"].replace(
        " ", ""
    )
    assert pseudonyms["+1 (017) 555-0199"][-8:] == pseudonyms["017-555-0199"][-8:]
    day = datetime.fromisoformat(pseudonyms["2020-02-29"])
    assert (pseudonyms["02/29/2020"], pseudonyms["29.02.2020"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_round_trip_requires_the_same_secret(spark):
    rng = random.Random(2)
    rows = make_edge_case_documents()
    for doc_id in range(300):
        values = [
            "".join(rng.choices("0123456789", k=16)),
            f"{rng.randrange(1000):03}-{rng.randrange(100):02}-{rng.randrange(9999):04}",
            IPv4Address(rng.getrandbits(32)),
            date(1890, 1, 1) + timedelta(rng.randrange(80_000)),
            f"User{doc_id}@example.com",
            *(rng.choice(samples) for samples in PII_SAMPLES.values()),
        ]
        rows.append((doc_id, rng.choice([" ", "; ", "\n"]).join(map(str, values))))
    pseudonymized_rows = (
        pseudonymize(create_corpus_df(spark, rows), SECRET)
        .select("doc_id", "text")
        .collect()
    )
    assert len(set(map(tuple, pseudonymized_rows)) - set(rows)) == 300
    assert to_sorted_tuples(
        depseudonymize(create_corpus_df(spark, pseudonymized_rows), SECRET).collect()
    ) == to_sorted_tuples(rows)
    wrong_secret_df = depseudonymize(
        create_corpus_df(spark, pseudonymized_rows), "another secret", ["email"]
    )
    assert wrong_secret_df.where(F.col("text").contains("User")).count() == 0


def test_detects_pii_adjacent_to_other_numbers_and_words(spark):
    cases = [
        ("paid in 2020 ", "card", "4111 1111 1111 1111", ""),
        ("", "card", "4111 1111 1111 1111", " 2020"),
        ("code after ", "card", "4111 1111 1111 1111", " 003"),
        ("", "card", "6011 1111 1111 1111 110", ""),
        ("", "card", "3056 930902 5904", " 12"),
        ("", "iban", "BE68 5390 0754 7034", " 100 EUR"),
        ("", "iban", "BE68 5390 0754 7034", " BANK"),
        ("AB12 ", "iban", "BE68 5390 0754 7034", ""),
        ("", "iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", ""),
        ("", "date", "25/12/1985", ""),
        ("🙂 ", "date", "3/7/1985", ""),
        ("", "date", "1985-12-25", "T10:00"),
        ("", "phone", "415 555 0199", ""),
    ]
    rows = [
        (n, prefix + value + suffix)
        for n, (prefix, _, value, suffix) in enumerate(cases)
    ]
    pseudonymized_rows = (
        pseudonymize(create_corpus_df(spark, rows), SECRET).orderBy("doc_id").collect()
    )
    pseudonyms = {}
    for (prefix, kind, value, suffix), row in zip(
        cases, pseudonymized_rows, strict=True
    ):
        pseudonym = pseudonyms.setdefault(value, row.findings[0].pseudonym)
        assert row.findings == [(kind, pseudonym, len(prefix))] and pseudonym != value
        assert row.text == prefix + pseudonym + suffix and get_format_mask(
            pseudonym
        ) == get_format_mask(value)
    assert pseudonyms["25/12/1985"].split("/")[::-1] == pseudonyms["1985-12-25"].split(
        "-"
    )
    assert to_sorted_tuples(
        depseudonymize(
            create_corpus_df(spark, [row[:2] for row in pseudonymized_rows]), SECRET
        ).collect()
    ) == to_sorted_tuples(rows)


def is_valid_date(value):
    first, second, year = map(int, value.split("/"))
    month, day = (first, second) if first <= 12 else (second, first)
    dates = (date(year, 1, 1) + timedelta(n) for n in range(366))
    return 1900 <= year < 2100 and any((d.month, d.day) == (month, day) for d in dates)


def find_pii_spans_reference(text):
    """Check every word-aligned span for valid PII, then resolve overlaps by precedence."""

    def classify(value):
        if re.fullmatch(r"BE\d\d( ?[\dA-Z]){12}", value) and is_valid_iban(value):
            return 0, "iban"
        if re.fullmatch(r"\d{4}( \d{4}){3}( \d{3})?", value) and is_valid_luhn(value):
            return (1 if value[0] in "3456" else 3), "card"
        if re.fullmatch(r"\d\d?/\d\d?/\d{4}", value) and is_valid_date(value):
            return 2, "date"
        return re.fullmatch(r"\d{3} \d{3} \d{4}", value) and (4, "phone")

    candidates, selected_spans = [], []
    for first, last in product(list(re.finditer(r"\w+", text)), repeat=2):
        if classification := classify(text[first.start() : last.end()]):
            follows_slash = text[: first.start()].endswith("/")
            candidates.append(
                (
                    3 if follows_slash else classification[0],
                    first.start(),
                    last.end(),
                    classification[1],
                )
            )
    for _, start, end, kind in sorted(candidates):
        if all(end <= span[0] or span[1] <= start for span in selected_spans):
            selected_spans.append((start, end, kind))
    return sorted(selected_spans)


def test_spans_in_adjacent_numbers_match_brute_force(spark):
    rng = random.Random(7)
    samples = ["4111 1111 1111 1111", "BE68 5390 0754 7034"]

    def generate_value():
        digit_group = f"{rng.randrange(10**4):04}"
        date_text = "/".join(
            str(rng.randint(*bounds)) for bounds in ((1, 31), (1, 14), (1880, 2120))
        )
        return rng.choice(
            [
                *[digit_group] * 9,
                digit_group[:3],
                f"415 555 {digit_group}",
                date_text,
                "EUR",
                *samples,
            ]
        )

    rows = [(n, " ".join(generate_value() for _ in range(14))) for n in range(300)]
    pseudonymized_df = pseudonymize(
        create_corpus_df(spark, rows + make_edge_case_documents()), SECRET
    ).checkpoint()
    spans_by_doc_id = {
        row.doc_id: [
            (start, start + len(pseudonym), kind)
            for kind, pseudonym, start in row.findings
        ]
        for row in pseudonymized_df.collect()
    }
    assert [spans_by_doc_id[n] for n, _ in rows] == [
        find_pii_spans_reference(text) for _, text in rows
    ]
    restored_df = depseudonymize(pseudonymized_df, SECRET, findings="findings")
    assert to_sorted_tuples(restored_df.collect()) == to_sorted_tuples(
        rows + make_edge_case_documents()
    )


def test_date_pseudonyms_are_valid_and_unique_over_four_years(spark):
    days = [date(1999, 1, 1) + timedelta(n) for n in range(1461)]
    text = " ".join(map(str, days))
    pseudonyms = (
        pseudonymize(create_corpus_df(spark, [(1, text)]), SECRET, ["date"])
        .first()
        .text.split()
    )
    assert len(set(map(date.fromisoformat, pseudonyms))) == len(days)


def test_feistel_network_is_a_permutation(spark):
    digits_expr = "array(struct(id % 7 AS digit, 7L AS radix), struct(id DIV 7 AS digit, 30L AS radix))"
    permuted = (
        spark.range(210)
        .select(feistel_permute(F.expr(digits_expr), F.lit("key")))
        .collect()
    )
    assert sorted(a + 7 * b for ((a, b),) in permuted) == list(range(210))


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert pseudonymize(create_corpus_df(spark, []), SECRET, ["date"]).collect() == []
    for secret, kinds in (("", ["card"]), (SECRET, ["passport"])):
        with pytest.raises(ValueError, match="give a secret"):
            pseudonymize(create_corpus_df(spark, []), secret, kinds)
