"""Tests that license scans detect exact and near-exact notices at any offset, without false positives."""

import random
import re

import pytest

from tests.llm.corpora import (
    to_sorted_tuples,
    create_corpus_df,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tickloom.llm.license_notices import FULL_TEXTS, NOTICES, SPDX_TAGS, full_text
from tickloom.llm.licenses import BandingConfig, scan_licenses

TEMPLATE_SCHEMA = "license string, text string"


def test_detects_every_standard_notice_without_matching_similar_licenses(spark):
    notices = list(enumerate(NOTICES + SPDX_TAGS))
    rows = [
        (n, f"{generate_text(n, n)}\n{text.upper()} {generate_text(-n, 20)}")
        for n, (_, text) in notices
    ]
    rows += [
        (100, "All rights reserved. Released under the MIT License."),
        *make_edge_case_documents(),
    ]
    rows += [(101, "the rights of all were reserved under the terms of a license")]
    expected = {n: [name] for n, (name, _) in notices}
    expected[100] = ["LicenseRef-All-Rights-Reserved", "MIT"]
    actual = (
        scan_licenses(create_corpus_df(spark, rows))
        .select("doc_id", "licenses")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, expected.get(doc_id, [])) for doc_id, _ in rows
    )


def collect_licenses(spark, texts):
    rows = (
        scan_licenses(create_corpus_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [row.licenses for row in rows]


def test_full_texts_match_only_their_own_license_version(spark):
    def to_corrupted_comment(text):
        """Format ``text`` as a code comment, deliberately changing every 60th word after the title."""
        words = [
            "changed" if n % 60 == 59 else word for n, word in enumerate(text.split())
        ]
        return "\n".join(
            f"// {' '.join(words[n : n + 9])}" for n in range(0, len(words), 9)
        )

    texts = [*map(full_text, FULL_TEXTS)]
    texts += [
        f"{generate_text(n, 7 * n)} {to_corrupted_comment(t)} {generate_text(-n, 9)}"
        for n, t in enumerate(texts)
    ]
    assert collect_licenses(spark, texts) == [[name] for name in FULL_TEXTS] * 2


def test_detects_adjacent_licenses_and_ignores_unknown_versions(spark):
    gnu_template = "under the terms of the GNU %s Public License as published by the Free Software "
    gnu_template += (
        "Foundation; either version %s of the License, or any later version. "
    )
    bsd_regents_text = re.sub(
        r"(?i)copyright\sholders?", "Regents", full_text("BSD-3-Clause")
    )
    cases = {
        full_text("LGPL-3.0") + full_text("GPL-3.0"): ["GPL-3.0", "LGPL-3.0"],
        full_text("MPL-2.0") + "The rest is under the MIT License.": ["MIT", "MPL-2.0"],
        bsd_regents_text * 3: ["BSD-3-Clause"],
        bsd_regents_text + full_text("BSD-2-Clause"): ["BSD-2-Clause", "BSD-3-Clause"],
        gnu_template % ("Lesser General", "3")
        + gnu_template % ("General", "2.0"): ["GPL-2.0", "LGPL-3.0"],
        gnu_template % ("General", "4"): [],
        gnu_template % ("General", "2.1"): [],
        re.sub(r"(?i)version\s3", "version 4", full_text("GPL-3.0")): [],
        "Licensed under the Apache License, Version 1.1": [],
        "Creative Commons Attribution-ShareAlike 3.0 International License": [],
    }
    assert collect_licenses(spark, cases) == list(cases.values())


def test_full_texts_contain_their_required_phrases():
    for name, required_phrase in FULL_TEXTS.items():
        assert re.search(
            r"\W+".join(required_phrase.split()), full_text(name), re.IGNORECASE
        )


def test_containment_matches_brute_force(spark, either_join):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:], strict=False))

    rng, rows, expected = random.Random(4), [], []
    templates = [
        (f"L{num_words}", generate_text(num_words, num_words))
        for num_words in (3, 7, 18, 60, 300)
    ]
    for doc_id in range(200):
        name, text = rng.choice(templates)
        noisy_words = [
            word if rng.random() > 0.06 else "changed" for word in text.split()
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [generate_text(f"lead {doc_id}", doc_id % 23), *noisy_words, "end"]
                ),
            )
        )
        containment = len(get_shingles(noisy_words) & get_shingles(text.split())) / len(
            get_shingles(text.split())
        )
        expected.append((doc_id, [(name, containment)] if containment >= 0.8 else []))
    words = templates[3][1].split()
    rows.append(
        (200, " ".join([*words[:32], generate_text("far apart", 500), *words[30:]]))
    )

    edge_case_templates = [
        (None, templates[0][1]),
        ("Null", None),
        ("Short", "end"),
        templates[1],
    ]
    result = scan_licenses(
        create_corpus_df(spark, rows),
        frame(spark, templates + edge_case_templates, TEMPLATE_SCHEMA),
    ).collect()
    actual = [
        (row.doc_id, [(m.license, m.containment) for m in row.matches])
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples([*expected, (200, [])])


@pytest.mark.parametrize(
    "banding", [BandingConfig(), BandingConfig(0.5, 0.99, 16), BandingConfig(1, 0.9, 1)]
)
def test_banding_meets_target_recall_for_every_chunk_size(banding):
    for size in range(1, banding.stride + 1):
        assert banding.collision_probability(size, banding.rows(size)) >= banding.recall


def test_handles_empty_inputs(spark):
    assert scan_licenses(create_corpus_df(spark, [])).collect() == []
    empty_templates_df = frame(spark, [], TEMPLATE_SCHEMA)
    assert (
        scan_licenses(create_corpus_df(spark, [(1, "a b c")]), empty_templates_df)
        .first()
        .licenses
        == []
    )
