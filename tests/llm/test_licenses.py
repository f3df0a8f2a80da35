"""Tests for license scanning. All documents and copyright holders are synthetic."""

import random
import re
from itertools import pairwise

import pytest

from fleetmeter.llm.license_templates import TEMPLATES, LicenseTemplate
from fleetmeter.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_detects_every_template_standalone_and_embedded(spark):
    records = []
    for doc_id, template in enumerate(TEMPLATES):
        notice = f"Copyright 2020 Nobody\n{template.text.upper()}"
        embedded = f"{generate_text(doc_id, 80)}.\n{notice}\n{generate_text(1, 50)}"
        records += [(doc_id, template.text), (doc_id, embedded)]
    actual = collect_rows(
        scan_licenses(make_documents(spark, records)), "doc_id", "license", "dice"
    )
    assert actual == [(doc_id, TEMPLATES[doc_id].license, 1.0) for doc_id, _ in records]


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_pruned_scan_matches_brute_force(spark, threshold):
    templates = [
        LicenseTemplate(f"L{size}", generate_text(1, size))
        for size in (4, 8, 12, 20, 24)
    ]
    rng = random.Random(0)
    texts = [
        replace_random_words(
            generate_text(1, rng.randint(3, 40)), seed, rng.randrange(4)
        )
        for seed in range(400)
    ]

    def dice_score(left, right):
        left_bigrams, right_bigrams = (
            set(pairwise(re.findall(r"\w+", text))) for text in (left, right)
        )
        return (
            2
            * len(left_bigrams & right_bigrams)
            / (len(left_bigrams) + len(right_bigrams))
        )

    def get_passages(text, template):
        words = text.split()
        length = len(template.text.split())
        return [
            text,
            *(
                " ".join(words[start : start + length])
                for start in range(len(words) - length + 1)
            ),
        ]

    texts += [
        f"{generate_text(n, n % 9)} {text} {generate_text(-n, n % 7)}"
        for n, text in enumerate(texts)
    ]
    best_scores = [
        max(dice_score(p, t.text) for t in templates for p in get_passages(text, t))
        for text in texts
    ]
    result = scan_licenses(
        make_documents(spark, enumerate(texts)), templates, threshold
    )
    expected = [
        (doc_id, score if score >= threshold else None)
        for doc_id, score in enumerate(best_scores)
    ]
    assert_same_rows(collect_rows(result, "doc_id", "dice"), expected)


def test_detects_multiple_inline_notices_in_one_document(spark):
    text = f"{generate_text(0, 30_000)}. Released under the MIT licence. "
    text += "Photos by Nobody. All rights reserved."
    actual = collect_rows(scan_licenses(make_documents(spark, [(1, text)])))
    assert actual == [(1, "MIT", 1.0, ["All-Rights-Reserved", "MIT"])]


def test_detects_short_notices_mid_sentence(spark):
    cases = [
        ("This software is licensed under the MIT License.", "MIT"),
        ("This photo is licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Copyright 2020 Acme, all rights reserved.", "All-Rights-Reserved"),
    ]
    cases += [
        (f"{text} {generate_text(2, 30)}", license_id) for text, license_id in cases
    ]
    for seed, template in enumerate(TEMPLATES):
        notice = " ".join(re.findall(r"\w+", template.text))
        cases.append(
            (
                f"{generate_text(seed, 80)} {notice} {generate_text(1, 50)}",
                template.license,
            )
        )
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    expected = [
        (doc_id, license_id, 1.0, [license_id])
        for doc_id, (_, license_id) in enumerate(cases)
    ]
    assert collect_rows(scan_licenses(docs)) == expected


def test_lists_all_adjacent_related_notices(spark):
    notices = [
        f"released under the GNU General Public License version {n}" for n in (2, 3)
    ]
    text = f"{generate_text(0, 20)} {f'{notices[0]} ' * 500}{notices[1]} all rights reserved {generate_text(1, 20)}"
    actual = collect_rows(scan_licenses(make_documents(spark, [(1, text)])))
    assert actual == [
        (1, "GPL-2.0", 1.0, ["All-Rights-Reserved", "GPL-2.0", "GPL-3.0"])
    ]


def test_edge_cases_and_incidental_mentions_match_no_license(spark):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "The MIT campus is licensed under city law"]),
        (None, "a"),
        (3, "x"),
    ]
    result = scan_licenses(with_colliding_columns(make_documents(spark, records)))
    assert_same_rows(
        collect_rows(result), [(doc_id, None, None, []) for doc_id, _ in records]
    )
    assert "Python" not in get_physical_plan(result)
    assert scan_licenses(make_documents(spark, [])).count() == 0
    assert collect_rows(scan_licenses(make_documents(spark, [(1, "a b")]), [])) == [
        (1, None, None, [])
    ]
