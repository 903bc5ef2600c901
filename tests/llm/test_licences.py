"""Tests for licence detection. All copyright holders are fictional."""

import random
import re

import pytest

from subtide.llm.licence_templates import TEMPLATES, Template
from subtide.llm.licences import find_licences, scan_licences
from subtide.llm.queries import licence_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    prose,
    sample_texts,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of

FULL_TEXTS = {
    template.licence: template.text
    for template in TEMPLATES
    if template.form == "full text"
}
RESERVED = "LicenseRef-All-Rights-Reserved"


def bigrams(text: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_pruning_preserves_all_matches(spark, percent):
    rng = random.Random(percent)
    templates = [
        Template(f"L{n}", "notice", re.sub("[.,]", "", prose(rng, n)))
        for n in range(1, 40, 2)
    ]
    texts = []
    for template in templates * 25:
        words = replace_random_words(rng, template.text, rng.randint(0, 2)).split()
        texts.append(
            " ".join(
                [
                    *words[rng.choice([0, 0, 1, 4]) :],
                    *"uvwxyz"[: rng.choice([0, 0, 2, 6])],
                ]
            )
        )
    expected = []
    for doc_id, ngrams in enumerate(map(bigrams, texts)):
        overlaps = [
            (
                len(ngrams & bigrams(t.text)),
                len(ngrams) + len(bigrams(t.text)),
                t.licence,
            )
            for t in templates
        ]
        matches = [
            (2 * n / total, n, name)
            for n, total, name in overlaps
            if n and 200 * n >= percent * total
        ]
        expected += [(doc_id, *max(matches))] if matches else []
    result = find_licences(make_documents(spark, texts), templates, percent)
    assert 10 < len(expected) < len(texts)
    assert_same_rows(rows_of(result, "doc_id", "dice", "n_shared", "licence"), expected)


def test_each_template_matches_its_own_licence(spark):
    result = scan_licences(
        make_documents(spark, [template.text for template in TEMPLATES])
    )
    expected = [
        (doc_id, template.licence, 1.0) for doc_id, template in enumerate(TEMPLATES)
    ]
    assert sorted(rows_of(result, "doc_id", "licence", "dice")) == expected


def test_detects_licences_in_typical_documents(spark):
    rng = random.Random(0)
    commented = "".join(
        f"# {line}\n" for line in FULL_TEXTS["MIT"].upper().splitlines()
    )
    customised = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder nor", "Acme Widgets nor"
    )
    cases = {
        f"# Copyright (c) 2020 Jo Doe\n#\n{commented}\n{prose(rng, 500)}": (
            "MIT",
            "full text",
            ["MIT"],
        ),
        f"Copyright 1999 Acme. All rights reserved.\n\n{customised}": (
            "BSD-3-Clause",
            "full text",
            ["BSD-3-Clause", RESERVED],
        ),
        f"{prose(rng, 100_000)}. Released under\nthe MIT licence. Thanks.": (
            "MIT",
            "notice",
            ["MIT"],
        ),
        "Licensed under CC BY 4.0\nLicensed under the ISC License": (
            "CC-BY-4.0",
            "notice",
            ["CC-BY-4.0", "ISC"],
        ),
        "The pilot was licensed under the old rules. All seats reserved.": (
            None,
            None,
            [],
        ),
    }
    result = scan_licences(make_documents(spark, list(cases))).sort("doc_id")
    assert rows_of(result, "licence", "form", "licences") == list(cases.values())


def test_detects_multi_paragraph_licence_embedded_in_text(spark):
    rng, texts, expected = random.Random(0), [], []
    for licence, full_text in FULL_TEXTS.items():
        multi_paragraph = "\n\n" + re.sub(r"(?<=[.:])\n", "\n\n", full_text)
        commented = "\n/*\n * " + full_text.replace("\n", "\r\n * ") + "*/\n"
        for body in (
            multi_paragraph,
            commented,
            "\n" + full_text,
            " " + full_text.replace("\n", " "),
        ):
            texts.append(f"{prose(rng, 300)}.{body}{prose(rng, 300)}")
            expected.append((licence, "full text", [licence]))
    result = scan_licences(make_documents(spark, texts)).sort("doc_id")
    assert rows_of(result, "licence", "form", "licences") == expected


def test_notice_is_reported_once_regardless_of_whitespace(spark):
    result = find_licences(
        make_documents(
            spark, ["Some words come first.\n\n  Released under\nthe  MIT License.\n"]
        )
    )
    assert rows_of(result, "passage", "licence") == [
        ("released under the mit license.", "MIT")
    ]


def test_scan_handles_edge_case_rows_and_empty_inputs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "All rights reserved.",
        "All rights reserved.",
        "all rights reserved",
    ]
    result = scan_licences(
        make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None])
    )
    expected = [
        *((doc_id, None) for doc_id in range(len(EDGE_CASE_TEXTS))),
        (50, RESERVED),
        (None, RESERVED),
    ]
    assert_same_rows(rows_of(result, "doc_id", "licence"), expected)
    assert scan_licences(make_documents(spark, [])).collect() == []
    assert rows_of(
        scan_licences(make_documents(spark, ["All rights reserved."]), []), "licence"
    ) == [(None,)]


def test_detects_sample_notices_without_python_udfs_or_cross_joins(spark, sample_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": RESERVED,
    }
    result = licence_scan(spark, sample_dir)
    assert not re.search(
        "Python|InArrow|InPandas|NestedLoop|Cartesian", get_physical_plan(result)
    )
    assert dict(rows_of(result, "doc_id", "licences")) == {
        doc_id: sorted(licence for notice, licence in notices.items() if notice in text)
        for doc_id, text in sample_texts(spark, sample_dir).items()
    }
