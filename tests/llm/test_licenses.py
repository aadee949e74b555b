"""Tests that the license scan reports notice spans and coverage and distinguishes related licenses."""

import textwrap

import pytest

from tests.llm.corpus import collect_by_doc_id, documents, replace_words, generate_text
from wardlake.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from wardlake.llm.licenses import scan_licenses


def notices(spark, texts, *templates):
    results = collect_by_doc_id(
        scan_licenses(documents(spark, enumerate(texts)), *templates)
    )
    return [
        [
            (hit["license"], hit["coverage"], text[hit["start"] : hit["end"]])
            for hit in results[doc_id]["licenses"]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_identifies_every_standard_template(spark):
    texts = [
        f"é \U0001f600 {generate_text(40, 1)} {template.text} {generate_text(40, 2)}"
        for template in STANDARD_TEMPLATES
    ]
    expected = [
        [(template.license, 1.0, template.text.rstrip("."))]
        for template in STANDARD_TEMPLATES
    ]
    assert notices(spark, texts) == expected


def test_coverage_is_fraction_of_template_words_matched(spark):
    template_text = generate_text(200, "terms")
    words = replace_words(template_text, 50, 51, 120).split()
    edited_text = " ".join(
        words[:30] + ["some", "added", "words"] + words[30:80] + words[87:190]
    ).upper()
    comment_block = textwrap.indent(textwrap.fill(edited_text), " * ")
    actual = notices(
        spark,
        [comment_block, " ".join(words[:100])],
        [LicenseTemplate("own", template_text)],
    )
    assert actual == [[("own", 0.9, comment_block.removeprefix(" * "))], []]


def test_similar_wording_produces_no_false_positives(spark):
    texts = [
        "Released under the Acme License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    assert (
        notices(
            spark,
            [
                *texts,
                "all",
                "rights",
                None,
                "reserved",
                "the rights of all are reserved",
            ],
        )
        == [[]] * 7
    )


def test_lists_all_notices_in_order_for_long_text(spark):
    suffix = "Licensed under CC BY-NC 4.0. Released under the MIT License"
    text = f"{'All rights reserved. ' * 50} {generate_text(100_000, 1)} {suffix}"
    [hits] = notices(spark, [text])
    assert [name for name, _, _ in hits] == ["All-Rights-Reserved"] * 50 + [
        "CC-BY-NC-4.0",
        "MIT",
    ]


def test_templates_must_be_long_enough_to_fingerprint(spark):
    assert notices(spark, ["All rights reserved"], []) == [[]]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        notices(spark, [], [LicenseTemplate("own", "public domain")])
