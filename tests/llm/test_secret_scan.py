"""Tests that pattern-based secret findings match a Python regex reference. All credentials here are fake."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_doc_id, documents, get_physical_plan
from wardlake.llm.queries import read_table
from wardlake.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    train_randomness,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
IDENTIFIERS = """getElementsByTagNameNS AbstractSingletonProxyFactoryBean maximum_number_of_retries_allowed
DEFAULT_SOCKET_TIMEOUT_MILLIS usr/local/share/applications internationalization_support quarterly-report-2023-final
NullPointerExceptionHandler src/main/resources/templates 4111111111111111222233334444
------------------------""".split()


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness(
        generate_labelled_samples(read_table(spark, sample_dir, "documents"))
    )


def compute_reference_findings(text):
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


def test_pattern_findings_match_python_reference(spark, model):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "secret",
        "=",
        ": ",
        " = '",
        '"',
        "AKIA",
        "AB12CD",
        "0123abcd" * 2,
    ]
    fragments += [" ", "\n", "\U0001f600", "é", "to\N{KELVIN SIGN}en=", "token="]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        "token=secret: abcdefghij",
        f"token={'a' * 32}",
        "passwd:12345678 é " * 5000,
    ]
    results = collect_by_doc_id(find_secrets(documents(spark, enumerate(texts)), model))
    for doc_id, text in enumerate(texts):
        assert [
            span for span in results[doc_id]["secrets"] if span["kind"] != "random"
        ] == compute_reference_findings(text)


def test_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789abcdef",
    )
    keys = [
        "".join(rng.choices(alphabet, k=rng.randrange(24, 32)))
        for alphabet in alphabets * 100
    ]
    texts = [f"é {token}, and so on" for token in keys + IDENTIFIERS]
    results = collect_by_doc_id(find_secrets(documents(spark, enumerate(texts)), model))
    spans = [results[doc_id]["secrets"] for doc_id in range(len(texts))]
    assert (
        sum(
            span == [{"kind": "random", "start": 2, "end": 2 + len(key)}]
            for key, span in zip(keys, spans)
        )
        >= 285
    )
    assert [name for name, span in zip(IDENTIFIERS, spans[len(keys) :]) if span] == []


def test_pattern_match_is_not_also_reported_as_random(spark, model):
    result_df = find_secrets(
        documents(spark, [(1, "token = Zq8xV2mK9pL4wR7tY1nB6cD3")]), model
    )
    assert result_df.first().secrets == [("assign", 0, 32)]
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result_df))


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, model):
    result_df = find_secrets(
        documents(
            spark, [(1, f'\U0001f600 API_KEY": "{"a" * 32}" password = 1234567')]
        ),
        model,
    )
    assert result_df.first().secrets == [("assign", 2, 45), ("hex", 13, 45)]


def test_training_requires_both_classes_and_ignores_nulls(spark):
    rows = [("abab", True), ("aaaa", False), (None, True), ("", False), ("zz", None)]
    samples_df = spark.createDataFrame(rows, "token string, is_random boolean")
    two_class_model = train_randomness(samples_df)
    one_class_model = train_randomness(samples_df.where("is_random"))
    scores = [two_class_model.score(F.lit(token)) for token in ("ab", "aa", "a")] + [
        one_class_model.score(F.lit("ab"))
    ]
    random_score, non_random_score, short_token_score, one_class_score = (
        spark.range(1).select(*scores).first()
    )
    assert (
        random_score > 0 > non_random_score
        and short_token_score is None
        and one_class_score == 0
    )
