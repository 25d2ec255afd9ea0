"""Tests for secret scanning. All credentials are randomly generated test data."""

import random
import string

import pytest

from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    make_documents,
)
from tests.support import get_physical_plan, records, rows
from tourledger.llm.secrets import find_candidates, fit_secret_model, scan_secrets
from tourledger.operators.frames import create_literal_df

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def make_fake_key(seed, alphabet=string.ascii_letters + string.digits):
    rng = random.Random(seed)
    return "".join(rng.choices(alphabet, k=rng.randint(24, 44)))


def make_labeled_findings(spark, seeds):
    """Build labeled findings whose negatives differ from a secret only in context, path or value."""
    findings = []
    for seed in seeds:
        prefix = prose(seed, 3)
        key = make_fake_key(seed)
        hex_key = make_fake_key(seed, "0123456789abcdef")
        findings += [
            ("src/app.py", f'{prefix} api_key = "', key, '"', True),
            (None, f"{prefix} token: ", hex_key, None, True),
            (None, f"{prefix} commit: ", hex_key, None, False),
            ("tests/test_app.py", f'{prefix} api_key = "', key, '"', False),
            (
                "src/app.py",
                f'{prefix} api_key = "',
                "insert_your_secret_key_here",
                '"',
                False,
            ),
        ]
    return create_literal_df(
        spark, [*findings, (None, None, None, None, None)], FINDINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(make_labeled_findings(spark, range(80)))


def test_classifies_held_out_findings_by_value_path_and_context(spark, model):
    scored_df = model.score(
        make_labeled_findings(spark, range(1000, 1060)).filter("is_secret IS NOT NULL")
    )
    predictions = rows(scored_df, "is_secret", "probability")
    assert (
        sum(is_secret != (probability >= 0.5) for is_secret, probability in predictions)
        <= 3
    )


def test_candidates_have_exact_offsets_and_context(spark):
    key = make_fake_key(1)
    text = f"😀 password='p@ss w' pwd: tr0ub4dor!\nhttps://host.example/?k={key}&x=1 {key}== end"
    candidates = rows(
        find_candidates(make_documents(spark, [text])),
        "start",
        "value",
        "before",
        "after",
    )
    assert [value for _, value, _, _ in candidates] == ["tr0ub4dor!", key, f"{key}=="]
    for start, value, before, after in candidates:
        assert text[start - len(before) :].startswith(before + value + after)


def test_scan_returns_only_credentials_without_python_udfs(spark, model):
    key = make_fake_key(2)
    hex_key = make_fake_key(3, "0123456789abcdef")
    long_text = prose(0, 60_000)
    text = f'{long_text} commit: {hex_key}\n{prose(1, 20)} api_key = "{key}"'
    secret_rows = [
        (9, text, None, "src/app.py", 1),
        (None, f"token: {hex_key}", None, None, None),
    ]
    secrets_df = scan_secrets(
        make_edge_case_documents(spark, make_edge_case_rows() + secret_rows * 2),
        model,
        path="source",
    )
    assert rows(secrets_df, "doc_id", "start", "value") == [
        (None, 7, hex_key),
        (9, text.index(key), key),
    ]
    assert "Python" not in get_physical_plan(
        secrets_df
    ) and "UDF" not in get_physical_plan(secrets_df)


def test_empty_tables(spark, model):
    assert not records(scan_secrets(make_edge_case_documents(spark, []), model))
    untrained_model = fit_secret_model(make_labeled_findings(spark, []))
    assert rows(
        scan_secrets(make_documents(spark, ["a" * 20]), untrained_model), "probability"
    ) == [(1.0,)]
