"""Tests for grammar inference and secret scanning. All credentials are randomly generated fakes."""

import hashlib
import math
import random
import re
import string
import uuid

import pytest

from ebbline.llm.automata import infer_automaton
from ebbline.llm.credentials import (
    extract_labelled_tokens,
    generate_synthetic_credentials,
)
from ebbline.llm.queries import secret_spans
from ebbline.llm.reports import build_span_report
from ebbline.llm.secret_scan import find_secrets, fit_secret_model, redact_secrets
from ebbline.sources.tables import literal_table
from tests.llm.texts import random_text

BASE62 = string.ascii_letters + string.digits
HEX = "0123456789abcdef"
KINDS = ("assign", "access", "hex")
NAMES = (
    "self",
    "config",
    "access",
    "token",
    "user",
    "settings",
    "sha256",
    "client",
    "oauth2",
)

rng = random.Random(7)


def random_string(alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def house_key() -> str:
    return f"acme-{random_string(string.digits, 4)}-{random_string(BASE62, 24)}"


def dotted_name() -> str:
    return "{}.{}.{}_{}".format(*rng.choices(NAMES, k=4))


def reference_scan(text: str | None) -> tuple:
    """Return the span count per rule and a digest of the spans, checking lengths after matching."""
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    matches = [
        [
            m
            for m in re.finditer(assign_regex, text or "", re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 8
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16],
        [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32],
    ]
    spans = sorted(
        (m.start(), n, m.end())
        for n, rule_matches in enumerate(matches)
        for m in rule_matches
    )
    serialized = ",".join(f"{KINDS[n]}:{start}:{end}" for start, n, end in spans)
    return *map(len, matches), hashlib.sha256(serialized.encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark):
    texts = [f'api_key = "{house_key()}", token = {dotted_name()}' for _ in range(300)]
    texts += [f"commit {random_string(HEX, 40)}." for _ in range(50)]
    docs = literal_table(spark, list(zip([*texts, None])), "text string")
    return fit_secret_model(
        extract_labelled_tokens(docs).union(generate_synthetic_credentials(spark))
    )


def test_automaton_merges_only_equivalent_states():
    assert (
        len(
            infer_automaton(f"k_{random_string(BASE62, 20)}" for _ in range(500)).states
        )
        == 24
    )
    examples = [f"k{random_string(string.digits, 8)}" for _ in range(300)]
    examples += [f"K{random_string(string.ascii_uppercase, 8)}" for _ in range(300)]
    automaton = infer_automaton(examples)
    assert (
        automaton == infer_automaton(reversed(examples)) and len(automaton.states) == 19
    )
    assert automaton.log_likelihood("k01234567") == pytest.approx(
        math.log(0.5e-8), abs=1.5
    )
    for invalid_token in ("K01234567", "k0123456", "k012345678", "k0123456é"):
        assert (
            automaton.log_likelihood(invalid_token)
            < automaton.log_likelihood("k01234567") - 2
        )


def test_transition_probabilities_sum_to_one_per_state():
    for examples in ([], ["é"], [house_key() for _ in range(20)]):
        for transitions in infer_automaton(examples).states:
            assert sum(
                math.exp(log_prob) for log_prob, _ in transitions.values()
            ) == pytest.approx(1)


def test_detects_unseen_credentials_without_context_keywords(model):
    generators = {
        "assign": house_key,
        "github_token": lambda: f"ghp_{random_string(BASE62, 36)}",
        "stripe_key": lambda: f"sk_live_{random_string(BASE62, 24)}",
        "sendgrid_key": lambda: f"SG.{random_string(BASE62, 22)}.{random_string(BASE62, 43)}",
    }
    for name, generate in generators.items():
        for prefix in ("😀 use ", "x=", "https://example.org/hooks/"):
            keys = [generate() for _ in range(100)]
            actual = [
                [span[:4] for span in model.spans_of(f"{prefix}{key}.")] for key in keys
            ]
            expected = ("format", len(prefix), len(prefix) + len(keys[0]), name)
            assert actual.count([expected]) >= 98, (name, prefix)


def test_ignores_long_tokens_in_other_formats(model):
    generators = [
        dotted_name,
        lambda: random_string(string.digits, 16),
        lambda: random_string(string.digits, 31),
        lambda: random_string(BASE62, 40),
        lambda: random_string(BASE62 + "+/", 400),
        lambda: random_string(string.ascii_lowercase, 30),
        lambda: str(uuid.UUID(random_string(HEX, 32))),
    ]
    assert [
        t
        for generate in generators
        for _ in range(200)
        if model.spans_of(t := generate())
    ] == []


def test_rule_spans_match_reference_on_fuzzed_and_edge_case_rows(corpus, model):
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "😀",
        "\n",
        ".",
    ]
    parts += ["ABCDEF123456", "abcdef0123456789", "abcdefg"]
    texts = [random_string(parts, 25) for _ in range(1500)]
    texts += [
        None,
        "",
        f"{random_text(1, 50_000)} {random_string(HEX, 100_000)}",
        "a" + "." * 100_000,
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    report = build_span_report(find_secrets(corpus(rows), model), KINDS).collect()
    assert [row[:5] for row in report] == [
        (n, *reference_scan(text)) for n, text in rows
    ]
    assert all(sum(row[i] for row in report) > 20 for i in (1, 2, 3))
    assert find_secrets(corpus([]), model).isEmpty()


def test_redacts_overlapping_spans_and_preserves_other_text(corpus, model):
    text = f'token = "{random_string(HEX, 40)}" and shpat_{random_string(HEX, 32)}, é {house_key()}'
    redacted = redact_secrets(corpus([(1, text), (2, None), (3, "calm")]), model)
    expected = corpus(
        [(1, '[SECRET]" and [SECRET], é [SECRET]'), (2, None), (3, "calm")]
    )
    assert redacted.collect() == expected.collect()


def test_falls_back_to_rules_without_labelled_credentials(frame):
    model = fit_secret_model(
        frame("label string, value string", (None, "x"), ("y", None))
    )
    assert model.spans_of(f"secret: 12345678 {house_key()}") == [
        ("assign", 0, 16, None, None)
    ]


def test_sample_matches_reference_without_flagging_clean_documents(
    spark, sample_dir, sample_texts
):
    report = secret_spans(spark, sample_dir).collect()
    expected = {n: reference_scan(text) for n, text in sample_texts.items()}
    assert {row.doc_id: row[1:5] for row in report} == expected
    ids_with_secrets = {n for n, summary in expected.items() if any(summary[:3])}
    assert (
        ids_with_secrets
        and {row.doc_id for row in report if row.spans} == ids_with_secrets
    )
