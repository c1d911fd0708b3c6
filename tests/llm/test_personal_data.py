"""Tests for PII detection and redaction. All personal data and secrets here are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from ebbline.llm.personal_data import (
    CORE_RECOGNIZERS,
    entropy,
    find_personal_data,
    redact_personal_data,
)
from ebbline.llm.queries import personal_data_spans
from tests.support.plans import physical_plan


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def test_core_spans_match_regex_reference(corpus):
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "-",
        " ",
        "+",
        "_",
        "(",
        ")",
        "😀",
        "\x00",
        "\n",
        "1",
        "0000000000007",
        "1.2.3.4",
        "+1 555 010 0199",
        "4111111111111111",
        "4111-1111 1111-1111",
        "255",
        "256",
        " order ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    rows = find_personal_data(
        corpus(list(enumerate(texts))), CORE_RECOGNIZERS
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [span[:3] for span in row.spans] == reference_spans(
            texts[row.doc_id]
        ), texts[row.doc_id]


def test_checksums_validate_matches_and_context_adjusts_scores(corpus):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "pay GB82 WEST 1234 5698 7654 33 today": [],
        "it is 4111111111111111": [("card", 0.8)],
        "Visa: 4111111111111111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.6)],
        "Visa: 4111111111111112": [],
        "078-05-1120 is my SSN": [("ssn", 0.6)],
        "078-05-1120 is the part": [],
        "ssn 666-05-1120": [],
        "call (555) 010-0199": [("local_phone", 0.6)],
        "call +1 (555) 010-0199": [("phone", 1.0)],
    }
    texts = list(expected)
    rows = find_personal_data(corpus(list(enumerate(texts)))).collect()
    assert {
        texts[row.doc_id]: [(s.kind, s.score) for s in row.spans] for row in rows
    } == expected


def test_redaction_covers_overlapping_spans_and_preserves_other_data(corpus):
    texts = ["é a@b.c 😀 1.2.3.4!", "x4111111111111111y@b.c end", "clean", "", None]
    docs = corpus([*enumerate(texts), (None, "a@b.c"), (None, "a@b.c")])
    redacted_df = redact_personal_data(docs)
    expected = [
        "é <EMAIL> 😀 <IP>!",
        "<EMAIL><CARD> end",
        "clean",
        "",
        None,
        "<EMAIL>",
        "<EMAIL>",
    ]
    assert [row.text for row in redacted_df.collect()] == expected
    assert redacted_df.drop("text").collect() == docs.drop("text").collect()


def test_long_runs_and_many_spans_do_not_overflow_or_hang(corpus):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000,
        "a@b.c " * 30_000,
    ]
    rows = find_personal_data(corpus([*enumerate(texts), (5, None)])).collect()
    assert [len(row.spans) for row in rows] == [0, 0, 0, 1, 30_000, 0]
    assert rows[4].spans[-1].end == 6 * 30_000 - 1


def test_empty_corpus_returns_no_rows(corpus):
    assert find_personal_data(corpus([])).isEmpty()


def test_sample_data_matches_regex_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_texts
):
    report = personal_data_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(report))
    for row in report.collect():
        spans = reference_spans(sample_texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        for secret in re.finditer(r'(?i)token = "(\w{40})"', sample_texts[row.doc_id]):
            assert "secret:{}:{}".format(*secret.span(1)) in row.spans.split(",")


def test_secrets_require_high_entropy_and_a_prefix_or_context_keyword(corpus):
    token = "q7Zp2Lk9XwB4mT1vRc8Yd3Hs"
    digest = sha256(b"made up").hexdigest()
    expected = {
        f'token = "{digest}"': 'token = "<SECRET>"',
        f"é MY_SERVICE_KEY={token}== 😀": "é MY_SERVICE_KEY=<SECRET> 😀",
        f"example password: {token}": "example password: <SECRET>",
        f"see ghp_{token}.": "see <SECRET>.",
        f"token ghp_{token}": "token <SECRET>",
    }
    non_secrets = [
        f"commit {digest}",
        f"monkey {token}",
        "ghp_" + "x" * 36,
        "token = " + "1a" * 20,
        "token = getAccessTokenFromTheCache",
        "key " + "1a" * 150_000,
    ]
    expected |= {text: text for text in non_secrets}
    redacted_rows = redact_personal_data(corpus(list(enumerate(expected)))).collect()
    assert [row.text for row in redacted_rows] == list(expected.values())


def test_entropy_matches_shannon_formula(frame):
    tokens = ["a", "aaaa", "abab", "abcdefgh", "aab+/=é😀"]
    rows = frame("token string", *zip(tokens)).select(entropy(col("token"))).collect()
    char_probs = [[n / len(token) for n in Counter(token).values()] for token in tokens]
    expected = [-sum(p * math.log2(p) for p in probs) for probs in char_probs]
    assert [row[0] for row in rows] == pytest.approx(expected)
