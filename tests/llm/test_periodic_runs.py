"""Tests for suffix trees and periodic runs, using synthetic repetitive texts."""

import os
import random
from itertools import permutations, product

import numpy as np
import pytest

from ebbline.llm.periodic_runs import (
    RunRule,
    collapse_periodic_runs,
    find_periodic_runs,
    find_runs_with_suffix_trees,
    find_runs,
)
from ebbline.llm.reports import build_periodic_run_report
from ebbline.llm.suffix_tree import CommonExtensions
from tests.llm.plain_runs import expected_report, find_runs_brute_force
from tests.llm.texts import random_text, words_of
from tests.support.plans import physical_plan


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_extensions_match_longest_common_prefix_for_all_suffix_pairs():
    rng = random.Random(0)
    for size, alphabet_size in product(range(1, 40), (1, 2, 4)):
        symbols = [*rng.choices(range(alphabet_size), k=size), -1]
        pairs = list(permutations(range(len(symbols)), 2))
        expected = [
            len(os.path.commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs
        ]
        extensions = CommonExtensions(symbols)
        assert [extensions.of_pair(*pair) for pair in pairs] == expected
        assert extensions.of_pairs(*np.array(pairs).T).tolist() == expected


@pytest.mark.parametrize("rule", [(2, 2), (5, 3), (24, 3)])
def test_runs_match_brute_force(rule):
    rng = random.Random(1)
    texts = ["", "a", fibonacci_word(700), *product("ab", repeat=10)]
    for _ in range(300):
        units = ("".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(4))
        text = "".join(unit * rng.randint(1, 9) for unit in units)
        texts.append(text * rng.randint(1, 3))
    for text in texts:
        expected = find_runs_brute_force(list(text), *rule)
        assert find_runs(text, RunRule(*rule)) == expected
        assert (
            find_runs_with_suffix_trees(
                np.array([ord(c) for c in text], int), RunRule(*rule)
            )
            == expected
        )


def test_report_matches_python_reference_on_edge_cases(corpus):
    texts = [
        None,
        "",
        " \t\v",
        "ha " * 23,
        "ha " * 24,
        "é\xa0x\n😀\f" * 13 + "end",
        "ha " * 30 + "Ha " * 30,
        f"{random_text(1, 50)} {(random_text(2, 40) + ' ') * 3}{random_text(3, 20_000)} {'no ' * 25}",
        ("la " * 25 + "di ") * 4,
    ]
    rows = [*enumerate(texts), (None, texts[4]), (4, texts[4]), (4, texts[5])]
    report = build_periodic_run_report(corpus(rows))
    assert report.collect() == [
        (n, *expected_report(words_of(text))) for n, text in rows
    ]
    plan = physical_plan(report)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
    assert build_periodic_run_report(corpus([])).isEmpty()


def test_single_repeated_word_takes_linear_time(corpus):
    (row,) = find_periodic_runs(corpus([(1, "a " * 200_000)])).collect()
    assert row == (1, 200_000, [(0, 200_000, 1)], 199_999, "a ")


def test_collapsing_runs_preserves_whitespace_and_other_columns(corpus):
    docs = corpus([(1, f" Intro\n\n{'go on ' * 20}\nEnd."), (2, None), (3, "a  b")])
    expected = corpus([(1, " Intro\n\ngo on End."), (2, None), (3, "a  b")])
    assert collapse_periodic_runs(docs).collect() == expected.collect()
    with pytest.raises(ValueError, match="twice"):
        RunRule(min_repeats=1.5)
