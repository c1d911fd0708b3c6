"""Tests for navigation metrics and account linking against brute-force implementations."""

from collections import Counter
from itertools import combinations, groupby, zip_longest
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ebbline.operators import navigation as navigation_ops
from ebbline.operators.accounts import linked_accounts
from ebbline.operators.paths import frequent_paths
from ebbline.plans import navigation
from ebbline.sources.tables import literal_table
from tests.support.compare import sql_result
from tests.support.rows import collect_sorted_rows

STEPS = [("a", "b")] * 5 + [("b", "a"), ("b", "b"), ("b", "c"), ("c", "d"), ("e", "a")]
STEPS += [("a", None)] * 40 + [("b", None)] * 90 + [("d", None), ("f", None)]


def steps_by_class(data_dir: str) -> dict[int | None, list[tuple]]:
    """Return in-session (page, next page) transitions, grouped by the user-month churn label."""
    labels = {
        row[:2]: row[2] for row in sql_result(data_dir, "stored_labels").fetchall()
    }
    columns = "user_id, month, session_id, visit_ts, row_seq, page_code"
    views = sorted(sql_result(data_dir, "clean_applog").select(columns).fetchall())
    transitions = {}
    for session_key, rows in groupby(views, key=lambda row: row[:3]):
        pages = [row[-1] for row in rows]
        transitions.setdefault(labels.get(session_key[:2]), []).extend(
            zip_longest(pages, pages[1:])
        )
    return transitions


def transition_matrix(transitions: list[tuple]) -> tuple[list[str], np.ndarray]:
    pages = sorted({origin for origin, _ in transitions})
    counts = Counter(transitions)
    return pages, np.array(
        [[counts[origin, target] for target in pages] for origin in pages]
    )


def page_rank(transitions: list[tuple]) -> list[tuple]:
    pages, counts = transition_matrix(transitions)
    uniform = np.full(len(pages), 1 / len(pages))
    transition_probs = np.array(
        [row / row.sum() if row.any() else uniform for row in counts]
    )
    scores = uniform
    for _ in range(300):
        scores = 0.15 * uniform + 0.85 * scores @ transition_probs
    approx_scores = [pytest.approx(score, rel=1e-8) for score in scores]
    return list(zip(pages, counts.sum(axis=0), counts.sum(axis=1), approx_scores))


def views_to_exit(churned: int, transitions: list[tuple]) -> list[tuple]:
    pages, counts = transition_matrix(transitions)
    exits = np.array([transitions.count((page, None)) for page in pages])
    views = counts.sum(axis=1) + exits
    expected_views = np.linalg.inv(np.diag(views) - counts) @ views
    approx_views = [pytest.approx(value, rel=1e-8) for value in expected_views]
    return [(churned, *row) for row in zip(pages, views, exits, approx_views)]


def account_groups(edges: list[tuple[str, int]]) -> list[tuple]:
    groups: list[set[int]] = []
    for _, rows in groupby(sorted(edges), key=lambda edge: edge[0]):
        users = {user for _, user in rows}
        merged = users.union(*(group for group in groups if group & users))
        groups = [group for group in groups if not group & users] + [merged]
    return sorted((user, min(group), len(group)) for group in groups for user in group)


def test_page_importance_matches_reference_pagerank(strained, awkward_dir):
    transitions = [
        pair for pairs in steps_by_class(awkward_dir).values() for pair in pairs
    ]
    assert collect_sorted_rows(
        navigation.page_importance(strained, awkward_dir)
    ) == page_rank(transitions)


def test_expected_views_to_exit_matches_reference(strained, awkward_dir):
    transitions = steps_by_class(awkward_dir)
    expected = views_to_exit(0, transitions[0]) + views_to_exit(1, transitions[1])
    assert (
        collect_sorted_rows(navigation.expected_views_to_exit(strained, awkward_dir))
        == expected
    )


def test_solvers_match_reference_on_large_graph_with_nearly_absorbing_cycle(frame):
    rng = Random(0)
    sessions = [["ping", "pong"] * 2_000 + ["a"]]
    sessions += [
        [f"stray {n}", rng.choice("abc"), f"stray {n // 2}"] for n in range(2_100)
    ]
    transitions = STEPS + [
        pair for pages in sessions for pair in zip_longest(pages, pages[1:])
    ]
    transitions_df = frame("origin string, target string", *transitions)
    assert collect_sorted_rows(
        navigation_ops.compute_pagerank(transitions_df)
    ) == page_rank(transitions)
    result_df = navigation_ops.expected_views_to_exit(
        transitions_df.withColumn("churned", lit(1))
    )
    assert collect_sorted_rows(result_df) == views_to_exit(1, transitions)


def test_frequent_paths_match_brute_force_enumeration(strained):
    rng = Random(0)
    sessions = [
        rng.choices([1, 2, 3], [5, 5, 1], k=rng.randint(1, 11)) for _ in range(60)
    ]
    counts = [Counter(), Counter()]
    for session_id, menus in enumerate(sessions):
        sequence = [menu for menu, _ in groupby(menus)]
        counts[session_id % 2].update(
            {p for n in range(2, 12) for p in combinations(sequence, n)}
        )
    expected_paths = sorted(
        path for path, support in (counts[0] | counts[1]).items() if support >= 6
    )
    views = literal_table(
        strained,
        [
            (1, 1, n, position, 0, menu, n % 2)
            for n, menus in enumerate(sessions)
            for position, menu in enumerate(menus)
        ],
        "user_id int, month int, session_id int, visit_ts int, row_seq int, menu int, churned int",
    )
    result_df = frequent_paths(views, min_percent=20, min_sessions=2, piece_steps=2)
    assert collect_sorted_rows(
        result_df, "path", "retained_sessions", "churned_sessions"
    ) == [(list(path), counts[0][path], counts[1][path]) for path in expected_paths]


def test_linked_accounts_match_reference(spark, awkward_dir):
    edges = (
        sql_result(awkward_dir, "clean_applog").select("session_id, user_id").fetchall()
    )
    assert collect_sorted_rows(
        navigation.linked_accounts(spark, awkward_dir)
    ) == account_groups(edges)


def test_long_chain_and_high_degree_session_each_form_one_connected_component(strained):
    chain = Random(1).sample(range(-30, 30), 60)
    edges = [
        (f"link {n + offset}", user)
        for n, user in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [("kiosk", user) for user in range(100, 160)] + [("Kiosk", 200)]
    views = literal_table(strained, edges, "session_id string, user_id bigint")
    assert collect_sorted_rows(linked_accounts(views)) == account_groups(edges)
