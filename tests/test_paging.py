"""Tests for seek-based timeline pagination."""

from datetime import date

import pytest

from ebbline.operators import ordering
from ebbline.operators.user_history import timeline_page
from ebbline.sources.tables import literal_table
from ebbline.sources.workspace import materialize
from tests.support.rows import collect_sorted_rows

SCHEMA = "user_id bigint, dt date, kind string, session_id string, page_views bigint, points double"

# 20 days with 50 entries each: 20 identical points events followed by 30 sessions.
TIMELINE = [
    (7, date(2020, 1, day), *entry)
    for day in range(1, 21)
    for entry in [("points", None, None, 5.0)] * 20
    + [("session", f"s{n:02}", 1, None) for n in range(30)]
]


@pytest.mark.parametrize(
    ("offset", "limit"), [(0, 5), (890, 25), (950, 99), (1_000, 5)]
)
def test_pagination_sorts_only_days_in_requested_page(
    strained, monkeypatch, offset, limit
):
    sorted_row_counts = []

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        sorted_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ordering, "materialize", materialize_and_count)
    entries = literal_table(strained, [(8, *TIMELINE[0][1:]), *TIMELINE[::-1]], SCHEMA)
    expected = [(n, *entry) for n, entry in enumerate(TIMELINE, start=1)][
        offset : offset + limit
    ]
    assert collect_sorted_rows(timeline_page(entries, 7, offset, limit)) == expected
    assert sum(sorted_row_counts) == 31 * len({entry[2] for entry in expected})
