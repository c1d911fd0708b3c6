"""Worked examples for the retained-versus-churned report tables."""

from tests.support.rows import label, member, page, view
from tests.worked_examples import Example

JUNE, JULY = "2020-06-01", "2020-07-01"

_CATALOG = [
    page("a", "A", "a1", "Start"),
    page("b", "A", "a2"),
    page("c", "B", "b1"),
    page("d", "C", None),
]

# (user, month, session ID, page codes viewed). Session s2 of user 1 ends in July.
_SESSIONS = [
    (1, JUNE, "s1", "ab"),
    (1, JUNE, "s2", "ac"),
    (1, JULY, "s2", "c"),
    *((2, JUNE, f"s{n}", "aa") for n in range(9)),
    (2, JUNE, "s9", "aad"),
    (3, JUNE, "#", "aca"),
    (3, JUNE, "s1", "cc"),
    (3, JUNE, "s2", "cc"),
    (3, JUNE, "s3", "ca"),
    (4, JUNE, "s1", "b"),
    (4, JULY, "s2", "d" * 30),
    (5, JUNE, "s1", "a"),
    (6, JULY, "s1", "c"),
]
_LABELS = [
    (1, JUNE, 0),
    (1, JULY, 1),
    (2, JUNE, 0),
    (3, JUNE, 1),
    (4, JULY, 1),
    (5, JUNE, 0),
    (6, JULY, 1),
]
_SUMMER_TABLES = {
    "applog": [
        view(user, day, code, session_id)
        for user, day, session_id, codes in _SESSIONS
        for code in codes
    ],
    "member_days": [*map(member, (1, 2, 3, 4, 6)), member(5, fcip_yn="Y")],
    "monthly_class": [label(user, day[:7], churned) for user, day, churned in _LABELS],
    "page_catalog": _CATALOG,
}

EXAMPLES = {
    # June 1 is 168 days after this signup date and is the last day of the reward period.
    "cohort_views": Example(
        {
            "applog": [
                view(1, "2020-05-31 23:59:59", "a"),
                view(1, "2020-06-02", "?"),
                view(1, "2020-06-01", "d"),
                view(1, "2020-06-01", "c", "#"),
                view(2, "2020-06-01", "a"),
            ],
            "member_days": [member(1, signup="20191216")],
            "monthly_class": [label(1, "2020-06", 1)],
            "page_catalog": _CATALOG,
        },
        [
            ("2020-03-01", "2020-05-01", 1, "s", "a", None, "A", "a1", "Y", 1),
            (JUNE, JUNE, 1, "s", "d", 1, "C", None, "Y", 0),
            (JUNE, JUNE, 1, "s", "?", 1, None, None, "N", 1),
            (JUNE, JUNE, 1, "#", "c", 1, "B", "b1", "Y", 1),
        ],
        without=("row_seq", "visit_ts", "dwell"),
    ),
    "pages_per_session": Example(
        _SUMMER_TABLES,
        [
            (1, JUNE, JUNE, 0, 4, 2, 2.0),
            (1, JULY, JUNE, 1, 1, 1, 1.0),
            (2, JUNE, JUNE, 0, 21, 10, 2.1),
            (3, JUNE, JUNE, 1, 9, 4, 2.2),
            (4, JUNE, JUNE, None, 1, 1, 1.0),
            (4, JULY, JUNE, 1, 30, 1, 30.0),
            (6, JULY, JUNE, 1, 1, 1, 1.0),
        ],
    ),
    "session_depth_summary": Example(
        _SUMMER_TABLES,
        [
            (JUNE, 0, 2, 2.05, 0.070711, 2.0, 2.025, 2.05, 2.075, 2.1),
            (JUNE, 1, 4, 8.55, 14.311184, 1.0, 1.0, 1.6, 9.15, 30.0),
        ],
    ),
    "session_depth_histogram": Example(
        _SUMMER_TABLES,
        [
            (JUNE, 0, 1, 0, -1.154701),
            (JUNE, 0, 2, 1, 0.57735),
            (JUNE, 0, 3, 1, 0.57735),
            (JUNE, 1, 1, 2, 1.0),
            (JUNE, 1, 2, 0, -1.0),
            (JUNE, 1, 3, 1, 0.0),
        ],
    ),
    "class_category_reach": Example(
        _SUMMER_TABLES,
        [
            (JUNE, 0, "A", 1, 2.0, 1.414214, 1.0),
            (JUNE, 0, "B", 1, 1.0, -0.707107, 0.0),
            (JUNE, 0, "C", 1, 1.0, -0.707107, 0.0),
            (JUNE, 1, "A", 1, 1.0, -0.707107, 0.0),
            (JUNE, 1, "B", 2, 1.5, 1.414214, 1.0),
            (JUNE, 1, "C", 1, 1.0, -0.707107, 0.0),
        ],
    ),
    "page_monthly_uv": Example(
        _SUMMER_TABLES,
        [
            (JUNE, "a", "A", "Start", 1, 3.0, False),
            (JUNE, "b", "A", "b", 1, 2.0, False),
            (JUNE, "c", "B", "c", 2, 2.0, False),
            (JUNE, "d", "C", "d", 2, 1.0, True),
        ],
        options={"min_page_users": 2},
    ),
    "category_page_uv": Example(
        _SUMMER_TABLES, [(JUNE, "A", 2, 2.5), (JUNE, "B", 2, 2.0), (JUNE, "C", 2, 1.0)]
    ),
    # Menu A has pages with 1, 2 and 3 unique visitors. The second falls on the bin boundary.
    "page_uv_distribution": Example(
        {
            "applog": [
                view(user, JUNE, code)
                for user, codes in enumerate(["abec", "be", "e"])
                for code in codes
            ],
            "member_days": [member(user) for user in range(3)],
            "page_catalog": [*_CATALOG, page("e", "A", None)],
        },
        [
            (JUNE, "A", 1, 1.5, 1, 0.301804),
            (JUNE, "A", 2, 2.5, 2, 0.301804),
            (JUNE, "B", 1, 1.0, 1, None),
        ],
        options={"bins": 2},
    ),
    "top_categories": Example(
        _SUMMER_TABLES,
        [
            (JUNE, 0, "uv", 1, "A", 2.0),
            (JUNE, 0, "uv", 2, "B", 1.0),
            (JUNE, 0, "exit_share", 1, "A", 90.91),
            (JUNE, 0, "exit_share", 2, "C", 9.09),
            (JUNE, 1, "uv", 1, "B", 1.5),
            (JUNE, 1, "uv", 2, "A", 1.0),
            (JUNE, 1, "exit_share", 1, "B", 57.14),
            (JUNE, 1, "exit_share", 2, "A", 28.57),
        ],
        options={"top": 2},
    ),
    "ranked_class_contrasts": Example(
        _SUMMER_TABLES,
        [
            (JUNE, "uv", "A", 1.414214, -0.707107, "retained", 2.12132, 1),
            (JUNE, "uv", "B", -0.707107, 1.414214, "churned", 2.12132, 1),
            (JUNE, "exit_share", "A", 90.91, 28.57, "retained", 62.34, 1),
            (JUNE, "exit_share", "B", 0.0, 57.14, "churned", 57.14, 1),
            (JUNE, "exit_share", "C", 9.09, 14.29, "churned", 5.2, 2),
        ],
    ),
    "class_contrasts": Example(
        _SUMMER_TABLES,
        [
            (JUNE, "uv", "A", 1.0, 0.0, 1.0),
            (JUNE, "uv", "B", 0.0, 1.0, -1.0),
            (JUNE, "uv", "C", 0.0, 0.0, 0.0),
            (JUNE, "exit_share", "A", 90.91, 28.57, 62.34),
            (JUNE, "exit_share", "B", 0.0, 57.14, -57.14),
            (JUNE, "exit_share", "C", 9.09, 14.29, -5.2),
        ],
    ),
    # The matrix drops views without a session ID and splits sessions at month boundaries.
    "export_matrix_csv": Example(
        _SUMMER_TABLES,
        [
            (1, JUNE, 0, 2.0, [1, 1, 0], [50.0, 50.0, 0.0], None),
            (1, JULY, 1, 1.0, [0, 1, 0], [0.0, 100.0, 0.0], None),
            (3, JUNE, 1, 2.0, [1, 1, 0], [33.33, 66.67, 0.0], None),
        ],
        where="user_id IN (1, 3)",
    ),
}
