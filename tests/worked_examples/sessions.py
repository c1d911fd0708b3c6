"""Example inputs and expected outputs for sessionization, navigation paths and model features."""

from tests.support.rows import label, member, mission, page, recut_view, view
from tests.worked_examples import Example

JAN, FEB = "2020-01-01", "2020-02-01"

_CATALOG = [
    page("a", "A", "a1"),
    page("b", "B", "b1"),
    page("t", "A", None),
    page("w", "B", "위젯"),
]

# User 1 has 3 sessions in January and 29 in February. User 2 is absent from later member snapshots.
_DAYS = [
    (1, "2020-01-30", 3),
    (1, "2020-02-27", 1),
    (1, "2020-02-29", 28),
    (2, "2020-02-27", 1),
]
_DATASET = {
    "applog_recut": [
        *(
            recut_view(user_id, day, "a", f"{day[-2:]}-{i:02}")
            for user_id, day, session_count in _DAYS
            for i in range(session_count)
        ),
        recut_view(2, "2020-02-28", "a", "without a member row"),
    ],
    "member_days": [*(member(user_id, day) for user_id, day, _ in _DAYS), member(1)],
    "missions": [mission(1, "2020-02-27", "7")],
    "monthly_class": [
        label(1, "2020-01", 0),
        label(1, "2020-02", 1),
        label(2, "2020-02", 1),
    ],
    "page_catalog": _CATALOG,
}

# Page view counts per session for one day in the training period and one day after it.
_LENGTHS = {"2020-06-01": [1, 1, 1, 2], "2020-07-01": [1, 3]}

EXAMPLES = {
    # User 2's page views arrived in reverse event-time order.
    "session_exit_flags": Example(
        {
            "applog": [
                *(
                    view(1, f"2020-01-05 10:00:0{i}", session=session_id)
                    for i, session_id in enumerate("xyx")
                ),
                view(1, FEB, session="x"),
                view(2, "2020-01-06", session="x"),
                view(2, "2020-01-05", session="x"),
            ]
        },
        [
            (1, JAN, "x", 1, 0, 1),
            (1, JAN, "y", 2, 1, 1),
            (1, JAN, "x", 3, 1, 1),
            (1, FEB, "x", 4, 1, 1),
            (2, JAN, "x", 1, 0, 1),
            (2, JAN, "x", 2, 1, 0),
        ],
        without=("row_seq",),
    ),
    "recut_sessions_by_gap": Example(
        {
            "applog": [
                view(1, "2020-01-31 23:45:00"),
                view(1, "2020-02-01 00:15:00", session="#"),
                view(1, "2020-02-01 00:15:00"),
                view(1, "2020-02-01 00:45:01"),
            ]
        },
        [
            (1, "2020-01-31 23:45:00", 1, 1800),
            (1, "2020-02-01 00:15:00", 1, 0),
            (1, "2020-02-01 00:15:00", 1, None),
            (1, "2020-02-01 00:45:01", 2, None),
        ],
        without=("row_seq",),
    ),
    "sessions_with_latest_member_state": Example(
        {
            "applog_recut": [
                recut_view(1, day, session=day[-2:])
                for day in (JAN, "2020-01-30", "2020-02-02")
            ],
            "member_days": [
                member(1, "2020-01-30"),
                member(1, "2020-02-03", vtlt_age="50"),
            ],
        },
        [
            (1, JAN, "01", JAN, None, None, None, None, None),
            (1, JAN, "30", "2020-01-30", "2020-01-30", 0, 2, 0.25, 2),
            (1, FEB, "02", "2020-02-02", "2020-01-30", 3, 2, 0.25, 2),
        ],
    ),
    "uncategorised_sessions": Example(
        {
            "applog_recut": [
                recut_view(user_id, JAN, page_code)
                for user_id, page_codes in enumerate(["aw", "tw", "ww?"])
                for page_code in page_codes
            ],
            "page_catalog": _CATALOG,
        },
        [(1, JAN, "s", False, True, 2, 1, 0), (2, JAN, "s", True, True, 3, 2, 1)],
    ),
    "category_transitions": Example(
        {
            "applog": [
                view(user_id, JAN, page_code, page_codes)
                for user_id, page_codes in [
                    (1, "a?b"),
                    (1, "atw"),
                    (2, "ab"),
                    (3, "ba"),
                    (4, "ab"),
                ]
                for page_code in page_codes
            ],
            "monthly_class": [
                label(1, "2020-01", 0),
                label(2, "2020-01", 0),
                label(3, "2020-01", 1),
            ],
            "page_catalog": _CATALOG,
        },
        [
            (0, "A", "A", 1, 1, 0.25),
            (0, "A", "B", 3, 2, 0.75),
            (1, "B", "A", 1, 1, 1.0),
        ],
    ),
    "frequent_menu_paths": Example(
        {
            "applog": [
                view(user_id, JAN, page_code, page_codes)
                for user_id, page_codes in [
                    (1, "atba"),
                    (1, "abab"),
                    (1, "a?a"),
                    (1, "??"),
                    (1, "ba"),
                    (2, "ab"),
                ]
                for page_code in page_codes
            ],
            "monthly_class": [label(1, "2020-01", 0), label(2, "2020-01", 1)],
            "page_catalog": _CATALOG,
        },
        [
            (["A", "A"], 2, 0, 0.5, 0.0),
            (["A", "B"], 2, 1, 0.5, 1.0),
            (["B", "A"], 3, 0, 0.75, 0.0),
            (["A", "B", "A"], 2, 0, 0.5, 0.0),
        ],
        options={"min_sessions": 2, "min_percent": 50},
    ),
    "session_frequency": Example(
        _DATASET, [(JAN, 3, 1, 1, 3.0, 3.0), (FEB, 30, 2, 3, 15.0, 10.0)]
    ),
    "incomplete_session_labels": Example(_DATASET, [(2, FEB, "27-00", 1, None, "N")]),
    "session_sequences": Example(
        _DATASET,
        [
            (1, JAN, 0, 3, ["30-00", "30-01", "30-02"], [1] * 3, [0] * 3, [0.0] * 3),
            (
                *(
                    1,
                    FEB,
                    1,
                    32,
                    ["30-02", "27-00", *(f"29-{i:02}" for i in range(28))],
                ),
                *([30, 2, *[0] * 28], [0, 0, 2, *[0] * 27], [0.0, 7.0, *[0.0] * 28]),
            ),
            (2, FEB, 1, 1, ["27-00"], [2], [0], [0.0]),
        ],
        without=("page_views", "achievement_rate"),
    ),
    "monthly_lookback_sequences": Example(
        {
            "applog": [
                view(1, JAN),
                view(1, FEB),
                view(1, FEB, session="t"),
                view(1, FEB),
                view(1, "2020-06-01"),
            ],
            "missions": [mission(1, "2020-04-02", "2.5"), mission(1, "2020-04-03")],
            "monthly_class": [label(1, "2020-02", 1), label(1, "2020-05", 0)],
        },
        [
            (1, FEB, 1, [1, 3], [1, 2], [1, 1], [0.0, 0.0]),
            (
                1,
                "2020-05-01",
                0,
                [3, 0, 0, 0],
                [2, 0, 0, 0],
                [1, 0, 0, 0],
                [0.0, 0.0, 12.5, 0.0],
            ),
        ],
    ),
    "chronological_folds": Example(
        {
            "monthly_class": [
                label(1, month, 0) for month in ("2020-01", "2020-11", "2021-02")
            ]
        },
        [
            (4, 1, "2020-11-01", "test", 0),
            (6, 1, "2020-11-01", "train", 0),
            (7, 1, "2020-11-01", "train", 0),
            (7, 1, "2021-02-01", "test", 0),
        ],
    ),
    # The bin edges are 1 and 2, and the bin proportions shift from 3/4, 1/4, 0 to 1/2, 0, 1/2.
    "session_feature_drift": Example(
        {
            "applog_recut": [
                recut_view(1, day, "a", str(i))
                for day, session_lengths in _LENGTHS.items()
                for i, session_length in enumerate(session_lengths)
                for _ in range(session_length)
            ],
            "member_days": [member(1, day) for day in _LENGTHS],
            "monthly_class": [label(1, day[:7], 0) for day in _LENGTHS],
            "page_catalog": _CATALOG,
        },
        [
            ("2020-07-01", "page_views", "", 2, 3, 0.101366 + 1.955229 + 4.257745),
            ("2020-07-01", "views_d1", "A", 2, 3, 0.101366 + 1.955229 + 4.257745),
            ("2020-07-01", "views_d1", "B", 2, 2, 0.0),
        ],
        where="feature IN ('page_views', 'views_d1')",
    ),
}
