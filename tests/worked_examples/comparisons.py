"""Worked examples for session overlap, log reconciliation and churn feature screening."""

from tests.support.rows import label, member, mission, month, page, recut_view, view
from tests.worked_examples import Example

JAN, FEB = "2020-01-01", "2020-02-01"

# Start and end minute of user 1's sessions: a ends as b starts, b contains c, and d and e
# have no overlap.
_MINUTES = {"a": (0, 10), "b": (10, 30), "c": (15, 20), "d": (40, 40), "e": (50, 55)}

# User -> (views of page a in one session, churn label). The last two users are in a test month.
_SAMPLES = {1: (1, 0), 2: (2, 0), 3: (2, 1), 4: (3, 1), 5: (1, 1), 6: (2, 0)}
_MONTH_BY_USER = {user: "2020-06" if user < 5 else "2020-08" for user in _SAMPLES}

EXAMPLES = {
    "concurrent_session_audit": Example(
        {
            "applog": [
                *(
                    view(1, f"2020-01-05 10:{minute:02}", session=session_id)
                    for session_id, minutes in _MINUTES.items()
                    for minute in minutes
                ),
                *(view(2, "2020-01-06", session=session_id) for session_id in "aaaaab"),
            ]
        },
        [
            (1, JAN, 5, 3, 2, "2020-01-05 10:10:00", 35 * 60, 5 * 60, 10, 0.625),
            (2, JAN, 2, 2, 2, "2020-01-06 00:00:00", 0, 0, 6, 0.375),
        ],
    ),
    # Old session s splits into x and y, and t merges into y. Dwell changes from 10 to 20 or 4.
    "reconcile_log_exports": Example(
        {
            "applog": [view(1, JAN, session=session_id) for session_id in "ssst#"],
            "applog_recut": [
                recut_view(1, JAN, session="x", sesn_id="s"),
                recut_view(1, JAN, session="y", sesn_id="s", new_sty_tms=4),
                recut_view(1, JAN, session="y", sesn_id="t"),
                recut_view(1, JAN, session="x"),
                recut_view(1, FEB),
            ],
        },
        [(1, JAN, 4, 1, 0, 3, 1, 24, 1, 1, 1), (1, FEB, 0, 0, 1, 0, 0, 0, 0, 0, 0)],
    ),
    # The churned member has more pages per session in three of the four training pairs; one ties.
    "churn_feature_screening": Example(
        {
            "applog": [
                view(user, f"{_MONTH_BY_USER[user]}-05", "a")
                for user, (num_views, _) in _SAMPLES.items()
                for _ in range(num_views)
            ],
            "member_days": [member(user) for user in _SAMPLES],
            "monthly_class": [
                label(u, _MONTH_BY_USER[u], churned)
                for u, (_, churned) in _SAMPLES.items()
            ],
            "page_catalog": [page("a", "A", None)],
        },
        [
            ("pages_per_session", 0, "", 4, 2, 0.875, 0.0, 1),
            ("exit_share", 1, "A", 4, 2, 0.5, 0.5, 2),
            ("visited", 1, "A", 4, 2, 0.5, 0.5, 3),
            ("dwell", 1, "A", 0, 0, None, None, 4),
        ],
    ),
    "delivered_months": Example(
        {
            "applog": [
                view(1, JAN),
                view(1, JAN, file_month=month(FEB)),
                view(1, FEB, vst_dtm="#"),
            ],
            "applog_recut": [recut_view(1, JAN), recut_view(2, JAN)],
            "missions": [mission(1, FEB, earned=JAN)],
        },
        [
            ("applog", JAN, JAN, 1),
            ("applog", FEB, JAN, 1),
            ("applog", FEB, None, 1),
            ("applog_recut", JAN, JAN, 2),
            ("missions", JAN, FEB, 1),
        ],
    ),
}
