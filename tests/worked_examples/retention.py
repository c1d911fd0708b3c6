"""Worked examples for churn and retention jobs."""

from tests.support.rows import label, member, mission, view
from tests.worked_examples import Example

NOV = "2020-11-01"
DEC = "2020-12-01"
JAN = "2021-01-01"
FEB = "2021-02-01"
MAR = "2021-03-01"

# (user, month, session ID of each view). User 4 is a paid member.
_ACTIVITY = [
    (1, NOV, "xx"),
    (1, JAN, "wwwxxyyzz"),
    (2, DEC, "x"),
    (2, JAN, "xxx"),
    (2, FEB, "x"),
    (2, MAR, "x"),
    (3, DEC, "x"),
    (3, JAN, "x"),
    (4, JAN, "x"),
]

# The rewards expire on 2020-05-17, 2021-01-27 and 2021-04-20.
_WINTER_TABLES = {
    "applog": [
        view(user, day, session=session_id)
        for user, day, session_ids in _ACTIVITY
        for session_id in session_ids
    ],
    "member_days": [
        member(1, signup="20191201"),
        member(2, signup="20201104"),
        member(3, signup="20201103"),
        member(4, ip_insr_cd="Y"),
    ],
    "monthly_class": [
        label(1, "2020-11", 1),
        label(1, "2021-01", 0),
        label(4, "2021-01", 1),
    ],
}

EXAMPLES = {
    "churn_by_session_depth": Example(
        _WINTER_TABLES,
        [
            (NOV, 1, 1, 2, 1, 2.0),
            (DEC, 0, 2, 2, 2, 1.0),
            (JAN, 0, 1, 3, 1, 3.0),
            (JAN, 1, 2, 10, 5, 1.6),
            (FEB, 0, 1, 1, 1, 1.0),
        ],
    ),
    "churn_by_reward_status": Example(
        _WINTER_TABLES,
        [
            (NOV, 168, "N", 1, 1, 1.0),
            (DEC, 84, "Y", 1, 0, 0.0),
            (DEC, 168, "Y", 1, 0, 0.0),
            (JAN, 84, "Y->N", 1, 0, 0.0),
            (JAN, 168, "N", 1, 1, 1.0),
            (JAN, 168, "Y", 1, 1, 1.0),
            (FEB, 84, "N", 1, 0, 0.0),
        ],
    ),
    "time_to_first_churn": Example(
        _WINTER_TABLES,
        [
            (84, 1, 1, 0, 0, 1.0),
            (84, 2, 1, 0, 0, 1.0),
            (84, 3, 1, 0, 1, 1.0),
            (168, 1, 2, 1, 0, 0.5),
            (168, 2, 1, 1, 0, 0.0),
        ],
    ),
    "label_drift_audit": Example(
        _WINTER_TABLES,
        [
            (1, JAN, 0, 1, "changed"),
            (3, DEC, None, 0, "only_fresh"),
            (3, JAN, None, 1, "only_fresh"),
            (4, JAN, 1, None, "only_stored"),
        ],
        where="user_id <> 2",
    ),
    "signup_cohort_retention": Example(
        {
            "applog": [view(1, day) for day in (DEC, JAN, JAN, MAR)],
            "member_days": [
                member(1, signup="20210115"),
                member(2, signup="20210131"),
                member(3, signup="20210301"),
            ],
        },
        [
            (JAN, JAN, 0, 2, 1, 0.5),
            (JAN, FEB, 1, 2, 0, 0.0),
            (JAN, MAR, 2, 2, 1, 0.5),
            (MAR, MAR, 0, 1, 0, 0.0),
        ],
    ),
    # The rewards expire on March 24 and 25. User 2's week 0 extends past the end of the log.
    "activity_around_reward_expiry": Example(
        {
            "applog": [
                *(view(1, f"2021-03-{day}") for day in (17, 18, 24, 25)),
                *(view(2, f"2021-03-{day}") for day in (25, 26)),
            ],
            "member_days": [member(1, signup="20201230"), member(2, signup="20201231")],
        },
        [
            *((84, week, 2, 0, 0, 0.0) for week in range(-12, -2)),
            (84, -2, 2, 1, 1, 0.5),
            (84, -1, 2, 2, 3, 1.0),
            (84, 0, 1, 1, 1, 1.0),
        ],
    ),
    "churn_by_member_segment": Example(
        {
            "member_days": [
                member(1, "2021-01-20", cur_mbrsh_rwrd_st_cd="Gold"),
                member(1, "2021-01-05", cur_mbrsh_rwrd_st_cd="Bronze", age=39),
                member(2, "2021-01-10", gender_cd="M", age=49),
                member(3, FEB),
            ],
            "missions": [
                mission(1, JAN),
                mission(2, JAN),
                mission(2, "2021-01-09", "-10"),
            ],
            "monthly_class": [
                label(1, "2021-01", 1),
                label(2, "2021-01", 0),
                label(3, "2021-01", 1),
            ],
        },
        [
            ("age_band", "40", 2, 1, 0.5),
            ("gender", "F", 1, 1, 1.0),
            ("gender", "M", 1, 0, 0.0),
            ("points", "N", 1, 0, 0.0),
            ("points", "Y", 1, 1, 1.0),
            ("push", "Y", 2, 1, 0.5),
            ("tier", "2", 1, 0, 0.0),
            ("tier", "3", 1, 1, 1.0),
        ],
    ),
    # User 1 returns after exactly 30 days, so never counts as lapsed. User 2 returns a day later.
    "rolling_active_users": Example(
        {
            "applog": [
                view(1, JAN),
                view(1, JAN),
                view(2, JAN),
                view(1, "2021-01-31"),
                view(2, FEB),
            ]
        },
        [
            (JAN, 2, 2, 2, 2, 0, 0, 1.0),
            *((f"2021-01-{day:02}", 0, 2, 2, 0, 0, 0, 0.0) for day in range(2, 8)),
            *((f"2021-01-{day:02}", 0, 0, 2, 0, 0, 0, 0.0) for day in range(8, 31)),
            ("2021-01-31", 1, 1, 1, 0, 0, 1, 1.0),
            (FEB, 1, 2, 2, 0, 1, 0, 0.5),
        ],
    ),
}
