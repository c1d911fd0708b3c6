"""Worked examples for raw table audits, file ingestion, the page catalog and streaming jobs."""

from tests.support.rows import (
    make_landing_rows,
    label,
    member,
    mission,
    month,
    page,
    recut_view,
    view,
)
from tests.worked_examples import Example

JAN = "2020-01-01"
FEB = "2020-02-01"
MAR = "2020-03-01"

_DIRTY_LOG = {
    "applog": [
        view(1, JAN, session="#", tlcom_co_cd=None),
        view(2, JAN, vst_dtm="20200230120000000"),
        view(3, JAN, session="#", vst_dtm="19700101000000000"),
        view(4, JAN, session="#"),
        *(view(user, JAN) for user in (5, 5, 6, 7)),
    ],
    "member_days": [member(6, fcip_yn="Y"), member(7)],
}

_LOG_LINE = "7.0,19700101093000123,home,-1,#,Y,N,C1,N,19700101"
_MEMBER_HEADER = "lst_vst_dt,ip_insr_cd,fcip_yn,fee_yn,mbr_scrb_dt,party_id"
_DELIVERIES = {
    "landing_lines": [
        *make_landing_rows(
            "applog_202001_1.csv",
            "header",
            _LOG_LINE,
            "",
            f"{_LOG_LINE},",
            _LOG_LINE.replace("C1", "N/A"),
            _LOG_LINE.replace("7.0", "7e0"),
        ),
        *make_landing_rows(
            "mbr_202001_1.csv",
            _MEMBER_HEADER,
            "20200102,Y,N,N,20191201,7",
            "20200102,Y,N,N,99991231,7",
            "20200132,Y,N,N,99991231,7",
            "20200132,,N,N,99991231,7",
        ),
        *make_landing_rows(
            "mbr_202002_1.csv", _MEMBER_HEADER.upper(), "20200102,Y,N,N,20191201,7"
        ),
        *make_landing_rows("goal_misn_202001_1.csv", "header"),
        *make_landing_rows(
            "GOAL_MISN_202002_1.csv", "header", "7,20200202,20200201,5,#"
        ),
    ]
}

EXAMPLES = {
    "cleaning_funnel": Example(
        _DIRTY_LOG,
        [
            (JAN, 1, "complete", 8, 1, 7),
            (JAN, 2, "valid_time", 7, 1, 6),
            (JAN, 3, "not_1970", 6, 1, 5),
            (JAN, 4, "has_session", 5, 1, 4),
            (JAN, 5, "known_member", 4, 2, 2),
            (JAN, 6, "unpaid", 2, 1, 1),
        ],
    ),
    "rejected_views": Example(
        _DIRTY_LOG,
        [(1, "complete"), (2, "valid_time"), (3, "not_1970"), (4, "has_session")],
        without=tuple(column for column in view(0, JAN) if column != "party_id"),
    ),
    "null_profile": Example(
        {
            "missions": [
                mission(1, JAN, "#"),
                mission(None, JAN, ""),
                mission(1, FEB, None),
            ]
        },
        [
            ("missions", JAN, "party_id", "bigint", 2, 1, True),
            ("missions", JAN, "points_value", "string", 2, 2, False),
            ("missions", FEB, "party_id", "bigint", 1, 1, False),
            ("missions", FEB, "points_value", "string", 1, 0, True),
        ],
        where="column_name IN ('party_id', 'points_value')",
    ),
    "value_profile": Example(
        {
            "page_catalog": [
                page("a", "x", ""),
                page("A", "x", None),
                page("a ", "#", None),
            ]
        },
        [
            ("page_catalog", "menu_nm_1", 3, 2, "x", 2),
            ("page_catalog", "menu_nm_2", 1, 1, "", 1),
            ("page_catalog", "page_cd", 3, 3, "A", 1),
            ("page_catalog", "page_nm", 0, 0, None, 0),
        ],
        where="table_name = 'page_catalog'",
    ),
    "join_cardinality_audit": Example(
        {
            "applog": [view(1, JAN, "a"), view(1, FEB, "a"), view(2, JAN, "A")],
            "member_days": [member(1), member(1), member(2), member(2, "2020-01-02")],
            "monthly_class": [label(1, "2020-02", 0)],
            "page_catalog": [page("a", "x", "y") for _ in range(3)],
        },
        [
            ("catalog", 3, 1, 2, 4, 3),
            ("labels", 3, 2, 0, 0, 1),
            ("member_file", 3, 0, 2, 2, 2),
            ("member_day", 3, 3, 0, 0, 0),
        ],
    ),
    "user_coverage": Example(
        {
            "applog": [
                view(1, JAN),
                view(1, JAN),
                view(2, JAN, session="#"),
                view(None, JAN),
            ],
            "member_days": [member(1, JAN), member(2, JAN), member(3, JAN)],
            "missions": [mission(1, JAN, file_month=month(FEB))],
            "monthly_class": [label(3, "2020-01", 1)],
        },
        [
            (JAN, True, True, False, False, 2),
            (JAN, False, True, False, True, 1),
            (FEB, False, False, True, False, 1),
        ],
    ),
    "unlabelled_sessions": Example(
        {
            "applog_recut": [
                *(recut_view(user, JAN) for user in (1, 2, 3)),
                *(recut_view(4, JAN, session=session_id) for session_id in "xXx"),
                recut_view(2, FEB),
            ],
            "member_days": [member(3, fcip_yn="Y"), member(4)],
            "monthly_class": [label(1, "2020-01", 1)],
        },
        [
            (2, JAN, 1, 1, "unknown_member"),
            (2, FEB, 1, 1, "month_unlabelled"),
            (3, JAN, 1, 1, "paid_member"),
            (4, JAN, 2, 3, "label_missing"),
        ],
    ),
    "signup_repair_audit": Example(
        {
            "member_days": [
                member(user, f"2020-01-0{day}", signup)
                for user, signups in enumerate(
                    [
                        ["20191201", "20191201"],
                        ["20191201", "20191101"],
                        ["99991231", "20191201", "20191101"],
                        ["99991231", "20191201", "20191201"],
                        ["99991231"],
                    ]
                )
                for day, signup in enumerate(signups, start=1)
            ]
        },
        [
            (1, JAN, 2, 0, 2, "2019-11-01", "unchanged"),
            (2, JAN, 3, 1, 2, "2019-11-01", "repaired"),
            (3, JAN, 3, 1, 1, "2019-12-01", "dropped"),
            (4, JAN, 1, 1, 0, None, "dropped"),
        ],
    ),
    "unknown_pages": Example(
        {
            "applog": [
                view(1, JAN, "a"),
                view(1, JAN, "b"),
                view(1, FEB, "A"),
                view(1, JAN, "A"),
                view(2, JAN, "A"),
            ],
            "page_catalog": [page("a", "x", None), page("b", None, "y")],
        },
        [
            ("A", "unlisted", 3, 2, f"{JAN} 00:00:00", f"{FEB} 00:00:00"),
            ("b", "no_category", 1, 1, f"{JAN} 00:00:00", f"{JAN} 00:00:00"),
        ],
    ),
    "late_missions": Example(
        {
            "missions": [
                mission(1, "2020-01-11", earned=JAN),
                mission(2, "2020-01-12", "-2.5", earned=JAN),
                mission(3, FEB, earned="2020-01-30"),
                mission(4, "2020-01-30", earned=FEB),
            ]
        },
        [
            (2, JAN, "2020-01-12", JAN, 11, -2.5, "posted_late"),
            (4, FEB, "2020-01-30", FEB, -2, 10.0, "other_file"),
        ],
    ),
    "ingest_applog_files": Example(
        _DELIVERIES,
        [
            (JAN, "ok", 7, "1970-01-01 09:30:00", "home", -1, "#"),
            *(
                (JAN, status, *[None] * 5)
                for status in ("bad_shape", "incomplete", "bad_value")
            ),
        ],
        without=("line_id",),
    ),
    "ingest_member_files": Example(
        _DELIVERIES,
        [
            (JAN, "ok", 7, "2019-12-01", "N", "N", "Y", "2020-01-02"),
            *(
                (JAN, status, *[None] * 6)
                for status in ("no_signup", "bad_value", "incomplete")
            ),
            (FEB, "bad_shape", *[None] * 6),
        ],
        without=("line_id",),
    ),
    "month_bundle_check": Example(
        _DELIVERIES,
        [
            (JAN, 1, 1, 1, 4, 4, 0, True, True),
            (FEB, 0, 1, 0, 0, 1, 0, True, False),
            (MAR, 0, 0, 0, 0, 0, 0, False, False),
        ],
        options={"latest_month": month(MAR)},
    ),
    "category_vocabulary": Example(
        {
            "page_catalog": [
                page("a", "gone", "gone"),
                page("w", "steps", "위젯"),
                page("b", "home", "steps"),
                page(None, "no code", None),
                page("a", "home", "home"),
            ]
        },
        [
            (1, "steps", 1, 1, None, False),
            (1, "home", 2, 2, 1, True),
            (2, "위젯", 1, 1, None, False),
            (2, "steps", 1, 2, 1, False),
            (2, "home", 1, 3, 2, True),
        ],
    ),
    "stream_daily_category_traffic": Example(
        {
            "applog": [
                view(1, JAN, "a"),
                view(1, JAN, "a", sty_tms=-1, file_month=month(MAR)),
                view(2, JAN, "a"),
                view(2, JAN, "?"),
                view(1, FEB, "a"),
            ],
            "page_catalog": [page("a", "home", None)],
        },
        [(JAN, "home", 3, 2, 19, 1), (FEB, "home", 1, 1, 10, 0)],
        options={"batch_bytes": 1},
    ),
    "stream_session_summaries": Example(
        {
            "applog_recut": [
                recut_view(1, "2020-01-01 10:00:00", "b"),
                recut_view(1, "2020-01-01 09:00:00", "a"),
                recut_view(1, "2020-01-01 11:00:00", "w"),
                recut_view(1, FEB, "w"),
            ],
            "page_catalog": [
                page("a", "A", None),
                page("b", "B", None),
                page("w", "A", "위젯"),
            ],
        },
        [
            (1, JAN, "s", "2020-01-01 09:00:00", "2020-01-01 11:00:00", 3, 60, "B"),
            (1, FEB, "s", f"{FEB} 00:00:00", f"{FEB} 00:00:00", 1, 20, None),
        ],
        options={"batch_bytes": 1},
    ),
    "stream_member_state": Example(
        {
            "member_days": [
                member(1, FEB, "99991231"),
                member(
                    1, FEB, "99991231", push_alarm_yn="N", cur_mbrsh_pd_goal_alct_cnt=0
                ),
                member(1, JAN, cur_mbrsh_rwrd_st_cd="Gold"),
                member(1, MAR, cur_mbrsh_rwrd_st_cd="Wood"),
            ]
        },
        [(1, JAN, FEB, 2, "N", 2, None)],
        options={"batch_bytes": 1},
    ),
}
