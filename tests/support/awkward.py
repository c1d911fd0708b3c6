"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic.

The data is skewed: one user accounts for a third of the rows. That user has one very long session
and one page view duplicated hundreds of times within the same second.
"""

import unicodedata
from datetime import date, datetime, timedelta
from random import Random

from ebbline.functions.months import MonthRange, shift_month
from ebbline.operators.exports import EXPORTS
from tests.support.rows import (
    make_landing_rows,
    label,
    member,
    mission,
    page,
    recut_view,
    view,
)

HOT_USER = 7_000_000_000

_USERS = [HOT_USER, -5, 0, *range(5_000_000_001, 5_000_000_078)]
_MONTHS = list(MonthRange(date(2019, 12, 1), date(2021, 5, 1)))
_BUSY_MONTH = date(2020, 12, 1)

# Sorting by UTF-16 code units would swap the last two IDs.
_SHARED_SESSIONS = ["#", "", "shared", "Shared", "shared ", "～", "\U0001f600"]

_CATALOG = [
    ("start", None, None),
    ("home", "home", "home", "Home"),
    ("moved", "old menu", "old page"),
    ("help", "Help/FAQ", "FAQ"),
    ("help2", "help/faq", "faq"),
    ("coupon", "쿠폰", "10% `off`, v2.0"),
    ("coupon2", unicodedata.normalize("NFD", "쿠폰"), ""),
    ("widget", "위젯", "small"),
    ("steps", "steps", "위젯"),
    ("top only", "SUM", None),
    ("sub only", None, "inbox"),
    ("unseen", "never viewed", "never viewed"),
    (None, "no code", "no code"),
    ("moved", "home", None),
]
_PAGES = [entry[0] for entry in _CATALOG[:11]] + ["HOME", " home", "", "#", "x" * 2000]

# Valid dates that pass cleaning, even though only a faulty clock would produce them.
_ABSURD_DAYS = ["0001-01-01", "1582-10-10", "1969-12-31", "9999-12-31"]

_BAD_DATES = [
    "20200230",
    "20210229",
    "20201301",
    "00000101",
    "2020011",
    " 2020011",
    "+2020011",
]
_BAD_DATES += ["2020-1-1", "20200101\n", "２０２００１０１", "202001.0", "", "#"]
_DIRTY_LOG_VALUES = {
    "sty_tms": [0, -1, 200_000],
    "new_vst_yn": ["Y", "y", "#", " N"],
    "vst_dtm": [
        "19700101000000000",
        "20200229235959999",
        "20200101240000000",
        "20200101006000000",
        "20200101000060000",
        "2020010100000000",
        "20200101000000000\n",
        "1970-01-01 00:00:00",
        "2020-03-08 02:30:00",
        "2021-02-29 10:00:00",
        "2020-6-1 9:05:00",
        "2020-06-01T09:05:00",
        "2020-06-01 09:05:00 ",
        *[f"{day}101010000" for day in _BAD_DATES],
    ],
}
_DIRTY_MEMBER_VALUES = {
    "dt": _BAD_DATES,
    "mbr_scrb_dt": ["99991231"] * 20
    + ["20200229", "20201103", "20201104"] * 6
    + _BAD_DATES,
    "vtlt_age": ["NOT_ENOUGH_DATA", "007", "1000", "-1", "40.0", ""],
    "vtlt_age_eff_dt": ["20200105", "20200106", "20200230"],
    "cur_mbrsh_rwrd_st_cd": ["#", "Bronze", "Gold", "Platinum", "gold", "Diamond"],
    "cur_mbrsh_pd_goal_alct_cnt": [0, 3],
    "gender_cd": ["M", "U", "m", ""],
    "push_alarm_yn": ["N", "#"],
    "age": [-3, 9, 105],
    "fcip_yn": ["y", "Y "],
    "fee_yn": ["Y"],
    "lst_vst_dt": ["99991231", "20210230"],
}
_DIRTY_MISSION_VALUES = {
    "points_value": [
        "-100",
        "12.5",
        "50.0",
        "0",
        "1e2",
        " 50",
        "5.",
        ".5",
        "+5",
        "#",
        "NaN",
    ],
    "p_event_apl_dte": _BAD_DATES,
    "points_effective_dte": _BAD_DATES,
    "conn_equip": ["#", ""],
}
_DIRTY_FIELD_VALUES = [
    "",
    "NA",
    "N/A",
    "NULL",
    "null",
    "NaN",
    "#",
    "nan",
    "7.0",
    "-7",
    "7.5",
    "7e3",
    " 7",
]
_DIRTY_FIELD_VALUES += [
    "1" * 18,
    "1" * 19,
    "99991231",
    "20210229",
    "19700101000000000",
    "a,b",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    visits = _visits(rng)
    user_days = sorted({(user, time[:10]) for user, time, _, _ in visits})
    tables = {
        "applog": [
            _corrupt_row(rng, view(*visit), _DIRTY_LOG_VALUES, 0.1) for visit in visits
        ],
        "applog_recut": [
            _corrupt_row(rng, recut_view(*visit), _DIRTY_LOG_VALUES, 0.1)
            for visit in visits
        ],
        "member_days": _generate_members(rng, user_days),
        "missions": _generate_missions(rng, user_days),
        "page_catalog": [page(*entry) for entry in _CATALOG],
        "monthly_class": [
            label(user, f"{month:%Y-%m}", rng.randrange(2))
            for user in _USERS
            for month in _MONTHS[1:-2]
            if user == HOT_USER or rng.random() < 0.8
        ],
        "landing_lines": _generate_landing_lines(rng),
        "export_lines": _generate_export_lines(rng),
    }
    for day in _ABSURD_DAYS:
        compact_date = day.replace("-", "")
        base_visit = (HOT_USER, "2021-03-01")
        tables["applog"].append(view(*base_visit, vst_dtm=f"{compact_date}120000000"))
        tables["applog_recut"].append(
            recut_view(*base_visit, vst_dtm=f"{day} 12:00:00")
        )
        tables["member_days"].insert(0, member(HOT_USER, "2020-01-01", dt=compact_date))
        tables["monthly_class"].append(label(HOT_USER, day[:7], 1))
    return tables


def _corrupt_row(
    rng: Random, row: dict, dirty_values: dict[str, list], rate: float
) -> dict:
    """Randomly inject a dirty value, a null or a shifted file month into a row, in place."""
    if rng.random() < rate:
        column = rng.choice(list(dirty_values))
        row[column] = rng.choice(dirty_values[column])
    if rng.random() < 0.03:
        row[
            rng.choice([name for name in row if name not in ("row_seq", "file_month")])
        ] = None
    if rng.random() < 0.08:
        row["file_month"] = shift_month(row["file_month"], rng.choice([-1, 1, 2]))
    return row


def _visits(rng: Random) -> list[tuple[int, str, str, str]]:
    def generate_session(
        user: int, month: date, session_id: str, length: int
    ) -> list[tuple]:
        time = datetime(month.year, month.month, 1) + timedelta(
            minutes=rng.randrange(44_640)
        )
        views = []
        for _ in range(length):
            time += timedelta(seconds=rng.choice([0, 1, 40, 1800, 1801, 30_000]))
            views.append((user, str(time), rng.choice(_PAGES), session_id))
        return views

    visits = generate_session(HOT_USER, _BUSY_MONTH, "endless", 500)
    visits += [(HOT_USER, "2020-12-24 12:00:00", "help", "stuck")] * 300
    visits += [
        (HOT_USER, "2021-01-05 08:00:00", "home", f"burst {n}") for n in range(120)
    ]
    for user in _USERS:
        visits += [(user, f"{_BUSY_MONTH} 09:00:00", "home", f"{user} busy")] * 2
        for month in rng.sample(_MONTHS, 6):
            shared_id = rng.choice(_SHARED_SESSIONS)
            session_id = (
                shared_id if rng.random() < 0.06 else f"{user} {rng.randrange(4)}"
            )
            visits += generate_session(user, month, session_id, rng.randint(1, 6))
    rng.shuffle(visits)
    return visits


def _generate_members(rng: Random, user_days: list[tuple[int, str]]) -> list[dict]:
    signups = {
        user: date(2019, 9, 1) + timedelta(rng.randrange(600)) for user in _USERS
    }
    snapshots = (
        user_days + rng.sample(user_days, 200) + [(HOT_USER, "2021-02-01")] * 400
    )
    rows = [
        _corrupt_row(
            rng, member(user, day, f"{signups[user]:%Y%m%d}"), _DIRTY_MEMBER_VALUES, 0.6
        )
        for user, day in snapshots
    ]
    for day, signup in [("01", "99991231"), ("02", "20200101"), ("03", "20191115")]:
        rows.append(member(HOT_USER, f"2020-12-{day}", signup))
    rows += [member(user, signup=f"{signups[user]:%Y%m%d}") for user in _USERS[:-9]]
    return [*rows, member(_USERS[-1], fcip_yn="Y"), member(_USERS[-2], ip_insr_cd="Y")]


def _generate_missions(rng: Random, user_days: list[tuple[int, str]]) -> list[dict]:
    rows = []
    for user, day in rng.choices(user_days, k=700) + [(HOT_USER, "2021-01-05")] * 350:
        earned = date.fromisoformat(day) - timedelta(
            rng.choice([-2, 0, 0, 3, 10, 11, 70])
        )
        rows.append(
            _corrupt_row(
                rng, mission(user, day, earned=str(earned)), _DIRTY_MISSION_VALUES, 0.4
            )
        )
    return rows


def _generate_landing_lines(rng: Random) -> list[dict]:
    def fuzz_line(valid_line: str) -> list[str]:
        fields = valid_line.split(",")
        corrupted_lines = [
            ",".join([*fields[:i], dirty_value, *fields[i + 1 :]])
            for i in range(len(fields))
            for dirty_value in rng.sample(_DIRTY_FIELD_VALUES, 12)
        ]
        return [valid_line, valid_line, "", valid_line[:9], *corrupted_lines]

    log_line = "7,20200101093000123,home,5,s,Y,N,C1,N,20200101"
    header = "party_id,mbr_scrb_dt,fee_yn,fcip_yn,ip_insr_cd,lst_vst_dt"
    member_line = "7,20191201,N,N,Y,20200102"
    reordered_header = (
        "lst_vst_dt,dt,ip_insr_cd,fcip_yn,fee_yn,mbr_scrb_dt,party_id,party_id"
    )
    return [
        *make_landing_rows("applog_202001_001.csv", "any header", *fuzz_line(log_line)),
        *make_landing_rows("applog_202001_2.csv", "only a header"),
        *make_landing_rows("applog_202002_001.csv", log_line, first_line_no=5),
        *make_landing_rows("mbr_202001_001.csv", header, *fuzz_line(member_line)),
        *make_landing_rows(
            "mbr_202002_001.csv",
            reordered_header,
            *fuzz_line("20200202,,N,Y,N,20191201,8,x"),
        ),
        *make_landing_rows(
            "mbr_202003_001.csv", header.replace("fee_yn", "FEE_YN"), member_line
        ),
        *make_landing_rows("mbr_202004_001.csv", header, member_line, first_line_no=2),
        *make_landing_rows(
            "goal_misn_202001_001.csv",
            "h",
            *fuzz_line("7,20200102,20200101,12.5,watch"),
        ),
        *make_landing_rows("goal_misn_202104_001.csv", "h", "7,20210402,20210401,1,#"),
        *make_landing_rows("APPLOG_202003_001.csv", "h", log_line),
        *make_landing_rows("applog_202013_001.csv", "h", log_line),
        *make_landing_rows("applog_202003_001.csv.bak", "h", log_line),
        *make_landing_rows("applog_202003.csv", "h", log_line),
    ]


def _generate_export_lines(rng: Random) -> list[dict]:
    valid_rows = {
        "applog_202001": view(7, "2020-01-05"),
        "applog_201912_new_sesn_id": recut_view(7, "2019-12-05"),
        "mbr_202002": member(7),
        "goal_misn_202103": mission(7, "2021-03-01"),
        "page_code_info": page("a", "home", "home", "Home"),
        "partyid_monthly_class": label(7, "2020-01", 1),
    }
    dirty_values = [
        *_DIRTY_FIELD_VALUES,
        '"a, ""b"""',
        '"7"',
        '""',
        'a"b',
        '"open',
        "<NA>",
        str(2**31),
        str(2**63 - 1),
    ]
    lines = make_landing_rows(
        "applog_202013_1.csv", "party_id", "7"
    ) + make_landing_rows("mbr_202003_1.csv", "dt")
    for export, (stem, row) in zip(EXPORTS, valid_rows.items()):
        header = [export.headings.get(name, name) for name in export.fields]
        fields = [str(row.get(name, "")) for name in export.fields]
        corrupted_lines = [
            ",".join([*fields[:i], dirty_value, *fields[i + 1 :]])
            for i in range(len(fields))
            for dirty_value in rng.sample(dirty_values, 15)
        ]
        reordered = [
            ",".join(["memo", *reversed(values)]) for values in (header, fields)
        ]
        lines += make_landing_rows(
            f"{stem}_1.csv",
            "\ufeff" + ",".join(header),
            *corrupted_lines,
            "",
            fields[0],
        )
        lines += make_landing_rows(f"{stem}_2.csv", *reordered)
        lines += make_landing_rows(f"{stem}_3.csv", *reordered, first_line_no=2)
    return lines
