"""Row builders for the raw tables. All IDs, sessions and members are synthetic."""

import json
from datetime import date, datetime
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ebbline.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
}

# Sequence numbers follow creation order, so a row built later counts as more recent.
_serial = count(1)


def month(text: str) -> date:
    """Return the first day of the month for a string starting with ``YYYY-MM``."""
    return date.fromisoformat(f"{text[:7]}-01")


def view(
    user: int, time: str, page: str = "home", session: str = "s", **raw: Any
) -> dict:
    """Build an app log row. Extra keyword arguments override raw columns."""
    event_time = datetime.fromisoformat(time)
    return {
        "row_seq": next(_serial),
        "file_month": month(time),
        "party_id": user,
        "vst_dtm": f"{event_time:%Y%m%d%H%M%S}123",
        "page_cd": page,
        "sty_tms": 10,
        "sesn_id": session,
        "login_yn": "Y",
        "new_vst_yn": "N",
        "tlcom_co_cd": "C1",
        "bounce_yn": "N",
        "log_ymd": f"{event_time:%Y%m%d}",
    } | raw


def recut_view(
    user: int, time: str, page: str = "home", session: str = "s", **raw: Any
) -> dict:
    """Build a re-sessionized log row whose original session ID is missing."""
    event_time = datetime.fromisoformat(time)
    recut_fields = {
        "vst_dtm": f"{event_time:%Y-%m-%d %H:%M:%S}",
        "new_sesn_id": session,
        "new_sty_tms": 20,
    }
    return view(user, time, page, "#") | recut_fields | raw


def member(
    user: int, day: str = "2021-03-31", signup: str = "20191201", **raw: Any
) -> dict:
    """Build a snapshot row for a non-paying member."""
    return {
        "row_seq": next(_serial),
        "file_month": month(day),
        "party_id": user,
        "dt": day.replace("-", ""),
        "mbr_scrb_dt": signup,
        "gender_cd": "F",
        "push_alarm_yn": "Y",
        "age": 40,
        "vtlt_age": "42",
        "vtlt_age_eff_dt": "99991231",
        "cur_mbrsh_pd_goal_alct_cnt": 4,
        "cur_mbrsh_pd_goal_achv_cnt": 1,
        "cur_mbrsh_rwrd_st_cd": "Silver",
        "fee_yn": "N",
        "fcip_yn": "N",
        "ip_insr_cd": "N",
        "lst_vst_dt": day.replace("-", ""),
    } | raw


def mission(
    user: int, posted: str, points: str = "10", earned: str = "", **raw: Any
) -> dict:
    """Build a mission row whose ``file_month`` is the month the points were earned."""
    return {
        "party_id": user,
        "file_month": month(earned or posted),
        "p_event_apl_dte": posted.replace("-", ""),
        "points_effective_dte": (earned or posted).replace("-", ""),
        "points_value": points,
        "conn_equip": "watch",
    } | raw


def page(
    code: str | None,
    category: str | None,
    subcategory: str | None,
    name: str | None = None,
) -> dict:
    """Build a page catalog row."""
    return dict(
        zip(SCHEMAS["page_catalog"], (next(_serial), category, subcategory, name, code))
    )


def label(user: int, label_month: str, churned: int) -> dict:
    """Build a monthly churn label row."""
    return dict(
        zip(SCHEMAS["monthly_class"], (next(_serial), user, label_month, churned))
    )


def make_landing_rows(
    file_name: str, *lines: str, first_line_no: int = 1
) -> list[dict]:
    """Build a landing row for each line of a file."""
    return [
        dict(zip(SCHEMAS["landing_lines"], (next(_serial), file_name, line_no, text)))
        for line_no, text in enumerate(lines, start=first_line_no)
    ]


def write_tables(folder: Path, *, files: int = 1, **rows: list[dict]) -> str:
    """Append rows to the raw tables in ``folder``. Other missing tables are created empty."""
    for table, columns in SCHEMAS.items():
        path = folder / f"{table}.parquet"
        if table in rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
            )
            for part in range(files):
                arrow_table = pa.Table.from_pylist(
                    rows.get(table, [])[part::files], schema
                )
                pq.write_table(arrow_table, path / f"part-{next(_serial)}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    names = columns or df.columns
    return [tuple(row) for row in df.select(*names).orderBy(*names).collect()]


def read_document(out_dir: str, name: str) -> Any:
    """Read a JSON document written by a job."""
    return json.loads(Path(out_dir, f"{name}.json").read_text(encoding="utf-8"))


def parquet_files(*folder: str) -> set[Path]:
    """Find all Parquet files under a directory. Spark generates new file names on every write."""
    return set(Path(*folder).rglob("*.parquet"))
