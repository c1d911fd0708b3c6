"""Schemas of the input tables, using the source systems' column names."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from ebbline.errors import SchemaError

# Delivery metadata: the row's position in the source files and the month of its file.
_DELIVERY_FIELDS = {"row_seq": "bigint", "file_month": "date"}

APPLOG_FIELDS = {
    "party_id": "bigint",
    "vst_dtm": "string",
    "page_cd": "string",
    "sty_tms": "bigint",
    "sesn_id": "string",
    "login_yn": "string",
    "new_vst_yn": "string",
    "tlcom_co_cd": "string",
    "bounce_yn": "string",
    "log_ymd": "string",
}

RECUT_FIELDS = APPLOG_FIELDS | {"new_sesn_id": "string", "new_sty_tms": "bigint"}

MEMBER_FIELDS = {
    "party_id": "bigint",
    "dt": "string",
    "mbr_scrb_dt": "string",
    "gender_cd": "string",
    "push_alarm_yn": "string",
    "age": "int",
    "vtlt_age": "string",
    "vtlt_age_eff_dt": "string",
    "cur_mbrsh_pd_goal_alct_cnt": "int",
    "cur_mbrsh_pd_goal_achv_cnt": "int",
    "cur_mbrsh_rwrd_st_cd": "string",
    "fee_yn": "string",
    "fcip_yn": "string",
    "ip_insr_cd": "string",
    "lst_vst_dt": "string",
    "geographical_area": "string",
    "receive_ad_yn": "string",
    "cancelled_dt": "string",
}

MISSION_FIELDS = {
    "party_id": "bigint",
    "p_event_apl_dte": "string",
    "points_effective_dte": "string",
    "points_value": "string",
    "conn_equip": "string",
}

_LINE_FIELDS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "applog": _DELIVERY_FIELDS | APPLOG_FIELDS,
    "applog_recut": _DELIVERY_FIELDS | RECUT_FIELDS,
    "member_days": _DELIVERY_FIELDS | MEMBER_FIELDS,
    "missions": {"file_month": "date"} | MISSION_FIELDS,
    "page_catalog": {
        "row_no": "bigint",
        "menu_nm_1": "string",
        "menu_nm_2": "string",
        "page_nm": "string",
        "page_cd": "string",
    },
    "monthly_class": {
        "row_no": "bigint",
        "party_id": "bigint",
        "label_month": "string",
        "churn_class": "int",
    },
    "landing_lines": _LINE_FIELDS,
    "export_lines": _LINE_FIELDS,
}

# The event date column that determines a row's month, for tables that are delivered monthly.
DATE_COLUMN_BY_TABLE = {
    "applog": "vst_dtm",
    "applog_recut": "vst_dtm",
    "member_days": "dt",
    "missions": "p_event_apl_dte",
}


def is_saved_index(column: str) -> bool:
    """Return whether a column name matches any of the names used for a saved pandas index."""
    return re.fullmatch(r"|Unnamed: .*|_c0|__index_level_\d+__", column) is not None


def as_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_columns(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns in schema order, dropping any extra columns.

    Raises ``SchemaError`` listing every column that is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in SCHEMAS[table].items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{table} does not match its schema: {'; '.join(mismatches)}")
    return df.selectExpr(*SCHEMAS[table])
