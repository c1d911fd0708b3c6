"""Tests for the user-month matrix, the session dataset and their shared feature layout."""

import unicodedata

import pytest

from ebbline.operators.layout import (
    FeatureLayout,
    Menus,
    attribute_values,
    column_slug,
    encode_ordinal,
    fit_codes,
)
from ebbline.plans import matrices, points, sessions
from tests.support.rows import (
    read_document,
    label,
    member,
    mission,
    month,
    page,
    recut_view,
    collect_sorted_rows,
    view,
)


def catalog() -> list[dict]:
    return [
        page("a", "alpha", "one"),
        page("b", "beta", "alpha"),
        page("w", "위젯", "small"),
    ]


def test_similar_names_produce_distinct_column_slugs():
    names = ["faq", "FAQ", "a b", "a_b", "a/b", "a b ", "", "%", "쿠폰", "ß", "ss"]
    names.append(unicodedata.normalize("NFD", "쿠폰"))
    slugs = [column_slug(name) for name in names]
    assert len({slug.lower() for slug in slugs}) == len(names)
    assert all(f"views_d1_{slug}".isidentifier() for slug in slugs)
    assert [column_slug(name) for name in ("faq", "a b", "쿠폰")] == [
        "faq",
        "a_b",
        "쿠폰",
    ]


def test_widen_and_pack_round_trip(frame):
    layout = FeatureLayout.for_matrix(Menus(["a.b", "A.B"], []), 1)
    schema = "`the id` int, visited array<int>, exit_share array<double>, dwell array<double>"
    packed_df = frame(schema, (1, [0, 1], None, [0.0, 2.5]))
    wide_df = layout.widen(packed_df)
    assert wide_df.columns == ["the id", *layout.types]
    assert layout.pack(wide_df).collect() == packed_df.collect()


def test_unseen_attribute_values_are_encoded_as_minus_one(frame):
    train_df = frame("gender string, push_enabled string", ("M", "Y"), ("F", "Y"))
    df = frame(
        "id int, gender string, push_enabled string", (1, "M", "Y"), (2, "X", None)
    )
    encoded_df = encode_ordinal(df, fit_codes(attribute_values(train_df)), "id")
    assert collect_sorted_rows(encoded_df, "gender_code", "push_code") == [
        (-1, -1),
        (1, 0),
    ]


def test_ordinal_encoding_supports_high_cardinality_attributes(strained):
    df = strained.range(10_001).selectExpr(
        "id", "lpad(id, 5, '0') AS gender", "'Y' AS push_enabled"
    )
    encoded_df = encode_ordinal(df, fit_codes(attribute_values(df)), "id")
    assert (
        encoded_df.filter("gender_code = id AND push_code = 0").count()
        == encoded_df.count()
        == 10_001
    )


def test_matrix_feature_blocks_match_expected_values(spark, tables, out_dir):
    paths = {"s1": "ba", "s2": "aa", "s3": "aab", "s4": "b?"}
    visits = [
        view(1, "2020-01-05", code, session_id)
        for session_id, codes in paths.items()
        for code in codes
    ]
    data_dir = tables(
        applog=[
            *visits,
            view(2, "2020-01-05", "a", sty_tms=7),
            view(3, "2020-01-05", "?"),
        ],
        member_days=[member(user) for user in (1, 2, 3)],
        page_catalog=catalog(),
        monthly_class=[label(1, "2020-01", 1)],
    )
    matrix_df = matrices.user_month_matrix_depth1(
        spark, data_dir, min_page_users=2, out_dir=out_dir
    )
    assert collect_sorted_rows(matrix_df.drop("month")) == [
        (1, 1, 2.2, [1, 1, 0], [66.67, 33.33, 0.0], [10.0, 0.0, 0.0]),
        (2, None, 1.0, [1, 0, 0], [100.0, 0.0, 0.0], [7.0, 0.0, 0.0]),
        (3, None, 1.0, None, None, None),
    ]
    stored_df = spark.read.parquet(
        f"{out_dir}/user_month_matrix_depth1/month=2020-01-01"
    )
    assert collect_sorted_rows(stored_df, "user_id", "exit_share_d1_beta") == [
        (1, 33.33),
        (2, 0.0),
        (3, None),
    ]


def test_rebuilds_only_requested_matrix_partition(spark, tables, out_dir):
    days = ["2020-01-05", "2020-02-05"]
    data_dir = tables(
        applog=[view(1, day, "a") for day in days],
        member_days=[member(1)],
        page_catalog=catalog(),
    )
    matrices.user_month_matrix_depth2(spark, data_dir, out_dir=out_dir)
    tables(applog=[view(1, day, "b") for day in days])
    stored_df = matrices.user_month_matrix_depth2(
        spark, data_dir, month=month("2020-02"), out_dir=out_dir
    )
    assert [
        flags for _, flags in collect_sorted_rows(stored_df, "month", "visited")
    ] == [[1, 0, 0], [1, 1, 0]]


@pytest.fixture
def session_data(tables) -> str:
    paths = [
        ("2020-01-03", "y", "abw?"),
        ("2020-01-03", "x", "a"),
        ("2020-01-05", "widgets only", "ww"),
        ("2020-01-07", "no member row", "a"),
        ("2020-01-09", "z", "b"),
        ("2020-02-02", "z", "a"),
    ]
    member_rows = [
        member(1, "2020-01-03"),
        member(1, "2020-01-09", cur_mbrsh_pd_goal_alct_cnt=0),
    ]
    return tables(
        applog=[
            view(1, day, code, session_id)
            for day, session_id, codes in paths
            for code in codes
        ],
        applog_recut=[
            recut_view(1, day, code, session_id)
            for day, session_id, codes in paths
            for code in codes
        ],
        member_days=[*member_rows, member(1, "2020-02-02", gender_cd="M")],
        missions=[
            mission(1, "2020-01-03", "10"),
            mission(1, "2020-01-03", "5", conn_equip="#"),
        ],
        page_catalog=catalog(),
        monthly_class=[label(1, "2020-01", 0), label(1, "2020-02", 1)],
    )


def test_session_features_match_expected_values(spark, session_data, out_dir):
    result_df = sessions.session_features(spark, session_data, out_dir=out_dir)
    columns = [
        "dt",
        "session_id",
        "gap_days",
        "page_views",
        "views_d1",
        "exit_category",
    ]
    assert [row[1:] for row in collect_sorted_rows(result_df, *columns)] == [
        ("x", 0, 1, [1, 0], "alpha"),
        ("y", 0, 4, [1, 1], "beta"),
        ("no member row", 4, 1, [1, 0], "alpha"),
        ("z", 2, 1, [0, 1], "beta"),
        ("z", 0, 1, [1, 0], "alpha"),
    ]
    assert read_document(out_dir, "reports/session_features") == {
        "views_before": 10,
        "views_after": 8,
    }


def test_session_dataset_matches_expected_values(spark, session_data, out_dir):
    result_df = sessions.session_dataset(spark, session_data, out_dir=out_dir)
    columns = [
        "dt",
        "session_id",
        "gap_days",
        "points",
        "achievement_rate",
        "gender_code",
    ]
    assert [row[1:] for row in collect_sorted_rows(result_df, *columns)] == [
        ("x", 0, 15.0, 0.25, 0),
        ("y", 0, 15.0, 0.25, 0),
        ("z", 2, 0.0, 0.0, 0),
        ("z", 0, 0.0, 0.25, 1),
    ]
    january_df, february_df = (
        spark.read.parquet(f"{out_dir}/session_dataset/month=2020-0{n}-01")
        for n in (1, 2)
    )
    assert january_df.schema == february_df.schema
    assert january_df.columns[-3:] == [
        "dwell_d2_alpha",
        "exit_d1_alpha",
        "exit_d1_beta",
    ]
    codes_df = spark.read.parquet(f"{out_dir}/layouts/session_dataset_codes")
    assert collect_sorted_rows(
        codes_df.filter("attribute = 'gender'"), "code", "value"
    ) == [(0, "F"), (1, "M")]


@pytest.mark.parametrize(
    "lookback, expected",
    [
        (4, [("x", 1, 0, 10.0), ("y", 3, 0, 10.0), ("z", 2, 26, 0.0)]),
        (1, [("z", 1, 0, 0.0)]),
    ],
)
def test_lookback_aggregates_sessions_across_months(
    spark, session_data, lookback, expected
):
    result_df = sessions.lookback_session_dataset(
        spark, session_data, target_month=month("2020-02"), lookback_months=lookback
    )
    assert (
        collect_sorted_rows(result_df, "session_id", "page_views", "gap_days", "points")
        == expected
    )


def test_timeline_pagination_preserves_entry_numbers(spark, session_data):
    timeline_df = points.user_timeline(
        spark, session_data, user_id=1, offset=1, limit=2
    )
    assert collect_sorted_rows(timeline_df, "entry_no", "session_id", "points") == [
        (2, None, 10.0),
        (3, "x", None),
    ]
