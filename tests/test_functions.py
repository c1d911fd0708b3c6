"""Tests for column expressions: parsing, months, rounding, rewards and vectors."""

import re
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, floor, trunc, unix_seconds

from ebbline.functions import numeric, parsing, rewards, vectors
from ebbline.functions.months import MonthRange, Periods, shift_month
from ebbline.sources.tables import literal_table
from tests.support.rows import month, collect_sorted_rows

# Synthetic, deliberately malformed input strings.
MALFORMED = [
    "",
    "#",
    "+2020101",
    "-2020101",
    " 2020101",
    "2020101 ",
    "2020010.",
    "２０２００１０１",
]


def parse_datetime_strict(text: str, fmt: str) -> datetime | None:
    pattern = re.sub("%[mdHMS]", "[0-9]{2}", fmt).replace("%Y", "[0-9]{4}")
    try:
        return datetime.strptime(text, fmt) if re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def test_parses_only_valid_calendar_dates(frame):
    years = [0, 1, 999, 1000, 1900, 2000, 2020, 2021, 2100, 2400, 9999]
    texts = [f"{y:04}{m:02}{d:02}" for y in years for m in range(14) for d in range(33)]
    texts += [*MALFORMED, "20200101\n", "202001011"]
    parsed_df = frame("text string", *zip(texts)).select(
        "text", parsing.COMPACT_DATE.parse("text")
    )
    expected = {text: parse_datetime_strict(text, "%Y%m%d") for text in texts}
    assert dict(parsed_df.collect()) == {
        text: day and day.date() for text, day in expected.items()
    }


@pytest.mark.parametrize(
    "time_format, layout, template, suffix",
    [
        (parsing.COMPACT_TIME, "%Y%m%d%H%M%S", "2020{:02}{:02}{:02}{:02}{:02}", "789"),
        (
            parsing.DASHED_TIME,
            "%Y-%m-%d %H:%M:%S",
            "2020-{:02}-{:02} {:02}:{:02}:{:02}",
            "",
        ),
    ],
)
def test_timestamps_parse_as_utc_in_any_session_timezone(
    strained, time_format, layout, template, suffix
):
    times = [
        (h, m, s) for h in (0, 2, 23, 24) for m in (30, 59, 60) for s in (0, 59, 60)
    ]
    days = [(3, 8), (2, 29), (2, 30)]
    texts = [
        template.format(*day, *time_of_day) for day in days for time_of_day in times
    ]
    df = literal_table(
        strained, [(text, text + suffix) for text in texts], "id string, t string"
    )
    parsed = dict(df.select("id", unix_seconds(time_format.parse("t"))).collect())
    for text in texts:
        expected = parse_datetime_strict(text, layout)
        assert parsed[text] == (
            expected and expected.replace(tzinfo=UTC).timestamp()
        ), text


@pytest.mark.parametrize("ansi", [True, False])
def test_conversions_do_not_raise_on_malformed_input(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    texts = [*MALFORMED, "99999999", "9" * 17, "9" * 19, "-" + "9" * 17, "00000000"]
    formats = [
        value
        for value in vars(parsing).values()
        if isinstance(value, parsing.TextFormat)
    ]
    df = literal_table(session, list(zip(texts)), "text string")
    assert df.select([f.convert("text").cast("string") for f in formats]).collect()
    assert df.filter(parsing.COMPACT_DATE.matches("text")).isEmpty()
    assert df.filter(parsing.COMPACT_TIME.matches("text")).isEmpty()


def test_integer_parsing_preserves_precision(frame):
    expected = {"12": 12, "-12.0": -12, "9" * 18 + ".0": 10**18 - 1}
    expected |= dict.fromkeys(["12.5", "12.00", "1e3", "+1", " 1", "9" * 19])
    df = frame("text string", *zip(expected))
    assert (
        dict(df.select("text", parsing.WHOLE_NUMBER.parse("text")).collect())
        == expected
    )


@pytest.mark.parametrize("decimals", [1, 2])
def test_rounding_matches_numpy(spark, decimals):
    ratio = (col("id") % 200) / (floor(col("id") / 200) + 1)
    table = (
        spark.range(40_000)
        .select(ratio, numeric.round_half_even(ratio, decimals))
        .toArrow()
    )
    assert np.array_equal(table[1].to_numpy(), np.around(table[0].to_numpy(), decimals))


def test_normalises_within_groups(frame):
    df = frame("g int, x double", (1, 1.0), (1, 2.0), (1, 3.0), (2, 0.1), (2, 0.1))
    x, window = col("x"), Window.partitionBy("g")
    scaled_df = df.select(
        "g",
        numeric.z_score(x, window, sample=True).alias("sample"),
        numeric.z_score(x, window).alias("population"),
        numeric.min_max(x, window).alias("min_max"),
    )
    assert collect_sorted_rows(scaled_df) == [
        (1, -1.0, pytest.approx(-1.224745), 0.0),
        (1, 0.0, 0.0, 0.5),
        (1, 1.0, pytest.approx(1.224745), 1.0),
        (2, None, None, None),
        (2, None, None, None),
    ]


def test_reward_period_is_shorter_from_cutover_date(frame):
    df = frame(
        "signup date, day date",
        (None, date(2021, 1, 1)),
        (date(2020, 11, 3), date(2021, 4, 20)),
        (date(2020, 11, 3), date(2021, 4, 21)),
        (date(2020, 11, 4), date(2020, 10, 1)),
        (date(2020, 11, 4), date(2021, 2, 1)),
    )
    expiry = rewards.reward_expiry(df.signup)
    status = rewards.reward_status(trunc("day", "month"), expiry)
    assert df.select(
        expiry, rewards.in_reward(df.day, df.signup), status
    ).collect() == [
        (None, None, "N"),
        (date(2021, 4, 20), "Y", "Y->N"),
        (date(2021, 4, 20), "N", "Y->N"),
        (date(2021, 1, 27), "Y", "Y"),
        (date(2021, 1, 27), "N", "N"),
    ]


def test_month_range_end_is_exclusive():
    assert shift_month(month("2020-01"), -1) == month("2019-12")
    assert list(MonthRange.of_length(month("2020-12"), 2)) == [
        month("2020-12"),
        month("2021-01"),
    ]
    assert list(MonthRange.lookback(month("2020-02"), 4)) == [
        month("2020-01"),
        month("2020-02"),
    ]
    with pytest.raises(ValueError, match="first day"):
        MonthRange(date(2020, 1, 2), month("2020-03"))
    with pytest.raises(ValueError, match="before it starts"):
        MonthRange(month("2020-03"), month("2020-01"))


def test_periods_are_contiguous_by_default_or_use_explicit_starts(frame):
    df = frame("month date", *zip(map(month, ["2020-01", "2020-03", "2020-08"])))
    custom_periods = Periods(2, (month("2020-02"),))
    assert df.select(
        Periods().start_of("month"), custom_periods.start_of("month")
    ).collect() == [
        (month("2019-12"), None),
        (month("2020-03"), month("2020-02")),
        (month("2020-06"), None),
    ]
    with pytest.raises(ValueError, match="overlap"):
        Periods(3, (month("2020-01"), month("2020-03")))


def test_builds_dense_vector_from_positions_and_values(frame):
    df = frame("places array<int>, values array<int>", ([3, 1], [5, 2]))
    assert df.select(vectors.dense_vector(df.places, df.values, 4)).first()[0] == [
        2,
        0,
        5,
        0,
    ]
