"""Data profiling and quality audits, including the rows that jobs will drop."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from ebbline.functions.vectors import position_in, string_array
from ebbline.operators.catalog import attach_pages
from ebbline.operators.members import attach_members
from ebbline.operators.skew import (
    repartition_by_keys,
    find_heavy_keys,
    lookup,
    rows_per_task,
)
from ebbline.operators.validation import Rules, first_failed_rule, rows_with_nulls
from ebbline.operators.views import USER_MONTH

_VALUE_KEY = ("column_name", "value")


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables with the same schema, prepending the table name as ``source_col``."""
    tagged_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)


def profile_values(df: DataFrame) -> DataFrame:
    """Compute the non-null count, exact distinct count and mode of each string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    value, count = col("value"), col("count")
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    padded_df = df.unionByName(null_row, allowMissingColumns=True)
    non_null_count = when(value.isNotNull(), count).otherwise(0)
    most_frequent = F.min(struct((-non_null_count).alias("rarity"), value))
    return (
        _count_values(padded_df, string_cols)
        .groupBy("column_name")
        .agg(
            F.sum(non_null_count).alias("non_null"),
            F.count(value).alias("distinct_values"),
            most_frequent["value"].alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``count`` per ``column_name`` and ``value``, including nulls.

    Partial aggregation uses memory for every distinct value a task reads, so rare values in
    high-cardinality columns, such as timestamps and IDs, are repartitioned first. Cardinality
    estimates only select the aggregation strategy and do not affect the counts.
    """
    estimates = df.agg(*(approx_count_distinct(name, 0.2) for name in columns)).first()
    threshold = rows_per_task(df.sparkSession) / len(columns)
    high_cardinality = {
        name: distinct
        for name, distinct in zip(columns, estimates)
        if distinct > threshold
    }
    values = df.unpivot([], list(columns), *_VALUE_KEY)
    if not high_cardinality:
        return values.groupBy(*_VALUE_KEY).count()
    high_cardinality_df = df.unpivot([], list(high_cardinality), *_VALUE_KEY)
    is_rare = col("column_name").isin(*high_cardinality)
    if heavy_keys := find_heavy_keys(high_cardinality_df, _VALUE_KEY):
        is_rare &= ~heavy_keys.test
    rare_df = repartition_by_keys(
        high_cardinality_df.filter(is_rare), _VALUE_KEY, sum(high_cardinality.values())
    )
    return (
        values.filter(~is_rare)
        .groupBy(*_VALUE_KEY)
        .count()
        .union(rare_df.groupBy(*_VALUE_KEY).count())
    )


def profile_nulls(df: DataFrame, group_col: str) -> DataFrame:
    """Group by ``group_col`` and report the data type and non-null count of all other columns."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            F.count("*").alias("total_rows"),
            F.count(name).alias("non_null"),
        )
        for name, dtype in df.dtypes
        if name != group_col
    ]
    profile = df.groupBy(group_col).agg(array(*column_stats).alias("columns"))
    return profile.select(group_col, inline("columns")).withColumn(
        "has_null", col("non_null") < col("total_rows")
    )


def count_outcomes(df: DataFrame, rules: Rules) -> dict[str, int]:
    """Count input rows, valid rows and rejections by first failed rule."""
    counts = dict(df.groupBy(first_failed_rule(rules)).count().collect())
    failures = {f"failed_{name}": counts.get(name, 0) for name in rules}
    return {
        "rows_in": sum(counts.values()),
        **failures,
        "rows_kept": counts.get(None, 0),
    }


def cleaning_funnel(
    outcomes: DataFrame, steps: Sequence[str], group_col: str
) -> DataFrame:
    """Count the input, dropped and output rows of each cleaning step.

    ``outcomes`` has a row ``count`` per ``failure``: the rejecting step, or null for valid rows.
    """
    failed_at = coalesce(position_in(steps, col("failure")), lit(len(steps) + 1))
    totals = outcomes.groupBy(group_col, failed_at.alias("failed_at")).agg(
        F.sum("count").alias("count")
    )
    per_step = totals.select(
        "*", posexplode(string_array(steps)).alias("index", "step")
    )
    step_no = col("index") + 1
    last_step = col("failed_at")
    conditions = {
        "rows_in": last_step >= step_no,
        "rows_dropped": last_step == step_no,
        "rows_out": last_step > step_no,
    }
    return per_step.groupBy(group_col, step_no.alias("step_no"), "step").agg(
        *[
            F.sum(col("count") * cond.cast("int")).alias(name)
            for name, cond in conditions.items()
        ]
    )


def join_cardinality(
    left_counts: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Count the left rows a join would drop or fan out, using only per-key counts.

    ``left_counts`` holds the left side's row ``count`` per join key or at any finer grain.
    """
    row_count = col("rows")
    match_count = zeroifnull("matches")
    per_key = (
        left_counts.groupBy(*join_keys)
        .agg(F.sum("count").alias("rows"))
        .join(
            right_df.groupBy(*join_keys).agg(F.count("*").alias("matches")),
            list(join_keys),
            "left",
        )
    )
    return per_key.agg(
        F.sum(row_count).alias("left_rows"),
        F.sum(when(match_count == 0, row_count)).alias("unmatched_rows"),
        F.sum(when(match_count > 1, row_count)).alias("multiplied_rows"),
        F.sum(when(match_count > 1, row_count * (match_count - 1))).alias("extra_rows"),
        F.max(match_count).alias("max_matches"),
    ).fillna(0)


def user_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count users by month and the set of sources they appear in, with one flag per source."""
    presence = union_tables(
        {name: df.select(*USER_MONTH) for name, df in sources.items()}, "source"
    )
    flags = [bool_or(col("source") == name).alias(name) for name in sources]
    users = presence.filter(col("user_id").isNotNull()).groupBy(*USER_MONTH).agg(*flags)
    return users.groupBy("month", *sources).agg(F.count("*").alias("users"))


def unknown_pages(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Summarize traffic to pages that are missing from the catalog or have no top-level menu."""
    problem = when(col("row_no").isNull(), "unlisted").otherwise("no_category")
    return (
        rows_with_nulls(attach_pages(views, pages, "row_no", "cat1"), ["cat1"])
        .groupBy("page_code", problem.alias("problem"))
        .agg(
            F.count("*").alias("views"),
            count_distinct("user_id").alias("users"),
            F.min("visit_ts").alias("first_seen"),
            F.max("visit_ts").alias("last_seen"),
        )
    )


def explain_unlabelled(
    user_months: DataFrame, labels: DataFrame, members: DataFrame
) -> DataFrame:
    """Return unlabelled user-months with the most likely ``reason`` for the missing label."""
    unlabelled = user_months.join(labels, list(USER_MONTH), "left_anti")
    labelled_months = (
        labels.select("month").distinct().withColumn("month_covered", lit(True))
    )
    enriched = lookup(
        attach_members(unlabelled, members, "paid"),
        labelled_months,
        ["month"],
        spread_by="user_id",
    )
    reason = (
        when(col("month_covered").isNull(), "month_unlabelled")
        .when(col("paid").isNull(), "unknown_member")
        .when(col("paid") == "Y", "paid_member")
        .otherwise("label_missing")
    )
    return enriched.select(*user_months.columns, reason.alias("reason"))
