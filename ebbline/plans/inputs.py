"""Cleaned input tables shared by the jobs."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.concurrency import run_concurrently
from ebbline.functions.months import MonthRange, Periods
from ebbline.operators.buckets import bucket_key, with_salt
from ebbline.operators.catalog import attach_pages, clean_pages
from ebbline.operators.labels import active_months, churn_labels, stored_labels
from ebbline.operators.layout import POSITIONS, Menus
from ebbline.operators.member_days import (
    member_attributes,
    member_day_features,
    member_days,
    member_days_in,
)
from ebbline.operators.members import prefilter_unpaid_users, member_snapshot
from ebbline.operators.missions import counted_missions, valid_missions
from ebbline.operators.skew import (
    HeavyKeys,
    KeySizes,
    repartition_by_keys,
    sample_key_sizes,
    store_dimension,
)
from ebbline.operators.usage import (
    assign_periods,
    join_population,
    labelled_population,
    merge_unlisted_pages,
    page_usage,
    page_visits,
)
from ebbline.operators.validation import assert_unique_keys
from ebbline.operators.views import ORIGINAL, RECUT, LogLayout, clean_views
from ebbline.settings import FIRST_MONTH, LATEST_MONTH
from ebbline.sources.files import join_path, read_json
from ebbline.sources.month_index import MonthIndex
from ebbline.sources.schemas import DATE_COLUMN_BY_TABLE, conform_columns
from ebbline.sources.tables import read_table
from ebbline.sources.workspace import materialize

CLEAN_DIR_KEY = "spark.ebbline.cleanDir"
INDEX_DIR_KEY = "spark.ebbline.indexDir"
FRESH_LABELS = "churn_labels"

# Shuffle keys for views, and the file in a cleaned table that stores their size statistics.
VIEW_KEYS = {
    "user": ["user_id"],
    "session": ["user_id", "session_id"],
    "page": ["page_code"],
}
KEY_SIZES_FILE = "_key_sizes.json"


class AppData:
    """The tables in a data directory, each lazily validated against its schema and cleaned.

    ``snapshot_month`` selects the member file that defines the unpaid population. With a later
    snapshot, subsequent purchases and cancellations affect who is analysed in earlier months.

    ``months`` filters views, member days, points and labels to rows dated in those months.

    ``label_dir`` is an output directory of the ``churn_labels`` job, whose labels override the
    delivered label file. ``catalog`` is the path of a catalog that overrides the data directory's.

    If the Spark config ``spark.ebbline.cleanDir`` points to the cleaning jobs' output directory,
    views and their key sizes are read from there, with partition and column pruning.

    ``index`` prunes raw files to those with rows for ``months`` or the snapshot. It defaults to
    the index in ``spark.ebbline.indexDir``, falling back to the data directory's own.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        snapshot_month: date = LATEST_MONTH,
        months: MonthRange | None = None,
        label_dir: str | None = None,
        catalog: str | None = None,
        index: MonthIndex | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.snapshot_month = snapshot_month
        self.months = months
        self.label_dir = label_dir
        self._index = index or _get_month_index(spark, data_dir, months)
        self._clean_dir = spark.conf.get(CLEAN_DIR_KEY, None)
        self._raw: dict[str, DataFrame] = {}
        self._needed: dict[str, DataFrame] = {}
        self._sizes: dict[LogLayout, dict[str, KeySizes]] = {}
        self._catalog_options: dict[str, bool | None] = {}
        if catalog:
            self._raw["page_catalog"] = conform_columns(
                spark.read.parquet(catalog), "page_catalog"
            )

    def raw(self, table: str) -> DataFrame:
        """Return a raw source table, without cleaning."""
        if table not in self._raw:
            self._raw[table] = read_table(self.spark, self.data_dir, table)
        return self._raw[table]

    def check(self, *tables: str) -> None:
        """Validate the labels and the given tables up front so that a job fails fast."""
        readers = [partial(self._needed_files, table) for table in tables]
        run_concurrently(self.spark, lambda: self.labels, *readers)

    @cached_property
    def views(self) -> DataFrame:
        """Cleaned views from the original log."""
        return self._clean_views(ORIGINAL)

    @cached_property
    def all_views(self) -> DataFrame:
        """Cleaned views, plus otherwise valid views that have no session id."""
        # The quarantine is only known to be in sync with a table that still has its key sizes.
        if not self._stored_key_sizes(ORIGINAL):
            return clean_views(self._log(ORIGINAL), require_session=False)
        rejects = self.spark.read.parquet(
            join_path(self._clean_dir, ORIGINAL.quarantine)
        )
        missing_session = rejects.filter(col("failed_rule") == "has_session")
        recovered = clean_views(missing_session, require_session=False)
        return self.views.unionByName(self._in_months(recovered))

    @cached_property
    def recut_views(self) -> DataFrame:
        """Cleaned views from the log that was re-sessionised upstream."""
        return self._clean_views(RECUT)

    @cached_property
    def pages(self) -> DataFrame:
        """The catalog with one row per page."""
        return clean_pages(self.raw("page_catalog"))

    @cached_property
    def member_file(self) -> DataFrame:
        """Raw rows from the snapshot month's member file."""
        table, month = "member_days", self.snapshot_month
        df = self._index.delivered_in(table, month) if self._index else self.raw(table)
        return df.filter(col("file_month") == month)

    @cached_property
    def members(self) -> DataFrame:
        """One row per member in the snapshot month's file."""
        return member_snapshot(self.member_file, self.snapshot_month)

    @cached_property
    def member_attributes(self) -> DataFrame:
        """Encoded attributes for all member rows, including invalid ones."""
        return member_attributes(self._dated("member_days"))

    @cached_property
    def member_days(self) -> DataFrame:
        """One valid row per member and day, before signup dates are repaired."""
        return member_days(self._dated("member_days"))

    @cached_property
    def member_states(self) -> DataFrame:
        """Features for each member-day."""
        return member_day_features(self.member_days)

    @cached_property
    def labelled_states(self) -> DataFrame:
        """``member_states`` restricted to labelled user-months."""
        return member_day_features(
            member_days_in(self._dated("member_days"), self.labels)
        )

    @cached_property
    def missions(self) -> DataFrame:
        """All valid points events, regardless of timeliness."""
        return valid_missions(self._dated("missions"))

    @cached_property
    def counted_missions(self) -> DataFrame:
        """Points events that count towards a member's daily totals."""
        return counted_missions(self.missions)

    @cached_property
    def labels(self) -> DataFrame:
        """The stored churn labels."""
        if self.label_dir:
            reader = self.spark.read.schema("user_id bigint, churned int, month date")
            computed_labels = reader.parquet(join_path(self.label_dir, FRESH_LABELS))
            return self._in_months(
                computed_labels.select("user_id", "month", "churned")
            )
        return self._in_months(stored_labels(self.raw("monthly_class")))

    @cached_property
    def fresh_labels(self) -> DataFrame:
        """Labels computed from the log, for the months before the snapshot month."""
        label_months = MonthRange(FIRST_MONTH, self.snapshot_month)
        return churn_labels(active_months(self.views), self.members, label_months)

    @cached_property
    def population(self) -> DataFrame:
        """Unpaid members with their labels."""
        return labelled_population(self.members, self.labels)

    def store_pages(self) -> None:
        """Validate, materialize and size the cleaned catalog once, for reuse across joins."""
        if not self._catalog_options:
            validated = assert_unique_keys(
                self.pages, ["page_code"], "the page catalog"
            )
            self.pages, is_small = store_dimension(validated, "pages")
            self._catalog_options = {"is_small": is_small, "check_as": None}

    def attach_pages(
        self,
        df: DataFrame,
        pages: DataFrame,
        *columns: str,
        layout: LogLayout = ORIGINAL,
    ) -> DataFrame:
        """Join catalog columns from ``pages`` onto a log's views or their aggregates."""
        return attach_pages(
            df,
            pages,
            *columns,
            spread_by="row_seq" if "row_seq" in df.columns else "user_id",
            heavy_keys=partial(self._heavy_keys, layout, "page"),
            **self._catalog_options,
        )

    def heavy_users(self, layout: LogLayout = ORIGINAL) -> HeavyKeys | None:
        """Return a log's skewed user keys, which have too many views for one task."""
        return self._heavy_keys(layout, "user")

    def heavy_sessions(self, layout: LogLayout = ORIGINAL) -> HeavyKeys | None:
        """Return a log's skewed session keys, which have too many views for one task."""
        return self._heavy_keys(layout, "session")

    def log_rows(self, layout: LogLayout = ORIGINAL) -> int:
        """Return a log's approximate row count."""
        return round(self._key_sizes(layout)["user"].rows)

    def likely_unpaid(self, views: DataFrame) -> DataFrame:
        """Prefilter views to unpaid members without shuffling them; false positives may remain."""
        return prefilter_unpaid_users(views, self.member_file)

    def member_visits(self, views: DataFrame, periods: Periods) -> DataFrame:
        """Return the pages that unpaid members visited each month, with label and top-level menu."""
        self.store_pages()
        visits = page_visits(self._listed(views, periods))
        unpaid = join_population(visits, self.population, spread_by=None).drop(
            "signup_date"
        )
        return self.attach_pages(unpaid, self.pages, "cat1")

    def member_usage(
        self, views: DataFrame, periods: Periods
    ) -> tuple[DataFrame, Menus]:
        """Return unpaid members' materialized usage by user, month and page, along with the menus.

        Each row includes its label, top-level menu and feature vector positions. The log is scanned
        once. Without user skew, exit flagging, aggregation and the member join share one shuffle.
        """
        menus, heavy_users, population, _ = run_concurrently(
            self.spark,
            partial(Menus.of, self.pages),
            self.heavy_users,
            lambda: self.population,
            self.store_pages,
        )
        period_views = self._listed(views, periods)
        heavy_sessions = self.heavy_sessions()
        if not heavy_sessions:
            salted = with_salt(period_views, heavy_users)
            period_views = repartition_by_keys(
                salted, bucket_key(salted, ["user_id"]), self.log_rows()
            )
        usage = page_usage(period_views, heavy_sessions)
        unpaid = join_population(usage, population, spread_by=None).drop("signup_date")
        enriched = self.attach_pages(
            unpaid, menus.locate(self.pages), "cat1", *POSITIONS
        )
        return materialize(enriched, "usage"), menus

    def _listed(self, views: DataFrame, periods: Periods) -> DataFrame:
        period_views = assign_periods(self.likely_unpaid(views), periods)
        return merge_unlisted_pages(
            self.attach_pages(period_views, self.pages, "row_no")
        )

    def _heavy_keys(self, layout: LogLayout, key: str) -> HeavyKeys | None:
        return self._key_sizes(layout)[key].heavy_in(self.spark)

    def _key_sizes(self, layout: LogLayout) -> dict[str, KeySizes]:
        if layout not in self._sizes:
            self._sizes[layout] = self._stored_key_sizes(
                layout
            ) or self._sampled_key_sizes(layout)
        return self._sizes[layout]

    def _stored_key_sizes(self, layout: LogLayout) -> dict[str, KeySizes]:
        if not self._clean_dir:
            return {}
        path = join_path(self._clean_dir, layout.clean_table, KEY_SIZES_FILE)
        return {
            key: KeySizes(**stats)
            for key, stats in (read_json(self.spark, path) or {}).items()
        }

    def _sampled_key_sizes(self, layout: LogLayout) -> dict[str, KeySizes]:
        """Estimate key sizes by sampling the log's three key columns, without a cleaning pass."""
        if self._clean_dir:
            df = self._clean_views(layout)
        else:
            keys = self._log(layout).select(
                "party_id", layout.session_column, "page_cd"
            )
            df = keys.toDF("user_id", "session_id", "page_code")
        return dict(zip(VIEW_KEYS, sample_key_sizes(df, *VIEW_KEYS.values())))

    def _clean_views(self, layout: LogLayout) -> DataFrame:
        if not self._clean_dir:
            return clean_views(self._log(layout), layout)
        stored = self.spark.read.parquet(join_path(self._clean_dir, layout.clean_table))
        return self._in_months(stored)

    def _in_months(self, df: DataFrame) -> DataFrame:
        return df.filter(self.months.covers("month")) if self.months else df

    def _log(self, layout: LogLayout) -> DataFrame:
        return self._dated(layout.table, layout.month_format)

    def _dated(self, table: str, month_format: str = "%Y%m") -> DataFrame:
        df = self._needed_files(table)
        months = self.months
        return (
            df.filter(months.covers_text(DATE_COLUMN_BY_TABLE[table], month_format))
            if months
            else df
        )

    def _needed_files(self, table: str) -> DataFrame:
        if not (self._index and self.months and table in DATE_COLUMN_BY_TABLE):
            return self.raw(table)
        if table not in self._needed:
            self._needed[table] = self._index.dated_in(table, self.months)
        return self._needed[table]


def _get_month_index(
    spark: SparkSession, data_dir: str, months: MonthRange | None
) -> MonthIndex | None:
    """Return the month index, or None for a run over all months, which reads every file anyway."""
    if months is None:
        return None
    if index_dir := spark.conf.get(INDEX_DIR_KEY, None):
        return MonthIndex(spark, data_dir, index_dir)
    return MonthIndex.within(spark, data_dir)
