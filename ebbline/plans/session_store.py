"""The persisted session dataset, extended incrementally with months, menus and attribute values.

Each month partition is self-describing: feature columns are named after their menus, and each
ordinal code is stored with its raw value. The layout metadata (legend) under ``layouts`` describes
the whole dataset. It is invalidated before any partition changes and published once all are
consistent, so an interrupted run never leaves a partition with mismatched metadata, and the next
run completes the update.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, struct
from pyspark.sql.types import StructType

from ebbline.concurrency import run_concurrently
from ebbline.errors import DataCheckError
from ebbline.functions.months import is_in_months
from ebbline.operators.catalog import drop_widget_pages
from ebbline.operators.layout import (
    CODE_COLUMNS,
    FeatureLayout,
    Menus,
    attribute_values,
    encode_ordinal,
    fit_codes,
)
from ebbline.operators.sessions import (
    drop_uncategorised_sessions,
    decode_exit_category,
    attach_day_columns,
)
from ebbline.operators.skew import store_dimension
from ebbline.operators.validation import build_month_filter, collect_months
from ebbline.operators.views import RECUT
from ebbline.plans import session_tables as tables
from ebbline.plans.inputs import AppData
from ebbline.sources.monthly import (
    group_months_by_columns,
    read_selected_months,
    list_stored_months,
    union_months,
)
from ebbline.sources.outputs import OutputFolder, write_partitions_separately
from ebbline.sources.staging import recover, replacing, replacing_partitions

DATASET_TABLE = "session_dataset"

_LAYOUT_PATH = f"layouts/{DATASET_TABLE}"
_CODES_PATH = f"layouts/{DATASET_TABLE}_codes"
_NO_MENUS = Menus([], [])


class SessionStore:
    """Reads and writes the session dataset in an output folder."""

    def __init__(self, out: OutputFolder):
        self.out = out
        self.folder = out.path(DATASET_TABLE)

    @property
    def is_settled(self) -> bool:
        """Whether the last run that modified the store completed."""
        return "features" in (self.out.load(_LAYOUT_PATH) or {})

    def read(self) -> DataFrame:
        """Read all sessions, with features packed into arrays and the exit category decoded."""
        if not self.is_settled:
            raise DataCheckError(
                f"a run on {self.folder} has not finished; start it again"
            )
        metadata = self.out.load(_LAYOUT_PATH)
        menus = Menus(**metadata["menus"])
        stored_df = self.out.read(
            DATASET_TABLE, StructType.fromJson(metadata["schema"])
        )
        return decode_exit_category(
            FeatureLayout.for_sessions(menus).pack(stored_df), menus
        ).drop(*CODE_COLUMNS)

    def replace(self, data: AppData) -> None:
        """Overwrite the dataset. The old version stays readable until the new one is validated."""
        menus, sessions, days = self._describe(data, _NO_MENUS)
        values, can_broadcast = store_dimension(attribute_values(days), "values")
        codes = fit_codes(values, can_broadcast)
        enriched_df = attach_day_columns(
            sessions, tables.encode_day_attributes(days, codes, can_broadcast)
        )
        dataset = tables.build_wide_dataset(enriched_df, menus)
        with replacing(data.spark, self.folder) as staging_path:
            dataset.write.partitionBy("month").parquet(staging_path)
            tables.check_session_count(
                days, data.spark.read.schema("dt date").parquet(staging_path)
            )
            self._withdraw_legend(menus.followed_by(self._known_menus()))
        self.out.write_table(_CODES_PATH, codes)
        self._publish_legend(menus, dataset)

    def extend(
        self,
        data: AppData,
        batches: Sequence[Sequence[date]],
        pending_months: Sequence[date],
        on_stored: Callable[[Sequence[date], Menus], None],
        deferred_data: AppData | None = None,
    ) -> None:
        """Write a subset of ``pending_months`` in batches, and migrate existing months to match.

        Existing partitions are backfilled with 0 for new menus and re-encoded without reading the
        log. Menus removed from the catalog are retained after the current ones. Codes are fitted on
        the values of all pending months, so a partial run causes no re-encoding later.
        ``deferred_data`` is the input for pending months that ``data`` does not cover; its log is
        read only if its members have unseen attribute values.
        """
        recover(data.spark, self.folder)
        known_menus = self._known_menus()
        menus, sessions, days = self._describe(data, known_menus)
        schema_groups = self._groups_of_months(other_than=pending_months)
        values, can_broadcast = _merge_attribute_values(
            schema_groups, days.filter(is_in_months(pending_months))
        )
        if deferred_data and _has_unseen_values(
            deferred_data.member_attributes, values
        ):
            all_days = union_months(
                [days, self._describe(deferred_data, known_menus)[-1]]
            )
            values, can_broadcast = _merge_attribute_values(
                schema_groups, all_days.filter(is_in_months(pending_months))
            )
        self._report_news(
            menus.beyond(known_menus), values.filter("is_new").drop("is_new")
        )

        self._withdraw_legend(menus)
        codes = self.out.write_table(
            _CODES_PATH, fit_codes(values.drop("is_new"), can_broadcast)
        )
        for group_df in schema_groups:
            self._refit(group_df, FeatureLayout.for_sessions(menus), codes)
        enriched_df = attach_day_columns(
            sessions, tables.encode_day_attributes(days, codes, can_broadcast)
        )
        dataset = tables.build_wide_dataset(enriched_df, menus)
        for months in batches:
            batch_filter = is_in_months(months)
            stored_df = self.out.write_months(
                DATASET_TABLE, dataset.filter(batch_filter), months
            )
            tables.check_session_count(
                days.filter(batch_filter), stored_df.filter(batch_filter)
            )
            on_stored(months, menus)
        if (
            len(
                self._groups_of_months(
                    other_than=set(pending_months).difference(*batches)
                )
            )
            > 1
        ):
            raise DataCheckError(
                f"the months of {self.folder} still differ in their columns"
            )
        self._publish_legend(menus, dataset)

    @staticmethod
    def _describe(
        data: AppData, known_menus: Menus
    ) -> tuple[Menus, DataFrame, DataFrame]:
        data.check(*tables.DATASET_INPUTS)
        menus, *_ = run_concurrently(
            data.spark,
            partial(Menus.of, drop_widget_pages(data.pages)),
            partial(data.heavy_users, RECUT),
            data.store_pages,
        )
        menus = menus.followed_by(known_menus)
        # The member query plans are large, so build them while the log is being read.
        profiles, _ = run_concurrently(
            data.spark,
            partial(tables.profile_sessions, data, menus),
            lambda: (data.labelled_states, data.members, data.counted_missions),
        )
        sessions = drop_uncategorised_sessions(profiles)
        return menus, sessions, tables.build_day_features(data, sessions)

    def _known_menus(self) -> Menus:
        metadata = self.out.load(_LAYOUT_PATH)
        return Menus(**metadata["menus"]) if metadata else _NO_MENUS

    def _groups_of_months(self, other_than: Collection[date]) -> list[DataFrame]:
        """Read the stored months not in ``other_than``, as one DataFrame per set of columns."""
        spark = self.out.spark
        months = [
            month
            for month in list_stored_months(spark, self.folder)
            if month not in other_than
        ]
        schema_groups = group_months_by_columns(spark, self.folder, months).values()
        return [
            read_selected_months(spark, self.folder, group) for group in schema_groups
        ]

    def _refit(
        self, stored_df: DataFrame, layout: FeatureLayout, codes: DataFrame
    ) -> None:
        """Rewrite the partitions of one schema group that have missing features or stale codes."""
        if (
            layout.adopt(stored_df).drop("month").columns
            == stored_df.drop("month").columns
        ):
            code_struct = struct(*CODE_COLUMNS.values())
            existing_codes = stored_df.select(
                "month", *CODE_COLUMNS, code_struct.alias("old")
            ).distinct()
            stale_df = encode_ordinal(existing_codes, codes, "old").filter(
                code_struct != col("old")
            )
            stored_df = stored_df.filter(build_month_filter(stale_df))
        if row_count := stored_df.count():
            months = collect_months(stored_df)
            migrated_df = layout.adopt(encode_ordinal(stored_df, codes, "session_id"))
            with replacing_partitions(self.out.spark, self.folder) as staging_path:
                write_partitions_separately(migrated_df, staging_path, "month", months)
            month_filter = col("month").cast("string").isin(months)
            if (
                self.out.read(DATASET_TABLE, migrated_df.schema)
                .filter(month_filter)
                .count()
                != row_count
            ):
                raise DataCheckError(
                    f"the months of {self.folder} did not keep their rows"
                )

    def _report_news(self, new_menus: Menus, new_values: DataFrame) -> None:
        report_df = self.out.write_table(
            f"reports/{DATASET_TABLE}_new_values", new_values
        )
        self.out.report(
            DATASET_TABLE,
            {"new_menus": asdict(new_menus), "new_values": report_df.count()},
        )

    def _withdraw_legend(self, menus: Menus) -> None:
        self.out.save(_LAYOUT_PATH, {"menus": asdict(menus)})

    def _publish_legend(self, menus: Menus, dataset: DataFrame) -> None:
        features = FeatureLayout.for_sessions(menus).describe()
        schema = dataset.schema.jsonValue()
        self.out.save(
            _LAYOUT_PATH,
            {"menus": asdict(menus), "features": features, "schema": schema},
        )


def _has_unseen_values(df: DataFrame, known_values: DataFrame) -> bool:
    return (
        not attribute_values(df)
        .join(known_values, ["attribute", "value"], "left_anti")
        .isEmpty()
    )


def _merge_attribute_values(
    stored_dfs: Sequence[DataFrame], incoming_df: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the distinct attribute values and whether they are small enough to broadcast.

    ``is_new`` flags values that occur only in ``incoming_df``.
    """
    flagged_dfs = [
        attribute_values(df).withColumn("is_new", lit(False)) for df in stored_dfs
    ]
    flagged_dfs.append(attribute_values(incoming_df).withColumn("is_new", lit(True)))
    grouped_values = union_months(flagged_dfs).groupBy("attribute", "value")
    return store_dimension(
        grouped_values.agg(bool_and("is_new").alias("is_new")), "values"
    )
