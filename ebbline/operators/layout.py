"""Define the names, types and order of the feature columns.

The layout is derived from the catalog rather than the views, so every month has the same schema.
Jobs compute features as one array per block; stored tables have one named column per element.
"""

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from ebbline.errors import DataCheckError
from ebbline.functions.vectors import position_in
from ebbline.operators.catalog import category_mentions
from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.skew import find_heavy_keys, lookup
from ebbline.operators.validation import collect_bounded

# Columns holding the 1-based vector positions of a page's top menu and submenu.
POSITIONS = ("position_d1", "position_d2")

# Member attributes that are ordinal-encoded for models, mapped to their code columns.
CODE_COLUMNS = {"gender": "gender_code", "push_enabled": "push_code"}


@dataclass(frozen=True)
class Menus:
    """The top menus and submenus of a catalog, each in order of first appearance."""

    top: Sequence[str]
    sub: Sequence[str]

    @classmethod
    def of(cls, pages: DataFrame) -> Self:
        """Collect the menus from a cleaned page catalog."""
        first_occurrences = category_mentions(pages).select(
            "depth", "first_row", "category"
        )
        rows = sorted(collect_bounded(first_occurrences, "menus in the page catalog"))
        return cls(
            *([row.category for row in rows if row.depth == depth] for depth in (1, 2))
        )

    def at(self, depth: int) -> Sequence[str]:
        """Return the top menus for depth 1 or the submenus for depth 2."""
        if depth not in (1, 2):
            raise ValueError(f"menus have depth 1 or 2, not {depth}")
        return self.top if depth == 1 else self.sub

    def beyond(self, other: Self) -> Self:
        """Return the menus that are not in ``other``."""
        return type(self)(
            *([m for m in self.at(d) if m not in other.at(d)] for d in (1, 2))
        )

    def followed_by(self, other: Self) -> Self:
        """Return the ordered union: these menus, then any found only in ``other``."""
        new_menus = other.beyond(self)
        return type(self)([*self.top, *new_menus.top], [*self.sub, *new_menus.sub])

    def locate(self, pages: DataFrame) -> DataFrame:
        """Add the ``POSITIONS`` of each page's menus; null where a page has no such menu."""
        positions = position_in(self.top, col("cat1")), position_in(
            self.sub, col("cat2")
        )
        return pages.withColumns(dict(zip(POSITIONS, positions)))


def column_slug(category: str) -> str:
    """Convert a category name to a slug that is safe in column names.

    Spark and most warehouses treat column names as case-insensitive and restrict punctuation. If
    normalization is lossy, a hash of the original name is appended. This prevents collisions and
    keeps each slug stable when other categories are added or removed.
    """
    normalized = unicodedata.normalize("NFC", category).upper().casefold()
    words = re.findall(r"[^\W_]+", normalized)
    slug = "_".join(words)
    if words and " ".join(words) == category:
        return slug
    return f"{slug}__{hashlib.sha256(category.encode()).hexdigest()[:8]}"


@dataclass(frozen=True)
class FeatureBlock:
    """One metric across all categories at one depth. ``column`` names its array column."""

    column: str
    metric: str
    depth: int
    dtype: str
    categories: Sequence[str]

    @property
    def prefix(self) -> str:
        """The column name prefix shared by all categories in the block."""
        return f"{self.metric}_d{self.depth}_"

    @property
    def names(self) -> list[str]:
        """The block's column names in a stored table, such as ``dwell_d1_home``."""
        return [self.prefix + column_slug(name) for name in self.categories]


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]


@dataclass(frozen=True)
class FeatureLayout:
    """Ordered feature blocks, with conversions between arrays and named columns."""

    blocks: Sequence[FeatureBlock]

    @classmethod
    def for_matrix(cls, menus: Menus, depth: int) -> Self:
        """Build the layout of the user-month matrix at the given depth."""
        types = {"visited": "int", "exit_share": "double", "dwell": "double"}
        return cls(
            [FeatureBlock(m, m, depth, t, menus.at(depth)) for m, t in types.items()]
        )

    @classmethod
    def for_sessions(cls, menus: Menus) -> Self:
        """Build the session dataset layout: views and dwell at both depths, then the exit menu."""
        return cls(
            [
                FeatureBlock("views_d1", "views", 1, "bigint", menus.top),
                FeatureBlock("views_d2", "views", 2, "bigint", menus.sub),
                FeatureBlock("dwell_d1", "dwell", 1, "double", menus.top),
                FeatureBlock("dwell_d2", "dwell", 2, "double", menus.sub),
                FeatureBlock("exit_d1", "exit", 1, "int", menus.top),
            ]
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> Self:
        """Deserialize a layout from its ``dataclasses.asdict`` representation."""
        return cls([FeatureBlock(**block) for block in data["blocks"]])

    @property
    def types(self) -> dict[str, str]:
        """The data type of every feature column, in column order."""
        return {name: block.dtype for block in self.blocks for name in block.names}

    def describe(self) -> list[dict[str, str | int]]:
        """Return metadata for each feature column, in order, to store with a table or model."""
        return [
            {
                "column": name,
                "metric": block.metric,
                "depth": block.depth,
                "category": category,
            }
            for block in self.blocks
            for name, category in zip(block.names, block.categories)
        ]

    def widen(self, df: DataFrame) -> DataFrame:
        """Expand the arrays into one column per feature, placed after all other columns."""
        array_cols = {block.column for block in self.blocks}
        feature_exprs = [
            f"{block.column}[{index}] AS {name}"
            for block in self.blocks
            for index, name in enumerate(_quote_identifiers(block.names))
        ]
        return df.selectExpr(
            *_quote_identifiers(c for c in df.columns if c not in array_cols),
            *feature_exprs,
        )

    def pack(self, wide_df: DataFrame) -> DataFrame:
        """Pack feature columns into arrays, reversing ``widen``. Null blocks become null arrays."""
        array_exprs = []
        for block in self.blocks:
            names = _quote_identifiers(block.names) or ["NULL"]
            array_expr = f"IF({names[0]} IS NULL, NULL, array({', '.join(names)}))"
            array_exprs.append(
                f"CAST({array_expr} AS array<{block.dtype}>) AS {block.column}"
            )
        types = self.types
        return wide_df.selectExpr(
            *_quote_identifiers(c for c in wide_df.columns if c not in types),
            *array_exprs,
        )

    def align(
        self, wide_df: DataFrame, missing_months: Mapping[str, Sequence[date]]
    ) -> DataFrame:
        """Put the features last in layout order, zero-filling each in its ``missing_months``."""
        types = self.types
        existing_cols = set(wide_df.columns)
        feature_exprs = []
        for name, quoted in zip(types, _quote_identifiers(types)):
            value = quoted if name in existing_cols else "0"
            if name in existing_cols and missing_months.get(name):
                months = ", ".join(f"DATE '{month}'" for month in missing_months[name])
                value = f"IF(month IN ({months}), 0, {quoted})"
            feature_exprs.append(f"CAST({value} AS {types[name]}) AS {quoted}")
        return wide_df.selectExpr(
            *_quote_identifiers(c for c in wide_df.columns if c not in types),
            *feature_exprs,
        )

    def adopt(self, wide_df: DataFrame) -> DataFrame:
        """Migrate rows stored with a different set of menus to this layout.

        New features default to 0, or to null where their whole block is null. Raises
        ``DataCheckError`` if a stored feature is not in the layout, since it would be dropped.
        """
        prefixes = tuple(block.prefix for block in self.blocks)
        feature_exprs = []
        if (
            unknown_cols := {c for c in wide_df.columns if c.startswith(prefixes)}
            - self.types.keys()
        ):
            raise DataCheckError(
                f"the layout has no place for the stored {sorted(unknown_cols)}"
            )
        for block in self.blocks:
            stored_cols = _quote_identifiers(
                name for name in wide_df.columns if name.startswith(block.prefix)
            )
            default = f"CAST(IF({(*stored_cols, 'NULL')[0]} IS NULL, NULL, 0) AS {block.dtype})"
            feature_exprs += [
                name if name in stored_cols else f"{default} AS {name}"
                for name in _quote_identifiers(block.names)
            ]
        return wide_df.selectExpr(
            *_quote_identifiers(
                c for c in wide_df.columns if not c.startswith(prefixes)
            ),
            *feature_exprs,
        )

    def lengthen(self, wide_df: DataFrame) -> DataFrame:
        """Unpivot to one row per input row and ``category``, with one column per block.

        Categories with missing columns are skipped. All blocks must cover the same categories, as
        they do in the user-month matrix.
        """
        existing_cols = set(wide_df.columns)
        types = self.types
        category_cols = zip(
            self.blocks[0].categories, *(block.names for block in self.blocks)
        )
        schema = ", ".join(
            ["category string", *(f"{b.column} {b.dtype}" for b in self.blocks)]
        )
        structs = [
            struct(lit(category), *names).cast(f"struct<{schema}>")
            for category, *names in category_cols
            if existing_cols.issuperset(names)
        ]
        id_cols = _quote_identifiers(
            name for name in wide_df.columns if name not in types
        )
        return wide_df.select(
            *id_cols, inline(array(*structs).cast(f"array<struct<{schema}>>"))
        )


def attribute_values(df: DataFrame) -> DataFrame:
    """Return the distinct non-null (``attribute``, ``value``) pairs of the attributes to encode."""
    return df.unpivot([], list(CODE_COLUMNS), "attribute", "value").dropna().distinct()


def fit_codes(values: DataFrame, is_small: bool = False) -> DataFrame:
    """Assign each value a 0-based ``code`` within its attribute, in code point order.

    The values are unvalidated text from a growing table, so their cardinality is unbounded. Set
    ``is_small`` to skip skew detection only if the cardinality has been measured and is low.
    """
    heavy_keys = None if is_small else find_heavy_keys(values, ["attribute"])
    ranked = (
        SkewAwareWindow.split(values, ["attribute"], ["value"], heavy_keys)
        .with_position("code")
        .rows()
    )
    return ranked.withColumn("code", (col("code") - 1).cast("int"))


def encode_ordinal(
    df: DataFrame, codes: DataFrame, spread_by: str, is_small: bool | None = None
) -> DataFrame:
    """Ordinal-encode each attribute in ``CODE_COLUMNS``, using -1 for null or unknown values."""
    for attribute, column in CODE_COLUMNS.items():
        attribute_codes = codes.filter(col("attribute") == attribute).select(
            col("value").alias(attribute), "code"
        )
        encoded = lookup(
            df, attribute_codes, [attribute], spread_by=spread_by, is_small=is_small
        )
        df = encoded.select(*_quote_identifiers(df.columns), "code")
        df = df.withColumn(column, coalesce("code", lit(-1))).drop("code")
    return df
