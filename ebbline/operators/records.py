"""Parallel reassembly of multiline CSV records with line breaks in quoted fields.

Whether a line starts inside a quoted field depends on all preceding lines. Each line preserves,
toggles or resets that state: a line that cannot continue an open field always starts a new record.
The state before a line is therefore the state at the last reset, flipped once per toggle since.
Both are computed with cumulative windows carried across the slices of a large file.

Unlike quote counting, this recovers from a stray quote, which corrupts only its own line rather
than the rest of the file. Only lines containing a quote enter the windows, without their text.

A reset also makes all preceding lines irrelevant, so most records are reassembled within their
input batch. Only lines that cannot be resolved within a batch are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    left,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ebbline.functions.csv_text import has_unclosed_quote, is_complete_record
from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.skew import lookup, store_dimension
from ebbline.settings import MAX_RECORD_LINES
from ebbline.sources.workspace import materialize

_LINE_KEY = ["file_name", "line_no"]


def join_quoted_lines(lines: DataFrame, max_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Return one row per CSV record with its ``file_name``, first ``line_no`` and full ``line_text``.

    Lines are LF-delimited. A CR before the LF is preserved inside a field and stripped at the end
    of a record. A quote not properly closed within ``max_lines`` is treated as stray: its line and
    the following lines stay unmerged and are validated individually.
    """
    fragments = materialize(
        _join_in_batches(_with_quote_states(lines), max_lines), "record-pieces"
    )
    records, unresolved = fragments.select(*_LINE_KEY, "line_text"), fragments.filter(
        "is_loose"
    )
    quoted_lines = unresolved.filter(col("line_text").contains('"'))
    quote_states = materialize(
        quoted_lines.select(*_LINE_KEY, "opens", "resumes"), "quoted-lines"
    )
    if not quote_states.filter("opens = 1").isEmpty():
        line_mapping, is_small = store_dimension(
            _record_parts(quote_states, max_lines), "record-parts"
        )
        standalone, lines_to_merge = (
            lookup(df, line_mapping, _LINE_KEY, how, spread_by=None, is_small=is_small)
            for df, how in ((records, "left_anti"), (unresolved, "inner"))
        )
        sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))[
            "line_text"
        ]
        text = array_join(sorted_lines, "\n").alias("line_text")
        merged = lines_to_merge.groupBy("file_name", "first_line").agg(text)
        records = standalone.union(materialize(merged, "cut-records"))
    return records.withColumn("line_text", _strip_trailing_cr(col("line_text")))


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add 0/1 flags for whether each line ends inside a quoted field.

    ``opens`` assumes the line starts outside a quoted field. ``resumes`` assumes it starts inside
    one, and is null if the line is not a valid continuation.
    """
    text = _strip_trailing_cr(col("line_text"))
    has_no_quotes = ~col("line_text").contains('"')
    prefixed = concat(lit('"'), text)
    opens = when(has_no_quotes, 0).otherwise(has_unclosed_quote(text).cast("int"))
    resumes = when(has_no_quotes | has_unclosed_quote(prefixed), 1).when(
        is_complete_record(prefixed), 0
    )
    return lines.select(
        *_LINE_KEY, "line_text", opens.alias("opens"), resumes.alias("resumes")
    )


def _join_in_batches(lines: DataFrame, max_lines: int) -> DataFrame:
    """Reassemble records between known record boundaries in each batch's runs of consecutive lines.

    Unresolved lines pass through unchanged, flagged ``is_loose``. The input need not be sorted.
    """

    def last_true_index(mask: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), -1))

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        file_names = batch["file_name"]
        texts = batch["line_text"]
        indices = np.arange(len(batch))
        opens, resumes = (
            batch[name].fill_null(-1).to_numpy() for name in ("opens", "resumes")
        )
        same_file = pc.equal(file_names[1:], file_names[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_breaks = ~same_file | (np.diff(batch["line_no"].to_numpy()) != 1)
        run_start = last_true_index(np.r_[True, run_breaks])

        state_if_inside = np.where(resumes < 0, opens, resumes)
        toggles = np.cumsum(opens > state_if_inside)
        last_reset = last_true_index(opens == state_if_inside)
        ends_in_quotes = (opens[last_reset] + toggles - toggles[last_reset]) % 2 == 1
        is_boundary = (last_reset >= run_start) & ~ends_in_quotes
        after_boundary = np.r_[-1, last_true_index(is_boundary)[:-1]] >= run_start
        before_boundary = (
            last_true_index(is_boundary[::-1])
            >= last_true_index(np.r_[True, run_breaks[::-1]])
        )[::-1]
        is_resolved = after_boundary & before_boundary

        is_continuation = is_resolved & np.roll(ends_in_quotes, 1) & (resumes >= 0)
        record_start = last_true_index(~is_continuation)
        valid_starts = record_start[
            is_continuation & (resumes == 0) & (indices - record_start < max_lines)
        ]
        offsets = np.flatnonzero(
            ~(is_continuation & np.isin(record_start, valid_starts))
        )
        record_lines = pa.ListArray.from_arrays(
            np.r_[offsets, len(batch)].astype("int32"), texts
        )
        merged_text = pc.binary_join(record_lines, pa.scalar("\n", texts.type))
        records = (
            batch.drop_columns("line_text")
            .take(offsets)
            .append_column("line_text", merged_text)
        )
        return records.append_column("is_loose", pa.array(~is_resolved[offsets]))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (process_batch(batch) for batch in batches if len(batch))

    template_df = lines.select(
        *_LINE_KEY, "opens", "resumes", "line_text", lit(True).alias("is_loose")
    )
    return lines.mapInArrow(process_batches, template_df.schema.toNullable())


def _record_parts(quote_states: DataFrame, max_lines: int) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``."""
    opens, resumes, toggles, line_no = map(
        col, ("opens", "resumes", "swaps", "line_no")
    )
    state_if_inside = coalesce(resumes, opens)
    toggle = (opens > state_if_inside).cast("int")
    starts_in_quotes = pmod(zeroifnull("settled") + toggles - toggle, 2) == 1
    is_continuation = starts_in_quotes & resumes.isNotNull()
    window = (
        SkewAwareWindow.of(quote_states, ["file_name"], ["line_no"])
        .with_running_total(toggle, "swaps")
        .with_previous(when(opens == state_if_inside, opens - toggles), "settled")
        .with_previous(when(~is_continuation & (opens == 1), line_no), "first_line")
    )
    is_last_line = (
        is_continuation & (resumes == 0) & (line_no - col("first_line") < max_lines)
    )
    record_lines = explode(sequence("first_line", line_no)).alias("line_no")
    return (
        window.rows()
        .filter(is_last_line)
        .select("file_name", record_lines, "first_line")
    )
