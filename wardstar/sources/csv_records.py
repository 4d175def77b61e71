"""Split CSV files of any size into numbered records in parallel, handling line breaks in quoted fields.

Spark splits a file into blocks of lines, and a task cannot know whether its block starts inside quotes. Each task
therefore tracks the quote state for both cases, and a scan over one row per block resolves which one applies.
Only lines that belong to multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.errors import UnreadableFileError
from wardstar.functions.csv_text import has_unclosed_quote
from wardstar.sources.scratch import materialize, materialize_text
from wardstar.sources.shipping import ship_library

# A record must fit in one row. Anything larger indicates an unbalanced quote, so the file is rejected.
MAX_RECORD_BYTES = 256 << 20

_BLOCK_KEY = ["source_file", "block"]
_QUOTE_STATE_SCHEMA = (
    "struct<ended: long, ends: boolean, continues: boolean, open: boolean>"
)


class _QuoteTracker:
    """Tracks quote state across the lines of one block, given an initial state."""

    def __init__(self, is_open: bool):
        self._open, self._ended = is_open, 0

    def advance(self, lines: pa.RecordBatch) -> pa.Array:
        """Return, per line, how many records `ended` before it and if it `ends`, `continues` or leaves one `open`."""
        opens, keeps_open, blank = (
            np.asarray(lines[name]) for name in ("opens", "keeps_open", "blank")
        )
        # A line resets the state if both initial states give the same result; otherwise it keeps or toggles it.
        toggle_counts = np.cumsum(np.concatenate([[0, self._open], opens]))
        last_reset = np.maximum.accumulate(
            np.where(opens == keeps_open, np.arange(1, len(lines) + 1), 0)
        )
        open_after = (toggle_counts[2:] - toggle_counts[last_reset]) % 2 == 1
        continues = np.append(self._open, open_after[:-1])
        ends_record = ~open_after & ~blank
        record_counts = self._ended + np.cumsum(ends_record)
        self._open, self._ended = open_after[-1], record_counts[-1]
        fields = {
            "ended": record_counts - ends_record,
            "ends": ends_record,
            "continues": continues,
            "open": open_after,
        }
        return pa.record_batch(fields).to_struct_array()


def _scan_block_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_block, trackers = None, {}
    for batch in batches:
        keys = np.stack(
            [batch["source_file"].dictionary_encode().indices, batch["block"]]
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1), len(batch)]
        ):
            lines = batch[start:stop]
            if (block := lines.select(_BLOCK_KEY)[:1].to_pylist()) != current_block:
                current_block, trackers = block, {
                    "if_outside": _QuoteTracker(False),
                    "if_inside": _QuoteTracker(True),
                }
            passthrough = {
                name: lines[name] for name in (*_BLOCK_KEY, "line_no", "line")
            }
            yield pa.record_batch(
                passthrough
                | {name: tracker.advance(lines) for name, tracker in trackers.items()}
            )


def _with_quote_states(text_df: DataFrame) -> DataFrame:
    """Add both candidate quote states and materialize, since Spark may split the files differently on a re-read."""
    ship_library(text_df.sparkSession)
    line = F.col("value")
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        line.cast("binary").alias("line"),
        has_unclosed_quote(line).alias("opens"),
        (~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))).alias(
            "keeps_open"
        ),
        line.isin("", "\r").alias("blank"),
    )
    schema = f"source_file string, block long, line_no long, line binary, if_outside {_QUOTE_STATE_SCHEMA}, if_inside {_QUOTE_STATE_SCHEMA}"
    return materialize_text(lines_df.mapInArrow(_scan_block_quotes, schema))


def _resolve_quote_state() -> Column:
    return F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )


def _block_starts(lines_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (`begins_inside`) and record offset (`records_before`)."""
    file_window = Window.partitionBy("source_file").orderBy("block")
    opens = F.col("if_outside.open")
    reset_window = Window.partitionBy("source_file", "settled").orderBy("block")
    num_records = _resolve_quote_state()["ended"] + _resolve_quote_state()["ends"].cast(
        "long"
    )
    return (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(
            *(
                F.max_by(state_column, "line_no").alias(state_column)
                for state_column in ("if_outside", "if_inside")
            )
        )
        .withColumn(
            "settled", F.count_if(opens == F.col("if_inside.open")).over(file_window)
        )
        .withColumn("ends_inside", F.count_if(opens).over(reset_window) % 2 == 1)
        .withColumn(
            "begins_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .select(
            *_BLOCK_KEY,
            "begins_inside",
            (F.sum(num_records).over(file_window) - num_records).alias(
                "records_before"
            ),
        )
    )


def _concat_record_parts(parts_df: DataFrame, max_bytes: int) -> DataFrame:
    by_record = parts_df.groupBy("source_file", "record_no")
    sizes_df = by_record.agg(F.sum(F.octet_length("line") + 1).alias("size"))
    if (
        oversized := sizes_df.filter(F.col("size") > max_bytes)
        .orderBy("source_file", "record_no")
        .first()
    ):
        raise UnreadableFileError(
            f"record {oversized.record_no} of {oversized.source_file} has {oversized.size} bytes in quotes"
        )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("block", "line_no", "line", "open"))
    )
    return by_record.agg(
        F.array_join(sorted_parts["line"], "\n").alias("line"),
        F.bool_and("open").alias("open"),
    )


def split_into_records(
    text_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Assemble CSV records from lines read by Spark's text source with LF as the line separator.

    Returns `source_file`, a zero-based `record_no`, `record_text` and `unclosed`, which is true if a quote is still
    open at the end of the file. The records match those from `csv_text.split_records` on a file's full text.
    """
    states_df = _with_quote_states(text_df)
    lines_df = (
        states_df.join(materialize(_block_starts(states_df)), _BLOCK_KEY)
        .withColumn("case", _resolve_quote_state())
        .select(
            *_BLOCK_KEY,
            "line_no",
            F.col("line").cast("string"),
            "records_before",
            "case.*",
        )
        .withColumn("record_no", F.col("records_before") + F.col("ended"))
    )
    multiline_df = _concat_record_parts(
        materialize_text(lines_df.filter(F.col("continues") | F.col("open"))),
        max_record_bytes,
    )
    records = (
        lines_df.filter(F.col("ends") & ~F.col("continues"))
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    line = F.col("line")
    record_text = F.when(
        line.endswith("\r") & ~F.col("open"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return records.select(
        "source_file",
        "record_no",
        record_text.alias("record_text"),
        F.col("open").alias("unclosed"),
    )
