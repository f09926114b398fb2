"""Run progress: the block cursor and the window of final blocks a run reads.

The cursor is the last processed block. A run reads blocks ``cursor + 1`` to
``head - buffer`` inclusive; the buffer keeps blocks that may still be reorganised out
of the ledger. The window is computed once per run as plain integers; its bounds
become range filters that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.sources.schemas import CURSOR
from paytally.settings import DEFAULT_AS_OF


@dataclass(frozen=True)
class BlockWindow:
    from_block: int
    to_block: int

    @property
    def is_empty(self) -> bool:
        return self.from_block > self.to_block


def stored_cursor(block_cursor: DataFrame) -> tuple[int, _dt.datetime | None]:
    """(last processed block, updated_at) of a cursor table; (0, None) without a row."""
    row = (block_cursor.agg(F.max_by(F.struct("last_processed_block", "updated_at"), "last_processed_block")
                            .alias("c")).first())
    if row is None or row.c is None:
        return 0, None
    return int(row.c.last_processed_block), row.c.updated_at


def block_window(cursor: int, head: int, buffer: int) -> BlockWindow:
    """Blocks after the cursor up to the head minus the finality buffer; block 0 is never read."""
    return BlockWindow(cursor + 1, head - buffer)


def window_frame(spark: SparkSession, window: BlockWindow, cursor: int, head: int, buffer: int) -> DataFrame:
    """One row: from_block, to_block and is_empty (``cursor >= head - buffer``)."""
    return spark.createDataFrame([(window.from_block, window.to_block, cursor >= head - buffer)],
                                 "from_block bigint, to_block bigint, is_empty boolean")


def cursor_advance(spark: SparkSession, cursor: int, cursor_updated_at: _dt.datetime | None,
                   window: BlockWindow, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The cursor after a run: moved to the window's end (never back), stamped when it moved."""
    new = max(cursor, window.to_block) if not window.is_empty else cursor
    moved = new != cursor or cursor_updated_at is None
    return spark.createDataFrame([(new, as_of if moved else cursor_updated_at)], CURSOR)
