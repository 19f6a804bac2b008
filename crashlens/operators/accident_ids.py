"""Rebuilding the accident key from feed order.

The export has no accident key: an accident is a run of consecutive rows, in
``(feed_file, row_no)`` order, that starts at a row with ``party_seq = 1``.  The id
of a row is the number of such start rows at or before it, so rows before the
first start get 0, a NULL ``party_seq`` continues the current accident, and a run
may cross from one file into the next.

A single running sum over the whole feed would put every row in one task.
Instead positions are cut into blocks of ``block_rows`` consecutive rows of one
file, and blocks into superblocks of 2^``SUPERBLOCK_BITS`` blocks:

1. count the start rows of each block (a partial aggregate on three columns);
2. turn those counts into offsets: a running sum over the blocks of each
   superblock, a running sum over the superblocks of each file, and a running
   sum over the per-file totals.  Every window runs over a bounded group - at
   most 2^``SUPERBLOCK_BITS`` blocks, or one row per 2^27 feed rows of a file,
   or one row per file;
3. number the rows inside each block with a window partitioned by block and add
   the block's offset.

Step 3 is the only exchange of the wide rows: one hash shuffle on the block key,
which the offset join reuses.  A block holds at most ``block_rows`` rows
(positions are unique), so a hot file cannot overload one task.  The result does
not depend on how the input is split into files or tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 15
SUPERBLOCK_BITS = 12

_FILE = "_feed_file"
_BLOCK = "_block"
_POS = "_pos"


def _is_start(party_seq: str = "party_seq"):
    return F.when(F.col(party_seq) == 1, 1).otherwise(0)


def _mark(flag: str):
    """Position and flag of a start row in one number; the largest up to a row is its own accident's."""
    return F.when(F.col("party_seq") == 1, F.col(_POS) * 2 + F.coalesce(F.col(flag), F.lit(False)).cast("int"))


def _with_block(feed: DataFrame, file_col: str, pos_col: str, block_rows: int) -> DataFrame:
    """``feed`` with its file and block, neither of them null.

    Joins add no null filters for such keys, so all offset levels read one and the same
    aggregate of the feed, which Spark then computes once.
    """
    block = F.floor(F.col(pos_col) / F.lit(float(block_rows))).cast("long")
    return (
        feed.withColumn(_FILE, F.coalesce(F.col(file_col), F.lit("")))
        .withColumn(_POS, F.col(pos_col))
        .withColumn(_BLOCK, F.coalesce(block, F.lit(0).cast("long")))
    )


def block_offsets(
    feed: DataFrame,
    file_col: str = "feed_file",
    pos_col: str = "row_no",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    base: int = 0,
    flag: str | None = None,
) -> DataFrame:
    """Start rows before each block, in feed order: (_feed_file, _block, _offset).

    With ``flag`` also ``_flag_before``: the flag of the last start row before the block.
    """
    marks = [F.max(_mark(flag)).alias("_mark")] if flag else []
    blocks = (
        _with_block(feed.select(file_col, pos_col, "party_seq", *filter(None, [flag])), file_col, pos_col, block_rows)
        .groupBy(_FILE, _BLOCK)
        .agg(F.sum(_is_start()).alias("_starts"), *marks)
        .withColumn("_super", F.shiftright(_BLOCK, SUPERBLOCK_BITS))
    )
    earlier_in_super = (
        Window.partitionBy(_FILE, "_super").orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn("_before_in_super", F.coalesce(F.sum("_starts").over(earlier_in_super), F.lit(0)))

    marked = [F.max("_mark").alias("_mark")] if flag else []
    supers = blocks.groupBy(_FILE, "_super").agg(F.sum("_starts").alias("_super_starts"), *marked)
    earlier_in_file = Window.partitionBy(_FILE).orderBy("_super").rowsBetween(Window.unboundedPreceding, -1)
    supers = supers.withColumn("_before_in_file", F.coalesce(F.sum("_super_starts").over(earlier_in_file), F.lit(0)))

    # One row per feed file: the only unpartitioned window, over file totals.
    files = supers.groupBy(_FILE).agg(F.sum("_super_starts").alias("_file_starts"), *marked)
    earlier_files = Window.orderBy(_FILE).rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_before_file", F.coalesce(F.sum("_file_starts").over(earlier_files), F.lit(0)))

    outer, inner = [], []
    if flag:
        files = files.withColumn("_file_mark", F.last("_mark", ignorenulls=True).over(earlier_files)).drop("_mark")
        supers = supers.withColumn("_mark", F.max("_mark").over(earlier_in_file))
        blocks = blocks.withColumn("_mark", F.max("_mark").over(earlier_in_super))
        outer = [F.coalesce("_mark", "_file_mark").alias("_super_mark")]
        inner = [(F.coalesce("_mark", "_super_mark") % 2 == 1).alias("_flag_before")]
    super_offsets = supers.join(files, _FILE).select(
        _FILE, "_super", (F.col("_before_file") + F.col("_before_in_file")).alias("_super_offset"), *outer
    )
    return blocks.join(super_offsets, [_FILE, "_super"]).select(
        _FILE,
        _BLOCK,
        (F.col("_super_offset") + F.col("_before_in_super") + F.lit(base)).cast("long").alias("_offset"),
        *inner,
    )


def assign_accident_id(
    feed: DataFrame,
    file_col: str = "feed_file",
    pos_col: str = "row_no",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    base: int = 0,
    flag: str | None = None,
) -> DataFrame:
    """Every feed row with ``accident_id`` added; no row dropped or repeated.

    ``base`` is the number of accidents already numbered before this feed (used
    when files are ingested incrementally).  ``flag`` names a boolean column whose value
    on an accident's start row is carried along to all its rows; without one it is false.
    """
    offsets = block_offsets(feed, file_col, pos_col, block_rows, base, flag)
    in_block = Window.partitionBy(_FILE, _BLOCK).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    numbered = _with_block(feed, file_col, pos_col, block_rows).withColumn(
        "_in_block", F.sum(_is_start()).over(in_block)
    )
    if flag:
        numbered = numbered.withColumn("_in_block_mark", F.max(_mark(flag)).over(in_block))
        carried = F.coalesce(F.col("_in_block_mark") % 2 == 1, F.col("_flag_before"), F.lit(False))
        return (
            numbered.join(offsets, [_FILE, _BLOCK])
            .withColumn("accident_id", (F.col("_offset") + F.col("_in_block")).cast("long"))
            .withColumn(flag, carried)
            .drop(_FILE, _BLOCK, _POS, "_offset", "_in_block", "_in_block_mark", "_flag_before")
        )
    return (
        numbered.join(offsets, [_FILE, _BLOCK])
        .withColumn("accident_id", (F.col("_offset") + F.col("_in_block")).cast("long"))
        .drop(_FILE, _BLOCK, _POS, "_offset", "_in_block")
    )


def number_first_parties(
    feed: DataFrame,
    file_col: str = "feed_file",
    pos_col: str = "row_no",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    base: int = 0,
) -> DataFrame:
    """Only the rows with ``party_seq = 1``, each with its ``accident_id``.

    Equivalent to filtering :func:`assign_accident_id`, but only start rows are
    shuffled: inside a block the id of a start row is the block offset plus its
    rank among the block's start rows.
    """
    offsets = block_offsets(feed, file_col, pos_col, block_rows, base)
    in_block = Window.partitionBy(_FILE, _BLOCK).orderBy(_POS)
    starts = _with_block(feed.filter(F.col("party_seq") == 1), file_col, pos_col, block_rows).withColumn(
        "_in_block", F.row_number().over(in_block)
    )
    return (
        starts.join(offsets, [_FILE, _BLOCK])
        .withColumn("accident_id", (F.col("_offset") + F.col("_in_block")).cast("long"))
        .drop(_FILE, _BLOCK, _POS, "_offset", "_in_block")
    )


def number_page(
    feed: DataFrame,
    page: DataFrame,
    file_col: str = "feed_file",
    pos_col: str = "row_no",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The few start rows in ``page`` with their ``accident_id``, instead of their position.

    Only the blocks that hold them are numbered.  ``page`` is broadcast, so it must be a page
    of bounded length.
    """
    wanted = F.broadcast(_with_block(page, file_col, pos_col, block_rows))
    in_block = Window.partitionBy(_FILE, _BLOCK).orderBy(_POS)
    starts = (
        _with_block(feed.filter(F.col("party_seq") == 1).select(file_col, pos_col), file_col, pos_col, block_rows)
        .select(_FILE, _BLOCK, _POS)
        .join(F.broadcast(_with_block(page, file_col, pos_col, block_rows).select(_FILE, _BLOCK)), [_FILE, _BLOCK], "left_semi")
        .withColumn("_in_block", F.row_number().over(in_block))
    )
    return (
        starts.join(wanted, [_FILE, _BLOCK, _POS])
        .join(block_offsets(feed, file_col, pos_col, block_rows), [_FILE, _BLOCK])
        .withColumn("accident_id", (F.col("_offset") + F.col("_in_block")).cast("long"))
        .drop(_FILE, _BLOCK, _POS, "_offset", "_in_block", file_col, pos_col)
    )
