"""Replay files archived line by line in a table by writing them out as staged files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    floor,
    md5,
    nvl2,
    octet_length,
    regexp_replace,
    row_number,
    shiftright,
    struct,
    substring_index,
    translate,
    when,
)

from quayside.functions.text import base_name, parent_folder
from quayside.operators.joins import lookup_join
from quayside.session import cached, checkpoint_dataframe, maximize_write_parallelism
from quayside.sources.stage import BYTE_ORDER_MARK, FolderStage, Stage, TableStage

# Each file is partitioned into blocks of 2^16 line numbers for sorting.
_BLOCK_BITS = 16


def stage_as_files(
    lines: DataFrame,
    folder: str,
    compression: str = "none",
    piece_bytes: int = 32 << 20,
) -> Stage:
    """Write ``lines`` as text files under the new ``folder`` and return a stage that reads them.

    Large files are split into chunks of up to about ``piece_bytes``, so that no single task has to
    process a whole file. The stage restores each line's original file name, number and arrival time.

    These are restored from metadata saved for the first line of each chunk and for every line that
    can't round-trip through a text file: one whose number is out of sequence, whose arrival time
    differs from the chunk's, or whose text contains a line feed.
    """
    spark = lines.sparkSession
    with maximize_write_parallelism(spark), cached(
        _assign_lines_to_chunks(lines, piece_bytes)
    ) as chunked_lines:
        sorted_lines = chunked_lines.sortWithinPartitions("piece", "place").select(
            "piece", "written"
        )
        sorted_lines.write.partitionBy("piece").text(folder, compression, "\n")
        metadata = checkpoint_dataframe(
            chunked_lines.where("place = 1 OR is_odd").drop("written")
        )

    chunk_id = substring_index(parent_folder(col("file_name")), "=", -1)
    staged_lines = (
        FolderStage(spark, folder).lines().select(chunk_id, "line_no", "line")
    )
    chunk_starts = metadata.where("place = 1").select(
        "piece", "file_name", "line_no", "arrived_at"
    )
    replayed = lookup_join(
        staged_lines.toDF("piece", "place", "line"), chunk_starts, ["piece"]
    )
    replayed = replayed.withColumn("line_no", col("line_no") + (col("place") - 1))

    overrides_df = metadata.where("is_odd")
    override = col("note")
    if not overrides_df.isEmpty():
        overrides_df = overrides_df.select(
            "piece", "place", struct("line_no", "arrived_at", "text").alias("note")
        )
        corrections = {
            "line_no": coalesce(override["line_no"], "line_no"),
            "arrived_at": nvl2(override, override["arrived_at"], "arrived_at"),
            "line": coalesce(override["text"], "line"),
        }
        replayed = lookup_join(
            replayed, overrides_df, ["piece", "place"], "left"
        ).withColumns(corrections)
    return TableStage(replayed.select("file_name", "line_no", "arrived_at", "line"))


def _assign_lines_to_chunks(lines: DataFrame, piece_bytes: int) -> DataFrame:
    """Assign each line a chunk ID (``piece``) and a position within the chunk (``place``).

    ``written`` holds the sanitized line to write, and ``text`` holds the original if it differs.
    """
    line = col("line")
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    chunk_window = Window.partitionBy("file_name", "block", "part").orderBy("line_no")
    byte_offset = (
        F.sum(octet_length(line) + 1).over(block_window) - octet_length(line) - 1
    )
    chunked_lines = lines.withColumn("block", shiftright("line_no", _BLOCK_BITS))
    chunked_lines = chunked_lines.withColumn("part", floor(byte_offset / piece_bytes))

    position = row_number().over(chunk_window)
    is_metadata_derivable = (
        col("line_no") - first("line_no").over(chunk_window) == position - 1
    )
    is_metadata_derivable &= col("arrived_at").eqNullSafe(
        first("arrived_at").over(chunk_window)
    )
    needs_sanitizing = line.contains("\n") | line.startswith(BYTE_ORDER_MARK)
    sanitized_line = translate(line, f"\n{BYTE_ORDER_MARK}", "  ")
    readable_name = regexp_replace(
        base_name(col("file_name")).substr(1, 64), r"[^\w.-]", "_"
    )
    return chunked_lines.select(
        concat_ws("-", md5("file_name"), "block", "part", readable_name).alias("piece"),
        position.cast("bigint").alias("place"),
        "file_name",
        "line_no",
        "arrived_at",
        when(needs_sanitizing, sanitized_line).otherwise(line).alias("written"),
        when(needs_sanitizing, line).alias("text"),
        (needs_sanitizing | ~is_metadata_derivable).alias("is_odd"),
    )
