"""Detect the layout of a text file by majority vote over its lines.

A layout consists of a ``format`` (json, delimited, padded, or single for one value per line), a
``delimiter``, a ``field_count`` and an optional ``header`` line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from quayside.functions.csv import CsvFormat
from quayside.functions.text import base_name, matches
from quayside.operators.joins import lookup_join
from quayside.session import checkpoint_dataframe

DELIMITERS = (",", "\t", "#", ":", "|", ";")

# Quoting and escaping are only recognized in comma-separated files.
_COMMA_CSV_FORMAT = CsvFormat(escape="\\", trim=True)
_HEADER_PATTERN = rf"[A-Za-z_][\w ]*+(?:[{''.join(DELIMITERS)}][A-Za-z_][\w ]*+)*+"


def detect_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's layout, ``line_count`` and file name ``pattern``.

    Of the layouts that match a majority of a file's lines, the one with the most fields is chosen.
    The layout detected across files with the same name pattern takes precedence if it matches at
    least as many of the file's lines.
    """
    line = col("line")
    annotated = lines.withColumns(
        {
            "votes": _get_candidate_layouts(line),
            "is_names": matches(line, _HEADER_PATTERN),
        }
    )
    header_candidate = when((col("line_no") == 1) & col("is_names"), line).alias(
        "opening_names"
    )
    candidates = annotated.groupBy(
        "file_name", "votes", "is_names", header_candidate
    ).count()
    candidates = checkpoint_dataframe(
        candidates.withColumn("pattern", _derive_name_pattern(col("file_name")))
    )

    # Treat a header-like first line as the header unless many other lines also look like one.
    other_header_count = F.sum(when(col("is_names"), col("count"))) - 1
    files = candidates.groupBy("file_name", "pattern").agg(
        F.sum("count").alias("line_count"),
        when(other_header_count * 2 < F.sum("count"), F.max("opening_names")).alias(
            "header"
        ),
    )
    vote_counts = _count_layout_votes(candidates, "file_name")
    layouts_by_pattern = _select_best_layouts(
        _count_layout_votes(candidates, "pattern"), "pattern"
    ).select("pattern", "winner.vote")
    files = lookup_join(files, checkpoint_dataframe(layouts_by_pattern), ["pattern"])
    files = files.join(vote_counts, ["file_name", "vote"], "left")
    files = files.join(_select_best_layouts(vote_counts, "file_name"), "file_name")
    file_layout = col("winner.vote")
    pattern_layout = col("vote")
    min_support = when(file_layout.format == "single", 1).otherwise(
        col("winner.support")
    )
    use_pattern_layout = (pattern_layout.format != "single") & (
        col("support") >= min_support
    )
    files = files.withColumn(
        "layout", when(use_pattern_layout, pattern_layout).otherwise(file_layout)
    )
    return files.select("file_name", "pattern", "line_count", "layout.*", "header")


def split_by_layout() -> Column:
    """Split a non-JSON ``line`` into values using its file's layout columns."""
    line = col("line")
    delimiter = col("delimiter")
    return (
        when(delimiter == ",", _COMMA_CSV_FORMAT.values(_COMMA_CSV_FORMAT.tokens(line)))
        .when(col("format") == "padded", split(trim(line), " +"))
        .when(col("format") == "delimited", split(line, concat(lit("\\"), delimiter)))
        .otherwise(array(line))
    )


def _derive_name_pattern(path: Column) -> Column:
    """Build a glob from the top-level folder and base name, wildcarding subfolders and numbers."""
    prefix = when(path.contains("/"), concat(substring_index(path, "/", 1), lit("/**")))
    return regexp_replace(concat_ws("/", prefix, base_name(path)), r"\d+", "*")


def _get_candidate_layouts(line: Column) -> Column:
    """Return the layouts that are consistent with ``line``."""

    def build_layout(
        file_format: str, delimiter: str | None, field_count: Column
    ) -> Column:
        return struct(
            lit(file_format).alias("format"),
            lit(delimiter).cast("string").alias("delimiter"),
            field_count.cast("int").alias("field_count"),
        )

    def count_fields(delimiter: str) -> Column:
        naive_count = (
            octet_length(line) - octet_length(replace(line, lit(delimiter))) + 1
        )
        if delimiter != ",":
            return naive_count
        has_quote_or_escape = line.contains('"') | line.contains("\\")
        return when(
            has_quote_or_escape, size(_COMMA_CSV_FORMAT.tokens(line))
        ).otherwise(naive_count)

    single = build_layout("single", None, lit(1))
    delimited = [
        build_layout("delimited", delimiter, count_fields(delimiter))
        for delimiter in DELIMITERS
    ]
    padded = build_layout("padded", " ", regexp_count(line, lit("[^ ]+")))
    json = build_layout("json", None, lit(None))
    json_candidates = when(ltrim(line).startswith("{"), array(json, single))
    return json_candidates.otherwise(array(*delimited, padded, single))


def _count_layout_votes(candidates: DataFrame, group_col: str) -> DataFrame:
    layout = col("vote")
    return (
        candidates.select(group_col, "count", explode("votes").alias("vote"))
        .where(layout.format.isin("json", "single") | (layout.field_count > 1))
        .groupBy(group_col, "vote")
        .agg(F.sum("count").alias("support"))
    )


def _select_best_layouts(vote_counts: DataFrame, group_col: str) -> DataFrame:
    layout, support = col("vote"), col("support")
    # Every line matches "single", so the highest vote count equals the line count.
    vote_counts = vote_counts.withColumn(
        "voters", F.max(support).over(Window.partitionBy(group_col))
    )
    is_json = layout.format == "json"
    is_padded = layout.format == "padded"
    ranking_key = struct(is_json, layout.field_count, ~is_padded, support, layout)
    majority_layouts = vote_counts.where(support * 2 > col("voters"))
    return majority_layouts.groupBy(group_col).agg(F.max(ranking_key).alias("winner"))
