"""Discover datasets in staged text files of unknown format and register them as tables.

The first pass over all lines detects each file's layout. The second parses the lines into cells
for type inference. Column metadata is fetched to the driver only a few datasets at a time.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    create_map,
    desc,
    greatest,
    inline,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_entries,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    trim,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
)

from quayside.frames import unique_name, with_column_evaluated_once
from quayside.functions import times
from quayside.functions.numbers import PLAIN_DECIMAL
from quayside.functions.text import drop_carriage_return, matches
from quayside.operators.documents import (
    to_lossless_document,
    with_object,
    unmark_json_numbers,
)
from quayside.operators.joins import lookup_join
from quayside.session import checkpoint_dataframe, run_concurrently, temporary_folder
from quayside.sinks.warehouse import Warehouse
from quayside.sources.catalog import Catalog
from quayside.sources.layouts import detect_layouts, split_by_layout

MISSING_TOKENS = ("", "NA", "NULL")

_LAYOUT_COLUMNS = ("pattern", "format", "delimiter", "field_count", "header")
_RESERVED_COLUMNS = ("file_name", "line_no", "unplaced")
_TIMESTAMP_PATTERN = "|".join([times.ISO_TIMESTAMP, times.DAY_FIRST, times.CTIME])

# Values with leading zeros are treated as codes, not numbers. Doubles are exact to 15 digits.
_NUMBER_PATTERNS = {
    "integer": r"[+-]?(?:0|[1-9]\d{0,14})",
    "decimal": r"[+-]?(?=.{3,16}\z)(?:0|[1-9]\d*)\.\d+",
    "long integer": r"[+-]?[1-9]\d{15,17}",
}
# The value kinds that each data type represents losslessly, narrowest type first.
_VALUE_KINDS_BY_TYPE = {
    "bigint": ("integer", "long integer"),
    "double": ("integer", "decimal"),
    "timestamp_ntz": ("timestamp",),
    "boolean": ("boolean",),
    "variant": ("nested",),
}


def crawl(
    lines: DataFrame, warehouse: Warehouse, catalog: Catalog, most_columns: int = 500
) -> DataFrame:
    """Write each dataset in the staged ``lines`` as a ``catalog`` table and return column metadata.

    Each column gets the narrowest type that fits all of its values. The result also reports
    ``usual_type``, which fits the majority of values, and the number of values it does not fit.

    Every non-blank, non-header line becomes a row with ``file_name`` and ``line_no``. The
    ``unplaced`` map holds unmapped data: extra fields by position, the least frequent keys beyond
    the ``most_columns`` limit, and, under the empty key, a line that fails to parse as the
    expected JSON object.
    """
    lines = lines.withColumn("line", drop_carriage_return(col("line"))).where(
        "trim(line) <> ''"
    )
    files = checkpoint_dataframe(
        detect_layouts(lines).withColumn("dataset", xxhash64(*_LAYOUT_COLUMNS))
    )
    lines_with_layout = lookup_join(
        lines, files.drop("pattern", "line_count"), ["file_name"]
    )
    parsed = _parse_cells(
        lines_with_layout.where(col("header").isNull() | (col("line_no") != 1))
    )

    with temporary_folder(lines.sparkSession) as temp_dir:
        parsed.write.partitionBy("dataset").parquet(f"{temp_dir}/cells")
        records = lines.sparkSession.read.schema(parsed.schema).parquet(
            f"{temp_dir}/cells"
        )
        datasets = _group_into_datasets(files).join(
            _columns(records, most_columns), "dataset", "left"
        )
        datasets = checkpoint_dataframe(
            datasets.withColumn(
                "columns", _assign_column_names(coalesce("columns", array()))
            )
        )

        def publish_dataset(dataset: Row) -> None:
            typed_df = records.where(col("dataset") == dataset.dataset).select(
                *_build_typed_columns(dataset)
            )
            table = warehouse.save(f"crawled/{dataset.table_name}", typed_df)
            catalog.register(dataset.table_name, table.current_folder())

        run_concurrently(
            lines.sparkSession, publish_dataset, datasets.toLocalIterator()
        )

    return datasets.select("*", posexplode_outer("columns")).selectExpr(
        *("table_name", "pattern AS file_pattern", "format", "delimiter"),
        *("header IS NOT NULL AS has_header", "file_count", "line_count"),
        *("coalesce(unplaced_count, 0) AS unplaced_count", "pos + 1 AS position"),
        *("col.column_name", "col.data_type", "col.value_count", "col.usual_type"),
        "col.misfit_count",
    )


def _parse_cells(records: DataFrame) -> DataFrame:
    """Parse lines into ``cells`` by JSON key or 1-based position; failures go to ``unreadable``."""
    is_json = col("format") == "json"
    line = col("line")
    parsed = with_object(records.withColumn("json", when(is_json, line)), "json")
    json_fields = to_lossless_document(line, col("doc")).cast("map<string, string>")
    fields = transform(
        split_by_layout(), lambda text, i: struct((i + 1).cast("string"), text)
    )
    cells = when(
        is_json,
        transform_values(json_fields, lambda _, text: unmark_json_numbers(text)),
    )
    return parsed.select(
        *("file_name", "line_no", "field_count"),
        cells.otherwise(map_from_entries(fields)).alias("cells"),
        when(is_json & col("doc").isNull(), line).alias("unreadable"),
        "dataset",
    )


def _group_into_datasets(files: DataFrame) -> DataFrame:
    """Return one row per layout, with a ``table_name`` derived from its file name pattern."""
    counts = F.count("*").alias("file_count"), F.sum("line_count").alias("line_count")
    words = regexp_extract_all(lower("pattern"), lit("[a-z]+"), 0)
    stem = coalesce(
        nullif(array_join(words, "_").substr(1, 100), lit("")), lit("files")
    )
    rank = row_number().over(
        Window.partitionBy(stem).orderBy(desc("line_count"), "dataset")
    )
    name = concat_ws("_", stem, when(rank > 1, rank))
    return (
        files.groupBy("dataset", *_LAYOUT_COLUMNS)
        .agg(*counts)
        .withColumn("table_name", name)
    )


def _columns(records: DataFrame, most_columns: int) -> DataFrame:
    """Infer each dataset's ordered ``columns`` and count the values not mapped to any column."""
    # An unparseable line counts as one value with a null key.
    corrupt_entries = array(
        struct(lit(None).alias("key"), col("unreadable").alias("value"))
    )
    entries = inline(coalesce(map_entries("cells"), corrupt_entries))
    cells = records.select("dataset", "field_count", entries)
    kind = col("kind")
    is_json = col("field_count").isNull()
    type_counts = {
        name: count_if(kind.isin(*kinds))
        for name, kinds in _VALUE_KINDS_BY_TYPE.items()
    }
    value_count = F.count(kind)
    max_count = greatest(*type_counts.values())

    def infer_narrowest_type(count: Column) -> Column:
        types = [
            when(type_count == count, name) for name, type_count in type_counts.items()
        ]
        return coalesce(when(2 * count > value_count, coalesce(*types)), lit("string"))

    key_stats = with_column_evaluated_once(cells, "kind", _kind(trim("value"), is_json))
    key_stats = key_stats.groupBy("dataset", "field_count", "key").agg(
        infer_narrowest_type(value_count).alias("data_type"),
        value_count.alias("value_count"),
        infer_narrowest_type(max_count).alias("usual_type"),
        when(2 * max_count > value_count, value_count - max_count)
        .otherwise(0)
        .alias("misfit_count"),
    )
    key_stats = checkpoint_dataframe(key_stats)
    sort_key = when(is_json, -col("value_count")).otherwise(col("key").cast("int"))
    is_candidate = col("key").isNotNull() & (is_json | (sort_key <= col("field_count")))
    position = row_number().over(Window.partitionBy("dataset").orderBy(sort_key, "key"))
    selected = key_stats.where(is_candidate).withColumn("position", position)
    column_info = struct("position", *key_stats.columns[2:])
    selected = selected.where(col("position") <= most_columns).groupBy("dataset")
    selected = selected.agg(
        sort_array(collect_list(column_info)).alias("columns"),
        F.sum("value_count").alias("placed"),
    )
    totals = key_stats.groupBy("dataset").agg(F.sum("value_count").alias("total"))
    return totals.join(selected, "dataset", "left").selectExpr(
        "dataset", "columns", "total - coalesce(placed, 0) AS unplaced_count"
    )


def _kind(text: Column, is_json: Column) -> Column:
    """Classify a value by its text format, returning null for missing values."""
    number_kinds = [
        when(matches(text, pattern), kind) for kind, pattern in _NUMBER_PATTERNS.items()
    ]
    is_timestamp = (
        text.contains(":")
        & matches(text, _TIMESTAMP_PATTERN)
        & ~text.rlike(r"\.\d{6}0*[1-9]")
    )
    is_nested = is_json & text.substr(1, 1).isin("{", "[")
    return (
        when(text.isNull() | text.isin(*MISSING_TOKENS), None)
        .when(matches(text, PLAIN_DECIMAL), coalesce(*number_kinds, lit("text")))
        .when(is_timestamp & _parse_timestamp(text).isNotNull(), "timestamp")
        .when(text.isin("true", "false"), "boolean")
        .when(is_nested & (to_json(try_parse_json(text)) == text), "nested")
        .otherwise("text")
    )


def _parse_timestamp(text: Column) -> Column:
    parsers = times.parse_iso, times.parse_day_first, times.parse_ctime
    return coalesce(*[parse(text) for parse in parsers])


def _assign_column_names(columns: Column) -> Column:
    """Set each ``column_name`` from its key or header, appending the position on a collision."""
    separator = when(col("format") == "padded", " +")
    separator = separator.otherwise(concat(lit("\\"), coalesce("delimiter", lit("n"))))
    header = split(lower("header"), separator)

    def get_base_name(column_info: Column) -> Column:
        header_name = trim(try_element_at(header, column_info["position"]))
        return (
            when(col("format") == "json", nullif(column_info["key"], lit("")))
            .when(array_size(header) == col("field_count"), header_name)
            .otherwise(concat(lit("field_"), column_info["key"]))
        )

    def add_column_name(column_info: Column, index: Column) -> Column:
        previous_names = transform(
            F.slice(columns, 1, index), lambda other: lower(get_base_name(other))
        )
        used_names = array_compact(concat(previous_names, lit(list(_RESERVED_COLUMNS))))
        is_available = ~array_contains(used_names, lower(get_base_name(column_info)))
        suffixed_name = concat_ws(
            "_", get_base_name(column_info), column_info["position"]
        )
        return column_info.withField(
            "column_name",
            when(is_available, get_base_name(column_info)).otherwise(suffixed_name),
        )

    return transform(columns, add_column_name)


def _build_typed_columns(dataset: Row) -> Iterator[Column]:
    """Yield the typed column expressions for a dataset's table."""
    yield from map(col, ("file_name", "line_no"))
    used_names = list(_RESERVED_COLUMNS)
    for column_info in dataset.columns:
        value = try_element_at("cells", lit(column_info.key))
        if column_info.data_type != "string":
            parse = {"timestamp_ntz": _parse_timestamp, "variant": try_parse_json}.get(
                column_info.data_type
            )
            value = (
                parse(trim(value))
                if parse
                else trim(value).try_cast(column_info.data_type)
            )
        used_names.append(unique_name(column_info.column_name, used_names))
        yield value.alias(used_names[-1])
    mapped_keys = [column_info.key for column_info in dataset.columns]
    unmapped_cells = map_filter("cells", lambda key, _: ~key.isin(mapped_keys))
    yield coalesce(unmapped_cells, create_map(lit(""), "unreadable")).alias("unplaced")
