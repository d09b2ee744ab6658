"""Parse delimited text lines and validate them against a table's column rules."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, length, size, split, transform, when

from quayside.frames import column, quoted, with_column_evaluated_once
from quayside.functions.csv import CsvFormat
from quayside.functions.numbers import parse_number
from quayside.functions.text import (
    drop_carriage_return,
    get_field,
    null_if_empty,
    split_fields,
)


@dataclass(frozen=True)
class ColumnRule:
    """A column's constraints. ``parse`` converts text to ``sql_type``, or to null on failure."""

    name: str
    sql_type: str
    required: bool = False
    max_length: int | None = None
    parse: Callable[[Column], Column] | None = None

    def faults(self, text: Column) -> dict[str, Column]:
        """Map each of this column's possible error codes to the condition that triggers it."""
        conditions = {}
        if self.required:
            conditions["null"] = text.isNull()
        if self.max_length is not None:
            conditions["length"] = length(text) > self.max_length
        if self.parse is not None:
            conditions["type"] = text.isNotNull() & column(self.name).isNull()
        return conditions


def varchar(name: str, max_length: int, required: bool = False) -> ColumnRule:
    """Return a rule for strings of at most ``max_length`` code points."""
    return ColumnRule(name, "string", required, max_length)


def integer(name: str, required: bool = False) -> ColumnRule:
    """Return a rule for integers with an optional sign and 1 to 38 digits."""

    def parse(text: Column) -> Column:
        return parse_number(text, r"[+-]?\d{1,38}", "decimal(38,0)")

    return ColumnRule(name, "decimal(38,0)", required, parse=parse)


def timestamp(
    name: str, parse: Callable[[Column], Column], required: bool = False
) -> ColumnRule:
    return ColumnRule(name, "timestamp_ntz", required, parse=parse)


def table_schema(rules: Iterable[ColumnRule]) -> str:
    return ", ".join(f"{quoted(rule.name)} {rule.sql_type}" for rule in rules)


def split_lines(
    lines_df: DataFrame, csv_format: CsvFormat, column_names: Sequence[str]
) -> DataFrame:
    """Split the ``line`` column into unvalidated string columns and add an ``error`` column.

    ``error`` is ``quote`` for a malformed line, ``column_count`` for the wrong number of fields,
    and null otherwise. Header lines are not treated specially.
    """
    field_exprs = [
        f"get(_fields, {index}) AS {quoted(name)}"
        for index, name in enumerate(column_names)
    ]
    return (
        _with_csv_fields(lines_df, csv_format, len(column_names))
        .selectExpr("*", *field_exprs)
        .drop("_fields")
    )


def validate_lines(
    lines_df: DataFrame, csv_format: CsvFormat, rules: Sequence[ColumnRule]
) -> DataFrame:
    """Parse the ``line`` column into typed columns and report each line's first error, if any.

    ``error`` is as in :func:`split_lines`, or else ``null``, ``length`` or ``type`` for the first
    field that fails validation. ``field_no`` is that field's 1-based position.
    """
    split_df = _with_csv_fields(lines_df, csv_format, len(rules))
    return _apply_rules(split_df, dict(enumerate(rules, start=1)))


def extract_fields(
    lines_df: DataFrame, delimiter: str, rules: Mapping[int, ColumnRule]
) -> DataFrame:
    """Like :func:`validate_lines`, but for plain delimited text and only the positions in ``rules``.

    Quotes are treated as literal characters, empty fields become null, and extra fields are allowed.
    """
    raw_fields = split_fields(drop_carriage_return(col("line")), delimiter)
    split_df = with_column_evaluated_once(
        lines_df, "_fields", transform(raw_fields, null_if_empty)
    )
    error = when(size("_fields") < max(rules), "column_count")
    return _apply_rules(split_df.withColumn("error", error), rules)


def _with_csv_fields(
    lines_df: DataFrame, csv_format: CsvFormat, expected_count: int
) -> DataFrame:
    tokens = col("_tokens")
    error = when(csv_format.is_malformed(tokens), "quote")
    error = error.when(size(tokens) != expected_count, "column_count")
    split_df = with_column_evaluated_once(
        lines_df, "_tokens", csv_format.tokens(col("line"))
    )
    return split_df.withColumns(
        {"_fields": csv_format.values(tokens), "error": error}
    ).drop("_tokens")


def _apply_rules(split_df: DataFrame, rules: Mapping[int, ColumnRule]) -> DataFrame:
    conflicts = {rule.name.lower() for rule in rules.values()} & {
        *split_df.columns,
        "field_no",
    }
    if conflicts:
        raise ValueError(
            f"The column names {sorted(conflicts)} are needed to report bad lines"
        )
    fields, error = col("_fields"), col("error")
    values, error_conditions = {}, {}
    for field_no, rule in sorted(rules.items()):
        text = get_field(fields, field_no)
        values[rule.name] = rule.parse(text) if rule.parse else text
        error_conditions |= {
            f"{code} {field_no}": condition
            for code, condition in rule.faults(text).items()
        }
    first_error = when(error.isNotNull(), error)
    for label, condition in error_conditions.items():
        first_error = first_error.when(condition, label)
    validated_df = with_column_evaluated_once(
        split_df.withColumns(values), "_fault", split(first_error, " ")
    )
    error_cols = {"error": get("_fault", 0), "field_no": get("_fault", 1).cast("int")}
    return validated_df.withColumns(error_cols).drop("_fields", "_fault")
