"""Convert chat logs with tool calls into validated transcripts in canonical JSON.

Calls and results are hash-joined on the call id. Each message's calls are topologically sorted by
their result dependencies, and results are placed directly after the calling message, in that order.
Linking and numbering use only keys; message text is shuffled only when transcripts are assembled.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    format_string,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quayside.frames import union_all
from quayside.llm import json_values
from quayside.llm.corpus import Stage, materialize, staging
from quayside.llm.tool_schemas import iter_violations
from quayside.operators.joins import lookup_join
from quayside.operators.numbering import add_row_number_by_key

_MESSAGE_COLUMN_TYPES = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_PLAN_SCHEMA = (
    "array<struct<call_id: string, needs: array<string>, faults: array<string>>>"
)


def format_chats(
    messages_df: DataFrame, tools: Mapping[str, Mapping], *, part_messages: int = 1024
) -> DataFrame:
    """Build one transcript per conversation, split into parts of up to ``part_messages`` messages.

    ``messages_df`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are
    ``tool_calls``, a list of ``id``, ``name`` and JSON ``arguments``, and ``tool_call_id`` for
    results (role ``tool``). ``tools`` maps each tool to the JSON Schema of its arguments. An
    argument ``{"$result": id}`` references the result of a call in the same or an earlier message.

    Returns ``conv_id``, ``part`` (zero-based), ``n_messages``, ``n_calls``, ``n_linked`` (results
    matched to a call), ``issues``, ``valid`` (no issues) and ``json``. An issue has a call id and
    one of: missing or duplicate id, unknown tool, malformed arguments, a schema violation, circular
    or unknown dependency, missing, duplicate or orphan result. Messages with issues are retained.
    Arguments that are invalid JSON, or nested over 100 levels deep, are malformed and kept as text.

    Rows are deduplicated on all six columns. Null turns sort last, and ties within a turn are
    broken by content hash. Rows with a null ``conv_id`` form one conversation, and a null role or
    text becomes JSON null. Other columns are ignored, and empty input gives empty output.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be positive")
    schemas = json_values.parse(json.dumps(tools))
    keyed_df = _with_message_keys(messages_df)
    with staging(messages_df.sparkSession) as stage:
        planned_df = keyed_df.withColumn("plan", _make_plan_udf(schemas)("tool_calls"))
        metadata_df = stage(planned_df.drop("text", "tool_calls").distinct())
        positions_df = materialize(
            _with_message_positions(_link_results_to_calls(metadata_df, stage))
        )

    content = struct("role", "text", "tool_calls", "tool_call_id")
    rendered_df = keyed_df.select(
        "chat", "message", _make_render_udf()(content).alias("json")
    )
    entry = struct("position", "json", "n_calls", "linked", "issues")
    entries = col("entries")
    return (
        lookup_join(rendered_df, positions_df, ["chat", "message"])
        .groupBy(
            "chat.conv_id", floor((col("position") - 1) / part_messages).alias("part")
        )
        .agg(sort_array(collect_set(entry)).alias("entries"))
        .select(
            "conv_id",
            "part",
            size(entries).cast("bigint").alias("n_messages"),
            _array_sum(entries["n_calls"]).alias("n_calls"),
            _array_sum(entries["linked"].cast("array<int>")).alias("n_linked"),
            flatten(entries["issues"]).alias("issues"),
            (size(flatten(entries["issues"])) == 0).alias("valid"),
            format_string('{"messages":[%s]}', array_join(entries["json"], ",")).alias(
                "json"
            ),
        )
    )


def validate_and_sort_calls(
    calls: list[dict | None], schemas: Mapping[str, Mapping]
) -> list[dict]:
    """Validate one message's calls and sort them topologically, breaking ties by input order.

    Adds ``faults`` (validation errors) and ``needs`` (referenced call ids outside this message) to
    each call. Calls blocked by a dependency cycle come last.
    """
    calls = [_validate_call(call or {}, schemas) for call in calls]
    index_by_id = {call["id"]: idx for idx, call in reversed(list(enumerate(calls)))}
    in_degree = [0] * len(calls)
    dependents = defaultdict(list)
    for idx, call in enumerate(calls):
        for dep_id in call["needs"] & index_by_id.keys():
            dependents[index_by_id[dep_id]].append(idx)
            in_degree[idx] += 1
        call["needs"] = sorted(
            dep_id for dep_id in call["needs"] if dep_id not in index_by_id
        )

    ready = [idx for idx, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    blocked = [idx for idx, degree in enumerate(in_degree) if degree]
    for idx in blocked:
        calls[idx]["faults"].append("circular dependency")
    return [calls[idx] for idx in order + blocked]


def _validate_call(call: dict, schemas: Mapping[str, Mapping]) -> dict:
    call_id, name, arguments = map(call.get, ("id", "name", "arguments"))
    errors = ["missing id"] * (call_id is None) + ["unknown tool"] * (
        name not in schemas
    )
    try:
        parsed_args = json_values.parse(arguments)
        dependencies = set(json_values.iter_references(parsed_args))
        # Reject ids that can't be encoded as UTF-8, since they can't match any call.
        "".join(dependencies).encode()
    except (TypeError, ValueError, ArithmeticError, RecursionError):
        dependencies, errors = set(), [*errors, "malformed arguments"]
    else:
        violations = iter_violations(parsed_args, schemas.get(name, True))
        arguments, errors = parsed_args, [
            *errors,
            *map(json_values.encodable, violations),
        ]
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "needs": dependencies,
        "faults": errors,
    }


def _make_plan_udf(schemas: Mapping[str, Mapping]):
    arrow_type = to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA))

    @arrow_udf(_PLAN_SCHEMA)
    def plan(call_lists: pa.Array) -> pa.Array:
        plans = (
            validate_and_sort_calls(calls or [], schemas)
            for calls in call_lists.to_pylist()
        )
        plan_rows = [
            [call | {"call_id": call["id"]} for call in calls] for calls in plans
        ]
        return pa.array(plan_rows, arrow_type)

    return plan


def _make_render_udf():
    def serialize_message(row: dict) -> str:
        message = {"role": row["role"], "content": row["text"]}
        if row["tool_call_id"] is not None:
            message["tool_call_id"] = row["tool_call_id"]
        if row["tool_calls"]:
            calls = validate_and_sort_calls(row["tool_calls"], {})
            output_fields = ("id", "name", "arguments")
            message["tool_calls"] = [
                {key: call[key] for key in output_fields} for call in calls
            ]
        return json_values.canonical(message)

    @arrow_udf("string")
    def render(rows: pa.Array) -> pa.Array:
        return pa.array(map(serialize_message, rows.to_pylist()), pa.string())

    return render


def _with_message_keys(messages_df: DataFrame) -> DataFrame:
    """Add the ``chat`` and ``message`` join keys, as structs so that joins are null-safe."""
    input_columns = {name.lower() for name in messages_df.columns}
    missing_columns = {
        name: lit(None)
        for name in ("tool_calls", "tool_call_id")
        if name not in input_columns
    }
    typed_columns = [
        col(name).cast(dtype).alias(name)
        for name, dtype in _MESSAGE_COLUMN_TYPES.items()
    ]
    content_hash = xxhash64(to_json(struct(*_MESSAGE_COLUMN_TYPES))).alias("content")
    return (
        messages_df.withColumns(missing_columns)
        .select(typed_columns)
        .withColumn("text", make_valid_utf8("text"))
        .withColumn("chat", struct("conv_id"))
        .withColumn(
            "message", struct(col("turn").isNull().alias("late"), "turn", content_hash)
        )
        .drop("conv_id", "turn")
    )


def _link_results_to_calls(metadata_df: DataFrame, stage: Stage) -> DataFrame:
    """Join results to calls and return each message's ``issues`` and its sort key, ``place``.

    A linked result sorts by its call's message and step; any other message sorts by its own key.
    """
    calls_df = metadata_df.select(
        "chat", "message", posexplode("plan").alias("step", "call")
    )
    calls_df = calls_df.select(
        "chat", "message", struct("message", "step").alias("place"), "call.*"
    )
    is_result = col("role").eqNullSafe("tool")
    results_df = metadata_df.where(is_result).withColumnRenamed(
        "tool_call_id", "call_id"
    )

    # Aggregate both sides to one row per id first, so duplicate ids can't fan out the join.
    join_keys = ["chat", "call_id"]
    first_calls_df = (
        calls_df.dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(F.min("place").alias("asked"))
    )
    first_results_df = (
        results_df.dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(F.min("message").alias("answered"))
    )
    links_df = stage(
        first_calls_df.join(first_results_df.hint("shuffle_hash"), join_keys, "full")
    )
    first_call = col("asked")
    first_result = col("answered")

    dependencies_df = calls_df.select("chat", "message", "call_id", explode("needs"))
    dependencies_df = lookup_join(
        dependencies_df.toDF("chat", "message", "user", "call_id"),
        links_df,
        join_keys,
        "left",
    )
    calls_df, results_df = (
        lookup_join(df, links_df, join_keys, "left") for df in (calls_df, results_df)
    )
    is_unresolved = first_call.isNull() | (first_call["message"] > col("message"))
    call_error = when(first_call != col("place"), "duplicate id")
    call_error = call_error.when(first_result.isNull(), "missing result")
    result_error = when(first_call.isNull(), "orphan result")
    result_error = result_error.when(first_result != col("message"), "duplicate result")

    def build_issue_rows(
        df: DataFrame, id_column: str, errors: Column, **overrides: Column
    ) -> DataFrame:
        issues = transform(
            array_compact(errors), lambda error: concat_ws(": ", id_column, error)
        )
        columns = {"issues": issues, "n_calls": lit(0), "moved": lit(None), **overrides}
        return df.withColumns(columns).select("chat", "message", *columns)

    issue_dfs = [
        build_issue_rows(metadata_df, "tool_call_id", array().cast("array<string>")),
        build_issue_rows(
            calls_df, "call_id", array_append("faults", call_error), n_calls=lit(1)
        ),
        build_issue_rows(
            dependencies_df, "user", array(when(is_unresolved, "unknown dependency"))
        ),
        build_issue_rows(
            results_df,
            "call_id",
            array(result_error),
            moved=when(result_error.isNull(), first_call),
        ),
    ]
    default_sort_key = struct("message", lit(-1).alias("step"))
    return (
        union_all(issue_dfs)
        .groupBy("chat", "message")
        .agg(
            sort_array(array_distinct(flatten(collect_list("issues")))).alias("issues"),
            F.sum("n_calls").alias("n_calls"),
            F.max("moved").isNotNull().alias("linked"),
            coalesce(F.max("moved"), default_sort_key).alias("place"),
        )
    )


def _with_message_positions(df: DataFrame) -> DataFrame:
    """Add each message's ``position`` in its chat. A long chat can span multiple partitions."""
    sorted_df = df.sort("chat", "place").withColumn("block", spark_partition_id())
    return add_row_number_by_key(
        sorted_df.drop("place"), "position", ["chat"], "block"
    ).drop("block")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
