"""Run a corpus operator on a directory of Parquet tables and write the result."""

import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside import filesystem
from quayside.llm import queries
from quayside.llm.tool_calls import format_chats
from quayside.llm.url_filter import Rule, classify_urls
from quayside.session import build_session

DOCUMENT_QUERIES = (
    queries.quality_scores,
    queries.language_model_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.token_counts,
    queries.packed_sequences,
)


def url_verdicts(
    spark: SparkSession,
    folder: str,
    block_list: str,
    allow: Sequence[str],
    block: Sequence[str],
) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to a blocklist."""
    rules = [_parse_rule("allow", spec) for spec in allow] + [
        _parse_rule("block", spec) for spec in block
    ]
    blocklist_df = spark.read.text(filesystem.literal_path(block_list)).selectExpr(
        "trim(value) AS url"
    )
    return classify_urls(
        queries.read_table(spark, folder, "pages"), blocklist_df, rules
    )


def chat_transcripts(spark: SparkSession, folder: str, tools: str) -> DataFrame:
    """Format each conversation as canonical JSON and report tool call validation issues."""
    schemas = json.loads(filesystem.read_text(spark, tools))
    return format_chats(queries.read_table(spark, folder, "conversations"), schemas)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    query, input_dir, output_dir = (
        options.pop(name) for name in ("query", "inputs", "output")
    )
    spark = SparkSession.getActiveSession() or build_session()
    query(spark, input_dir, **options).write.parquet(output_dir)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m quayside.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(query: Callable[..., DataFrame]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "--inputs", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
        return subparser

    for query in DOCUMENT_QUERIES:
        add_command(query)
    url_parser = add_command(url_verdicts)
    url_parser.add_argument(
        "--block-list", required=True, help="text files with one whole URL a line"
    )
    for flag in ("--allow", "--block"):
        url_parser.add_argument(
            flag, action="append", default=[], metavar="HOST/PATH", help="a rule"
        )
    chat_parser = add_command(chat_transcripts)
    chat_parser.add_argument(
        "--tools", required=True, help="JSON file of argument schemas by tool name"
    )
    return parser


def _parse_rule(action: str, spec: str) -> Rule:
    host, _, path = spec.partition("/")
    return Rule(action, host, f"/{path}")


if __name__ == "__main__":
    main()
