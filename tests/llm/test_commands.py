"""Tests for CLI commands that take an auxiliary file. All URLs and chat turns are synthetic."""

import json

import pyarrow.parquet as pq

from quayside.llm.__main__ import main
from tests.comparison import make_arrow_table, assert_same_rows
from tests.llm.test_tool_calls import SCHEMA, TOOLS, make_tool_response, asks, call


def run(spark, input_dir, command, *options):
    output = str(input_dir / "result")
    main([command, "--inputs", str(input_dir), "--output", output, *map(str, options)])
    return spark.read.parquet(output)


def test_url_verdicts_applies_rules_and_blocklist_file(spark, tmp_path):
    verdicts = {
        "https://www.a.test/listed/": "block",
        "https://a.test/other": "allow",
        "https://news.b.test/today": "block",
        "https://b.test/docs/listed": "allow",
    }
    pages = make_arrow_table(enumerate(verdicts), "page_id bigint, url string")
    pq.write_table(pages, tmp_path / "pages.parquet")
    (tmp_path / "list.txt").write_text(
        "http://a.test/listed \r\n\nhttp://b.test/docs/listed\n"
    )
    rules = "--block", "b.test", "--allow", "b.test/docs/"
    result_df = run(
        spark, tmp_path, "url-verdicts", "--block-list", tmp_path / "list.txt", *rules
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"), list(enumerate(verdicts.values()))
    )


def test_chat_transcripts_validates_against_tool_schema_file(spark, tmp_path):
    rows = [asks(1, 0, call("c")), make_tool_response(1, 1, "c")]
    rows += [asks(2, 0, call("c", arguments="{}")), make_tool_response(2, 1, "c")]
    pq.write_table(make_arrow_table(rows, SCHEMA), tmp_path / "conversations.parquet")
    (tmp_path / "tools.json").write_text(json.dumps(TOOLS))
    chats_df = run(
        spark, tmp_path, "chat-transcripts", "--tools", tmp_path / "tools.json"
    )
    assert_same_rows(
        chats_df.select("conv_id", "n_linked", "valid"), [(1, 1, True), (2, 1, False)]
    )
