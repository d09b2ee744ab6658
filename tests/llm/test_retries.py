"""Test that results are deterministic when failed tasks are retried with a different row order."""

import pytest

from quayside.llm.exact_dedup import find_exact_copies
from quayside.llm.jaccard_join import find_near_copies
from quayside.llm.packing import pack_best_fit
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.tool_calls import format_chats
from quayside.llm.url_filter import classify_urls
from tests.comparison import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpora import generate_text
from tests.llm.test_tool_calls import (
    SCHEMA,
    TOOLS,
    make_tool_response,
    asks,
    call,
    make_message,
)
from tests.test_retries import inject_task_failures


@pytest.mark.parametrize(
    "find", [find_exact_copies, find_near_copies, remove_repeated_passages]
)
def test_deduplication_is_deterministic_under_task_retries(find):
    rows = [
        (n, f"{generate_text(n % 7, 90)} {generate_text(n, n % 3)}") for n in range(40)
    ]
    input_df = make_df(rows, "doc_id bigint, text string")
    assert_same_rows(
        find(inject_task_failures(input_df)), collect_sorted_rows(find(input_df))
    )


def test_packing_is_deterministic_under_task_retries():
    rows = [(n % 50, 7 * n % 45, f"source {n % 6}") for n in range(80)]
    input_df = make_df(rows, "doc_id bigint, n_tokens bigint, source string")
    expected = collect_sorted_rows(pack_best_fit(input_df, 32, pool_pieces=30))
    assert_same_rows(
        pack_best_fit(inject_task_failures(input_df), 32, pool_pieces=30), expected
    )


def test_url_classification_is_deterministic_under_task_retries():
    pages_df = make_df(
        [(n, f"http://a.test/{n % 9}") for n in range(30)], "page_id int, url string"
    )
    classified_df = classify_urls(
        inject_task_failures(pages_df),
        inject_task_failures(pages_df.where("page_id < 4")),
    )
    assert_same_rows(
        classified_df.select("page_id", "listed"), [(n, n % 9 < 4) for n in range(30)]
    )


def test_chat_formatting_is_deterministic_under_task_retries():
    # Synthetic chat messages, several of which share a turn number.
    rows = [make_message(n % 3, n % 4, f"message {n}") for n in range(24)]
    rows += [
        asks(0, 1, call("b", uses="a"), call("a")),
        make_tool_response(0, 2, "b"),
        make_tool_response(0, 3, "a"),
    ]
    input_df = make_df(rows, SCHEMA)
    expected = collect_sorted_rows(format_chats(input_df, TOOLS, part_messages=5))
    assert_same_rows(
        format_chats(inject_task_failures(input_df), TOOLS, part_messages=5), expected
    )
