import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from quayside.llm.exact_dedup import (
    build_chunk_recipes,
    drop_exact_duplicates,
    find_exact_copies,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    rank,
)


def plain(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def corpus():
    rng = random.Random(1)
    texts = [generate_text(seed, rng.choice([1, 5, 40, 900])) for seed in range(25)]
    texts += [
        text.replace(" ", rng.choice(["  ", "\n", "\t \r\n"])) for text in texts[:10]
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:10]]
    texts += [" a b", "a b", "a b ", "a  b\n", "A b", "ab", "b a", *["hot copy"] * 40]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def compute_expected_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[plain(text)].append(doc_id)
    return [
        (
            doc_id,
            min(ids, key=rank),
            len(ids),
            not index,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(sorted(ids, key=rank))
    ]


def test_groups_duplicates_by_normalized_text(join_strategy):
    result_df = find_exact_copies(documents(corpus()))
    assert_same_rows(result_df.drop("text_hash"), compute_expected_rows(corpus()))


def test_handles_chunk_hash_collisions():
    rows = [row for row in corpus() if len(row[1] or "") < 10_000]
    result_df = find_exact_copies(documents(rows), chunk_words=16, digest_bits=2)
    assert_same_rows(result_df.drop("text_hash"), compute_expected_rows(rows))


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 4000)
    rows = [(1, text), (2, f"new words first {text}"), (3, "same " * 4000)]
    result_rows = build_chunk_recipes(documents(rows), chunk_words=32).collect()
    recipes = {row.doc_id: row.recipe for row in result_rows}
    assert len(recipes[1]) > 80
    assert len(set(recipes[2]) - set(recipes[1])) <= 2
    assert len(recipes[3]) >= 4000 / (8 * 32)


def test_dedup_keeps_one_unmodified_row_per_text(join_strategy):
    input_df = documents(corpus())
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    result_rows = [tuple(row) for row in deduped_df.select("doc_id", "text").collect()]
    assert set(result_rows) <= set(corpus())
    assert len({plain(text) for _, text in result_rows}) == len(result_rows)
    expected_counts = Counter(
        row[0] for row in compute_expected_rows(corpus()) if row[3]
    )
    assert Counter(doc_id for doc_id, _ in result_rows) == expected_counts


def test_handles_two_million_word_documents(spark):
    expr = "array_join(transform(sequence(1, 2000000), n -> string(n)), if(id = 0, ' ', '  '))"
    result_df = find_exact_copies(
        spark.range(2).selectExpr("id AS doc_id", f"{expr} AS text")
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(0, 0), (1, 0)])


def test_handles_empty_input():
    assert drop_exact_duplicates(documents([])).count() == 0


def test_rejects_invalid_digest_bits():
    with pytest.raises(ValueError):
        find_exact_copies(documents([]), digest_bits=0)
