"""Test the queries against reference SQL and the pipeline on a corpus with injected test cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quayside.llm import queries, sql
from quayside.llm.__main__ import main
from quayside.session import written
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.llm.corpora import generate_text

REFERENCE_SQL = {
    queries.exact_copies: sql.EXACT_DUPLICATES,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    input_dir = data_dir / "sf0.01"
    assert_same_table(
        query(spark, str(input_dir)).toArrow(), run_sql(input_dir, REFERENCE_SQL[query])
    )


def test_query_runs_from_cli(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "packed")
    main(
        [
            "packed-sequences",
            "--inputs",
            str(data_dir / "sf0.001"),
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).select("doc_id").distinct().count() == 200


@pytest.fixture
def tables(data_dir):
    names = ("documents", "labels", "benchmark")
    return {
        name: pq.read_table(data_dir / "sf0.01" / f"{name}.parquet") for name in names
    }


def write_tables(directory, tables):
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def test_each_stage_drops_expected_documents_and_remainder_is_packed(
    spark, tables, tmp_path
):
    rows = tables["documents"].to_pylist()
    high_quality_ids = {
        row["doc_id"] for row in tables["labels"].to_pylist() if row["quality"]
    }
    template_row = next(
        row
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
    )
    words = template_row["text"].split()[::-1]
    benchmark_text = tables["benchmark"]["text"][0].as_py()
    injected_texts = {
        5000: " ".join(words),
        5001: "".join(f"{word.upper()}!! " for word in words[:30] * 8),
        5002: "  ".join(words[:9]) + " " + " ".join(words[9:]),
        5003: " ".join(words[:-3]),
        5004: f"{' '.join(words[::2])} {benchmark_text}",
    }
    rows += [
        template_row | {"doc_id": doc_id, "text": text}
        for doc_id, text in injected_texts.items()
    ]
    rows += [rows[-5], dict.fromkeys(template_row)]
    tables["documents"] = pa.Table.from_pylist(rows, tables["documents"].schema)
    input_dir = write_tables(tmp_path, tables)

    docs_df = queries.read_table(spark, input_dir, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for stage_number, (name, stage) in enumerate(filter_stages, 1):
        docs_df = written(stage(spark, docs_df, input_dir))
        assert docs_df.columns == tables["documents"].column_names
        remaining_ids = sorted(
            row.doc_id for row in docs_df.where("doc_id >= 5000").collect()
        )
        expected_copies = 2 if stage is corpus_pipeline.filter_quality else 1
        assert remaining_ids == [5000] * expected_copies + list(
            range(5001 + stage_number, 5005)
        ), name

    token_counts = {
        row.doc_id: len((row.text or "").encode().split()) + 1
        for row in docs_df.collect()
    }
    assert len(token_counts) > 700
    assert (
        dict(
            pack(spark, docs_df, input_dir).groupBy("doc_id").sum("n_tokens").collect()
        )
        == token_counts
    )


def test_pipeline_runs_on_empty_tables(spark, tables, tmp_path):
    input_dir = write_tables(
        tmp_path, {name: table.slice(0, 0) for name, table in tables.items()}
    )
    assert corpus_pipeline.run(spark, input_dir).count() == 0


@pytest.fixture
def near_copy_folder(tmp_path):
    """Write exact and near duplicates, near duplicates with null IDs, two blank texts and one unique text."""
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    columns = {
        "doc_id": [1, 2, 3, None, None, 6, 7, 8],
        "text": [
            text_a,
            f"{text_a} more",
            text_a,
            text_b,
            f"{text_b} more",
            None,
            " ",
            generate_text(3, 60),
        ],
        "source": list("abcdefgh"),
    }
    return write_tables(tmp_path, {"documents": pa.table(columns)})


def test_near_duplicates_are_packed_into_different_sequences(spark, near_copy_folder):
    packed_rows = (
        queries.packed_sequences(spark, near_copy_folder)
        .select("source", "bin_id")
        .collect()
    )
    bin_by_source = dict(packed_rows)
    assert len(packed_rows) == 8
    for cluster in ("abc", "de", "fg"):
        assert len({bin_by_source[source] for source in cluster}) == len(cluster)
    assert len(set(bin_by_source.values())) == 3


def test_near_duplicates_include_link_counts(spark, near_copy_folder):
    result_df = queries.near_copies(spark, near_copy_folder)
    expected = [(n, 1, 3, 2) for n in (1, 2, 3)] + [(None, None, 2, 1)] * 2
    expected += [(n, n, 1, 0) for n in (6, 7, 8)]
    assert_same_rows(
        result_df.select("doc_id", "component_id", "component_size", "n_links"),
        expected,
    )
