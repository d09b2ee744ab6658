"""Check that every query expressible in SQL matches its reference SQL run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests.comparison import assert_same_table, run_sql
from tests.stated_results import REFERENCE_SQL


@pytest.fixture(scope="module")
def folders(data_dir, odd_folder):
    return {"generated": data_dir / "sf0.01", "odd": odd_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since each leaves most cores idle on small inputs."""
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    def run_query(query, inputs):
        return query(spark, str(folders[inputs])).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["inputs"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["generated", "odd"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folders, query, inputs):
    expected = run_sql(folders[inputs], REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_table(results[query, inputs].result(), expected)
