"""Tests that approximate and nondeterministic queries meet their guarantees."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from quayside.operators.regression import fit_linear
from quayside.plans.cards import queries as cards
from quayside.plans.cards.sql import SORTED_AMOUNTS
from quayside.plans.devices import queries as devices
from quayside.plans.games import queries as games
from quayside.plans.games.reports import daily_gamers
from quayside.plans.games.sql import ENRICHED_EVENTS, EXACT_DAILY_GAMERS
from tests.comparison import make_df, collect_sorted_rows, run_sql


def test_approx_daily_gamers_are_within_tolerance(spark, input_folder):
    approx_rows = collect_sorted_rows(games.daily_gamers_approx(spark, input_folder))
    exact_rows = collect_sorted_rows(run_sql(input_folder, EXACT_DAILY_GAMERS))
    for approx, exact in zip(approx_rows, exact_rows, strict=True):
        assert approx[:3] == exact[:3]
        assert abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_approx_daily_gamers_are_within_tolerance_for_large_groups(spark):
    events_df = spark.range(400_000).selectExpr(
        "if(id = 0, 'only nulls', 'many') AS country",
        "if(id = 0, NULL, string(id % 200000)) AS gamer_name",
        "TIMESTAMP_NTZ '2024-03-04 10:00:00' AS gamer_ltz_name",
    )
    estimates = dict(
        daily_gamers(events_df).select("country", "approx_gamers").collect()
    )
    assert estimates == {"only nulls": 0, "many": pytest.approx(200_000, rel=0.05)}


def test_approx_quantiles_are_within_rank_tolerance(spark, input_folder):
    amounts_by_group = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(input_folder, SORTED_AMOUNTS))
    }
    approx_rows = collect_sorted_rows(cards.card_amount_quantiles(spark, input_folder))
    assert len(approx_rows) == len(amounts_by_group)
    for currency, kind, row_count, *quantiles in approx_rows:
        amounts = amounts_by_group[currency, kind]
        assert row_count == len(amounts)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - probability * row_count) <= 0.001 * row_count + 1
                for rank in ranks
            )


def test_stream_merge_keeps_one_source_row_per_key(spark, input_folder):
    enriched = set(collect_sorted_rows(run_sql(input_folder, ENRICHED_EVENTS)))
    merged = collect_sorted_rows(games.game_logs_stream_merge(spark, input_folder))
    assert set(merged) <= enriched
    assert (
        len(merged)
        == len({row[1:4] for row in merged})
        == len({row[1:4] for row in enriched})
    )


def test_preview_returns_ten_distinct_unmodified_documents(spark, input_folder):
    staged_rows = collect_sorted_rows(
        run_sql(input_folder, "SELECT file_name, doc_no, doc FROM device_docs")
    )
    preview_rows = collect_sorted_rows(devices.device_docs_preview(spark, input_folder))
    assert len(preview_rows) == len(set(preview_rows) & set(staged_rows)) == 10


def test_linear_fit_matches_least_squares_and_predicts_held_out_rows():
    rng = np.random.default_rng(1)
    features = rng.normal([1e6, 0], [1e4, 1e-3], (400, 2))
    target = 3 + features @ [0.002, -5_000] + rng.normal(0, 0.1, 400)
    df = make_df(
        zip(range(400), *features.T, target), "n int, x double, y double, target double"
    )

    model = fit_linear(df.where("n < 300"), ["x", "y"], "target")
    expected_coefficients = np.linalg.lstsq(
        np.c_[np.ones(300), features[:300]], target[:300]
    )[0]
    assert [model.intercept, *model.slopes.values()] == pytest.approx(
        expected_coefficients, rel=1e-6
    )
    mean_absolute_error = avg(F.abs(model.estimate() - df.target))
    assert df.where("n >= 300").agg(mean_absolute_error).first()[0] < 0.12


def test_linear_fit_handles_constant_feature_and_empty_training_set():
    df = make_df(
        [(1, 5, 2), (2, 5, 4), (3, 5, None)], "x double, y double, target double"
    )
    model = fit_linear(df, ["x", "y"], "target")
    assert df.where("x = 3").select(model.estimate()).first()[0] == pytest.approx(6)
    assert fit_linear(df.where("x = 3"), ["x", "y"], "target") is None
