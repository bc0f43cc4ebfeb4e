"""Test approximate results against their error bounds and fitted statistics against brute-force references."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, pmod

from comeback.ml import calibration
from comeback.ml.store import ModelStore, ModelNotFoundError
from comeback.operators import sketches, transitions
from comeback.plans import estimates, evaluation, purchases, targeting
from comeback.plans.shared_sql import (
    LABELLED_SCORES_CTE,
    LABELLED_VISITS_CTE,
    PRODUCT_LINES_CTE,
    RANKED_SCORES_CTE,
    VISITS_CTE,
)
from comeback.session import create_small_df
from comeback.settings import LABEL
from tests.brute_force import column, fit_isotonic, pairwise_auc
from tests.builders import make_df, hit, session
from tests.compare import collect_records, run_sql, collect_tuples
from tests.runs import parametrize_job_runs


def run_exact_query(select: str, data_dir: str) -> list[dict]:
    return collect_records(
        run_sql(
            f"WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}, {PRODUCT_LINES_CTE}, {RANKED_SCORES_CTE}, {LABELLED_SCORES_CTE} {select}",
            data_dir,
        )
    )


def group_by_key(rows: list[dict], *key_cols: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


def match_results_to_truth(results, ground_truth: list[dict], *key_cols: str):
    """Pair each result row with the ground-truth rows for its key, requiring exactly one result per key."""
    results, ground_truth = group_by_key(
        collect_records(results), *key_cols
    ), group_by_key(ground_truth, *key_cols)
    assert results.keys() == ground_truth.keys()
    return [(result, ground_truth[key]) for key, (result,) in results.items()]


@parametrize_job_runs(estimates.approx_conversion_rollup, on="shop odd_shop")
def test_conversion_rollup(run):
    ground_truth = run_exact_query(
        """SELECT fullvisitorid, transactions, unnest(['day', 'month', 'all']) AS grain,
                  unnest([date, date[:6], 'all']) AS period FROM labelled WHERE day IS NOT NULL""",
        run.data_dir,
    )
    for result, rows in match_results_to_truth(
        run.table, ground_truth, "grain", "period"
    ):
        purchasers = {
            row["fullvisitorid"] for row in rows if row["transactions"] is not None
        }
        assert result["sessions"] == len(rows)
        assert result["visitors"] == pytest.approx(
            len({row["fullvisitorid"] for row in rows}), rel=0.03
        )
        assert result["purchasers"] == pytest.approx(len(purchasers), rel=0.03)
        assert result["conversion_rate"] == pytest.approx(
            100 * result["purchasers"] / result["visitors"]
        )


@parametrize_job_runs(estimates.approx_engagement_quantiles, on="shop odd_shop")
def test_engagement_quantiles(run):
    ground_truth = run_exact_query(
        f"""SELECT *, unnest([25, 50, 75, 90, 99]) AS pct FROM (
                SELECT {LABEL}, unnest(['time_on_site', 'pageviews']) AS measure,
                       unnest([coalesce(timeonsite, 0), pageviews]) AS value FROM labelled WHERE newvisits = 1)
            WHERE value IS NOT NULL""",
        run.data_dir,
    )
    for result, rows in match_results_to_truth(
        run.table, ground_truth, LABEL, "measure", "pct"
    ):
        values = column(rows, "value")
        quantile = result["quantile_value"]
        assert result["value_count"] == len(values)
        assert quantile in values
        assert (
            (values < quantile).mean() - 0.001
            <= result["pct"] / 100
            <= (values <= quantile).mean() + 0.001
        )


@parametrize_job_runs(estimates.approx_audience_cutoff, on="shop odd_shop")
def test_audience_cutoff(run):
    ground_truth = run_exact_query("FROM ranked", run.data_dir)
    for result, rows in match_results_to_truth(run.table, ground_truth, "scorer"):
        probs = column(rows, "prob")
        cutoff = result["cutoff"]
        counts = len(probs), (probs > cutoff).sum(), (probs == cutoff).sum()
        assert (result["visits"], result["above_cutoff"], result["at_cutoff"]) == counts
        assert (probs > cutoff).mean() <= 0.0605 and (probs >= cutoff).mean() >= 0.0595


@parametrize_job_runs(estimates.approx_roc_auc, on="shop odd_shop")
def test_monthly_auc(run):
    ground_truth = run_exact_query(
        "SELECT *, unnest([strftime(scored_at, '%Y%m'), 'all']) AS period FROM judged",
        run.data_dir,
    )
    for result, rows in match_results_to_truth(
        run.table, ground_truth, "scorer", "period"
    ):
        labels = column(rows, "bought")
        assert (result["visits"], result["positives"]) == (len(rows), labels.sum())
        assert result["roc_auc"] == pytest.approx(
            pairwise_auc(column(rows, "prob"), labels), abs=0.0015
        )


def test_auc_summaries_handle_tightly_clustered_scores(spark):
    scored_df = spark.range(6000).select(
        lit("crowded").alias("scorer"),
        make_date(lit(2017), (col("id") % 3 + 1).cast("int"), lit(1)).alias(
            "scored_at"
        ),
        (0.5 + col("id") * 1e-13).alias("prob"),
        (pmod(F.hash("id"), 20_000) < col("id")).cast("long").alias(LABEL),
    )
    auc_df = sketches.estimate_auc_from_summaries(
        sketches.monthly_score_summaries(scored_df, ["scorer"]), ["scorer"]
    )
    rows = collect_records(scored_df)
    expected = pairwise_auc(column(rows, "prob"), column(rows, LABEL))
    assert auc_df.filter("period = 'all'").first().roc_auc == pytest.approx(
        expected, abs=0.0015
    )


@parametrize_job_runs(estimates.approx_heavy_keys, on="shop odd_shop")
def test_heavy_keys(run):
    ground_truth = run_exact_query(
        """SELECT key_kind, key_value, (sum(count(*)) OVER (PARTITION BY key_kind))::BIGINT AS total, count(*) AS own
           FROM (SELECT unnest(['visitor', 'source']) AS key_kind, unnest([fullvisitorid, source]) AS key_value
                 FROM visits UNION ALL SELECT 'product', v2productname FROM product_lines)
           WHERE key_value IS NOT NULL GROUP BY key_kind, key_value QUALIFY 100 * own >= total""",
        run.data_dir,
    )
    assert collect_tuples(run.table) == sorted(
        tuple(row.values()) for row in ground_truth
    )


@parametrize_job_runs(targeting.bootstrap_audience_lift, on="shop odd_shop")
def test_bootstrap_interval_matches_reference_resampling(run):
    visitors = run_exact_query(
        """SELECT scorer, count(*) AS visits, sum(bought) AS buyers, count(*) FILTER (chosen) AS chosen,
                  count(*) FILTER (chosen AND bought = 1) AS chosen_buyers
           FROM judged GROUP BY scorer, fullvisitorid ORDER BY fullvisitorid""",
        run.data_dir,
    )
    for result, rows in match_results_to_truth(run.table, visitors, "scorer"):
        counts = np.column_stack(
            [
                column(rows, name)
                for name in ("visits", "buyers", "chosen", "chosen_buyers")
            ]
        )
        rng = np.random.default_rng(1)
        totals = [
            counts.sum(axis=0),
            *(rng.choice(counts, len(counts)).sum(axis=0) for _ in range(4000)),
        ]
        observed_lift, *lifts = [
            audience_buyers * visits / (size * buyers)
            for visits, buyers, size, audience_buyers in totals
            if size * buyers
        ]
        bounds = np.percentile(lifts, [1, 4.5, 95.5, 99]) + [-1e-9, 1e-9, -1e-9, 1e-9]
        assert (result["visits"], result["lift"]) == pytest.approx(
            (totals[0][0], observed_lift)
        )
        assert bounds[0] <= result["lift_low"] <= bounds[1]
        assert bounds[2] <= result["lift_high"] <= bounds[3]


@parametrize_job_runs(targeting.bootstrap_audience_lift, on="odd_shop")
def test_bootstrap_is_deterministic_regardless_of_partitioning(spark, run):
    assert collect_tuples(
        targeting.bootstrap_audience_lift(spark, run.data_dir)
    ) == collect_tuples(run.table)


@parametrize_job_runs(evaluation.calibrate_scores, on="shop odd_shop")
def test_calibration_matches_isotonic_regression(run):
    ground_truth = run_exact_query(
        """SELECT scorer, prob, count(*) AS visits, sum(bought)::BIGINT AS positives
           FROM judged GROUP BY ALL ORDER BY ALL""",
        run.data_dir,
    )
    fits = [
        fit_isotonic(column(rows, "visits"), column(rows, "positives"))
        for rows in group_by_key(ground_truth, "scorer").values()
    ]
    results = sorted(collect_tuples(run.table))
    assert [result[:-1] for result in results] == [
        tuple(row.values()) for row in ground_truth
    ]
    assert [result[-1] for result in results] == pytest.approx(np.concatenate(fits))


@parametrize_job_runs(evaluation.calibrate_scores)
def test_stored_calibration_applies_to_unseen_scores(spark, run):
    fitted_rows = [row for row in run.rows if row["scorer"] == "fine"]
    calibration_store = calibration.CalibrationStore(
        ModelStore.inside(spark, run.output_dir)
    )
    steps = calibration_store.load("fine")
    with pytest.raises(ModelNotFoundError):
        calibration_store.load("unknown")
    unseen_df = create_small_df(
        spark,
        [("fine", 0.0), ("fine", 0.123456789), ("unknown", 0.5)],
        "scorer string, prob double",
    )
    lower_step_prob = max(
        row["calibrated_prob"] for row in fitted_rows if row["prob"] <= 0.123456789
    )
    calibrated_probs = [
        row[-1]
        for row in collect_tuples(
            calibration.apply_calibration(unseen_df, steps, ["scorer"])
        )
    ]
    assert calibrated_probs == [
        min(column(fitted_rows, "calibrated_prob")),
        lower_step_prob,
        None,
    ]


def test_pool_count_is_bounded_by_positives_for_continuous_scores(spark, as_if_huge):
    positives = (pmod(F.hash("id"), 500) == 0).cast("long").alias("positives")
    outcomes_df = spark.range(50_000).select(
        (col("id") / 50_000).alias("prob"), lit(1).alias("visits"), positives
    )
    pools = collect_records(calibration.pool_non_increasing_runs(outcomes_df, []))
    assert sum(pool["visits"] for pool in pools) == 50_000
    assert len(pools) <= sum(pool["positives"] for pool in pools) + 4 < 200


@parametrize_job_runs(purchases.checkout_completion_chance, on="shop odd_shop")
def test_purchase_probabilities_satisfy_markov_chain_equations(run):
    transition_counts = defaultdict(Counter)
    for row in run_exact_query(
        "SELECT [h.ecommerceaction.action_type FOR h IN hits] AS actions FROM visits",
        run.data_dir,
    ):
        codes = [
            int(text)
            for text in row["actions"] or []
            if re.fullmatch("[0-9]{1,9}", text or "")
        ]
        for code, target in zip(codes, [*codes[1:], "exit"]):
            if code == 6:
                break
            transition_counts[code][target] += 1
    results = {row["action_code"]: row for row in run.rows}
    probs = {code: row["purchase_chance"] for code, row in results.items()} | {
        6: 1,
        "exit": 0,
    }
    assert results.keys() == transition_counts.keys()
    for code, targets in transition_counts.items():
        assert (results[code]["moves"], results[code]["exits"]) == (
            targets.total(),
            targets["exit"],
        )
        assert probs[code] == pytest.approx(
            np.mean([probs[target] for target in targets.elements()])
        )


def build_action_transitions(spark, *paths: str):
    return transitions.count_action_transitions(
        make_df(spark, [session(hits=map(hit, path.split())) for path in paths])
    )


@pytest.mark.parametrize("block_codes", [1, 1000])
def test_purchase_probabilities_are_independent_of_block_size(spark, block_codes):
    probs_df = transitions.compute_purchase_probabilities(
        build_action_transitions(spark, "1 1 1 2 6 4", "1 2", "2 3 6", "3", "9", "6"),
        block_codes,
    )
    half = pytest.approx(0.5)
    assert collect_tuples(probs_df) == [
        (1, 4, 0, half),
        (2, 3, 1, half),
        (3, 2, 1, half),
        (9, 1, 1, 0),
    ]


@pytest.mark.parametrize("block_codes", [2, 1000])
def test_markov_chain_handles_cycles_within_and_across_blocks(spark, block_codes):
    # One visit cycles between states 7 and 8 250 times. For the other cycle, p1 = 3/4 + p2/4 and p2 = p1/4.
    transitions_df = build_action_transitions(
        spark, "7 8 " * 250 + "6", "1 2 1 6", "1 6", "1 6", "2", "2", "2", *["9"] * 5
    )
    probs = dict(
        collect_tuples(
            transitions.compute_purchase_probabilities(
                transitions_df, block_codes, 1e-7
            ).drop("moves", "exits")
        )
    )
    assert probs == pytest.approx({1: 0.8, 2: 0.2, 7: 1, 8: 1, 9: 0})


def test_markov_chain_raises_when_not_converged(spark):
    with pytest.raises(transitions.ChainConvergenceError):
        transitions.compute_purchase_probabilities(
            build_action_transitions(spark, "1 2 1 2 6"), block_codes=1, max_passes=2
        )


@parametrize_job_runs(
    estimates.approx_conversion_rollup,
    estimates.approx_engagement_quantiles,
    estimates.approx_audience_cutoff,
    estimates.approx_roc_auc,
    estimates.approx_heavy_keys,
    targeting.bootstrap_audience_lift,
    evaluation.calibrate_scores,
    purchases.checkout_completion_chance,
    on="empty_shop",
)
def test_empty_input_returns_no_estimates(run):
    assert run.rows == []
