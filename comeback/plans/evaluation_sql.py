"""DuckDB reference queries for the scorer evaluation jobs."""

from comeback.plans.shared_sql import (
    LABELLED_SCORES_CTE,
    MODEL_QUALITY_EXPR,
    RANKED_SCORES_CTE,
    VISITS_CTE,
    build_rank_sum_auc_query,
)

_LABELLED_SCORE_CTES = f"{VISITS_CTE}, {RANKED_SCORES_CTE}, {LABELLED_SCORES_CTE}"

EVALUATE_SCORES = f"WITH {_LABELLED_SCORE_CTES} SELECT *, {MODEL_QUALITY_EXPR} AS model_quality FROM ({build_rank_sum_auc_query('judged', 'scorer')})"

MONTHLY_SCORER_GRADES = f"""
WITH {_LABELLED_SCORE_CTES}, monthly AS (SELECT *, strftime(scored_at, '%Y%m') AS score_month FROM judged)
SELECT *, {MODEL_QUALITY_EXPR} AS model_quality FROM ({build_rank_sum_auc_query("monthly", "scorer, score_month")})
"""

ROC_CURVE = f"""
WITH {_LABELLED_SCORE_CTES}
SELECT DISTINCT scorer, prob AS threshold,
       (sum(bought) OVER from_top)::BIGINT AS true_positives,
       (sum(1 - bought) OVER from_top)::BIGINT AS false_positives,
       true_positives / nullif(sum(bought) OVER (PARTITION BY scorer), 0) AS recall,
       false_positives / nullif(sum(1 - bought) OVER (PARTITION BY scorer), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_rate
FROM judged WINDOW from_top AS (PARTITION BY scorer ORDER BY prob DESC)
"""

THRESHOLD_METRICS = f"""
WITH {_LABELLED_SCORE_CTES}, with_default AS (
    SELECT scorer, 'best_f1' AS choice, prob, bought AS positive, 1 - bought AS negative FROM judged
    UNION ALL
    SELECT DISTINCT scorer, 'default', 0.5, 0, 0 FROM judged
), matrices AS (
    SELECT DISTINCT scorer, choice, prob AS threshold,
           coalesce(sum(positive) OVER above, 0)::BIGINT AS tp, coalesce(sum(negative) OVER above, 0)::BIGINT AS fp,
           (sum(positive) OVER rest)::BIGINT AS fn, (sum(negative) OVER rest)::BIGINT AS tn
    FROM with_default
    WINDOW above AS (PARTITION BY scorer ORDER BY prob DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           rest AS (PARTITION BY scorer ORDER BY prob)
)
SELECT *, tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM matrices QUALIFY row_number() OVER (PARTITION BY scorer, choice ORDER BY f1 DESC, threshold DESC) = 1
"""

AUC_BY_SEGMENT = f"""
WITH {_LABELLED_SCORE_CTES}, segmented AS (
    SELECT scorer, prob, bought, unnest(['channelgrouping', 'devicecategory', 'country']) AS dimension,
           unnest([channel, device, land]) AS segment
    FROM judged LEFT JOIN (
        SELECT fullvisitorid, visitid, min(channelgrouping) AS channel, min(devicecategory) AS device,
               min(country) AS land
        FROM visits GROUP BY ALL
    ) USING (fullvisitorid, visitid)
)
{build_rank_sum_auc_query("segmented", "scorer, dimension, segment")}
"""

AUC_DIFFERENCE_TEST = f"""
WITH {_LABELLED_SCORE_CTES}, paired AS (
    FROM judged WHERE scorer IN ('coarse', 'fine') QUALIFY count(*) OVER (PARTITION BY fullvisitorid, visitid) = 2
), placed AS (
    SELECT *, CASE WHEN bought = 1
        THEN (sum(1 - bought) OVER upward - sum(1 - bought) OVER tied / 2) / nullif(sum(1 - bought) OVER whole, 0)
        ELSE (sum(bought) OVER downward - sum(bought) OVER tied / 2) / nullif(sum(bought) OVER whole, 0)
        END AS placement
    FROM paired
    WINDOW whole AS (PARTITION BY scorer), tied AS (PARTITION BY scorer, prob),
           upward AS (PARTITION BY scorer ORDER BY prob), downward AS (PARTITION BY scorer ORDER BY prob DESC)
), per_visit AS (
    SELECT bought = 1 AS positive, max(placement) FILTER (scorer = 'coarse') AS coarse,
           max(placement) FILTER (scorer = 'fine') AS fine
    FROM placed GROUP BY fullvisitorid, visitid, bought
)
SELECT count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       avg(coarse) FILTER (positive) AS auc_coarse, avg(fine) FILTER (positive) AS auc_fine,
       sqrt(var_samp(fine - coarse) FILTER (positive) / positives
            + var_samp(fine - coarse) FILTER (NOT positive) / negatives) AS std_error,
       (auc_fine - auc_coarse) / nullif(std_error, 0) AS z_score
FROM per_visit
"""

CALIBRATION_TABLE = f"""
WITH {_LABELLED_SCORE_CTES}
SELECT scorer, least(floor(prob * 20), 19)::BIGINT AS bin, count(*) AS visits, sum(bought)::BIGINT AS positives,
       avg(prob) AS mean_prob, avg(bought) AS observed_rate, avg((prob - bought) ** 2) AS brier,
       avg(-ln(greatest(if(bought = 1, prob, 1 - prob), 1e-15))) AS log_loss
FROM judged GROUP BY ALL
"""
