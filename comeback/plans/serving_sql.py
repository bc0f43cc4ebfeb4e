"""DuckDB SQL equivalents of the serving jobs, which apply imported models."""

from comeback.plans.shared_sql import (
    LABELLED_VISITS_CTE,
    MODEL_QUALITY_EXPR,
    RICH_FEATURES_CTE,
    VISITS_CTE,
    build_rank_sum_auc_query,
)

_NAMED_MODEL_WEIGHTS = "FROM model_weights WHERE model_namespace = 'ecommerce' AND model_name = 'imported_rich'"
_CURRENT_MODEL_WEIGHTS = (
    f"{_NAMED_MODEL_WEIGHTS} QUALIFY revision = max(revision) OVER ()"
)

_FIRST_VISITS = """
    SELECT fullvisitorid, visitid, date, day, progress AS latest_ecommerce_progress, coalesce(bounces, 0) AS bounces,
           coalesce(timeonsite, 0) AS time_on_site, pageviews, source, medium, channelgrouping, devicecategory,
           coalesce(country, '') AS country
    FROM visits WHERE newvisits = 1 AND hit_count > 0"""


def _build_scoring_ctes(inputs_query: str, weights_query: str) -> str:
    """Build the CTEs ``effects`` (per input row and matching weight) and ``scored`` (per input row and model)."""
    return f"""{VISITS_CTE}, {LABELLED_VISITS_CTE}, {RICH_FEATURES_CTE}, weights AS ({weights_query}), inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM ({inputs_query})
), cells AS (
    SELECT row_id,
        unnest(['intercept', 'latest_ecommerce_progress', 'bounces', 'time_on_site', 'pageviews']) AS feature,
        unnest([1, latest_ecommerce_progress, bounces, time_on_site, pageviews]) AS number, false AS is_text
    FROM inputs
    UNION ALL BY NAME
    SELECT row_id, unnest(['source', 'medium', 'channelgrouping', 'devicecategory', 'country']) AS feature,
        unnest([source, medium, channelgrouping, devicecategory, country]) AS text, true AS is_text
    FROM inputs
), effects AS (
    SELECT row_id, weights.*, weight * coalesce(number, fill_value, 0) AS effect
    FROM cells JOIN weights USING (feature) WHERE NOT is_text
    UNION ALL
    SELECT row_id, weights.*, weight FROM cells
    JOIN weights ON cells.feature = weights.feature AND text IS NOT DISTINCT FROM category WHERE is_text
), scored AS (
    SELECT *, 1 / (1 + exp(-z)) AS prob
    FROM inputs JOIN (
        SELECT row_id, model_namespace, model_name, revision, sum(effect) AS z FROM effects GROUP BY ALL
    ) USING (row_id)
)"""


SCORE_WITH_STORED_MODEL = f"""
WITH {_build_scoring_ctes(_FIRST_VISITS, _CURRENT_MODEL_WEIGHTS)}
SELECT fullvisitorid, visitid, date, prob, (z > 0)::BIGINT AS predicted_will_buy_on_return_visit FROM scored
"""

EXPECTED_BUYERS_BY_CHANNEL = f"""
WITH {_build_scoring_ctes(_FIRST_VISITS, _CURRENT_MODEL_WEIGHTS)}
SELECT channelgrouping, count(*) AS first_visits, sum(prob) AS expected_buyers FROM scored GROUP BY ALL
"""

CLASS_PROBABILITIES = f"""
WITH {_build_scoring_ctes("FROM rich WHERE data_split = 'score'", _CURRENT_MODEL_WEIGHTS)}
SELECT unique_session_id, will_buy_on_return_visit, (prob > 0.5)::BIGINT AS predicted_will_buy_on_return_visit,
       unnest([1, 0])::BIGINT AS label, unnest([scored.prob, 1 - scored.prob]) AS prob
FROM scored
"""

EXPLAIN_PREDICTIONS = f"""
WITH {_build_scoring_ctes("FROM rich WHERE data_split = 'score'", _CURRENT_MODEL_WEIGHTS)}, reasons AS (
    SELECT row_id, feature, coalesce(sum(effect), 0) AS contribution
    FROM cells LEFT JOIN effects USING (row_id, feature) WHERE feature <> 'intercept' GROUP BY ALL
)
SELECT unique_session_id,
       row_number() OVER (PARTITION BY row_id ORDER BY abs(contribution) DESC, feature) AS reason_rank,
       feature, contribution
FROM reasons JOIN inputs USING (row_id) QUALIFY reason_rank <= 3
"""

EVALUATE_STORED_MODELS = f"""
WITH {_build_scoring_ctes("FROM rich WHERE data_split = 'eval'", "FROM model_weights")}, measured AS (
    {build_rank_sum_auc_query("scored", "model_namespace, model_name, revision", "z", "will_buy_on_return_visit")}
)
SELECT model_namespace, model_name, revision,
       revision = max(revision) OVER (PARTITION BY model_namespace, model_name) AS is_current,
       coalesce(measured.visits, 0) AS eval_rows, coalesce(positives, 0) AS positives, roc_auc,
       {MODEL_QUALITY_EXPR} AS model_quality
FROM (SELECT DISTINCT model_namespace, model_name, revision FROM model_weights)
LEFT JOIN measured USING (model_namespace, model_name, revision)
"""

BACKFILL_DAILY_SCORES = f"""
WITH {_build_scoring_ctes(_FIRST_VISITS, _NAMED_MODEL_WEIGHTS)}
SELECT date, revision, count(*) AS scored_rows, count(*) FILTER (z > 0) AS predicted_buyers,
       sum(prob) AS expected_buyers, max(prob) AS max_prob
FROM scored
WHERE day IS NOT NULL AND revision = (SELECT if(date >= '20170701', max(w.revision), min(w.revision)) FROM weights w)
GROUP BY ALL
"""
