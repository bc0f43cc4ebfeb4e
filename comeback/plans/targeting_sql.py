"""DuckDB SQL equivalents of the targeting jobs."""

from comeback.plans.shared_sql import (
    LABELLED_SCORES_CTE,
    PRODUCT_LINES_CTE,
    RANKED_SCORES_CTE,
    VISITS_CTE,
)

RANK_BY_PROPENSITY = f"""
WITH {RANKED_SCORES_CTE} SELECT score_id, scorer, unique_session_id, prob, place AS propensity_rank FROM ranked
"""

TOP_FRACTION = f"""
WITH {RANKED_SCORES_CTE} SELECT score_id, scorer, fullvisitorid, unique_session_id, prob FROM ranked WHERE chosen
"""

DAILY_AUDIENCES = """
WITH daily AS (
    SELECT *, scored_at::DATE AS contact_day FROM visit_scores WHERE scorer = 'fine' AND prob BETWEEN 0 AND 1
    QUALIFY score_id = max(score_id) OVER (PARTITION BY contact_day, fullvisitorid, visitid)
), shortlisted AS (
    SELECT fullvisitorid, contact_day, visitid, prob, row_number() OVER (
        PARTITION BY contact_day ORDER BY prob DESC, fullvisitorid || '-' || visitid, score_id) AS day_rank
    FROM daily QUALIFY day_rank <= (6 * count(*) OVER (PARTITION BY contact_day) + 99) // 100
)
SELECT * FROM shortlisted QUALIFY row_number() OVER (PARTITION BY fullvisitorid ORDER BY contact_day, day_rank) = 1
"""

AUDIENCE_METRICS = f"""
WITH {VISITS_CTE}, {RANKED_SCORES_CTE}, {LABELLED_SCORES_CTE}
SELECT scorer, count(*) AS visits, sum(bought)::BIGINT AS buyers, avg(bought) AS base_rate,
       count(*) FILTER (chosen) AS audience_size, (sum(bought) FILTER (chosen))::BIGINT AS audience_buyers,
       audience_buyers / audience_size AS audience_precision, audience_buyers / nullif(buyers, 0) AS audience_capture,
       audience_precision / nullif(base_rate, 0) AS lift
FROM judged GROUP BY scorer
"""

BASE_RATE = f"SELECT scorer, visits, buyers, base_rate FROM ({AUDIENCE_METRICS})"
AUDIENCE_PRECISION = f"SELECT scorer, audience_size, audience_buyers, audience_precision FROM ({AUDIENCE_METRICS})"
AUDIENCE_CAPTURE = f"SELECT scorer, buyers, audience_buyers, audience_capture FROM ({AUDIENCE_METRICS})"
AUDIENCE_LIFT = (
    f"SELECT scorer, base_rate, audience_precision, lift FROM ({AUDIENCE_METRICS})"
)

GAINS_TABLE = f"""
WITH {VISITS_CTE}, {RANKED_SCORES_CTE}, {LABELLED_SCORES_CTE}, sized AS (
    SELECT *, place <= (audience_pct * scorer_rows + 99) // 100 AS inside
    FROM (SELECT scorer, prob, bought, place, scorer_rows, unnest(range(1, 101)) AS audience_pct FROM judged)
)
SELECT scorer, audience_pct, count(*) FILTER (inside) AS audience_size, min(prob) FILTER (inside) AS min_prob,
       (sum(bought) FILTER (inside))::BIGINT AS audience_buyers, audience_buyers / audience_size AS audience_precision,
       audience_buyers / nullif(sum(bought), 0) AS audience_capture, audience_precision / nullif(avg(bought), 0) AS lift
FROM sized GROUP BY scorer, audience_pct
"""

AUDIENCE_REVENUE_CAPTURE = f"""
WITH {VISITS_CTE}, {PRODUCT_LINES_CTE}, {RANKED_SCORES_CTE}, spending AS (
    SELECT fullvisitorid, sum(localproductrevenue) AS micros FROM product_lines WHERE is_return_purchase GROUP BY ALL
)
SELECT scorer, count(*) AS visitors, coalesce(sum(micros), 0)::BIGINT AS revenue_micros,
       count(*) FILTER (reached) AS audience_visitors,
       coalesce(sum(micros) FILTER (reached), 0)::BIGINT AS audience_revenue_micros,
       audience_revenue_micros / nullif(revenue_micros, 0) AS revenue_capture,
       revenue_capture * visitors / audience_visitors AS revenue_lift
FROM (SELECT scorer, fullvisitorid, bool_or(chosen) AS reached FROM ranked GROUP BY ALL)
LEFT JOIN spending USING (fullvisitorid) GROUP BY scorer
"""
