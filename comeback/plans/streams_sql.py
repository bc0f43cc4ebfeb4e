"""DuckDB SQL batch queries that reproduce the final results of the streaming jobs."""

from comeback.plans.serving_sql import SCORE_WITH_STORED_MODEL
from comeback.plans.shared_sql import EXPORT_CTES, VISITS_CTE, LATEST_UPDATES_CTE

STREAM_LOAD_SESSIONS = f"""
WITH {EXPORT_CTES}
SELECT date, count(*) AS sessions, count(DISTINCT fullvisitorid) AS visitors,
       count(*) FILTER (newvisits = 1) AS first_visits, sum(hit_count)::BIGINT AS hit_count,
       sum(revenue_micros)::BIGINT AS revenue_micros
FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM accepted) GROUP BY date
"""

STREAM_UPSERT_SESSIONS = f"""
WITH {LATEST_UPDATES_CTE}
SELECT fullvisitorid, visitid, date, update_id, totals.newvisits, totals.transactions, totals.timeonsite,
       totals.pageviews, trafficsource.source, coalesce(len(hits), 0) AS hit_count
FROM winners
"""

STREAM_PRODUCT_REVENUE = f"""
WITH {LATEST_UPDATES_CTE}
SELECT line.v2productname, line.v2productcategory, count(*) AS product_lines,
       sum(line.productquantity)::BIGINT AS units_sold, sum(line.localproductrevenue)::BIGINT AS revenue_micros
FROM (SELECT unnest(hit.product) AS line FROM (SELECT unnest(hits) AS hit FROM winners)) GROUP BY ALL
"""

STREAM_DAILY_CONVERSION = """
SELECT visitstarttime::DATE AS visit_day, channelgrouping, count(*) AS sessions,
       count(DISTINCT fullvisitorid) AS visitors,
       count(DISTINCT fullvisitorid) FILTER (totals.transactions IS NOT NULL) AS purchasers,
       100 * purchasers / visitors AS conversion_rate
FROM web_sessions WHERE fullvisitorid IS NOT NULL AND visitstarttime IS NOT NULL GROUP BY visit_day, channelgrouping
"""

STREAM_RETURN_LABELS = f"""
WITH {VISITS_CTE}
SELECT fullvisitorid, count(*) AS sessions, bool_or(is_return_purchase)::BIGINT AS will_buy_on_return_visit,
       min(date) FILTER (newvisits = 1) AS first_visit_date,
       min(date) FILTER (is_return_purchase) AS first_purchase_date
FROM visits WHERE fullvisitorid IS NOT NULL GROUP BY fullvisitorid
"""

STREAM_SCORE_FIRST_VISITS = f"""
SELECT fullvisitorid, visitid, prob FROM ({SCORE_WITH_STORED_MODEL})
WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL AND prob >= 0.1
QUALIFY row_number() OVER (PARTITION BY fullvisitorid ORDER BY prob DESC, visitid) = 1
"""

STREAM_SCORE_OUTCOMES = f"""
WITH {VISITS_CTE}, purchases AS (
    SELECT DISTINCT fullvisitorid, visitid AS purchase_visitid, visitstarttime
    FROM visits WHERE is_return_purchase AND visitid IS NOT NULL
)
SELECT score_id, scorer, fullvisitorid, prob, purchase_visitid,
       (epoch_us(visitstarttime) - epoch_us(scored_at)) // 1000000 AS seconds_later
FROM visit_scores JOIN purchases USING (fullvisitorid)
WHERE prob BETWEEN 0 AND 1 AND visitstarttime > scored_at AND visitstarttime <= scored_at + INTERVAL 720 HOURS
"""
