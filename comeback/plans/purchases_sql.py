"""DuckDB SQL equivalents of the purchase jobs."""

from comeback.plans.shared_sql import (
    LABELLED_VISITS_CTE,
    PRODUCT_LINES_CTE,
    MICROS_TO_CURRENCY_EXPR,
    VISITS_CTE,
)

CONVERSION_RATE = """
SELECT count(DISTINCT fullvisitorid) AS total_visitors,
       count(DISTINCT fullvisitorid) FILTER (totals.transactions IS NOT NULL) AS total_purchasers,
       100 * total_purchasers / nullif(total_visitors, 0) AS conversion_rate
FROM web_sessions
"""

CONVERSION_BY_SEGMENT = f"""
WITH {VISITS_CTE}, segments AS (
    SELECT fullvisitorid, transactions, is_return_purchase,
           unnest(['channelgrouping', 'source', 'medium', 'devicecategory', 'country']) AS dimension,
           unnest([channelgrouping, source, medium, devicecategory, coalesce(country, '')]) AS segment
    FROM visits WHERE fullvisitorid IS NOT NULL
)
SELECT dimension, segment, count(*) AS sessions, count(DISTINCT fullvisitorid) AS visitors,
       count(DISTINCT fullvisitorid) FILTER (transactions IS NOT NULL) AS purchasers,
       count(DISTINCT fullvisitorid) FILTER (is_return_purchase) AS return_buyers,
       100 * purchasers / visitors AS conversion_rate
FROM segments GROUP BY dimension, segment
"""

ROLLING_CONVERSION = f"""
WITH {VISITS_CTE}, dated AS (
    SELECT DISTINCT fullvisitorid, date, day, transactions IS NOT NULL AS converted
    FROM visits WHERE fullvisitorid IS NOT NULL AND day IS NOT NULL
)
SELECT ends.date, count(DISTINCT fullvisitorid) FILTER (dated.day = ends.day) AS day_visitors,
       count(DISTINCT fullvisitorid) AS visitors, count(DISTINCT fullvisitorid) FILTER (converted) AS purchasers,
       100 * purchasers / visitors AS conversion_rate
FROM (SELECT DISTINCT date, day FROM dated) AS ends JOIN dated ON dated.day BETWEEN ends.day - 27 AND ends.day
GROUP BY ends.date
"""

PRODUCT_SALES = f"""
WITH {VISITS_CTE}, {PRODUCT_LINES_CTE}
SELECT v2productname, v2productcategory, units_sold, {MICROS_TO_CURRENCY_EXPR} AS revenue
FROM (SELECT v2productname, v2productcategory, sum(productquantity)::BIGINT AS units_sold,
             sum(localproductrevenue) AS micros
      FROM product_lines GROUP BY ALL)
"""

TOP_PRODUCTS = f"""
{PRODUCT_SALES}
ORDER BY revenue DESC NULLS LAST, v2productname NULLS FIRST, v2productcategory NULLS FIRST LIMIT 5
"""

TOP_PRODUCTS_BY_MONTH = f"""
WITH {VISITS_CTE}, {PRODUCT_LINES_CTE}, sales AS (
    SELECT date[:6] AS visit_month, v2productcategory, v2productname,
           sum(productquantity)::BIGINT AS units_sold, sum(localproductrevenue) AS micros
    FROM product_lines WHERE day IS NOT NULL AND localproductrevenue IS NOT NULL GROUP BY ALL
)
SELECT visit_month, v2productcategory,
       row_number() OVER (shelf ORDER BY {MICROS_TO_CURRENCY_EXPR} DESC, v2productname NULLS FIRST) AS revenue_rank,
       v2productname, units_sold, {MICROS_TO_CURRENCY_EXPR} AS revenue, micros / nullif(sum(micros) OVER shelf, 0) AS revenue_share
FROM sales WINDOW shelf AS (PARTITION BY visit_month, v2productcategory) QUALIFY revenue_rank <= 5
"""

RETURN_BUYER_COUNTS = f"""
WITH {VISITS_CTE}
SELECT came_back::BIGINT AS will_buy_on_return_visit, count(fullvisitorid) AS total_visitors
FROM (SELECT fullvisitorid, bool_or(is_return_purchase) AS came_back FROM visits GROUP BY ALL) GROUP BY ALL
"""

RETURN_BUYER_RATE = f"""
WITH {VISITS_CTE}
SELECT count(DISTINCT fullvisitorid) FILTER (is_return_purchase) AS return_buyers,
       count(DISTINCT fullvisitorid) AS total_visitors,
       100 * return_buyers / nullif(total_visitors, 0) AS return_buyer_pct,
       100 * return_buyers / nullif(total_visitors - return_buyers, 0) AS buyers_per_100_others
FROM visits
"""

LONGEST_FIRST_VISITS = f"""
WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}
SELECT coalesce(bounces, 0) AS bounces, coalesce(timeonsite, 0) AS time_on_site, will_buy_on_return_visit
FROM labelled WHERE newvisits = 1 ORDER BY 2 DESC, 1, 3 LIMIT 10
"""

CHECKOUT_PROGRESS = """
WITH per_hit AS (
    SELECT fullvisitorid || '-' || visitid AS unique_session_id, unnest(hits).ecommerceaction.action_type AS action
    FROM web_sessions
), coded AS (
    SELECT *, CASE WHEN regexp_full_match(action, '[0-9]{1,9}') THEN action::BIGINT END AS code FROM per_hit
)
SELECT unique_session_id, max(code) AS latest_ecommerce_progress, count(*) AS hit_count,
       count(*) - count(code) AS unreadable_hits
FROM coded WHERE unique_session_id IS NOT NULL GROUP BY unique_session_id
"""

CHECKOUT_FUNNEL = f"""
WITH {VISITS_CTE}, steps AS (
    SELECT CASE WHEN newvisits = 1 THEN 'first' WHEN newvisits IS NULL THEN 'return' ELSE 'other' END AS visit_kind,
           devicecategory, progress, unnest([0, 1, 2, 3, 5, 6])::BIGINT AS step
    FROM visits WHERE progress IS NOT NULL
)
SELECT *, reached / first(reached) OVER funnel AS overall_rate,
       reached / nullif(lag(reached) OVER funnel, 0) AS step_rate
FROM (SELECT visit_kind, devicecategory, step, count(*) FILTER (progress >= step) AS reached FROM steps GROUP BY ALL)
WINDOW funnel AS (PARTITION BY visit_kind, devicecategory ORDER BY step)
"""

RETURN_PURCHASE_COHORTS = f"""
WITH {VISITS_CTE}, starts AS (
    SELECT fullvisitorid, min(day) AS start FROM visits
    WHERE fullvisitorid IS NOT NULL AND day IS NOT NULL AND newvisits = 1 GROUP BY ALL
), waits AS (
    SELECT strftime(start, '%Y%m') AS cohort_month, (
        SELECT min(day) FROM visits
        WHERE visits.fullvisitorid = starts.fullvisitorid AND is_return_purchase AND day >= start
    ) - start AS days
    FROM starts
)
SELECT *, (sum(visitors) OVER (PARTITION BY cohort_month))::BIGINT AS cohort_visitors,
       CASE WHEN weeks_later IS NOT NULL THEN
           sum(visitors) OVER (PARTITION BY cohort_month ORDER BY weeks_later NULLS LAST) / cohort_visitors
       END AS cumulative_rate
FROM (SELECT cohort_month, days // 7 AS weeks_later, count(*) AS visitors FROM waits GROUP BY ALL)
"""

VIEWED_THEN_BOUGHT = f"""
WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}, {PRODUCT_LINES_CTE}, views AS (
    SELECT DISTINCT fullvisitorid, will_buy_on_return_visit, unnest(hit.product).v2productname AS v2productname
    FROM (SELECT fullvisitorid, will_buy_on_return_visit, unnest(hits) AS hit FROM labelled WHERE newvisits = 1)
    WHERE hit.ecommerceaction.action_type = '2'
), sales AS (
    SELECT DISTINCT fullvisitorid, v2productname, true AS sold
    FROM product_lines WHERE is_return_purchase AND localproductrevenue > 0
)
SELECT v2productname, count(*) AS viewers, sum(will_buy_on_return_visit)::BIGINT AS return_buyers,
       count(sold) AS same_product_buyers, same_product_buyers / viewers AS same_product_rate
FROM views LEFT JOIN sales USING (fullvisitorid, v2productname)
WHERE v2productname IS NOT NULL GROUP BY v2productname
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {VISITS_CTE}, {PRODUCT_LINES_CTE}, items AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS baskets FROM (
        SELECT DISTINCT fullvisitorid, visitid, v2productname AS name FROM product_lines
        WHERE transactions > 0 AND localproductrevenue > 0 AND fullvisitorid || visitid || name IS NOT NULL)
), everyone AS (SELECT count(DISTINCT (fullvisitorid, visitid)) AS n FROM items)
SELECT one.name AS product_name, two.name AS other_product_name, count(*) AS pair_baskets,
       one.baskets AS product_baskets, two.baskets AS other_baskets, count(*) / (FROM everyone) AS support,
       count(*) / one.baskets AS confidence, count(*) / one.baskets * (FROM everyone) / two.baskets AS lift
FROM items AS one JOIN items AS two USING (fullvisitorid, visitid) WHERE one.name <> two.name
GROUP BY one.name, two.name, one.baskets, two.baskets
"""

ATTRIBUTE_PURCHASES = """
WITH visits AS (
    SELECT fullvisitorid, visitid, min(visitstarttime) AS start,
           first(channelgrouping ORDER BY visitstarttime, channelgrouping NULLS FIRST) AS channelgrouping,
           coalesce(bool_or(totals.transactions > 0), false) AS bought,
           coalesce(sum(list_sum([list_sum([line.localproductrevenue FOR line IN h.product]) FOR h IN hits])), 0)
               / 1e6 AS revenue
    FROM (SELECT DISTINCT * FROM web_sessions WHERE fullvisitorid || visitid || visitstarttime IS NOT NULL)
    GROUP BY fullvisitorid, visitid
), paths AS (
    SELECT list(channelgrouping ORDER BY start, visitid) AS channels, max(revenue) FILTER (bought) AS revenue
    FROM (SELECT *, count(*) FILTER (bought) OVER (PARTITION BY fullvisitorid ORDER BY start DESC, visitid DESC) AS path
          FROM visits)
    WHERE path > 0 GROUP BY fullvisitorid, path
), credits AS (
    SELECT 'linear' AS attribution, unnest(channels) AS channelgrouping, 1 / len(channels) AS credit, revenue FROM paths
    UNION ALL SELECT 'first_touch', channels[1], 1, revenue FROM paths
    UNION ALL SELECT 'last_touch', channels[-1], 1, revenue FROM paths
)
SELECT attribution, channelgrouping, sum(credit) AS purchases, sum(credit * revenue) AS revenue
FROM credits GROUP BY ALL
"""
