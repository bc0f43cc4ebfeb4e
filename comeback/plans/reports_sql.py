"""DuckDB SQL equivalents of the standard extracts and reports."""

from comeback.plans import purchases_sql
from comeback.plans.shared_sql import (
    LABELLED_VISITS_CTE,
    PRODUCT_LINES_CTE,
    MICROS_TO_CURRENCY_EXPR,
    VISITS_CTE,
)

_WITH_CLAUSE = f"WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}, {PRODUCT_LINES_CTE}"
_VISIT_KEY = "fullvisitorid, visitid, date"
_VISIT_REVENUE_MICROS = "list_sum([line.localproductrevenue FOR line IN lines])"

FLAT_SESSIONS = f"""{_WITH_CLAUSE}
SELECT {_VISIT_KEY}, channelgrouping, transactions, newvisits, bounces, timeonsite, pageviews, source, medium,
       devicecategory, country, hit_count, coalesce(len(lines), 0) AS product_lines,
       list_sum([line.productquantity FOR line IN lines])::BIGINT AS units, {_VISIT_REVENUE_MICROS}::BIGINT AS revenue_micros
FROM visits
"""

ANONYMOUS_SESSIONS = f"SELECT * EXCLUDE (fullvisitorid, visitid) FROM ({FLAT_SESSIONS})"

VISIT_DURATIONS = f"""{_WITH_CLAUSE}
SELECT {_VISIT_KEY}, timeonsite / 60 AS minutes_on_site, timeonsite / nullif(pageviews, 0) AS seconds_per_page FROM visits
"""

VISIT_ORIGINS = f"{_WITH_CLAUSE} SELECT {_VISIT_KEY}, source, medium, devicecategory, country FROM visits"

VISITS_WITH_DEFAULTS = f"""{_WITH_CLAUSE}
SELECT {_VISIT_KEY}, coalesce(bounces, 0) AS bounces, coalesce(timeonsite, 0) AS time_on_site,
       coalesce(country, '') AS country
FROM visits
"""

PURCHASE_FLAGS = f"""{_WITH_CLAUSE}
SELECT {_VISIT_KEY}, (transactions IS NOT NULL)::BIGINT AS is_conversion,
       (coalesce(transactions, 0) > 0)::BIGINT AS is_purchase, is_return_purchase::BIGINT AS is_return_purchase
FROM visits
"""

FIRST_VISIT_PURCHASES = f"{_WITH_CLAUSE} SELECT {_VISIT_KEY}, transactions FROM visits WHERE newvisits = 1 AND transactions > 0"

RETURN_VISIT_CONVERSIONS = f"""{_WITH_CLAUSE}
SELECT {_VISIT_KEY}, transactions FROM visits WHERE newvisits IS NULL AND transactions IS NOT NULL
"""

ABANDONED_CHECKOUTS = f"""{_WITH_CLAUSE}
SELECT {_VISIT_KEY}, channelgrouping FROM visits
WHERE newvisits = 1 AND data_split = 'score' AND progress >= 5 AND transactions IS NULL
"""

LABELLED_FIRST_VISITS = f"{_WITH_CLAUSE} SELECT {_VISIT_KEY}, will_buy_on_return_visit FROM labelled WHERE newvisits = 1"

EVALUATION_WINDOW_TRAFFIC = f"""{_WITH_CLAUSE}
SELECT date, count(*) AS sessions FROM visits WHERE data_split = 'eval' GROUP BY date
"""

SHOP_TOTALS = f"""{_WITH_CLAUSE}
SELECT count(*) AS sessions, count(DISTINCT fullvisitorid) AS visitors, sum({_VISIT_REVENUE_MICROS})::BIGINT AS revenue_micros,
       revenue_micros / nullif(visitors, 0) AS micros_per_visitor
FROM visits
"""

VISIT_FREQUENCY = f"""{_WITH_CLAUSE}
SELECT sessions, count(*) AS visitors, sum(will_buy_on_return_visit)::BIGINT AS return_buyers
FROM (SELECT fullvisitorid, will_buy_on_return_visit, count(*) AS sessions FROM labelled GROUP BY ALL) GROUP BY ALL
"""

BASKET_SIZES = f"""{_WITH_CLAUSE}
SELECT coalesce(len([line FOR line IN lines IF line.localproductrevenue IS NOT NULL]), 0) AS paid_lines,
       count(*) AS purchases
FROM visits WHERE transactions > 0 GROUP BY ALL
"""

FIRST_VISIT_ACTIONS = f"""{_WITH_CLAUSE}
SELECT will_buy_on_return_visit, hit.ecommerceaction.action_type, count(*) AS hits
FROM (SELECT will_buy_on_return_visit, unnest(hits) AS hit FROM labelled WHERE newvisits = 1) GROUP BY ALL
"""

ACTION_SPELLINGS = """
SELECT action_type, count(*) AS hits,
       CASE WHEN regexp_full_match(action_type, '[0-9]{1,9}') THEN action_type::BIGINT END AS action_code
FROM (SELECT unnest(hits).ecommerceaction.action_type AS action_type FROM web_sessions) GROUP BY action_type
"""

CHECKOUT_STAGES = f"""{_WITH_CLAUSE}
SELECT CASE WHEN progress IS NULL THEN 'unknown' WHEN progress = 0 THEN 'browsed'
            WHEN progress <= 2 THEN 'saw products' WHEN progress <= 4 THEN 'filled basket'
            WHEN progress = 5 THEN 'in checkout'
            WHEN len([h FOR h IN hits IF regexp_full_match(h.ecommerceaction.action_type, '0{{0,8}}6')]) > 0
            THEN 'ordered' ELSE 'refund or other' END AS stage, count(*) AS sessions
FROM visits GROUP BY ALL
"""

FURTHEST_ACTION_BY_VISITOR = f"""{_WITH_CLAUSE}
SELECT fullvisitorid, max(progress) AS latest_ecommerce_progress FROM labelled GROUP BY ALL
"""

VISITORS_BY_CHANNEL = "SELECT channelgrouping, count(DISTINCT fullvisitorid) AS visitors FROM web_sessions GROUP BY ALL"

ENGAGEMENT_BY_CHANNEL = f"""{_WITH_CLAUSE}
SELECT channelgrouping, 100 * count(*) FILTER (bounces = 1) / count(*) AS bounce_pct,
       avg(coalesce(pageviews, 0)) AS pages_per_session
FROM visits GROUP BY ALL
"""

OUTCOMES_BY_DEVICE = f"""{_WITH_CLAUSE}
SELECT devicecategory, count(*) FILTER (newvisits = 1) AS first_visits,
       count(*) FILTER (transactions > 0) AS purchases, count(*) FILTER (is_return_purchase) AS return_purchases
FROM visits GROUP BY ALL
"""

SESSIONS_BY_COUNTRY = f"{_WITH_CLAUSE} SELECT coalesce(country, '') AS country, count(*) AS sessions FROM visits GROUP BY ALL"

REVENUE_BY_COUNTRY = f"""{_WITH_CLAUSE}
SELECT country, {MICROS_TO_CURRENCY_EXPR} AS revenue
FROM (SELECT coalesce(country, '') AS country, sum({_VISIT_REVENUE_MICROS}) AS micros FROM visits GROUP BY ALL)
"""

TRAFFIC_MIX = f"""{_WITH_CLAUSE}
SELECT CASE WHEN newvisits = 1 THEN 'first' WHEN newvisits IS NULL THEN 'return' ELSE 'other' END AS visit_kind,
       medium, devicecategory, coalesce(bounces, 0) AS bounces, count(*) AS sessions
FROM visits GROUP BY ALL
"""

SOURCE_MEDIUM_TRAFFIC = f"""{_WITH_CLAUSE}
SELECT source || ' / ' || medium AS source_medium, count(*) AS sessions FROM visits GROUP BY ALL
"""

TOP_SOURCES = f"""{_WITH_CLAUSE}
SELECT source, count(*) AS first_visits FROM visits WHERE newvisits = 1 GROUP BY ALL
ORDER BY first_visits DESC, source NULLS FIRST LIMIT 10
"""

PRODUCT_SALES = purchases_sql.PRODUCT_SALES

CATEGORY_SALES = f"""{_WITH_CLAUSE}
SELECT v2productcategory, sum(productquantity)::BIGINT AS units_sold, sum(localproductrevenue)::BIGINT AS revenue_micros
FROM product_lines GROUP BY ALL
"""

CUSTOMERS_BY_REVENUE = f"""{_WITH_CLAUSE}
SELECT fullvisitorid, sum({_VISIT_REVENUE_MICROS})::BIGINT AS revenue_micros FROM labelled WHERE transactions > 0
GROUP BY ALL ORDER BY revenue_micros DESC NULLS LAST, fullvisitorid
"""
