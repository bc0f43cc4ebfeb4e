"""DuckDB reference queries for the ingest jobs."""

from comeback.plans.shared_sql import (
    EXPORT_CTES,
    MERGED_SESSIONS_CTE,
    VISITS_CTE,
    LATEST_UPDATES_CTE,
)

LOAD_SESSIONS = f"WITH {EXPORT_CTES} SELECT * EXCLUDE (payload) FROM accepted"

VALIDATE_EXPORT_LINES = f"WITH {EXPORT_CTES} SELECT line_id, file_name, reason FROM checked WHERE reason IS NOT NULL"

LOAD_PARQUET_SESSIONS = f"""
WITH {VISITS_CTE}
SELECT strftime(day, '%Y%m%d') AS date, count(*) AS sessions, count(DISTINCT fullvisitorid) AS visitors,
       sum(hit_count)::BIGINT AS hit_count, sum(coalesce(len(lines), 0))::BIGINT AS product_lines,
       sum(list_sum([line.localproductrevenue FOR line IN lines]))::BIGINT AS revenue_micros
FROM visits GROUP BY day
"""

MERGE_SESSION_UPDATES = f"""
WITH {LATEST_UPDATES_CTE}, {MERGED_SESSIONS_CTE}
SELECT fullvisitorid, visitid, date, update_id, totals.newvisits, totals.transactions, totals.timeonsite,
       totals.pageviews, trafficsource.source, coalesce(len(hits), 0) AS hit_count
FROM merged
"""

SESSION_QUALITY_REPORT = f"""
WITH {VISITS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fullvisitorid, visitid, date) AS nth_of_key,
           row_number() OVER (PARTITION BY fullvisitorid, newvisits) AS nth_of_kind
    FROM visits
), counts AS (
    SELECT count(*) AS all_rows,
        count(*) FILTER (fullvisitorid IS NULL OR fullvisitorid = '') AS missing_visitor,
        count(*) FILTER (visitid IS NULL) AS missing_visit,
        count(*) FILTER (day IS NULL) AS bad_date,
        count(*) FILTER (totals IS NULL) AS missing_totals,
        count(*) FILTER (hit_count = 0) AS no_hits,
        count(*) FILTER (len([h FOR h IN hits
            IF NOT regexp_full_match(h.ecommerceaction.action_type, '[0-9]{{1,9}}')]) > 0) AS bad_action,
        count(*) FILTER (transactions = 0) AS zero_transactions,
        count(*) FILTER (newvisits <> 1) AS odd_newvisits,
        count(*) FILTER (timeonsite < 0) AS negative_time,
        count(*) FILTER (nth_of_key > 1 AND (fullvisitorid || visitid || date) IS NOT NULL) AS repeated_key,
        count(*) FILTER (nth_of_kind > 1 AND newvisits = 1 AND fullvisitorid IS NOT NULL) AS extra_first_visit
    FROM numbered
)
SELECT check_name, failing_rows, failing_rows / nullif(all_rows, 0) AS failing_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME check_name VALUE failing_rows)
"""

STITCH_SPLIT_VISITS = """
SELECT fullvisitorid, visitid, count(*) AS pieces, min(date) AS first_date, max(date) AS last_date,
       coalesce(bool_or(totals.newvisits = 1), false) AS is_first_visit,
       sum(totals.transactions)::BIGINT AS transactions, sum(totals.timeonsite)::BIGINT AS timeonsite,
       sum(totals.pageviews)::BIGINT AS pageviews, sum(coalesce(len(hits), 0))::BIGINT AS hit_count,
       max(list_max([h.ecommerceaction.action_type::BIGINT FOR h IN hits
           IF regexp_full_match(h.ecommerceaction.action_type, '[0-9]{1,9}')])) AS latest_ecommerce_progress
FROM (SELECT DISTINCT * FROM web_sessions)
WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL
GROUP BY fullvisitorid, visitid
"""

SESSION_KEYS = """
SELECT fullvisitorid, visitid, fullvisitorid || visitid AS plain_key,
       fullvisitorid || '-' || visitid AS dashed_key, count(*) AS session_rows
FROM web_sessions WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL
GROUP BY fullvisitorid, visitid
"""

SESSION_KEY_COLLISIONS = f"""
SELECT *, count(*) OVER (PARTITION BY plain_key) AS pairs_sharing FROM ({SESSION_KEYS}) QUALIFY pairs_sharing > 1
"""

UNNEST_HITS = """
SELECT fullvisitorid, visitid, date, generate_subscripts(hits, 1) AS hit_index,
       unnest(hits).ecommerceaction.action_type AS action_type
FROM web_sessions
"""

UNNEST_PRODUCTS = """
WITH per_hit AS (
    SELECT fullvisitorid, visitid, date, generate_subscripts(hits, 1) AS hit_index, unnest(hits) AS hit
    FROM web_sessions
), per_line AS (
    SELECT * EXCLUDE (hit), generate_subscripts(hit.product, 1) AS product_index,
           hit.ecommerceaction.action_type, unnest(hit.product) AS line
    FROM per_hit
)
SELECT * EXCLUDE (line), line.* FROM per_line
"""
