"""DuckDB reference queries for the label and feature jobs."""

from comeback.plans.shared_sql import (
    LABELLED_VISITS_CTE,
    MERGED_SESSIONS_CTE,
    RICH_FEATURES_CTE,
    VISITS_CTE,
    LATEST_UPDATES_CTE,
)

_NUMERIC_FEATURES = (
    "['latest_ecommerce_progress', 'bounces', 'time_on_site', 'pageviews']"
)
_CATEGORICAL_FEATURES = (
    "['source', 'medium', 'channelgrouping', 'devicecategory', 'country']"
)

_BUCKET_CTES = f"""{VISITS_CTE}, {LABELLED_VISITS_CTE}, {RICH_FEATURES_CTE}, bucketed AS (
    SELECT data_split, will_buy_on_return_visit AS bought, unnest({_NUMERIC_FEATURES} || {_CATEGORICAL_FEATURES}) AS feature,
           unnest([latest_ecommerce_progress, bounces, floor(time_on_site / 60)::BIGINT, pageviews]::VARCHAR[]
                  || [source, medium, channelgrouping, devicecategory, country]) AS bucket
    FROM rich
)"""

RETURN_PURCHASE_LABELS = f"""
WITH {VISITS_CTE}
SELECT fullvisitorid, bool_or(is_return_purchase)::BIGINT AS will_buy_on_return_visit FROM visits GROUP BY ALL
"""

REFRESH_LABELS = f"""
WITH {LATEST_UPDATES_CTE}, {MERGED_SESSIONS_CTE}, afresh AS (
    SELECT fullvisitorid,
           coalesce(bool_or(totals.newvisits IS NULL AND totals.transactions > 0), false)::BIGINT AS new_label
    FROM merged WHERE fullvisitorid IS NOT NULL GROUP BY ALL
)
SELECT fullvisitorid, will_buy_on_return_visit AS old_label, new_label
FROM afresh LEFT JOIN ({RETURN_PURCHASE_LABELS}) USING (fullvisitorid)
WHERE old_label IS DISTINCT FROM new_label
"""

LABELLED_HITS = f"""
WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}
SELECT fullvisitorid, visitid, date, generate_subscripts(hits, 1) AS hit_index,
       unnest(hits).ecommerceaction.action_type AS action_type, will_buy_on_return_visit
FROM labelled
"""

HORIZON_LABELS = f"""
WITH {VISITS_CTE}, known AS (FROM visits WHERE fullvisitorid IS NOT NULL AND day <= DATE '2017-08-01'), waits AS (
    SELECT *, (
        SELECT min(known.day) FROM known
        WHERE known.fullvisitorid = firsts.fullvisitorid AND is_return_purchase AND known.day >= firsts.day
    ) - day AS days_to_purchase
    FROM (SELECT DISTINCT fullvisitorid, visitid, date, day FROM known WHERE newvisits = 1) AS firsts
)
SELECT fullvisitorid, visitid, date, days_to_purchase,
       CASE WHEN days_to_purchase <= 30 THEN 1
            WHEN day + 30 <= DATE '2017-08-01' THEN 0 END::BIGINT AS bought_within_30_days
FROM waits
"""

LABEL_LEAKAGE_AUDIT = f"""
WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}, audited AS (
    SELECT *, min(date) FILTER (is_return_purchase) OVER (PARTITION BY fullvisitorid)
              <= MAP {{'train': '20170430', 'eval': '20170630', 'score': '20170801'}}[data_split] AS was_known
    FROM labelled
)
SELECT data_split, count(*) AS first_visits, sum(will_buy_on_return_visit)::BIGINT AS positives,
       count(*) FILTER (was_known) AS known_positives, positives - known_positives AS leaked_positives,
       leaked_positives / nullif(positives, 0) AS leaked_share
FROM audited WHERE newvisits = 1 AND data_split <> 'none' GROUP BY data_split
"""

FIRST_VISIT_WINDOW = f"""
WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}
SELECT data_split, count(*) AS first_visits, count(*) FILTER (hit_count > 0) AS with_hits,
       count(DISTINCT fullvisitorid) AS visitors, sum(will_buy_on_return_visit)::BIGINT AS positives,
       positives / first_visits AS base_rate
FROM labelled WHERE newvisits = 1 GROUP BY data_split
"""

BASIC_FEATURES = f"""
WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}
SELECT data_split, coalesce(bounces, 0) AS bounces, coalesce(timeonsite, 0) AS time_on_site, will_buy_on_return_visit
FROM labelled WHERE newvisits = 1 AND data_split <> 'none'
"""

RICH_FEATURES = (
    f"WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}, {RICH_FEATURES_CTE} SELECT * FROM rich"
)

ENCODE_FEATURES = f"""
WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}, {RICH_FEATURES_CTE}, cells AS (
    SELECT data_split, unique_session_id, unnest(range(9)) AS place, unnest({_NUMERIC_FEATURES} || {_CATEGORICAL_FEATURES}) AS feature,
           unnest([NULL, NULL, NULL, NULL, source, medium, channelgrouping, devicecategory, country]) AS category,
           unnest([latest_ecommerce_progress, bounces, time_on_site, pageviews, 1, 1, 1, 1, 1])::DOUBLE AS number
    FROM rich
), terms AS (
    SELECT feature, category, coalesce(avg(number) FILTER (data_split = 'train'), 0) AS mean,
           row_number() OVER (ORDER BY place, count(*) DESC, category NULLS FIRST) - 1 AS slot
    FROM cells WHERE data_split = 'train' OR place < 4 GROUP BY place, feature, category
)
SELECT data_split, unique_session_id, cells.feature, cells.category, coalesce(number, mean) AS encoded_value, slot
FROM cells JOIN terms ON cells.feature = terms.feature AND cells.category IS NOT DISTINCT FROM terms.category
"""

RETURN_RATE_BY_FEATURE = f"""
WITH {_BUCKET_CTES}
SELECT feature, bucket, count(*) AS visits, sum(bought)::BIGINT AS buyers, avg(bought) AS return_rate,
       return_rate / nullif((SELECT avg(will_buy_on_return_visit) FROM rich WHERE data_split = 'train'), 0) AS lift
FROM bucketed WHERE data_split = 'train' GROUP BY feature, bucket
"""

FEATURE_CORRELATIONS = f"""
WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}, {RICH_FEATURES_CTE}, numbers AS (
    SELECT row_id,
        unnest(['bounces', 'latest_ecommerce_progress', 'pageviews', 'time_on_site',
                'will_buy_on_return_visit']) AS name,
        unnest([bounces, latest_ecommerce_progress, pageviews, time_on_site, will_buy_on_return_visit]) AS number
    FROM (SELECT *, row_number() OVER (ORDER BY rich) AS row_id FROM rich WHERE data_split = 'train'
          UNION ALL BY NAME SELECT 0 AS row_id)
)
SELECT a.name AS column_a, b.name AS column_b, count(a.number + b.number) AS pair_rows,
       nullif(corr(a.number, b.number), 'nan') AS correlation
FROM numbers AS a JOIN numbers AS b ON a.row_id = b.row_id AND a.name < b.name GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH {_BUCKET_CTES}, counts AS (
    SELECT later, feature, bucket, count(*) FILTER (data_split = 'train') AS before,
           count(*) FILTER (data_split = later) AS after
    FROM (SELECT *, unnest(['eval', 'score']) AS later FROM bucketed)
    WHERE data_split IN ('train', later) GROUP BY ALL
), shares AS (
    SELECT *, (before + 0.5) / sum(before + 0.5) OVER pair AS p, (after + 0.5) / sum(after + 0.5) OVER pair AS q
    FROM counts WINDOW pair AS (PARTITION BY later, feature)
)
SELECT later AS data_split, feature, count(*) AS buckets,
       coalesce(sum(after) FILTER (before = 0), 0)::BIGINT AS unseen_rows, sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY later, feature HAVING sum(before) > 0 AND sum(after) > 0
"""

VISITOR_HISTORY_FEATURES = f"""
WITH {VISITS_CTE}, whole AS (
    SELECT fullvisitorid, visitid, epoch_us(min(visitstarttime)) AS start, max(progress) AS progress,
           coalesce(bool_or(transactions > 0), false)::BIGINT AS bought
    FROM visits WHERE fullvisitorid || visitid || visitstarttime IS NOT NULL GROUP BY fullvisitorid, visitid
)
SELECT fullvisitorid, visitid, bought, count(*) OVER history AS prior_visits,
       count(*) FILTER (bought = 1) OVER history AS prior_purchases, count(*) OVER month AS visits_last_30_days,
       (start - max(start) OVER history) // 1000000 AS seconds_since_visit,
       (start - max(start) FILTER (bought = 1) OVER history) // 1000000 AS seconds_since_purchase,
       max(progress) OVER history AS prior_progress
FROM whole
WINDOW history AS (PARTITION BY fullvisitorid ORDER BY start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       month AS (PARTITION BY fullvisitorid ORDER BY start RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING)
"""
