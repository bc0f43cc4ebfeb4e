"""CTEs shared by the ``*_sql`` modules. The comment above each one lists its dependencies."""

# No CTE dependencies. One flattened row per session.
VISITS_CTE = """visits AS (
    SELECT fullvisitorid, visitid, date, visitstarttime, channelgrouping, hits, totals,
           totals.transactions, totals.newvisits, totals.bounces, totals.timeonsite, totals.pageviews,
           trafficsource.source, trafficsource.medium, device.devicecategory, geonetwork.country,
           coalesce(len(hits), 0) AS hit_count,
           coalesce(totals.transactions > 0 AND totals.newvisits IS NULL, false) AS is_return_purchase,
           list_max([h.ecommerceaction.action_type::BIGINT FOR h IN hits
                     IF regexp_full_match(h.ecommerceaction.action_type, '[0-9]{1,9}')]) AS progress,
           flatten([h.product FOR h IN hits IF h.product IS NOT NULL]) AS lines,
           CASE WHEN regexp_full_match(date, '[0-9]{8}') AND date >= '0001'
                THEN try_strptime(date, '%Y%m%d')::DATE END AS day,
           CASE WHEN date BETWEEN '20160801' AND '20170430' THEN 'train'
                WHEN date BETWEEN '20170501' AND '20170630' THEN 'eval'
                WHEN date BETWEEN '20170701' AND '20170801' THEN 'score'
                ELSE 'none' END AS data_split
    FROM web_sessions
)"""

# Requires VISITS_CTE. Sessions with a non-null visitor ID, plus that visitor's label.
LABELLED_VISITS_CTE = """labelled AS (
    SELECT *, max(is_return_purchase::BIGINT) OVER (PARTITION BY fullvisitorid) AS will_buy_on_return_visit
    FROM visits WHERE fullvisitorid IS NOT NULL
)"""

# Requires VISITS_CTE. One row per product line.
PRODUCT_LINES_CTE = """product_lines AS (
    SELECT * EXCLUDE (line), line.* FROM (SELECT * EXCLUDE (hits, lines), unnest(lines) AS line FROM visits)
)"""

# Requires VISITS_CTE and LABELLED_VISITS_CTE. Rows with the rich model's nine features.
RICH_FEATURES_CTE = """rich AS (
    SELECT data_split,
           fullvisitorid || if(data_split = 'score', '-', '') || visitid AS unique_session_id,
           will_buy_on_return_visit, coalesce(bounces, 0) AS bounces, coalesce(timeonsite, 0) AS time_on_site,
           pageviews, source, medium, channelgrouping, devicecategory, coalesce(country, '') AS country,
           max(progress) AS latest_ecommerce_progress
    FROM labelled WHERE newvisits = 1 AND hit_count > 0 AND data_split <> 'none'
    GROUP BY ALL
)"""

# No CTE dependencies. The latest valid score per scorer and visit, with its rank and a flag for the top 6%.
RANKED_SCORES_CTE = """ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY scorer ORDER BY prob DESC, unique_session_id, score_id) AS place,
           count(*) OVER (PARTITION BY scorer) AS scorer_rows,
           place <= (6 * scorer_rows + 99) // 100 AS chosen
    FROM (
        SELECT *, fullvisitorid || '-' || visitid AS unique_session_id
        FROM visit_scores WHERE prob BETWEEN 0 AND 1
        QUALIFY score_id = max(score_id) OVER (PARTITION BY scorer, fullvisitorid, visitid)
    )
)"""

# Requires VISITS_CTE and RANKED_SCORES_CTE. The ranked scores with their 0/1 label.
LABELLED_SCORES_CTE = """judged AS (
    SELECT *, (EXISTS (
        FROM visits WHERE visits.fullvisitorid = ranked.fullvisitorid AND is_return_purchase
    ))::BIGINT AS bought
    FROM ranked
)"""

# No CTE dependencies. The latest version of each updated visit.
LATEST_UPDATES_CTE = """winners AS (
    FROM session_updates WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fullvisitorid, visitid, date ORDER BY exported_at DESC, update_id DESC) = 1
)"""

# Requires LATEST_UPDATES_CTE. The session table after upserting all updates.
MERGED_SESSIONS_CTE = """merged AS (
    FROM web_sessions ANTI JOIN winners USING (fullvisitorid, visitid, date)
    UNION ALL BY NAME
    FROM winners
)"""

# No CTE dependencies. Every export line with its rejection reason, if any, and the accepted lines as flattened rows.
EXPORT_CTES = """documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM export_lines
), shapes AS (
    SELECT *,
        json_type(doc, ['$.totals', '$.trafficSource', '$.device', '$.geoNetwork'])
            || json_type(doc, '$.hits[*]') || json_type(doc, '$.hits[*].eCommerceAction')
            || json_type(doc, '$.hits[*].product[*]') AS objects,
        [json_type(doc, '$.hits')] || json_type(doc, '$.hits[*].product') AS lists,
        json_extract(doc, ['$.visitId', '$.totals.transactions', '$.totals.newVisits', '$.totals.bounces',
                           '$.totals.timeOnSite', '$.totals.pageviews'])
            || json_extract(doc, '$.hits[*].product[*].productQuantity')
            || json_extract(doc, '$.hits[*].product[*].localProductRevenue') AS integers,
        json_extract(doc, ['$.fullVisitorId', '$.date', '$.channelGrouping', '$.trafficSource.source',
                           '$.trafficSource.medium', '$.device.deviceCategory', '$.geoNetwork.country'])
            || json_extract(doc, '$.hits[*].eCommerceAction.action_type')
            || json_extract(doc, '$.hits[*].product[*].v2ProductName')
            || json_extract(doc, '$.hits[*].product[*].v2ProductCategory') AS texts
    FROM documents
), checked AS MATERIALIZED (
    SELECT line_id, file_name, payload, doc, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
          OR len([t FOR t IN objects IF t NOT IN ('OBJECT', 'NULL')]) > 0
          OR len([t FOR t IN lists IF t NOT IN ('ARRAY', 'NULL')]) > 0
          OR len([v FOR v IN integers || texts IF json_type(v) IN ('OBJECT', 'ARRAY')]) > 0 THEN 'malformed'
        WHEN coalesce(doc ->> '$.fullVisitorId', '') = '' OR (doc ->> '$.visitId') IS NULL THEN 'missing_id'
        WHEN NOT coalesce(regexp_full_match(doc ->> '$.date', '[0-9]{8}'), false)
          OR (doc ->> '$.date') < '0001' OR try_strptime(doc ->> '$.date', '%Y%m%d') IS NULL THEN 'bad_date'
        WHEN len([v FOR v IN integers IF (v ->> '$') IS NOT NULL AND (
                 NOT regexp_full_match(v ->> '$', '-?[0-9]+') OR try_cast(v ->> '$' AS BIGINT) IS NULL)]) > 0
          THEN 'bad_number' END AS reason
    FROM shapes
), accepted AS (
    SELECT line_id, payload, doc ->> '$.fullVisitorId' AS fullvisitorid,
           (doc ->> '$.visitId')::BIGINT AS visitid, doc ->> '$.date' AS date,
           doc ->> '$.channelGrouping' AS channelgrouping,
           (doc ->> '$.totals.transactions')::BIGINT AS transactions,
           (doc ->> '$.totals.newVisits')::BIGINT AS newvisits,
           (doc ->> '$.totals.bounces')::BIGINT AS bounces,
           (doc ->> '$.totals.timeOnSite')::BIGINT AS timeonsite,
           (doc ->> '$.totals.pageviews')::BIGINT AS pageviews,
           doc ->> '$.trafficSource.source' AS source, doc ->> '$.trafficSource.medium' AS medium,
           doc ->> '$.device.deviceCategory' AS devicecategory, doc ->> '$.geoNetwork.country' AS country,
           len(json_extract(doc, '$.hits[*]')) AS hit_count,
           len(json_extract(doc, '$.hits[*].product[*]')) AS product_lines,
           list_sum((doc ->> '$.hits[*].product[*].productQuantity')::BIGINT[])::BIGINT AS units,
           list_sum((doc ->> '$.hits[*].product[*].localProductRevenue')::BIGINT[])::BIGINT AS revenue_micros
    FROM checked WHERE reason IS NULL
)"""

# Expressions that expect a summed ``micros`` column and a ``roc_auc`` column, respectively.
MICROS_TO_CURRENCY_EXPR = (
    "(sign(micros) * ((abs(micros) + 5000) // 10000))::DOUBLE / 100"
)
MODEL_QUALITY_EXPR = "['poor', 'not great', 'fair', 'good'][1 + len([b FOR b IN [0.7, 0.8, 0.9] IF roc_auc > b])]"


def build_rank_sum_auc_query(
    table: str, group_cols: str, score_col: str = "prob", label_col: str = "bought"
) -> str:
    """Build a query for visits, positives and ROC AUC per group, using the Mann-Whitney statistic on mid-ranks."""
    return f"""
    SELECT {group_cols}, count(*) AS visits, sum({label_col})::BIGINT AS positives,
           (sum(mid_rank * {label_col}) - positives * (positives + 1) / 2)
               / nullif(positives * (count(*) - positives), 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY {score_col})
                    + (count(*) OVER (PARTITION BY {group_cols}, {score_col}) - 1) / 2 AS mid_rank
          FROM {table})
    GROUP BY {group_cols}"""
