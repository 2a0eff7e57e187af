"""Independent SQL (DuckDB dialect) for the exact feature jobs of :mod:`pipecast.plans.models`."""

from pipecast.plans.study_sql import HISTORY_CTES

ENCODER_LEVELS_SQL = HISTORY_CTES + """
, levels AS (
    SELECT DISTINCT column_name, level FROM (
        SELECT 'customer' AS column_name, customer AS level FROM labelled
        UNION ALL SELECT 'industry', industry FROM labelled
        UNION ALL SELECT 'region', region FROM labelled
        UNION ALL SELECT 'campaign', campaign FROM labelled
        UNION ALL SELECT 'customer_type', customer_type FROM labelled
        UNION ALL SELECT 'owner', owner FROM labelled
        UNION ALL SELECT 'stage', stage FROM labelled
        UNION ALL SELECT 'last_stage', last_stage FROM labelled
    ) WHERE level IS NOT NULL
),
coded AS (
    SELECT column_name, level,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code,
           CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS n_levels
    FROM levels
)
SELECT column_name, level, code, CASE WHEN code > 0 THEN code - 1 END AS one_hot_index, n_levels FROM coded
"""

NUMERIC_FEATURE_RANGES_SQL = HISTORY_CTES + """
, lab AS (
    SELECT l.*, m.counts FROM labelled l LEFT JOIN (
        SELECT opportunity_name, upload_date, map_from_entries(list(struct_pack(k := product, v := n))) AS counts
        FROM (SELECT opportunity_name, upload_date, product, count(*) AS n FROM trimmed
              WHERE product IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    ) m USING (opportunity_name, upload_date)
),
products AS (SELECT DISTINCT unnest(map_keys(counts)) AS product FROM lab)
SELECT 'expected_closing' AS feature, CAST(min(expected_closing) AS DOUBLE) AS min_value,
       CAST(max(expected_closing) AS DOUBLE) AS max_value FROM lab
UNION ALL SELECT 'volume', CAST(min(volume) AS DOUBLE), CAST(max(volume) AS DOUBLE) FROM lab
UNION ALL SELECT 'timediff_since_create', CAST(min(timediff_since_create) AS DOUBLE),
                 CAST(max(timediff_since_create) AS DOUBLE) FROM lab
UNION ALL
SELECT 'count_' || p.product, CAST(min(coalesce(l.counts[p.product], 0)) AS DOUBLE),
       CAST(max(coalesce(l.counts[p.product], 0)) AS DOUBLE)
FROM products p, lab l GROUP BY p.product
"""

BALANCED_CLASS_WEIGHTS_SQL = HISTORY_CTES + """
SELECT label, count(*) AS n_rows, (SELECT count(*) FROM labelled) / (2.0 * count(*)) AS weight
FROM labelled GROUP BY label
"""
