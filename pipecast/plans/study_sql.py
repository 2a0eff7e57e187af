"""Independent SQL (DuckDB dialect) for the snapshot jobs of :mod:`pipecast.plans.study`.

Each constant is a complete query over the input tables registered as views
under their own names; tests run it next to the Spark job and compare rows.
The SQL is written independently of the Spark plans (joins and correlated
lookups where the jobs use windows), so the two check each other.
"""

# Trimmed lines, rollup rows, per-opportunity history and labelled rows.
HISTORY_CTES = """
WITH trimmed AS (
    SELECT * FROM snapshot_lines
    WHERE NOT coalesce(stage IN ('Won', 'Lost'), false)
       OR coalesce(stage IS DISTINCT FROM last_stage, false)
),
rollup AS (
    SELECT upload_date, opportunity_name, customer, industry, region, campaign, customer_type,
           owner, stage, expected_closing, created, last_stage,
           CASE WHEN stage IN ('Won', 'Lost') THEN stage ELSE 'Open' END AS status,
           CAST(sum(volume) AS DECIMAL(28, 2)) AS volume
    FROM trimmed
    WHERE upload_date IS NOT NULL AND opportunity_name IS NOT NULL AND customer IS NOT NULL
      AND industry IS NOT NULL AND region IS NOT NULL AND campaign IS NOT NULL
      AND customer_type IS NOT NULL AND owner IS NOT NULL AND stage IS NOT NULL
      AND expected_closing IS NOT NULL AND created IS NOT NULL AND last_stage IS NOT NULL
    GROUP BY ALL
),
opp AS (
    SELECT opportunity_name,
           CASE WHEN bool_or(status = 'Won') THEN 'Won'
                WHEN bool_or(status = 'Lost') THEN 'Lost' ELSE 'Open' END AS outcome,
           count(DISTINCT upload_date) AS n_snapshots,
           min(upload_date) AS first_upload,
           max(upload_date) AS last_upload,
           min(upload_date) FILTER (WHERE status = 'Won') AS won_upload,
           min(created) AS first_created
    FROM rollup GROUP BY opportunity_name
),
keys AS (SELECT DISTINCT opportunity_name, upload_date, status FROM rollup),
ends AS (
    SELECT o.opportunity_name, o.first_upload AS f, o.last_upload AS l,
           bool_or(k.status <> 'Open' AND k.upload_date = o.last_upload) AS closed_at_l,
           bool_or(k.status = 'Open' AND k.upload_date = o.first_upload) AS open_at_f
    FROM opp o JOIN keys k USING (opportunity_name)
    GROUP BY ALL
),
targets AS (
    SELECT k.opportunity_name, k.upload_date, k.status,
           CAST(CASE WHEN k.status = 'Open' THEN k.upload_date - e.l ELSE k.upload_date - e.f END AS INTEGER) AS timediff,
           CAST(k.upload_date - o.first_created AS INTEGER) AS timediff_since_create,
           CAST(CASE WHEN k.status = 'Open'
                     THEN (CASE WHEN e.closed_at_l THEN e.l - e.f ELSE 0 END) - (k.upload_date - e.l) + 7
                     ELSE (CASE WHEN e.open_at_f THEN e.f - e.l ELSE 0 END) - (k.upload_date - e.f) END AS INTEGER)
               AS time_diff_to_close,
           CAST(CASE WHEN k.status = 'Open' THEN
                (SELECT min(c.upload_date) FROM keys c
                 WHERE c.opportunity_name = k.opportunity_name AND c.status <> 'Open'
                   AND c.upload_date > k.upload_date) - k.upload_date END AS INTEGER) AS days_to_close
    FROM keys k JOIN ends e USING (opportunity_name) JOIN opp o USING (opportunity_name)
),
labelled AS (
    SELECT r.upload_date, r.opportunity_name, r.customer, r.industry, r.region, r.campaign,
           r.customer_type, r.owner, r.stage, r.expected_closing, r.created, r.last_stage, r.volume,
           CASE WHEN o.outcome = 'Won' THEN 1 ELSE 0 END AS label,
           t.time_diff_to_close, t.days_to_close, t.timediff_since_create
    FROM rollup r
    JOIN opp o USING (opportunity_name)
    JOIN targets t ON t.opportunity_name = r.opportunity_name AND t.upload_date = r.upload_date
                  AND t.status = r.status
    WHERE r.status = 'Open' AND o.outcome IN ('Won', 'Lost')
),
won AS (
    SELECT opportunity_name, upload_date, volume FROM rollup WHERE status = 'Won'
),
scores AS (
    SELECT opportunity_name, upload_date, stage, label, expected_closing, volume,
           CASE stage WHEN '1. Marketing' THEN 0.05 WHEN '2. Prospect' THEN 0.1
                      WHEN '3. Discovery' THEN 0.25 WHEN '4. Identify Pains' THEN 0.5
                      WHEN '5. Value Proposition' THEN 0.8 WHEN '6. Final bid' THEN 0.9
                      WHEN 'Won' THEN 1.0 WHEN 'Lost' THEN 0.0 END::DOUBLE AS stage_probability,
           CASE stage WHEN '1. Marketing' THEN 154 WHEN '2. Prospect' THEN 112
                      WHEN '3. Discovery' THEN 91 WHEN '4. Identify Pains' THEN 63
                      WHEN '5. Value Proposition' THEN 42 WHEN '6. Final bid' THEN 28
                      WHEN 'Won' THEN 0 WHEN 'Lost' THEN 0 END::INTEGER AS default_days
    FROM labelled
),
cohort AS (
    SELECT DISTINCT l.upload_date, l.opportunity_name, w.upload_date AS won_upload_date, w.volume
    FROM (SELECT DISTINCT upload_date, opportunity_name FROM labelled) l
    JOIN won w USING (opportunity_name)
),
cohort_rows AS (
    SELECT l.upload_date, l.opportunity_name, w.upload_date AS won_upload_date, w.volume
    FROM (SELECT DISTINCT upload_date, opportunity_name FROM labelled) l
    JOIN won w USING (opportunity_name)
),
monthly AS (
    SELECT upload_date, month, coalesce(sum(g), 0)::DOUBLE AS guessed,
           CAST(coalesce(sum(a), 0) AS DECIMAL(38, 2)) AS actual
    FROM (
        SELECT upload_date,
               CAST(date_trunc('month', upload_date + expected_closing) AS DATE) AS month,
               CAST(volume AS DOUBLE) * stage_probability AS g, NULL::DECIMAL(38, 2) AS a
        FROM scores WHERE volume IS NOT NULL AND stage_probability IS NOT NULL AND expected_closing IS NOT NULL
        UNION ALL
        SELECT upload_date, CAST(date_trunc('month', won_upload_date) AS DATE), NULL, volume
        FROM cohort_rows
    ) GROUP BY upload_date, month
),
monthly_q AS (
    SELECT *, year(month + INTERVAL 11 MONTH) * 4 + quarter(month + INTERVAL 11 MONTH) - 1 AS q FROM monthly
),
quarter_grid AS (
    SELECT upload_date, unnest(generate_series(min(q), max(q))) AS q FROM monthly_q GROUP BY upload_date
),
quarterly AS (
    SELECT g.upload_date,
           CAST(g.q // 4 AS INTEGER) AS fiscal_year,
           CAST(g.q % 4 + 1 AS INTEGER) AS fiscal_quarter,
           CAST(make_date(CAST(g.q // 4 AS INTEGER) - 1, 2, 1) + to_months(CAST(3 * (g.q % 4) AS INTEGER)) AS DATE)
               AS quarter_start,
           coalesce(sum(m.guessed), 0)::DOUBLE AS guessed,
           CAST(coalesce(sum(m.actual), 0) AS DECIMAL(38, 2)) AS actual
    FROM quarter_grid g LEFT JOIN monthly_q m ON m.upload_date = g.upload_date AND m.q = g.q
    GROUP BY ALL
),
errors AS (
    SELECT d.upload_date, m.monthly_mae, q.quarterly_mae,
           CAST(coalesce(m.n_months, 0) AS INTEGER) AS n_months,
           CAST(coalesce(q.n_quarters, 0) AS INTEGER) AS n_quarters
    FROM (SELECT DISTINCT upload_date FROM labelled) d
    LEFT JOIN (SELECT upload_date, avg(abs(CAST(actual AS DOUBLE) - guessed)) AS monthly_mae, count(*) AS n_months
               FROM monthly GROUP BY upload_date) m USING (upload_date)
    LEFT JOIN (SELECT upload_date, avg(abs(CAST(actual AS DOUBLE) - guessed)) AS quarterly_mae, count(*) AS n_quarters
               FROM quarterly GROUP BY upload_date) q USING (upload_date)
),
score_counts AS (
    SELECT stage_probability AS score,
           count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM scores WHERE stage_probability IS NOT NULL GROUP BY stage_probability
)
"""

TRIM_REPEATED_CLOSES_SQL = HISTORY_CTES + "SELECT row_label FROM trimmed"

OPPORTUNITY_SNAPSHOTS_SQL = HISTORY_CTES + """
SELECT r.*, m.product_counts
FROM rollup r LEFT JOIN (
    SELECT opportunity_name, upload_date, map_from_entries(list(struct_pack(k := product, v := n))) AS product_counts
    FROM (SELECT opportunity_name, upload_date, product, count(*) AS n FROM trimmed
          WHERE product IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
) m USING (opportunity_name, upload_date)
"""

PRODUCT_MIX_SQL = HISTORY_CTES + """
SELECT opportunity_name, upload_date, product, count(*) AS n_lines
FROM trimmed WHERE product IS NOT NULL GROUP BY ALL
"""

OUTCOME_LABELS_SQL = HISTORY_CTES + """
SELECT opportunity_name, outcome, n_snapshots, first_upload, last_upload, won_upload FROM opp
"""

SNAPSHOT_TARGETS_SQL = HISTORY_CTES + """
SELECT opportunity_name, upload_date, status, timediff, timediff_since_create, time_diff_to_close, days_to_close
FROM targets
"""

LABELLED_OPEN_ROWS_SQL = HISTORY_CTES + "SELECT * FROM labelled"

WON_LEDGER_SQL = HISTORY_CTES + "SELECT * FROM won"

STAGE_RULE_SCORES_SQL = HISTORY_CTES + """
SELECT opportunity_name, upload_date, stage, label, expected_closing, stage_probability,
       CASE WHEN stage_probability IS NULL THEN NULL WHEN stage_probability >= 0.5 THEN 1 ELSE 0 END
           AS predicted_class,
       default_days
FROM scores
"""

COHORT_ACTUALS_SQL = HISTORY_CTES + "SELECT * FROM cohort_rows"

REVENUE_BY_MONTH_SQL = HISTORY_CTES + "SELECT * FROM monthly"

REVENUE_BY_QUARTER_SQL = HISTORY_CTES + "SELECT * FROM quarterly"

STAGE_RULE_BACKTEST_SQL = HISTORY_CTES + "SELECT * FROM errors"

STAGE_RULE_BACKTEST_SUMMARY_SQL = HISTORY_CTES + """
SELECT avg(monthly_mae) AS mean_monthly_mae, avg(quarterly_mae) AS mean_quarterly_mae, count(*) AS n_uploads
FROM errors
"""

CLOSING_DAYS_MAE_SQL = HISTORY_CTES + """
SELECT avg(abs(time_diff_to_close - expected_closing))::DOUBLE AS mae_time_diff_to_close,
       count(*) FILTER (WHERE time_diff_to_close IS NOT NULL AND expected_closing IS NOT NULL) AS n_rows,
       avg(abs(days_to_close - expected_closing))::DOUBLE AS mae_days_to_close,
       count(*) FILTER (WHERE days_to_close IS NOT NULL AND expected_closing IS NOT NULL) AS n_rows_closed
FROM labelled
"""

STAGE_RULE_CONFUSION_MATRIX_SQL = HISTORY_CTES + """
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM scores s
        WHERE s.label = a.actual AND s.stage_probability IS NOT NULL
          AND (CASE WHEN s.stage_probability >= 0.5 THEN 1 ELSE 0 END) = p.predicted) AS n_rows
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
"""

STAGE_RULE_CLASSIFICATION_REPORT_SQL = HISTORY_CTES + """
, cm AS (
    SELECT count(*) FILTER (WHERE label = 0 AND pred = 0) AS c00, count(*) FILTER (WHERE label = 0 AND pred = 1) AS c01,
           count(*) FILTER (WHERE label = 1 AND pred = 0) AS c10, count(*) FILTER (WHERE label = 1 AND pred = 1) AS c11
    FROM (SELECT label, CASE WHEN stage_probability >= 0.5 THEN 1 ELSE 0 END AS pred
          FROM scores WHERE stage_probability IS NOT NULL)
),
per_class AS (
    SELECT '0' AS row_name,
           CASE WHEN c00 + c10 = 0 THEN 0 ELSE c00 / (c00 + c10) END::DOUBLE AS precision,
           CASE WHEN c00 + c01 = 0 THEN 0 ELSE c00 / (c00 + c01) END::DOUBLE AS recall,
           c00 + c01 AS support
    FROM cm
    UNION ALL
    SELECT '1',
           CASE WHEN c11 + c01 = 0 THEN 0 ELSE c11 / (c11 + c01) END::DOUBLE,
           CASE WHEN c11 + c10 = 0 THEN 0 ELSE c11 / (c11 + c10) END::DOUBLE,
           c11 + c10
    FROM cm
),
f AS (
    SELECT row_name, precision, recall,
           CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
           support
    FROM per_class
)
SELECT row_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'accuracy', acc, acc, acc, n FROM (
    SELECT CASE WHEN c00 + c01 + c10 + c11 = 0 THEN 0 ELSE (c00 + c11) / (c00 + c01 + c10 + c11) END::DOUBLE AS acc,
           CAST(c00 + c01 + c10 + c11 AS BIGINT) AS n FROM cm)
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0 ELSE sum(f1 * support) / sum(support) END,
       CAST(sum(support) AS BIGINT)
FROM f
"""

STAGE_RULE_AUC_SQL = HISTORY_CTES + """
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
           sum(neg * ((SELECT coalesce(sum(pos), 0) FROM score_counts b WHERE b.score > s.score) + 0.5 * pos))
           / (sum(pos) * sum(neg)) END::DOUBLE AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg
FROM score_counts s
"""

STAGE_RULE_ROC_CURVE_SQL = HISTORY_CTES + """
, pts AS (
    SELECT score AS threshold,
           sum(neg) OVER (ORDER BY score DESC) / sum(neg) OVER () AS fpr,
           sum(pos) OVER (ORDER BY score DESC) / sum(pos) OVER () AS tpr,
           sum(neg) OVER (ORDER BY score DESC) AS fp, sum(pos) OVER (ORDER BY score DESC) AS tp,
           row_number() OVER (ORDER BY score DESC) AS i
    FROM score_counts
),
nb AS (
    SELECT *, lag(fp) OVER (ORDER BY i) AS pf, lead(fp) OVER (ORDER BY i) AS nf,
              lag(tp) OVER (ORDER BY i) AS pt, lead(tp) OVER (ORDER BY i) AS nt
    FROM pts
),
kept AS (
    SELECT * FROM nb
    WHERE pf IS NULL OR nf IS NULL OR NOT (pf - 2 * fp + nf = 0 AND pt - 2 * tp + nt = 0)
)
SELECT 0 AS point_no, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY i) AS INTEGER), threshold, fpr::DOUBLE, tpr::DOUBLE FROM kept
"""

EMPIRICAL_STAGE_WIN_RATES_SQL = HISTORY_CTES + """
SELECT stage, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_won,
       count(DISTINCT opportunity_name) AS n_opportunities,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS observed_rate,
       any_value(stage_probability) AS stage_probability,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) - any_value(stage_probability) AS gap
FROM scores GROUP BY stage
"""

STAGE_RULE_REVENUE_OUTLOOK_SQL = HISTORY_CTES + """
, latest AS (
    SELECT *, CASE stage WHEN '1. Marketing' THEN 0.05 WHEN '2. Prospect' THEN 0.1
                         WHEN '3. Discovery' THEN 0.25 WHEN '4. Identify Pains' THEN 0.5
                         WHEN '5. Value Proposition' THEN 0.8 WHEN '6. Final bid' THEN 0.9
                         WHEN 'Won' THEN 1.0 WHEN 'Lost' THEN 0.0 END::DOUBLE AS p
    FROM rollup
    WHERE upload_date = (SELECT max(upload_date) FROM rollup) AND status = 'Open'
)
SELECT CAST(date_trunc('month', upload_date + expected_closing) AS DATE) AS month,
       coalesce(sum(CAST(volume AS DOUBLE) * p), 0)::DOUBLE AS forecast,
       CAST(sum(volume) AS DECIMAL(38, 2)) AS open_volume,
       count(DISTINCT opportunity_name) AS n_opportunities
FROM latest WHERE p IS NOT NULL AND expected_closing IS NOT NULL
GROUP BY 1
"""

OPEN_VALUE_BY_WEEK_SQL = HISTORY_CTES + """
SELECT upload_date,
       count(DISTINCT opportunity_name) FILTER (WHERE status = 'Open') AS n_open,
       CAST(coalesce(sum(volume) FILTER (WHERE status = 'Open'), 0) AS DECIMAL(38, 2)) AS open_volume,
       coalesce(sum(CAST(volume AS DOUBLE) *
           CASE stage WHEN '1. Marketing' THEN 0.05 WHEN '2. Prospect' THEN 0.1
                      WHEN '3. Discovery' THEN 0.25 WHEN '4. Identify Pains' THEN 0.5
                      WHEN '5. Value Proposition' THEN 0.8 WHEN '6. Final bid' THEN 0.9 END)
           FILTER (WHERE status = 'Open'), 0)::DOUBLE AS weighted_volume,
       count(DISTINCT opportunity_name) FILTER (WHERE status = 'Won') AS n_won,
       count(DISTINCT opportunity_name) FILTER (WHERE status = 'Lost') AS n_lost
FROM rollup GROUP BY upload_date
"""

STAGE_COUNTS_SQL = HISTORY_CTES + """
SELECT d.upload_date, s.stage,
       (SELECT count(*) FROM trimmed t WHERE t.upload_date = d.upload_date AND t.stage = s.stage) AS n_lines
FROM (SELECT DISTINCT upload_date FROM trimmed) d, (SELECT DISTINCT stage FROM trimmed WHERE stage IS NOT NULL) s
"""

LIST_PRICE_LINES_SQL = """
WITH first_price AS (
    SELECT product_code, arg_min(list_price, list_pos) AS list_price FROM price_list GROUP BY product_code
)
SELECT s.row_label, s.product, p.list_price,
       CAST(p.list_price * s.amount AS DECIMAL(37, 4)) AS list_volume,
       CAST(s.price - p.list_price AS DECIMAL(19, 2)) AS price_gap
FROM snapshot_lines s LEFT JOIN first_price p ON p.product_code = s.product
"""

_TEXT_COLUMNS = (
    "opportunity_name", "customer", "industry", "region", "campaign",
    "customer_type", "owner", "stage", "product", "last_stage",
)
_NUMBER_COLUMNS = {
    "price": "CAST(price AS DOUBLE)",
    "amount": "CAST(amount AS DOUBLE)",
    "volume": "CAST(volume AS DOUBLE)",
    "expected_closing": "CAST(expected_closing AS DOUBLE)",
    "upload_date": "CAST(upload_date - DATE '1970-01-01' AS DOUBLE)",
    "created": "CAST(created - DATE '1970-01-01' AS DOUBLE)",
}


def _profile_sql() -> str:
    text_union = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM snapshot_lines" for c in _TEXT_COLUMNS
    )
    number_union = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {expr} AS x FROM snapshot_lines" for c, expr in _NUMBER_COLUMNS.items()
    )
    return f"""
WITH t AS ({text_union}),
counts AS (SELECT column_name, level, count(*) AS n FROM t WHERE level IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS rn,
           count(*) OVER (PARTITION BY column_name) AS n_levels
    FROM counts
),
num AS ({number_union}),
num_stats AS (
    SELECT column_name, min(x) AS mn, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS md,
           avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS mx, count(*) - count(x) AS nulls
    FROM num GROUP BY column_name
)
SELECT column_name, level, 'count' AS stat, CAST(n AS DOUBLE) AS value FROM ranked
WHERE rn <= CASE WHEN n_levels <= 20 THEN 20 ELSE 19 END
UNION ALL
SELECT column_name, '(Other)', 'count', CAST(sum(n) AS DOUBLE) FROM ranked
WHERE n_levels > 20 AND rn > 19 GROUP BY column_name
UNION ALL
SELECT column_name, NULL, 'nulls', CAST(count(*) AS DOUBLE) FROM t WHERE level IS NULL GROUP BY column_name
UNION ALL
SELECT column_name, NULL, stat, value FROM num_stats
UNPIVOT (value FOR stat IN (mn AS 'min', q1 AS 'q1', md AS 'median', mean AS 'mean', q3 AS 'q3', mx AS 'max'))
UNION ALL
SELECT column_name, NULL, 'nulls', CAST(nulls AS DOUBLE) FROM num_stats WHERE nulls > 0
"""


SNAPSHOT_PROFILE_SQL = _profile_sql()
