"""Independent SQL (DuckDB dialect) for the export jobs of :mod:`pipecast.plans.export`."""

from pipecast.plans.funnel_sql import FUNNEL_CTES
from pipecast.plans.study_sql import HISTORY_CTES

# Canonical stage of a raw export label.
_CANON = """CASE {c}
    WHEN 'Closed Won' THEN 'Won' WHEN 'Closed Lost' THEN 'Lost' WHEN 'On Hold' THEN 'Lost'
    WHEN '1. Marketing Converter' THEN '1. Marketing'
    WHEN '2. Prospect & Account Building' THEN '2. Prospect'
    WHEN '4. Identify pains and Building value pro' THEN '4. Identify Pains'
    WHEN '5. Validating benefits & value' THEN '5. Value Proposition'
    WHEN '6. Final bid and negotiation' THEN '6. Final bid'
    WHEN '7. Closing' THEN '6. Final bid'
    ELSE {c} END"""


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"
    )


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({c} AS DECIMAL(18, 2)) END"


EXPORT_CTES = f"""
WITH st AS (SELECT DISTINCT dt_date, op_opportunity, sg_stage FROM movement_stages),
attached AS (
    SELECT l.*, s.sg_stage AS raw_stage, {_CANON.format(c='s.sg_stage')} AS stage
    FROM movement_lines l JOIN st s ON s.dt_date = l.dt_date AND s.op_opportunity = l.op_opportunity
),
firsts AS (
    SELECT 'Industry' AS column_name, industry AS value, min(line_id) AS first_line_id FROM attached GROUP BY industry
    UNION ALL SELECT 'Region', region_n, min(line_id) FROM attached GROUP BY region_n
    UNION ALL SELECT 'Campaign', ca_campaign, min(line_id) FROM attached GROUP BY ca_campaign
    UNION ALL SELECT 'Owner', own_owner, min(line_id) FROM attached GROUP BY own_owner
    UNION ALL SELECT 'Product', product_code, min(line_id) FROM attached GROUP BY product_code
),
names AS (
    SELECT column_name, value,
           column_name || '_' || CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_line_id) - 1 AS VARCHAR)
               AS pseudonym,
           first_line_id
    FROM firsts
),
renamed AS (
    SELECT a.line_id, a.dt_date AS upload_date, a.op_opportunity AS opportunity_name,
           ni.pseudonym AS industry, nr.pseudonym AS region, a.account AS customer, nc.pseudonym AS campaign,
           a.customer_type, no.pseudonym AS owner, a.stage, np.pseudonym AS product,
           a.price, a.quantity AS amount, a.value AS volume, a.estimated_close AS expected_closing,
           a.created_on AS created
    FROM attached a
    LEFT JOIN names ni ON ni.column_name = 'Industry' AND ni.value IS NOT DISTINCT FROM a.industry
    LEFT JOIN names nr ON nr.column_name = 'Region' AND nr.value IS NOT DISTINCT FROM a.region_n
    LEFT JOIN names nc ON nc.column_name = 'Campaign' AND nc.value IS NOT DISTINCT FROM a.ca_campaign
    LEFT JOIN names no ON no.column_name = 'Owner' AND no.value IS NOT DISTINCT FROM a.own_owner
    LEFT JOIN names np ON np.column_name = 'Product' AND np.value IS NOT DISTINCT FROM a.product_code
),
deduped AS (
    SELECT upload_date, opportunity_name, industry, region, customer, campaign, customer_type, owner, stage,
           product, price, amount, volume, expected_closing, created, min(line_id) AS line_id
    FROM renamed GROUP BY ALL
),
typed AS (
    SELECT line_id, {_date('upload_date')} AS upload_date, opportunity_name, industry, region, customer, campaign,
           customer_type, owner, stage, product,
           {_dec('price')} AS price, {_dec('amount')} AS amount, {_dec('volume')} AS volume,
           CAST({_date('expected_closing')} - {_date('upload_date')} AS INTEGER) AS expected_closing,
           {_date('created')} AS created
    FROM deduped
),
valid AS (SELECT * FROM typed WHERE upload_date IS NOT NULL),
open_lines AS (SELECT * FROM valid WHERE NOT coalesce(stage IN ('Won', 'Lost'), false)),
closes AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY opportunity_name, product
                                     ORDER BY upload_date, line_id, stage) AS rn
        FROM valid WHERE stage IN ('Won', 'Lost')
    ) WHERE rn = 1 AND opportunity_name IN (SELECT opportunity_name FROM open_lines)
),
kept AS (
    SELECT * FROM open_lines
    UNION ALL
    SELECT * REPLACE (0 AS expected_closing) FROM closes
),
clean AS (
    SELECT upload_date, opportunity_name, industry, region, customer, campaign, customer_type, owner, stage,
           product, price, amount, volume, expected_closing, created,
           lag(stage, 1, '1. Marketing') OVER (PARTITION BY opportunity_name, product
                                               ORDER BY upload_date, line_id, stage NULLS LAST) AS last_stage
    FROM kept
)
"""

STAGE_ALIAS_REPORT_SQL = f"""
SELECT sg_stage AS raw_stage, {_CANON.format(c='sg_stage')} AS canonical_stage,
       coalesce({_CANON.format(c='sg_stage')} IN ('1. Marketing', '2. Prospect', '3. Discovery', '4. Identify Pains',
                '5. Value Proposition', '6. Final bid', 'Won', 'Lost'), false) AS is_known,
       count(*) AS n_rows
FROM movement_stages GROUP BY sg_stage
"""

STAGE_SOURCE_CONFLICTS_SQL = FUNNEL_CTES + f"""
, file_rows AS (
    SELECT op_opportunity AS opportunity_name, {_date('dt_date')} AS upload_date, {_CANON.format(c='sg_stage')} AS stage
    FROM movement_stages
),
compared AS (
    SELECT coalesce(w.opportunity_name, f.opportunity_name) AS opportunity_name,
           coalesce(w.snapshot_date, f.upload_date) AS upload_date, w.stage AS log_stage,
           w.opportunity_name IS NOT NULL AS in_log, f.opportunity_name IS NOT NULL AS in_file, f.stage
    FROM weekly w FULL JOIN (SELECT * FROM file_rows WHERE upload_date IS NOT NULL) f
      ON f.opportunity_name = w.opportunity_name AND f.upload_date = w.snapshot_date
),
grouped AS (
    SELECT opportunity_name, upload_date, log_stage, in_log, in_file,
           coalesce(list_sort(list(DISTINCT stage) FILTER (stage IS NOT NULL)), []) AS file_stages
    FROM compared GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN NOT in_log THEN 'not in log'
                   WHEN NOT in_file AND log_stage NOT IN ('Won', 'Lost') THEN 'not in file'
                   WHEN len(file_stages) > 1 THEN 'ambiguous'
                   WHEN in_file AND file_stages <> [log_stage] THEN 'differs' END AS issue
    FROM grouped
)
SELECT opportunity_name, upload_date, issue, file_stages, log_stage FROM judged WHERE issue IS NOT NULL
"""

ATTACH_CORRECTED_STAGES_SQL = EXPORT_CTES + "SELECT line_id, raw_stage, stage FROM attached"

PSEUDONYM_MAP_SQL = EXPORT_CTES + "SELECT * FROM names"

TYPED_EXPORT_LINES_SQL = f"""
SELECT line_id, {_date('dt_date')} AS upload_date, {_date('estimated_close')} AS estimated_close,
       {_date('created_on')} AS created, {_dec('price')} AS price, {_dec('quantity')} AS quantity,
       {_dec('value')} AS value,
       CAST({_date('estimated_close')} - {_date('dt_date')} AS INTEGER) AS expected_closing,
       {_dec('value')} = {_dec('price')} * {_dec('quantity')} AS value_matches,
       ({_date('dt_date')} IS NOT NULL AND {_dec('price')} IS NOT NULL AND {_dec('quantity')} IS NOT NULL) AS is_valid
FROM movement_lines
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT dt_date, count(*) AS n_lines,
       count(DISTINCT (dt_date, op_opportunity, industry, region_n, account, ca_campaign, customer_type, own_owner,
                       product_code, price, quantity, value, estimated_close, created_on)) AS n_distinct,
       count(*) - count(DISTINCT (dt_date, op_opportunity, industry, region_n, account, ca_campaign, customer_type,
                       own_owner, product_code, price, quantity, value, estimated_close, created_on)) AS n_repeated,
       count(DISTINCT source_file) AS n_files
FROM movement_lines GROUP BY dt_date
"""

FIRST_CLOSE_LINES_SQL = EXPORT_CTES + f"""
SELECT op_opportunity, product_code, line_id, upload_date, stage FROM (
    SELECT op_opportunity, product_code, line_id, {_date('dt_date')} AS upload_date, stage,
           row_number() OVER (PARTITION BY op_opportunity, product_code
                              ORDER BY {_date('dt_date')}, line_id, stage) AS rn
    FROM attached WHERE stage IN ('Won', 'Lost') AND {_date('dt_date')} IS NOT NULL
) WHERE rn = 1
"""

NEVER_OPENED_OPPORTUNITIES_SQL = EXPORT_CTES + """
SELECT op_opportunity, count(DISTINCT line_id) AS n_lines, arg_min({'s': stage}, (line_id, stage IS NULL, stage)).s AS first_stage
FROM attached GROUP BY op_opportunity
HAVING NOT bool_or(NOT coalesce(stage IN ('Won', 'Lost'), false))
"""

CLEAN_CRM_EXPORT_SQL = EXPORT_CTES + "SELECT * FROM clean"


def _on_clean(history_query: str) -> str:
    """Run a snapshot-history query on the cleaned export instead of the trimmed file."""
    head, rest = HISTORY_CTES.split("rollup AS (", 1)
    del head
    return EXPORT_CTES + ", trimmed AS (SELECT * FROM clean),\nrollup AS (" + rest.lstrip("\n") + history_query


EXPORT_STAGE_RULE_BACKTEST_SQL = _on_clean("SELECT * FROM errors")

EXPORT_TRAINING_ROWS_SQL = _on_clean("SELECT * FROM labelled")
