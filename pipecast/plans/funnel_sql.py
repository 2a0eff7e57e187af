"""Independent SQL (DuckDB dialect) for the stage-log jobs of :mod:`pipecast.plans.funnel`."""

FUNNEL_CTES = """
WITH ev AS (
    SELECT *, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS d
    FROM stage_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at, changed_at, stage, opportunity_name) = 1
),
attrs AS (
    SELECT opportunity_name, a.owner, a.industry, a.region FROM (
        SELECT opportunity_name,
               arg_min({'owner': owner, 'industry': industry, 'region': region}, (changed_at, event_id)) AS a
        FROM ev GROUP BY opportunity_name
    )
),
tiers AS (
    SELECT a.*,
           CASE WHEN EXISTS (SELECT 1 FROM tier_rules r WHERE r.tier = 'worst' AND (
                        (r.attribute = 'owner' AND r.member = a.owner) OR
                        (r.attribute = 'industry' AND r.member = a.industry) OR
                        (r.attribute = 'region' AND r.member = a.region))) THEN 'worst'
                WHEN EXISTS (SELECT 1 FROM tier_rules r WHERE r.tier = 'normal' AND (
                        (r.attribute = 'owner' AND r.member = a.owner) OR
                        (r.attribute = 'industry' AND r.member = a.industry) OR
                        (r.attribute = 'region' AND r.member = a.region))) THEN 'normal'
                WHEN EXISTS (SELECT 1 FROM tier_rules r WHERE r.tier = 'best' AND (
                        (r.attribute = 'owner' AND r.member = a.owner) OR
                        (r.attribute = 'industry' AND r.member = a.industry) OR
                        (r.attribute = 'region' AND r.member = a.region))) THEN 'best'
           END AS tier
    FROM attrs a
),
starts AS (
    SELECT opportunity_name, min(d) + CAST((4 - isodow(min(d)) + 7) % 7 AS INTEGER) AS start
    FROM ev GROUP BY opportunity_name
),
grid AS (
    SELECT opportunity_name, start, CAST(unnest(generate_series(start, DATE '2021-12-31', INTERVAL 7 DAY)) AS DATE)
        AS snapshot_date
    FROM starts WHERE start < DATE '2022-01-01'
),
weekly AS (
    SELECT g.opportunity_name, g.snapshot_date, CAST((g.snapshot_date - g.start) // 7 AS INTEGER) AS week_no,
           (SELECT arg_max({'s': e.stage}, (e.changed_at, e.event_id)).s FROM ev e
            WHERE e.opportunity_name = g.opportunity_name AND e.d <= g.snapshot_date) AS stage
    FROM grid g
),
weekly_prev AS (
    SELECT *, lag(stage) OVER (PARTITION BY opportunity_name ORDER BY snapshot_date) AS previous_stage FROM weekly
),
transitions AS (
    SELECT t.tier, w.previous_stage, w.stage, count(*) AS n_transitions
    FROM weekly_prev w LEFT JOIN tiers t USING (opportunity_name)
    WHERE w.previous_stage IN ('1. Marketing', '2. Prospect', '3. Discovery', '4. Identify Pains',
                               '5. Value Proposition', '6. Final bid')
    GROUP BY ALL
),
entries AS (
    SELECT * FROM (
        SELECT *, lag(stage) OVER (PARTITION BY opportunity_name ORDER BY changed_at, event_id) AS prev FROM ev
    ) WHERE prev IS NULL OR prev <> stage
)
"""

SEGMENT_TIERS_SQL = FUNNEL_CTES + "SELECT opportunity_name, owner, industry, region, tier FROM tiers"

WEEKLY_STAGE_SNAPSHOTS_SQL = FUNNEL_CTES + """
SELECT opportunity_name, snapshot_date, week_no, stage, previous_stage FROM weekly_prev
"""

STAGE_TRANSITION_MATRIX_SQL = FUNNEL_CTES + """
SELECT tier, previous_stage, stage, n_transitions,
       n_transitions / sum(n_transitions) OVER (PARTITION BY tier, previous_stage) AS probability
FROM transitions
"""

STAGE_ENTRIES_BY_WEEK_SQL = FUNNEL_CTES + """
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, stage, count(*) AS n_entries,
       count(DISTINCT opportunity_name) AS n_opportunities, CAST(sum(volume) AS DECIMAL(28, 2)) AS entered_volume
FROM entries GROUP BY ALL
"""

STAGE_DWELL_WEEKS_SQL = FUNNEL_CTES + """
, spells AS (
    SELECT *, sum(CASE WHEN previous_stage IS NULL OR previous_stage <> stage THEN 1 ELSE 0 END)
              OVER (PARTITION BY opportunity_name ORDER BY snapshot_date) AS spell
    FROM weekly_prev
),
per_spell AS (
    SELECT opportunity_name, spell, any_value(stage) AS stage, count(*) AS weeks,
           max(spell) OVER (PARTITION BY opportunity_name) AS last_spell
    FROM spells GROUP BY opportunity_name, spell
)
SELECT t.tier, p.stage, count(*) AS n_spells, avg(p.weeks) AS mean_weeks, quantile_cont(p.weeks, 0.5) AS median_weeks
FROM per_spell p LEFT JOIN tiers t USING (opportunity_name)
WHERE p.spell < p.last_spell
  AND p.stage IN ('1. Marketing', '2. Prospect', '3. Discovery', '4. Identify Pains', '5. Value Proposition', '6. Final bid')
GROUP BY ALL
"""

OPEN_VALUE_WATERFALL_SQL = FUNNEL_CTES + """
, valued AS (
    SELECT w.opportunity_name, w.snapshot_date, w.stage, w.stage IN ('Won', 'Lost') AS closed, coalesce((
        SELECT arg_max(e.volume, (e.changed_at, e.event_id, e.recorded_at)) FROM stage_events e
        WHERE e.opportunity_name = w.opportunity_name AND e.volume IS NOT NULL
          AND CAST(e.changed_at AT TIME ZONE 'UTC' AS DATE) <= w.snapshot_date), 0) AS value
    FROM weekly w
)
SELECT n.snapshot_date,
       CAST(coalesce(sum(b.value) FILTER (NOT b.closed), 0) AS DECIMAL(38, 2)) AS opening,
       CAST(coalesce(sum(n.value) FILTER (NOT n.closed AND b.stage IS NULL), 0) AS DECIMAL(38, 2)) AS new_value,
       CAST(coalesce(sum(n.value) FILTER (NOT n.closed AND b.closed), 0) AS DECIMAL(38, 2)) AS reopened,
       CAST(coalesce(sum(n.value - b.value) FILTER (NOT n.closed AND NOT b.closed), 0) AS DECIMAL(38, 2)) AS revalued,
       CAST(coalesce(sum(b.value) FILTER (NOT b.closed AND n.stage = 'Won'), 0) AS DECIMAL(38, 2)) AS won,
       CAST(coalesce(sum(b.value) FILTER (NOT b.closed AND n.stage = 'Lost'), 0) AS DECIMAL(38, 2)) AS lost,
       CAST(coalesce(sum(n.value) FILTER (NOT n.closed), 0) AS DECIMAL(38, 2)) AS closing
FROM valued n
LEFT JOIN valued b ON b.opportunity_name = n.opportunity_name AND b.snapshot_date = n.snapshot_date - 7
GROUP BY n.snapshot_date
"""
