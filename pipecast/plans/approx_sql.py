"""Independent SQL (DuckDB dialect) for the exact parts of :mod:`pipecast.plans.approx`."""

APPROX_ACCOUNT_CONCENTRATION_SQL = """
WITH c AS (SELECT account, count(*) AS n_lines FROM movement_lines WHERE account IS NOT NULL GROUP BY account),
t AS (SELECT count(*) AS total FROM movement_lines)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, account) AS INTEGER) AS rank, account, n_lines,
       n_lines / total AS share
FROM c, t
ORDER BY n_lines DESC, account
LIMIT 20
"""
