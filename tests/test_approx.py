"""Approximate reports stay within their stated error of exact DuckDB answers."""

from __future__ import annotations

from collections import defaultdict

from pipecast.plans import approx, study_sql
from tests.compare import duckdb_rows

EXACT_DISTINCT = """
SELECT CAST(try_strptime(dt_date, '%d.%m.%Y') AS DATE) AS d,
       count(DISTINCT op_opportunity), count(DISTINCT account)
FROM movement_lines
WHERE regexp_full_match(dt_date, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}') AND try_strptime(dt_date, '%d.%m.%Y') IS NOT NULL
GROUP BY 1
"""


def test_distinct_within_five_percent(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        _, exact = duckdb_rows(d, EXACT_DISTINCT)
        got = {r["upload_date"]: r for r in approx.approx_distinct_opportunities_per_week(spark, d).collect()}
        assert len(got) == len(exact)
        for day, n_opp, n_acc in exact:
            assert abs(got[day]["n_opportunities"] - n_opp) <= 0.05 * n_opp
            assert abs(got[day]["n_accounts"] - n_acc) <= 0.05 * n_acc


def test_quantiles_within_rank_error(spark, sf_dir):
    _, rows = duckdb_rows(sf_dir, study_sql.HISTORY_CTES + "SELECT stage, volume FROM rollup")
    by_stage = defaultdict(list)
    for stage, vol in rows:
        by_stage[stage].append(vol)
    got = approx.approx_volume_quantiles_by_stage(spark, sf_dir).collect()
    assert len(got) == 5 * len(by_stage)
    for r in got:
        vals = sorted(by_stage[r["stage"]])
        n = len(vals)
        assert r["n_rows"] == n
        lo = sum(v < r["value"] for v in vals) + 1
        hi = sum(v <= r["value"] for v in vals)
        target = r["q"] * n
        assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target - 1


EXACT_ACCOUNTS = """
SELECT account, count(*) AS n FROM movement_lines WHERE account IS NOT NULL GROUP BY account
"""


def test_account_concentration_bounds(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        _, exact = duckdb_rows(d, EXACT_ACCOUNTS)
        _, total = duckdb_rows(d, "SELECT count(*) FROM movement_lines")
        total = total[0][0]
        exact = dict(exact)
        got = approx.approx_account_concentration(spark, d).collect()
        assert len(got) <= 20
        returned = {r["account"] for r in got}
        for acc, n in exact.items():
            if n > 0.01 * total:
                assert acc in returned
        for r in got:
            assert exact[r["account"]] <= r["n_lines"] <= exact[r["account"]] + 0.001 * total
            assert abs(r["share"] - r["n_lines"] / total) < 1e-12
        assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
