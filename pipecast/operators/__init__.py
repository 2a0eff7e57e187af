"""DataFrame -> DataFrame operators: cleaning, snapshots, labels, backtests,
metrics, funnel statistics and approximate reports."""
