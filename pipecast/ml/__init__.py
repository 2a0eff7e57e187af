"""Features, models and the forecasting study: holdout split, encoders and
scalers, class-balanced logistic regression, a data-parallel neural classifier,
a median-leaf random forest for days to close, the two-stage forecast, model
backtests and the grid search."""
