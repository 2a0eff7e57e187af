"""Runnable jobs. Each public function takes ``(spark, data_dir)``, reads the
named input tables from ``data_dir`` and returns the result DataFrame."""
