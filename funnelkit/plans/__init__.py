"""Whole jobs and per-report entry points taking (spark, data_dir)."""
