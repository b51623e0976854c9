"""Experiment and run tracking in Parquet tables that join to predictions on `run_id`."""
