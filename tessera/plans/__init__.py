"""Batch jobs, one module per domain. Each job function takes (spark, tables_dir)."""
