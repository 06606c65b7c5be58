"""Runnable jobs: each query function takes (spark, tables_dir) and returns a DataFrame."""
