"""Runnable jobs and the plans behind them: stored layers, ingest, refresh
and incremental upkeep."""
