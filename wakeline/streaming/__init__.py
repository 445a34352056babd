"""Structured Streaming jobs: odds ingest, current odds, results board, arrival windows."""

from .jobs import (StreamPaths, live_results_board, odds_arrival_windows, odds_latest_upsert,
                   odds_stream_ingest)

__all__ = ["StreamPaths", "live_results_board", "odds_arrival_windows", "odds_latest_upsert",
           "odds_stream_ingest"]
