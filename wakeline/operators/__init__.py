"""Reusable DataFrame operators."""

from .core import (competition_rank, islands, latest_by, mode_value, share,
                   top_k_with_ties)

__all__ = ["competition_rank", "islands", "latest_by", "mode_value",
           "share", "top_k_with_ties"]
