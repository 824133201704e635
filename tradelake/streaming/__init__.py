"""Streaming layers: bronze, silver and gold queries chained through storage."""

from tradelake.streaming.bars import current_bars, start_bars
from tradelake.streaming.feed import start_feed, start_publish

__all__ = [
    "current_bars",
    "start_bars",
    "start_feed",
    "start_publish",
]
