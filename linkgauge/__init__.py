"""Spark-based bandwidth analytics for polled interface counters that wrap around."""

from linkgauge.marts import Marts, open_marts
from linkgauge.session import build_session

__all__ = ["Marts", "build_session", "open_marts"]
