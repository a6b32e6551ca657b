"""Grouping and ordering of a time series table."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns identify a series, order its rows and break ties."""

    keys: tuple[str, ...] = ("coin_id", "vs_currency")
    time: str = "timestamp"
    tiebreak: str = "tick_id"

    @property
    def order(self) -> tuple[str, str]:
        return (self.time, self.tiebreak)


TICKS = SeriesSpec()
