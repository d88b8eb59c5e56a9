"""Filters that restrict a job to part of the estate and to a time range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from coldaisle.functions.text import literal
from coldaisle.operators.relational import TOTAL_KEY

# Jobs never read the wall clock, so reruns are deterministic. This is used as the current time unless one is passed.
DEFAULT_AS_OF = datetime(2025, 4, 1, tzinfo=UTC)

BACKBONE_HUB = "hub-0"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


@dataclass(frozen=True)
class Scope:
    """A drill-down selection. ``None`` or ``"All"`` applies no filter at that level."""

    site_key: str | None = None
    rack_key: str | None = None
    server_key: str | None = None
    vm_key: str | None = None
    cluster_key: str | None = None
    namespace: str | None = None
    application_key: str | None = None

    def chosen(self, level: str) -> str | None:
        value = getattr(self, level)
        return None if value == TOTAL_KEY else value

    def admits(self, level: str, *columns: str) -> str:
        """Return a SQL predicate that is true if any of ``columns`` (default: ``level``) equals the selected value."""
        value = self.chosen(level)
        if value is None:
            return "true"
        return f"({' OR '.join(f'{column} = {literal(value)}' for column in columns or [level])})"

    def narrow(self, df: DataFrame, *levels: str) -> DataFrame:
        """Filter to the rows that match the selection at each of ``levels``."""
        conditions = [
            self.admits(level) for level in levels if self.chosen(level) is not None
        ]
        return df.where(" AND ".join(conditions)) if conditions else df


UNRESTRICTED_SCOPE = Scope()


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive start and end."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if to_utc(self.end) < to_utc(self.start):
            raise ValueError(
                f"the range ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def last(cls, duration: timedelta, as_of: datetime = DEFAULT_AS_OF) -> TimeRange:
        return cls(as_of - duration, as_of)

    def holds(self, timestamp_expr: str) -> str:
        return (
            f"({timestamp_expr} BETWEEN {literal(self.start)} AND {literal(self.end)})"
        )

    def narrow(self, df: DataFrame, column: str = "observed_at") -> DataFrame:
        """Filter to the rows in range, adding a date predicate for partition pruning on date-partitioned tables."""
        if column == "observed_at" and "observed_date" in df.columns:
            start_date, end_date = (
                literal(to_utc(bound).date()) for bound in (self.start, self.end)
            )
            df = df.where(f"observed_date BETWEEN {start_date} AND {end_date}")
        return df.where(self.holds(column))


LAST_FOUR_DAYS = TimeRange.last(timedelta(days=4))
LAST_SIX_HOURS = TimeRange.last(timedelta(hours=6))


def filter_by_period(
    df: DataFrame, period: TimeRange | None, column: str = "observed_at"
) -> DataFrame:
    """Filter a DataFrame to a time range, if one is given."""
    return period.narrow(df, column) if period else df
