"""Run parameters shared by every step of a billing run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunContext:
    """Everything a run needs besides its tables.

    ``low``/``high`` bound the ingest window ``(low, high]`` that picks staged events
    and retryable errors. ``logical_date`` (D) dates one-off items and bounds
    recurring billing. ``started_at`` stamps every output row as its ingest time, which
    is what places this run's errors inside a later run's window.
    """

    batch_code: str
    attempt: int
    low: dt.datetime
    high: dt.datetime
    logical_date: dt.datetime
    started_at: dt.datetime
    max_attempts: int = 10
    # Open-ended validity markers are 1 January of a century year from this year on.
    open_end_from_year: int = 2000
    # Downstream publishing literals.
    description: str = "Miscellaneous charge"
    adhoc_group_reference: str = "ADHOCGRP0001"
    # Failure gate: share of first-time failures (percent) and optional count limit.
    failure_percent: float = 10.0
    failure_count: int | None = None
    # When set, a breached gate records the run FAILED, so its outputs stay invisible.
    enforce_failure_gate: bool = False

    @property
    def as_of(self) -> dt.datetime:
        """Midnight of the run's start day; the account lookup is valid as of then."""
        return dt.datetime.combine(self.started_at.date(), dt.time())

    def with_changes(self, **changes) -> "RunContext":
        return replace(self, **changes)

    def next_day(self, batch_code: str, started_delay: dt.timedelta | None = None) -> "RunContext":
        """The following daily run: window, logical date and start all move one day."""
        day = dt.timedelta(days=1)
        return replace(
            self,
            batch_code=batch_code,
            attempt=1,
            low=self.low + day,
            high=self.high + day,
            logical_date=self.logical_date + day,
            started_at=self.started_at + day + (started_delay or dt.timedelta()),
        )


# The run the bundled job functions execute when no context is given: the daily batch
# after the last staged ingest day, started shortly after its window closed.
SAMPLE_RUN = RunContext(
    batch_code="TESTRUN0000001",
    attempt=1,
    low=dt.datetime(2026, 6, 30),
    high=dt.datetime(2026, 7, 1),
    logical_date=dt.datetime(2026, 6, 30),
    started_at=dt.datetime(2026, 7, 1, 0, 30),
    max_attempts=10,
)

# Catch-up after an outage: the same run billing every period up to a month later.
CATCH_UP_RUN = SAMPLE_RUN.with_changes(logical_date=dt.datetime(2026, 7, 31))
