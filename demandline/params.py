"""Run parameters shared by the planning jobs.

The planning date and the load timestamp are fixed once per run, not read from
the clock in each step, so that every part of a run agrees on them (even across
midnight) and a rerun reproduces the same table.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class PlanningRun:
    """Parameters of one planning run.

    ``as_of`` is the planning date, ``run_ts`` the load timestamp written to the
    forecast, and ``months`` the forecast horizon after the current month.
    """

    as_of: date = date(2025, 6, 15)
    run_ts: datetime = field(default_factory=lambda: datetime(2025, 6, 15, 6, 0, tzinfo=timezone.utc))
    months: int = 18

    def with_months(self, months: int) -> "PlanningRun":
        return replace(self, months=months)


#: The planning run of the bundled extract: the extract was taken on
#: 2025-06-15 and the forecast is loaded at 06:00 UTC that day.
EXTRACT_RUN = PlanningRun()
