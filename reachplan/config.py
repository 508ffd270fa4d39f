"""Tuning points of the outreach campaign, frozen into dataclasses.

The scoring weights and feature caps, the tier names and the send statuses are
business rules; keeping them in one place lets a team change a weight without
touching the plans that use it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Send statuses a dispatch ledger row can carry.
PLANNED = "PLANNED"
SENT = "SENT"
FAILED = "FAILED"
SUPPRESSED = "SUPPRESSED"
DISPLACED = "DISPLACED"

# Statuses that use a week's capacity ("reserved").
RESERVED_STATUSES = (PLANNED, SENT)
# Statuses that keep a patient out of any further selection in the campaign.
BLOCKING_STATUSES = (PLANNED, SENT, DISPLACED)

# Outcome event types that matter to eligibility and appointment facts.
OPT_OUT = "OPT_OUT"
SCHEDULED = "SCHEDULED"
RESCHEDULED = "RESCHEDULED"
CANCELLED = "CANCELLED"
APPOINTMENT_EVENT_TYPES = (SCHEDULED, RESCHEDULED, CANCELLED)

# Vendor HTTP codes that count as an accepted send.
SEND_SUCCESS_CODES = (200, 202)


@dataclass(frozen=True)
class CampaignRules:
    """Scoring and eligibility rules.

    The priority score is
    ``risk * w_risk + min(days, cap_days) * w_days + min(chronic, cap_chronic) * w_chronic
    + min(no_shows, cap_no_shows) * w_no_shows`` on zero-filled inputs.
    """

    w_risk: float = 0.45
    w_days: float = 0.20
    w_chronic: float = 0.20
    w_no_shows: float = 0.15
    cap_days: int = 365
    cap_chronic: int = 10
    cap_no_shows: int = 8
    # Tier ranks: lower is served first; anything else ranks last.
    tier_ranks: tuple[tuple[str, int], ...] = (("VIP", 1), ("HIGH", 2))
    other_tier_rank: int = 9
    # A missing visit date counts from this day, so it earns the full recency term.
    missing_visit_date: dt.date = dt.date(1900, 1, 1)

    @property
    def eligible_tiers(self) -> tuple[str, ...]:
        return tuple(t for t, _ in self.tier_ranks)


@dataclass(frozen=True)
class RunParams:
    """Parameters of one scheduled run: which campaign week, and the run's clock.

    ``as_of`` drives visit recency; ``run_ts`` stamps scores and dispatch rows.
    Both are fixed per run so that a rerun reproduces the same output.
    """

    campaign_id: str = "FALL26_SMS_REMIND"
    week_num: int = 3
    as_of: dt.date = dt.date(2026, 10, 19)
    run_ts: dt.datetime = dt.datetime(2026, 10, 19, 8, 0, 0)
    rules: CampaignRules = field(default_factory=CampaignRules)
