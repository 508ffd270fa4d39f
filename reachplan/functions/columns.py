"""Column expressions shared by the plans.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachplan.config import CampaignRules

# A valid E.164 number: '+', a non-zero ASCII digit, then 7 to 14 ASCII digits,
# anchored to the whole string (``\z`` so a trailing newline does not pass).
E164_PATTERN = r"\A\+[1-9][0-9]{7,14}\z"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(col_or(c), r"^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with an empty result as NULL."""
    t = trim_ws(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_valid_phone(c: str | Column) -> Column:
    """True for a whole-string E.164 number; NULL phones are invalid (false)."""
    return F.coalesce(col_or(c).rlike(E164_PATTERN), F.lit(False))


def days_since(visit: str | Column, as_of: dt.date, rules: CampaignRules) -> Column:
    """Days from the visit (a missing one counts from a far past date) to ``as_of``."""
    start = F.coalesce(col_or(visit), F.lit(rules.missing_visit_date))
    return F.datediff(F.lit(as_of), start).cast("bigint")


def tier_rank(tier: str | Column, rules: CampaignRules) -> Column:
    """Exact, case-sensitive tier rank; unknown or NULL tiers rank last."""
    expr = None
    for name, rank in rules.tier_ranks:
        cond = col_or(tier) == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(rules.other_tier_rank)).cast("bigint")


def priority_score(risk: Column, days: Column, chronic: Column, no_shows: Column, rules: CampaignRules) -> Column:
    """Weighted priority on zero-filled features, in double arithmetic, left to right.

    Inputs must already be zero-filled: ``least`` skips NULLs, so filling after
    capping would change the result.
    """
    return (
        risk * F.lit(rules.w_risk)
        + F.least(days, F.lit(rules.cap_days)) * F.lit(rules.w_days)
        + F.least(chronic, F.lit(rules.cap_chronic)) * F.lit(rules.w_chronic)
        + F.least(no_shows, F.lit(rules.cap_no_shows)) * F.lit(rules.w_no_shows)
    )


def resolve_tier(has_intake: Column, has_vip: Column, intake_ts: Column, vip_ts: Column, intake_tier: Column,
                 vip_tier: Column) -> Column:
    """Current tier: VIP when a VIP arrival exists and no intake row is newer; else the
    upper-cased (not trimmed) intake tier, falling back to the arrival's tier."""
    return F.when(has_vip & (~has_intake | (vip_ts >= intake_ts)), F.lit("VIP")).otherwise(
        F.upper(F.coalesce(intake_tier, vip_tier))
    )


def eligibility(consent: Column, do_not_contact: Column, valid_phone: Column, opted_out: Column, scheduled: Column,
                tier: Column, rules: CampaignRules) -> Column:
    """Three-valued eligibility: NULL when only NULL inputs stand in the way (never selected)."""
    return (
        (consent == F.lit(True))
        & (do_not_contact == F.lit(False))
        & (valid_phone == F.lit(True))
        & ~opted_out
        & ~scheduled
        & tier.isin(*rules.eligible_tiers)
    )


def priority_order(tier_rank_col: str = "risk_tier_rank", score_col: str = "weighted_priority_score",
                   key_col: str = "patient_id") -> list[Column]:
    """Queue order: tier rank, then score high to low with NaN below every number, then id."""
    score = F.col(score_col)
    return [
        F.col(tier_rank_col).asc_nulls_last(),
        F.coalesce(F.isnan(score), F.lit(False)).asc(),
        score.desc_nulls_last(),
        F.col(key_col).asc_nulls_last(),
    ]


def score_order(score_col: str = "weighted_priority_score", key_col: str = "patient_id") -> list[Column]:
    """Score high to low (NaN last), then id; used inside one tier."""
    return [
        F.coalesce(F.isnan(F.col(score_col)), F.lit(False)).asc(),
        F.col(score_col).desc_nulls_last(),
        F.col(key_col).asc_nulls_last(),
    ]


def dispatch_id(campaign: Column, week: Column, patient: Column) -> Column:
    """Deterministic dispatch id from the logical key, so a rerun reproduces the same ids."""
    return F.concat(
        F.lit("dsp-"),
        F.substring(F.sha2(F.concat_ws(":", campaign, week.cast("string"), patient), 256), 1, 32),
    )


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp (the session zone is UTC)."""
    return F.to_date(col_or(ts))
