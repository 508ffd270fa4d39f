"""Small hand-built inputs for tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reachplan.sources import schemas


def ts(text: str) -> dt.datetime:
    """A naive UTC timestamp from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of a declared table; missing columns are NULL."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def intake_row(pid: str, tier="HIGH", risk=80.0, consent=True, dnc=False, phone=None, visit="2026-06-01",
               chronic=2, no_shows=1, at="2026-10-01 08:00", ingested=None, **extra) -> dict:
    row = {
        "intake_batch_id": "B1",
        "intake_ts": ts(at),
        "patient_id": pid,
        "source_system": "EHR",
        "risk_tier": tier,
        "risk_score_raw": risk,
        "consent_sms": consent,
        "do_not_contact": dnc,
        "phone_e164": phone if phone is not None else "+1310555" + f"{abs(hash(pid)) % 10000:04d}",
        "last_pcp_visit_dt": d(visit) if visit else None,
        "chronic_condition_count": chronic,
        "no_show_count_12m": no_shows,
        "preferred_language": "EN",
        "_ingested_at": ts(ingested) if ingested else ts(at),
    }
    row.update(extra)
    return row


def vip_row(pid: str, at="2026-10-02 08:00", tier="VIP", reason="escalated", ingested=None) -> dict:
    return {
        "arrival_batch_id": "V1",
        "arrival_ts": ts(at),
        "patient_id": pid,
        "risk_tier": tier,
        "vip_reason": reason,
        "_ingested_at": ts(ingested) if ingested else ts(at),
    }


def event_row(eid: str, pid: str, etype: str, at="2026-10-03 10:00", campaign="C1", ingested=None,
              subtype=None, code="200", appt=None, appt_at=None) -> dict:
    return {
        "event_id": eid,
        "event_ts": ts(at),
        "patient_id": pid,
        "campaign_id": campaign,
        "event_type": etype,
        "event_subtype": subtype,
        "vendor_status_code": code,
        "appointment_id": appt,
        "appointment_dt": ts(appt_at) if appt_at else None,
        "_ingested_at": ts(ingested) if ingested else ts(at),
    }


def calendar_rows(campaign="C1", start="2026-10-05", weeks=5, weekly=200) -> list[dict]:
    s = d(start)
    return [
        {
            "campaign_id": campaign,
            "week_num": k,
            "week_start_date": s + dt.timedelta(days=7 * (k - 1)),
            "week_end_date": s + dt.timedelta(days=7 * (k - 1) + 6),
            "cumulative_target_pct": k / weeks,
            "cumulative_target_count": weekly * k,
            "weekly_target_count": weekly,
        }
        for k in range(1, weeks + 1)
    ]


def ledger_row(pid: str, week: int, status: str, rank=None, campaign="C1", tier="HIGH", score=50.0,
               dispatch_id=None, at="2026-10-05 08:00", reason=None) -> dict:
    return {
        "dispatch_id": dispatch_id or f"D-{campaign}-{week}-{pid}",
        "campaign_id": campaign,
        "week_num": week,
        "dispatch_ts": ts(at),
        "patient_id": pid,
        "risk_tier": tier,
        "weighted_priority_score": score,
        "selected_rank": rank,
        "send_status": status,
        "suppression_reason": reason,
    }


def sample_feeds(spark: SparkSession):
    """A small clinic on 5 October: four patients may be texted, each other one shows one reason against it."""
    def patient(pid, risk, days, chronic=0, no_shows=0, **other):
        visit = (d("2026-10-05") - dt.timedelta(days=days)).isoformat() if days is not None else None
        return intake_row(pid, risk=risk, visit=visit, chronic=chronic, no_shows=no_shows, at="2026-10-04 22:00", **other)

    intake = table(spark, "patient_intake", [
        patient("escalated", 60.0, 10, 1, tier="VIP"),
        patient("regular", 40.0, 70, 3, 2),
        patient("never-seen", 64.0, None),
        patient("clicked", 44.0, 30, 1, 1),
        patient("refused", 50.0, 1, 2, consent=False),
        patient("low-tier", 99.0, 20, 2, 2, tier="MEDIUM"),
        patient("bad-phone", 20.0, 40, 5, phone="555 0100"),
        patient("no-contact", 70.0, 0, 12, 9, dnc=True),
        patient("opted-out", 30.0, 5),
        patient("booked", 80.0, 7, 1),
    ])
    vip = table(spark, "vip_arrivals", [vip_row("walk-in", at="2026-10-05 06:30")])
    events = table(spark, "outreach_outcomes_raw", [
        event_row("a", "clicked", "SENT", at="2026-09-28 09:00"),
        event_row("b", "clicked", "CLICKED", at="2026-09-28 09:05"),
        event_row("c", "opted-out", "OPT_OUT", at="2026-09-29 12:00"),
        event_row("d", "booked", "SCHEDULED", at="2026-09-30 08:15", appt="visit-1", appt_at="2026-10-20 11:00"),
    ])
    return intake, vip, events
