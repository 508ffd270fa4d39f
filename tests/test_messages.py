"""JSON intake messages, made up for the tests: accepted, and refused for each reason."""

from __future__ import annotations

import datetime as dt
import json

from reachplan import jobs


def _message(**other):
    return json.dumps({
        "intake_batch_id": "B1", "intake_ts": "2026-09-01T08:00:00.000123Z", "patient_id": " P 1\n家", "source_system": "",
        "risk_score_raw": 80, "consent_sms": True, "do_not_contact": None, "last_pcp_visit_dt": "2026-06-01", "chronic_condition_count": 2,
    } | other, ensure_ascii=False)


def test_messages_are_typed_or_refused_with_a_reason(spark, scratch):
    texts = {
        "fine": _message(), "cut": _message()[:60], "list": "[1]", "empty": "", "letter": _message(consent_sms="Y"), "text": _message(consent_sms="true"),
        "fraction": _message(chronic_condition_count=2.5), "date": _message(last_pcp_visit_dt="soon"), "number": _message(phone_e164=13105550001),
        "nobody": _message(patient_id=None), "both": _message(patient_id=None, consent_sms="N"),
    }
    messages = spark.createDataFrame([(t,) for t in texts.values()] + [(None,)], "value string")
    out = jobs.land_intake_messages(messages, scratch, dt.datetime(2026, 9, 2))
    fine = out.where("reject_reason IS NULL").collect()
    assert len(fine) == 1 and fine[0].intake_ts == dt.datetime(2026, 9, 1, 8, 0, 0, 123) and fine[0].patient_id == " P 1\n家"
    assert (fine[0].source_system, fine[0].risk_score_raw, fine[0].last_pcp_visit_dt) == ("", 80.0, dt.date(2026, 6, 1))
    refused = {r.raw_record: r.reject_reason for r in spark.read.parquet(f"{scratch}/rejected/intake_messages").collect()}
    reasons = {name: refused[text] for name, text in texts.items() if name != "fine"}
    assert reasons == dict.fromkeys(["cut", "list", "empty"], "MALFORMED") | dict.fromkeys(
        ["letter", "text", "fraction", "date", "number", "both"], "WRONG_TYPE"
    ) | {"nobody": "MISSING_FIELD"}
    assert refused[None] == "MALFORMED"
    assert spark.read.parquet(f"{scratch}/landed/patient_intake").count() == 1
