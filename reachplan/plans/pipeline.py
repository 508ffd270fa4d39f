"""The scheduled weekly run, the send-time cycle and the multi-week replay.

A run is one Spark driver program. Each layer is written once (so its checks
read the written table instead of recomputing it), and every write goes to a
path fixed by the run's parameters: a run stopped at any step and started
again rewrites the same paths from the same inputs and ends in the same state,
and a finished step is not redone.
"""

from __future__ import annotations

import datetime as dt
import functools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan.config import CampaignRules, RunParams
from reachplan.operators.relational import latest_per_key
from reachplan.plans import dispatch, gate, gold, quality, silver
from reachplan.sources import schemas
from reachplan.sources.landing import land
from reachplan.sources.tables import read_layer, write_layer


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_once(df: DataFrame, path: str, schema, partition_ts: str | None = None,
               cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier attempt finished it; return the written table.

    Spark's committer only leaves ``_SUCCESS`` after a complete write, so a
    half-written folder from a stopped run is overwritten, never reused.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_layer(df.select(*schema.fieldNames()), path, mode="overwrite", partition_ts=partition_ts,
                    cluster_by=cluster_by)
    return read_layer(spark, path, schema, partition_ts)


def write_table(df: DataFrame, path: str, table: str) -> DataFrame:
    """``write_once`` with a named table's schema, day partitioning and clustering."""
    schema = schemas.OUTREACH_OUTCOMES if table == "outreach_outcomes" else schemas.TABLES[table]
    return write_once(df, path, schema, schemas.EVENT_TIME.get(table), schemas.CLUSTER_BY.get(table, ()))


@dataclass
class Feeds:
    """Raw source rows for one run."""

    intake: DataFrame
    vip: DataFrame
    outcomes: DataFrame


@dataclass
class State:
    """Durable gold state before a run."""

    calendar: DataFrame
    ledger: DataFrame
    facts: DataFrame
    suppressions: DataFrame
    calendar_source: DataFrame | None = None


@dataclass
class RunResult:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    blocked_by: list[str] = field(default_factory=list)


#: Name of the load that holds a table's state from before the first run; sorts before all run times.
FIRST_LOAD = "0-initial"

# Most independent steps a run submits at once from driver threads.
MAX_CONCURRENT_STEPS = 8


def _in_parallel(steps: dict) -> dict:
    """Run independent steps (each submitting its own Spark jobs) from concurrent driver threads."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(steps), MAX_CONCURRENT_STEPS))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def landed_so_far(spark: SparkSession, root: str, table: str, run_ts: dt.datetime) -> DataFrame:
    """Bronze rows of every finished landing up to ``run_ts``, whichever run delivered them.

    An opt-out counts for good, so silver is built from all history and not from
    one delivery. Landings of later runs are left out when an old run is repeated.
    """
    base = f"{root}/bronze/{table}"
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    runs = [str(f.getPath().getParent()) for f in found]
    parts = tuple(sorted(p for p in runs if p[-15:] <= f"{run_ts:%Y%m%dT%H%M%S}"))
    return read_layer(spark, base, schemas.TABLES[table], schemas.EVENT_TIME[table], parts)


def not_handed_over(messages: DataFrame, root: str, key: str) -> DataFrame:
    """Messages that no other run's outbox under ``root`` holds; a planned row may wait for its receipt for weeks."""
    spark = messages.sparkSession
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/gold/outbox/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    others = [str(p) for p in (f.getPath().getParent() for f in found) if p.getName() != key]
    if not others:
        return messages
    return messages.join(spark.read.schema("dispatch_id string").parquet(*others), "dispatch_id", "left_anti").select(messages.columns)


def finished_loads(spark: SparkSession, path: str, table: str, before: str | None = None) -> DataFrame | None:
    """Rows of all finished loads of a growing table, with their ``load``; null if there is none.

    ``before`` leaves out that load and later ones, so a repeated run sees what the first attempt saw.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/load=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    loads = sorted(f.getPath().getParent().getName()[len("load="):] for f in found)
    parts = [read_layer(spark, f"{path}/load={x}", schemas.TABLES[table], schemas.EVENT_TIME[table]).withColumn("load", F.lit(x))
             for x in loads if before is None or x < before]
    return functools.reduce(DataFrame.unionByName, parts) if parts else None


def append_dispatches(path: str, ledger: DataFrame, candidates: DataFrame, load: str) -> DataFrame:
    """Add a run's new rows to the ledger kept under ``path`` and return all of it.

    The first run also writes ``ledger``, the state so far. Later runs write
    nothing but their own rows, and leave every other file in place.
    """
    spark = ledger.sparkSession
    if finished_loads(spark, path, "dispatch_ledger") is None:
        write_table(ledger, f"{path}/load={FIRST_LOAD}", "dispatch_ledger")
    so_far = finished_loads(spark, path, "dispatch_ledger", before=load).drop("load")
    write_table(gold.new_dispatches(so_far, candidates), f"{path}/load={load}", "dispatch_ledger")
    return finished_loads(spark, path, "dispatch_ledger").drop("load")


def upsert_facts(path: str, facts: DataFrame, clean: DataFrame, load: str) -> DataFrame:
    """Add a run's new and changed appointment facts to those kept under ``path`` and return the current ones.

    A changed fact is written again and read from its latest load, so no older
    file is rewritten. The first run also writes ``facts``, the state so far.
    """
    spark = facts.sparkSession
    if finished_loads(spark, path, "appointment_facts") is None:
        write_table(facts, f"{path}/load={FIRST_LOAD}", "appointment_facts")

    def current(before: str | None = None) -> DataFrame:
        return latest_per_key(finished_loads(spark, path, "appointment_facts", before), ["outcome_id"], [F.desc("load")]).drop("load")

    found = gold.appointment_events(clean).select(*schemas.names(schemas.APPOINTMENT_FACTS))
    write_table(found.exceptAll(current(before=load)), f"{path}/load={load}", "appointment_facts")
    return current()


def run_key(params: RunParams) -> str:
    return f"{params.campaign_id}-w{params.week_num}-{params.run_ts:%Y%m%dT%H%M%S}"


def load_name(params: RunParams) -> str:
    """Name of a run's load; later runs sort after earlier ones."""
    return f"{params.run_ts:%Y%m%dT%H%M%S}-{params.campaign_id}-w{params.week_num}"


def _summary(spark: SparkSession, inputs: dict[str, DataFrame], layers: tuple[str, ...], path: str) -> DataFrame:
    return write_once(quality.dq_summary(spark, inputs, layers), path, quality.SUMMARY_SCHEMA)


def run_week(spark: SparkSession, feeds: Feeds, state: State, params: RunParams, root: str) -> RunResult:
    """One campaign week end to end: bronze, silver, gold and outbox, with checks after each layer.

    Paths under ``root`` are keyed by the run (campaign, week and run time).
    Runs that share ``root`` share their landed history: bronze checks look at
    this run's delivery, silver at everything landed so far. A failed blocking
    check leaves no outbox. The campaign's planned messages of all weeks are
    checked again before they go there; those that fail a gold check, or whose
    patient may no longer be texted, are written apart with the reasons.
    """
    key = run_key(params)
    out = RunResult()
    t = out.tables
    landed_at = params.run_ts

    # Bronze: this run's landing, kept in its own folder so a restart replaces it.
    # The three feeds are independent, so their Spark jobs are submitted together.
    landings = {
        name: (lambda name=name, raw=raw: write_table(land(raw, name, landed_at), f"{root}/bronze/{name}/run={key}", name))
        for name, raw in (
            ("patient_intake", feeds.intake),
            ("vip_arrivals", feeds.vip),
            ("outreach_outcomes_raw", feeds.outcomes),
        )
    }
    t.update(_in_parallel(landings))
    checks = {"intake": t["patient_intake"], "vip": t["vip_arrivals"], "raw": t["outreach_outcomes_raw"]}

    history = {name: landed_so_far(spark, root, name, params.run_ts) for name in landings}

    # Bronze checks and the clean-event rebuild only read bronze: run them together.
    t.update(_in_parallel({
        "dq_bronze": lambda: _summary(spark, dict(checks), ("bronze",), f"{root}/dq/{key}/bronze"),
        "outreach_outcomes": lambda: write_table(
            silver.silver_outcomes(history["outreach_outcomes_raw"]), f"{root}/silver/outreach_outcomes/{key}",
            "outreach_outcomes",
        ),
    }))

    def selection() -> dict[str, DataFrame]:
        """Universe, scores, silver checks, calendar, candidates and the guarded ledger append."""
        out: dict[str, DataFrame] = {}
        out["patient_universe"] = write_once(
            silver.patient_universe(history["patient_intake"], history["vip_arrivals"], t["outreach_outcomes"],
                                    params.as_of, params.rules),
            f"{root}/silver/patient_universe/{key}", schemas.PATIENT_UNIVERSE,
        )
        out["patient_priority_scored"] = write_once(
            silver.priority_scored(out["patient_universe"], params.run_ts, params.rules),
            f"{root}/silver/patient_priority_scored/{key}", schemas.PATIENT_PRIORITY_SCORED,
        )
        checks.update(clean=t["outreach_outcomes"], universe=out["patient_universe"],
                      scored=out["patient_priority_scored"])
        out["dq_silver"] = _summary(spark, checks, ("silver",), f"{root}/dq/{key}/silver")
        source = state.calendar_source
        if source is None:
            source = state.calendar.filter(F.col("campaign_id") == params.campaign_id)
        out["dim_campaign_week"] = write_once(
            gold.merge_campaign_calendar(state.calendar, source), f"{root}/gold/dim_campaign_week/{key}",
            schemas.CAMPAIGN_WEEKS,
        )
        out["dispatch_candidates_current"] = write_once(
            gold.dispatch_candidates(out["patient_priority_scored"], out["dim_campaign_week"], state.ledger,
                                     params.campaign_id, params.week_num, params.run_ts),
            f"{root}/gold/dispatch_candidates_current/{key}", schemas.DISPATCH_LEDGER,
        )
        added = write_table(
            gold.new_dispatches(state.ledger, out["dispatch_candidates_current"]),
            f"{root}/gold/fact_campaign_dispatch/{key}", "dispatch_ledger",
        )
        out["fact_campaign_dispatch"] = state.ledger.select(added.columns).unionByName(added)
        return out

    # Silver and gold selection, and the appointment-fact upsert, only share the clean events.
    parts = _in_parallel({
        "selection": selection,
        "facts": lambda: upsert_facts(
            f"{root}/gold/fact_appointment_outcome", state.facts, t["outreach_outcomes"], load_name(params)
        ),
    })
    t.update(parts["selection"])
    t["fact_appointment_outcome"] = parts["facts"]
    # The run writes only its own ledger rows; the caller's table holds the others.
    checks.update(ledger=t["fact_campaign_dispatch"], calendar=t["dim_campaign_week"])
    t["dq_gold"] = _summary(spark, checks, ("gold",), f"{root}/dq/{key}/gold")
    t["dq_summary"] = t["dq_bronze"].unionByName(t["dq_silver"]).unionByName(t["dq_gold"])

    failed = [
        r["check_name"]
        for r in t["dq_summary"].filter(~F.col("passed")).select("check_name").collect()
        if r["check_name"] in quality.BLOCKING
    ]
    out.blocked_by = sorted(failed)
    if not failed:
        messages = gate.release_messages(
            t["fact_campaign_dispatch"], t["dim_campaign_week"], t["patient_universe"], state.suppressions, params.campaign_id, params.rules
        )
        messages = write_once(messages, f"{root}/gold/messages/{key}", messages.schema)
        path = f"{root}/gold/outbox/{key}"
        waiting = not_handed_over(messages.filter("released"), root, key)
        sides = {
            path: waiting.drop("hold_reasons", "released"),
            f"{root}/gold/held/{key}": messages.filter("NOT released").drop("released", "payload"),
        }
        for side, rows in sides.items():
            if not path_exists(spark, f"{side}/_SUCCESS"):
                rows.write.mode("overwrite").parquet(side)
        t["messages"] = messages
        t["held"] = spark.read.parquet(f"{root}/gold/held/{key}")
        t["outbox"] = spark.read.parquet(path)
    return out


def send_cycle(spark: SparkSession, ledger: DataFrame, universe: DataFrame, scored: DataFrame,
               calendar: DataFrame, receipts: DataFrame, params: RunParams, root: str) -> dict[str, DataFrame]:
    """Send time: suppress no-longer-eligible planned rows, backfill, emit the outbox, merge receipts.

    Each intermediate ledger is written before the next step reads it.
    """
    key = run_key(params)
    s = schemas.DISPATCH_LEDGER
    rechecked = write_table(
        dispatch.recheck_at_send(ledger, universe, params.campaign_id, params.week_num, params.rules),
        f"{root}/send/{key}/rechecked", "dispatch_ledger",
    )
    backfill = write_once(
        dispatch.backfill_vacancies(rechecked, scored, calendar, params.campaign_id, params.week_num, params.run_ts),
        f"{root}/send/{key}/backfill", s,
    )
    with_backfill = rechecked.unionByName(backfill)
    outbox_path = f"{root}/send/{key}/outbox"
    if not path_exists(spark, f"{outbox_path}/_SUCCESS"):
        gold.build_outbox(backfill, params.campaign_id, params.week_num).write.mode("overwrite").parquet(outbox_path)
    final = write_table(
        dispatch.merge_send_results(with_backfill, receipts), f"{root}/send/{key}/ledger", "dispatch_ledger"
    )
    return {"rechecked": rechecked, "backfill": backfill, "outbox": spark.read.parquet(outbox_path), "ledger": final}


def visible_at(df: DataFrame, event_ts: str, run_ts: dt.datetime) -> DataFrame:
    """Rows that had landed by ``run_ts``: event time and landing time (when known) not after it."""
    t = F.lit(run_ts).cast("timestamp")
    return df.filter((F.col(event_ts) <= t) & F.coalesce(F.col("_ingested_at") <= t, F.lit(True)))


def five_week_campaign(spark: SparkSession, feeds: Feeds, calendar: DataFrame, ledger: DataFrame,
                       campaign_id: str, root: str, run_hour: int = 8,
                       rules: CampaignRules | None = None) -> DataFrame:
    """Replay a campaign week by week: recheck, VIP displacement, and refilling up to the caps.

    Week w runs on its start date at ``run_hour`` and sees only feed rows that
    had landed by then. Messages still planned for patients who may no longer be
    texted are suppressed; waiting VIPs take free places and then those of the
    lowest planned patients; what stays free goes to the next in the queue. Sent
    rows never change, and nobody who was texted is planned again. Each step's
    ledger is written before the next reads it, which also cuts the lineage.
    """
    rules = rules or CampaignRules()
    own = calendar.filter(F.col("campaign_id") == campaign_id)
    weeks = own.select("week_num", "week_start_date").orderBy("week_num").collect()
    if not weeks:
        return ledger.select(*schemas.names(schemas.DISPATCH_LEDGER))
    state = ledger.select(*schemas.names(schemas.DISPATCH_LEDGER))

    def patients_at(week_num: int, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
        path = f"{root}/replay/{campaign_id}/week={week_num}"
        clean = silver.silver_outcomes(visible_at(feeds.outcomes, "event_ts", run_ts))
        intake, vip = visible_at(feeds.intake, "intake_ts", run_ts), visible_at(feeds.vip, "arrival_ts", run_ts)
        universe = write_once(silver.patient_universe(intake, vip, clean, run_ts.date(), rules), f"{path}/universe", schemas.PATIENT_UNIVERSE)
        return universe, write_once(silver.priority_scored(universe, run_ts, rules), f"{path}/scored", schemas.PATIENT_PRIORITY_SCORED)

    # Scores depend only on what had landed by each run, not on the ledger, so
    # all weeks are scored concurrently; selection then runs week by week.
    runs = {int(w["week_num"]): dt.datetime.combine(w["week_start_date"], dt.time(run_hour)) for w in weeks}
    known = _in_parallel({w: (lambda w=w, ts=ts: patients_at(w, ts)) for w, ts in runs.items()})
    for w, run_ts in runs.items():
        universe, scored = known[w]

        def keep(step: str, new_ledger: DataFrame, w: int = w) -> DataFrame:
            # Read once or twice and then done with, so not worth a folder for each day.
            return write_once(new_ledger, f"{root}/replay/{campaign_id}/week={w}/{step}", schemas.DISPATCH_LEDGER)

        state = keep("rechecked", dispatch.recheck_at_send(state, universe, campaign_id, w, rules))
        state = keep("displaced", dispatch.displace_for_vips(state, scored, calendar, campaign_id, w, run_ts))
        state = keep("ledger", state.unionByName(dispatch.backfill_vacancies(state, scored, calendar, campaign_id, w, run_ts)))
    return state
