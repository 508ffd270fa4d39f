"""How many more patients book because of a text.

Riskier patients are texted first, so texted and other patients can't be
compared as they are. A logistic regression gives each patient's chance of being
texted, and weighting by the inverse chance makes both sides look like all
patients. The interval comes from refitting on redrawn patients. All redraws are
fitted together: each pass over the patients takes one Newton step for every one
of them, and only sums leave the tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.config import OPT_OUT, SCHEDULED, SENT, CampaignRules
from reachplan.functions.columns import days_since
from reachplan.plans.silver import latest_intake
from reachplan.session import work_dir

FEATURES = ["one", "risk", "days", "chronic", "no_shows", "vip", "high"]
RESULT = "patients long, texted long, raw_difference double, effect double, ci_low double, ci_high double"
#: Chance that a patient is drawn more than k times, for k = 0, 1, ..., as a share of 2^64: a Poisson count with mean 1.
MORE_THAN = ((1 - np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))) * 2.0**64).astype(np.uint64)
#: Patients whose redraws are held in memory at once.
CHUNK = 1024


def study_patients(intake: DataFrame, clean: DataFrame, start: dt.date, texting_days: int = 7, booking_days: int = 28, rules: CampaignRules | None = None) -> DataFrame:
    """Patients known before ``start``, with the features of that day, whether texted, and whether booked afterwards.

    Patients who booked or opted out before the texting period ended are left out.
    """
    rules = rules or CampaignRules()
    texted_until = start + dt.timedelta(texting_days)
    booked_until = texted_until + dt.timedelta(booking_days)
    at = lambda day: F.lit(dt.datetime.combine(day, dt.time()))
    known = latest_intake(intake.where(F.col("intake_ts") < at(start)))
    during = lambda kind, a, b: F.coalesce(F.bool_or((F.col("event_type") == kind) & (F.col("event_ts") >= at(a)) & (F.col("event_ts") < at(b))), F.lit(False))
    events = clean.where(F.col("event_type").isin(SENT, SCHEDULED, OPT_OUT)).groupBy("patient_id").agg(
        F.bool_or((F.col("event_type") != SENT) & (F.col("event_ts") < at(texted_until))).alias("out"),
        during(SENT, start, texted_until).alias("texted"),
        during(SCHEDULED, texted_until, booked_until).alias("booked"),
    )
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    tier = F.upper("risk_tier")
    features = {
        "one": F.lit(1.0),
        "risk": F.nanvl(number("risk_score_raw"), F.lit(0.0)) / 100,
        "days": F.least(days_since("last_pcp_visit_dt", start, rules), F.lit(rules.cap_days)) / rules.cap_days,
        "chronic": F.least(number("chronic_condition_count"), F.lit(float(rules.cap_chronic))) / rules.cap_chronic,
        "no_shows": F.least(number("no_show_count_12m"), F.lit(float(rules.cap_no_shows))) / rules.cap_no_shows,
        "vip": F.coalesce(tier == "VIP", F.lit(False)),
        "high": F.coalesce(tier == "HIGH", F.lit(False)),
    }
    flag = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c)
    return known.join(events, "patient_id", "left").where("out is null or not out").select(
        F.xxhash64("patient_id").alias("draw_key"), flag("texted"), flag("booked"), *[f.cast("double").alias(name) for name, f in features.items()]
    )


def draws(keys: np.ndarray, redraws: int) -> np.ndarray:
    """How often each patient is drawn in each redraw; the same for a patient in every pass. Redraw 0 draws all once."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64)[:, None] + np.arange(redraws, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    counts = np.zeros(x.shape, np.uint8)
    for limit in MORE_THAN:
        counts += x < limit
    counts[:, 0] = 1
    return counts.astype(np.float64)


def _chances(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ coefficients.T, -500, 500)))


def _sums(patients: DataFrame, redraws: int, width: int, of_chunk: Callable[..., np.ndarray]) -> np.ndarray:
    """Sums over all patients of ``of_chunk(features, texted, booked, draws)``, one row for each redraw."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((redraws, width))
        for batch in batches:
            columns = dict(zip(batch.schema.names, (c.to_numpy() for c in batch.columns)))
            x = np.stack([columns[f] for f in FEATURES], axis=1)
            for a in range(0, len(x), CHUNK):
                part = slice(a, a + CHUNK)
                total += of_chunk(x[part], columns["texted"][part], columns["booked"][part], draws(columns["draw_key"][part], redraws))
        yield pa.record_batch([pa.array(np.arange(redraws, dtype=np.int32)), *map(pa.array, total.T.copy())], ["redraw", *[f"s{k}" for k in range(width)]])

    schema = ", ".join(["redraw int", *[f"s{k} double" for k in range(width)]])
    summed = patients.mapInArrow(run, schema).groupBy("redraw").agg(*[F.sum(f"s{k}") for k in range(width)])
    out = np.zeros((redraws, width))
    for redraw, *sums in summed.collect():
        out[redraw] = sums
    return out


def fit_chances(patients: DataFrame, start: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpenalised logistic regressions by Newton's method: coefficients per redraw, and the size of the last step."""
    upper = np.triu_indices(len(FEATURES))
    coefficients, moved = start, np.full(len(start), np.inf)
    for _ in range(steps):

        def slopes(x, texted, booked, drawn, at=coefficients):
            chance = _chances(x, at)
            products = x[:, upper[0]] * x[:, upper[1]]
            return np.hstack([(drawn * (texted[:, None] - chance)).T @ x, (drawn * chance * (1 - chance)).T @ products])

        sums = _sums(patients, len(start), len(FEATURES) + len(upper[0]), slopes)
        curve = np.zeros((len(start), len(FEATURES), len(FEATURES)))
        curve[:, upper[0], upper[1]] = curve[:, upper[1], upper[0]] = sums[:, len(FEATURES):]
        # A feature without variation gets no weight of its own.
        step = np.einsum("rij,rj->ri", np.linalg.pinv(curve, rcond=1e-12, hermitian=True), sums[:, :len(FEATURES)])
        coefficients, moved = coefficients + step, np.abs(step).max(axis=1)
        if moved.max() < 1e-7:
            break
    return coefficients, moved


def _weighted_difference(x, texted, booked, drawn, coefficients) -> np.ndarray:
    chance = _chances(x, coefficients)
    one, other = drawn * texted[:, None] / np.maximum(chance, 1e-300), drawn * (1 - texted[:, None]) / np.maximum(1 - chance, 1e-300)
    return np.stack([(one * booked[:, None]).sum(0), one.sum(0), (other * booked[:, None]).sum(0), other.sum(0)], axis=1)


def reminder_effect(intake: DataFrame, clean: DataFrame, start: dt.date = dt.date(2026, 10, 5), redraws: int = 2000) -> DataFrame:
    """One row: patients, texted ones, the plain difference in the share booked, and the effect of the text with a 95% interval.

    If features separate texted from other patients, no finite fit exists, and
    the effect and its interval are null. Redraws count each patient a
    Poisson-distributed number of times, which equals drawing with replacement
    for all but tiny groups and needs no exchange between tasks.
    """
    spark = intake.sparkSession
    path = work_dir(spark, "reminder_study")
    rows = study_patients(intake, clean, start)
    # Few bytes but much work for each row, so all cores get a part.
    rows.repartition(spark.sparkContext.defaultParallelism).write.parquet(path)
    patients = spark.read.schema(rows.schema).parquet(path)
    n, texted, booked_texted, booked = patients.agg(F.count("*"), F.sum("texted"), F.sum(F.col("texted") * F.col("booked")), F.sum("booked")).first()
    if not n or not 0 < texted < n:
        return spark.createDataFrame([(n, int(texted or 0), None, None, None, None)], RESULT)
    raw = booked_texted / texted - (booked - booked_texted) / (n - texted)
    whole, moved = fit_chances(patients, np.zeros((1, len(FEATURES))), steps=25)
    if not moved[0] < 1e-6:
        return spark.createDataFrame([(n, int(texted), raw, None, None, None)], RESULT)
    fitted, _ = fit_chances(patients, np.repeat(whole, redraws + 1, axis=0), steps=8)
    sums = _sums(patients, redraws + 1, 4, lambda *chunk: _weighted_difference(*chunk, fitted))
    with np.errstate(invalid="ignore", divide="ignore"):
        effects = sums[:, 0] / sums[:, 1] - sums[:, 2] / sums[:, 3]
    low, high = np.nanquantile(effects[1:], [0.025, 0.975])
    return spark.createDataFrame([(n, int(texted), raw, float(effects[0]), float(low), float(high))], RESULT)
