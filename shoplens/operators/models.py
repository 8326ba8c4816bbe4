"""Models of shopper behaviour fitted on the clickstream.

* :func:`step_probability_fit` fits the funnel model "a session of segment s on device d that
  enters step k reaches it with probability b[s,k] * m[d]" by maximum likelihood.  Spark reduces
  every session to the counts of one (segment, device, step) cell; the fit then runs on those
  few dozen sufficient statistics.
* :func:`segment_classifier` learns a customer's segment from behaviour (sessions, orders,
  funnel depth) with a distributed multinomial logistic regression.
* :func:`purchase_propensity` scores each session's purchase probability from its segment,
  device, traffic source and its first events.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_STEPS
from shoplens.llm.tables import kept
from shoplens.operators.commerce import ordered_progress, step_times
from shoplens.operators.joins import lookup_join
from shoplens.operators.products import distinct_events
from shoplens.operators.ranking import top_k_per_group
from shoplens.operators.star import one_row_per_key

MODEL_SEGMENTS = ("New", "Returning", "Loyal", "High Value")
MODEL_DEVICES = ("mobile", "desktop", "tablet")
MODEL_STEPS = FUNNEL_STEPS[1:]
BASE_DEVICE = "mobile"


# ---------------------------------------------------------------- funnel step model


def transition_counts(events: DataFrame, sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (segment, device, step): sessions entering the step and sessions reaching it, for the
    modelled segments and devices (exact spelling)."""
    progress = ordered_progress(step_times(events))
    s = sessions.select("session_id", "customer_id", "device").dropDuplicates(["session_id"])
    segments = one_row_per_key(customers, "customer_id", ["customer_segment"])
    attrs = lookup_join(s, segments, "customer_id").select("session_id", "customer_segment", "device")
    joined = progress.join(attrs, "session_id").where(
        F.col("customer_segment").isin(list(MODEL_SEGMENTS)) & F.col("device").isin(list(MODEL_DEVICES))
    )
    steps = F.array(
        *[
            F.struct(F.lit(k).alias("step"), F.col(f"reached_{p}").alias("entered"), F.col(f"reached_{k}").alias("reached"))
            for p, k in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:])
        ]
    )
    rows = joined.select("customer_segment", "device", F.explode(steps).alias("x")).where("x.entered")
    return rows.groupBy("customer_segment", "device", F.col("x.step").alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("x.reached").alias("y")
    )


def _most_likely_bases(n: np.ndarray, y: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The best base probability of each row of ``n`` (entering) and ``y`` (reaching) for given device
    multipliers, by bisection; no product of the two may exceed 1."""
    low = np.zeros(len(n))
    high = 1 / np.where(n > 0, m, 0).max(1)
    for _ in range(60):
        p = (low + high) / 2
        slope = (y / p[:, None] - (n - y) * m / np.maximum(1 - p[:, None] * m, 1e-300)).sum(1)
        low, high = np.where(slope > 0, p, low), np.where(slope > 0, high, p)
    return high


def fit_step_model(cells: list[tuple[str, str, str, int, int]]) -> tuple[dict, dict]:
    """Maximum-likelihood ``b[(segment, step)]`` and ``m[device]`` (``m`` of the base device is 1)
    from ``(segment, device, step, entering, reaching)`` cells.

    The log-likelihood is concave in the logarithms of all parameters, also where a product reaches 1. So
    the multipliers, two at most, are found by nested golden-section search, each with its best bases."""
    cells = [c for c in cells if c[3] > 0]
    keys, devices = sorted({(s, k) for s, _, k, _, _ in cells}), sorted({d for _, d, _, _, _ in cells})
    if not cells:
        return {}, {}
    n, y = np.zeros((2, len(keys), len(devices)))
    for s, d, k, entering, reaching in cells:
        n[keys.index((s, k)), devices.index(d)] += entering
        y[keys.index((s, k)), devices.index(d)] += reaching

    def likelihood(m: np.ndarray) -> float:
        p = _most_likely_bases(n, y, m)[:, None] * m
        return float((y * np.log(p)).sum() + ((n - y) * np.log(np.maximum(1 - p, 1e-300))).sum())

    def best(m: np.ndarray, free: list[int]) -> tuple[float, np.ndarray]:
        if not free:
            return likelihood(m), m

        def at(x: float) -> tuple[float, np.ndarray]:
            tried = m.copy()
            tried[free[0]] = math.exp(x)
            return best(tried, free[1:])

        low, high, golden = math.log(1e-6), math.log(1e6), (math.sqrt(5) - 1) / 2
        left, right = high - golden * (high - low), low + golden * (high - low)
        f_left, f_right = at(left), at(right)
        while high - low > 1e-7:
            if f_left[0] > f_right[0]:
                high, right, f_right = right, left, f_left
                left = high - golden * (high - low)
                f_left = at(left)
            else:
                low, left, f_left = left, right, f_right
                right = low + golden * (high - low)
                f_right = at(right)
        return max(f_left, f_right, key=lambda found: found[0])

    _, m = best(np.ones(len(devices)), [i for i, d in enumerate(devices) if d != BASE_DEVICE])
    return dict(zip(keys, _most_likely_bases(n, y, m).tolist())), dict(zip(devices, m.tolist()))


def step_probability_fit(events: DataFrame, sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Maximum-likelihood step probabilities per (segment, step) and multipliers per device:
    ``kind, customer_segment, step, device, value``; entries without observations are NULL."""
    cells = [
        (r["customer_segment"], r["device"], r["step"], int(r["n"]), int(r["y"]))
        for r in transition_counts(events, sessions, customers).collect()
    ]
    b, m = fit_step_model(cells)
    rows = [("base", s, k, None, b.get((s, k))) for s in MODEL_SEGMENTS for k in MODEL_STEPS]
    rows += [("device", None, None, d, m.get(d)) for d in MODEL_DEVICES]
    spark = events.sparkSession
    return spark.createDataFrame(rows, "kind string, customer_segment string, step string, device string, value double")


# ---------------------------------------------------------------- segment classifier


def canonical_segment(col: str = "customer_segment") -> F.Column:
    """Recorded segment with case and edge blanks ignored, mapped to its canonical spelling."""
    key = F.lower(F.trim(F.col(col)))
    out = F.lit(None).cast("string")
    for s in MODEL_SEGMENTS:
        out = F.when(key == s.lower(), F.lit(s)).otherwise(out)
    return out


def customer_features(customers: DataFrame, sessions: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer id with behaviour features and the recorded (canonical) segment."""
    base = one_row_per_key(customers, "customer_id", ["customer_segment"]).withColumn("label_text", canonical_segment())
    s = sessions.where(F.col("customer_id").isNotNull()).dropDuplicates(["session_id"])
    per_session = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("pages_viewed").alias("avg_pages"),
        F.avg("session_duration_seconds").alias("avg_duration"),
        F.avg((F.lower(F.col("device")) == "desktop").cast("double")).alias("desktop_share"),
    )
    depth = F.when(F.col("event_type") == "page_view", 1)
    for i, step in enumerate(FUNNEL_STEPS[1:], start=2):
        depth = depth.when(F.col("event_type") == step, i)
    e = distinct_events(events, None, ["session_id", "customer_id", "event_type"]).where(F.col("customer_id").isNotNull())
    per_event = (
        e.groupBy("customer_id", "session_id").agg(F.max(depth.otherwise(0)).alias("depth"))
        .groupBy("customer_id").agg(F.avg("depth").alias("avg_depth"), F.count_if(F.col("depth") >= 3).alias("cart_sessions"))
    )
    o = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("spend")
    )
    feats = base.join(per_session, "customer_id", "left").join(per_event, "customer_id", "left").join(o, "customer_id", "left")
    return feats.fillna(0, ["sessions", "avg_pages", "avg_duration", "desktop_share", "avg_depth", "cart_sessions", "orders", "spend"])


FEATURES = ("sessions", "avg_pages", "avg_duration", "desktop_share", "avg_depth", "cart_sessions", "orders", "spend")


def _holdout(col: str) -> F.Column:
    """A deterministic 80/20 split by a hash of the id."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(5)) == 0


def segment_classifier(customers: DataFrame, sessions: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Predict each customer's segment; trained on customers with a recorded segment outside the
    held-out fifth.  Returns ``customer_id, recorded_segment, predicted_segment, probability,
    held_out``."""
    feats = customer_features(customers, sessions, events, orders).withColumn("held_out", _holdout("customer_id"))
    for c in ("sessions", "orders", "spend", "cart_sessions"):
        feats = feats.withColumn(c, F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))))
    labelled = feats.where(F.col("label_text").isNotNull())
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.001, standardization=True)
    model = Pipeline(stages=[indexer, assembler, lr]).fit(labelled.where(~F.col("held_out")))
    labels = model.stages[0].labels
    scored = model.stages[2].transform(assembler.transform(feats))
    probs = vector_to_array("probability")
    best = F.array_position(probs, F.array_max(probs)) - 1
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "customer_id",
        F.col("label_text").alias("recorded_segment"),
        F.element_at(names, (best + 1).cast("int")).alias("predicted_segment"),
        F.array_max(probs).alias("probability"),
        "held_out",
    )


# ---------------------------------------------------------------- purchase propensity

EARLY_EVENTS = 3


def session_features(sessions: DataFrame, events: DataFrame, customers: DataFrame, early: int = EARLY_EVENTS) -> DataFrame:
    """Per session: segment, device, traffic source, counts by type among its first ``early``
    events before any purchase (by time, then id) and whether it purchased."""
    s = sessions.dropDuplicates(["session_id"]).select("session_id", "customer_id", "device", "traffic_source")
    segments = one_row_per_key(customers, "customer_id", ["customer_segment"]).withColumn("segment", canonical_segment())
    s = lookup_join(s, segments.select("customer_id", "segment"), "customer_id")
    e = distinct_events(events, None, ["session_id", "event_type", "event_timestamp"]).where(F.col("session_id").isNotNull())
    bought = e.groupBy("session_id").agg(
        F.max((F.col("event_type") == "purchase").cast("int")).alias("purchased"),
        F.min(F.when(F.col("event_type") == "purchase", F.struct("event_timestamp", "event_id"))).alias("_bought"),
    )
    before = F.col("_bought").isNull() | (F.struct("event_timestamp", "event_id") < F.col("_bought"))
    first = top_k_per_group(
        e.join(bought, "session_id").where(before).drop("purchased", "_bought"), ["session_id"], [F.col("event_timestamp").asc_nulls_first(), F.col("event_id").asc()], early, "_r"
    )
    counts = first.groupBy("session_id").agg(
        *[F.count_if(F.col("event_type") == k).alias(f"early_{k}") for k in ("page_view", "product_view", "add_to_cart")]
    )
    counts = bought.drop("_bought").join(counts, "session_id", "left")
    out = s.join(counts, "session_id", "left").fillna(0, ["purchased", "early_page_view", "early_product_view", "early_add_to_cart"])
    return out.fillna("unknown", ["segment", "device", "traffic_source"])


def purchase_propensity(sessions: DataFrame, events: DataFrame, customers: DataFrame) -> DataFrame:
    """Probability that a session ends in a purchase, from a logistic regression trained on
    four fifths of the sessions.  Returns ``session_id, purchase_probability, purchased,
    held_out``."""
    # Stored, because fitting reads the features several times.
    feats = kept(session_features(sessions, events, customers).withColumn("held_out", _holdout("session_id")))
    cats = ["segment", "device", "traffic_source"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    nums = ["early_page_view", "early_product_view", "early_add_to_cart"]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + nums, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol="purchased", maxIter=100, regParam=0.001)
    model = Pipeline(stages=[*idx, ohe, assembler, lr]).fit(feats.where(~F.col("held_out")))
    scored = model.transform(feats)
    return scored.select(
        "session_id",
        vector_to_array("probability")[1].alias("purchase_probability"),
        F.col("purchased").cast("boolean").alias("purchased"),
        "held_out",
    )
