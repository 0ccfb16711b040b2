"""How likely a shipment is to arrive late, judged by what is known when it is dispatched.

For each value of each trait (carrier, vehicle type, destination and so on) the
finished shipments tell how much more often than usual it goes with late
deliveries. A logistic regression over these few figures weighs the traits
against each other, so that traits that go together are not counted twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORED_FROM = dt.date(2025, 10, 1)
#: Shipments of the usual late share that each trait value is mixed with, so rare values say little.
USUAL_SHIPMENTS = 200
#: Distances are grouped in steps of about a tenth.
DISTANCE_STEPS = 10
TRAITS = ("carrier_id", "vehicle_type", "warehouse_id", "destination_city", "planned_transit_days", "distance_step")


def late_delivery_risk(shipments: DataFrame, vehicles: DataFrame, scored_from: dt.date = SCORED_FROM) -> DataFrame:
    """``late_probability`` of each shipment dispatched from ``scored_from`` on, and whether it was ``late`` if known.

    Learned from shipments that were dispatched and delivered before that day.
    Missing and unknown trait values count as usual ones. Without any
    shipment to learn from, probabilities are NULL.
    """
    known = F.col("status").isin("Delivered", "Delayed") & F.col("delay_days").isNotNull()
    rows = shipments.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left").select(
        "shipment_id", "shipment_date", "actual_delivery", F.when(known, F.col("delay_days") > 0).alias("late"),
        "carrier_id", "vehicle_type", "warehouse_id", "destination_city", F.col("planned_transit_days").cast("string"),
        F.floor(F.log(F.col("distance_km").cast("double")) * DISTANCE_STEPS).cast("string").alias("distance_step"))
    start = F.lit(scored_from)
    finished = rows.where(F.col("late").isNotNull() & (F.col("shipment_date") < start) & (F.col("actual_delivery") < start))
    scored = rows.where(F.col("shipment_date") >= start)
    total, late = finished.agg(F.count("*"), F.count_if("late")).first()
    if late in (0, total):
        share = F.lit(late / total if total else None).cast("double")
        return scored.select("shipment_id", "late", share.alias("late_probability"))

    usual = late / total
    traits = F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS)))
    counts = finished.select("late", traits.alias("t")).where("t.value is not null").groupBy("t.trait", "t.value").agg(
        F.count_if("late").alias("late"), F.count_if(~F.col("late")).alias("on_time"))
    odds = F.log((F.col("late") + USUAL_SHIPMENTS * usual) / (F.col("on_time") + USUAL_SHIPMENTS * (1 - usual)))
    evidence = counts.select("trait", "value", (odds - F.log(F.lit(usual / (1 - usual)))).alias("evidence")).checkpoint()

    def weigh(df: DataFrame) -> DataFrame:
        for t in TRAITS:
            of_trait = evidence.where(F.col("trait") == t).select(F.col("value").alias(t), F.col("evidence").alias(f"{t}_evidence"))
            df = df.join(of_trait, t, "left")
        return df.fillna(0.0, [f"{t}_evidence" for t in TRAITS])

    inputs = [f"{t}_evidence" for t in TRAITS]
    examples = VectorAssembler(inputCols=inputs, outputCol="features").transform(weigh(finished)).select(
        "features", F.col("late").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(examples)
    score = reduce(lambda a, b: a + b, (F.col(c) * float(w) for c, w in zip(inputs, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return weigh(scored).select("shipment_id", "late", (1 / (1 + F.exp(-score))).alias("late_probability"))
