"""Fare prediction: a robust linear model of the fare of a ride.

The model is fitted by Spark ML over all rides of the training period with
Huber loss, which a few absurd fares cannot pull away. What remains is one
number per feature, so predicting is a plain column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.dates import pickup_timestamp, ride_date
from triplake.functions.geo import trip_distance_km
from triplake.operators.quality import rule_columns

# Fares above this teach nothing about ordinary rides, nor do longer distances.
MAX_FARE = 500.0
MAX_KM = 100.0


def fare_features() -> dict[str, Column]:
    """What a prediction rests on: route, time and passengers of a trip row.
    Every feature is a finite number, whatever the row holds."""
    km = trip_distance_km()
    routed = ~rule_columns()["bad_coords"] & F.coalesce(km <= MAX_KM, F.lit(False))
    hour = F.pmod(F.floor(F.unix_seconds(pickup_timestamp(F.col("pickup_datetime"))) / 3600), F.lit(24))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    passengers = F.col("passenger_count")
    return {
        "no_route": flag(~routed),
        "km": F.when(routed, km).otherwise(0.0),
        "night": flag((hour >= 20) | (hour < 6)),
        "weekend": flag(F.weekday(ride_date(F.col("pickup_datetime"))) >= 5),
        "group": flag((passengers >= 3) & (passengers <= 9)),
    }


@dataclass(frozen=True)
class FareModel:
    base: float
    weights: dict[str, float]

    def fare(self) -> Column:
        """Predicted fare of a trip row in dollars: finite and not negative."""
        features = fare_features()
        return F.greatest(F.lit(0.0), sum((features[name] * F.lit(w) for name, w in self.weights.items()), F.lit(self.base)))


def fit_fares(trips: DataFrame) -> FareModel:
    """Fit the model to the trips with a fare of 0 to ``MAX_FARE``; without any
    such trip every fare is predicted as 0."""
    features = fare_features()
    known = trips.where(F.col("fare_amount").between(0.0, MAX_FARE))
    rows = known.select(F.col("fare_amount").alias("label"), *[c.alias(name) for name, c in features.items()])
    if rows.isEmpty():
        return FareModel(0.0, {})
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("label", "features")
    fitted = LinearRegression(loss="huber", maxIter=25, tol=1e-4).fit(vectors)
    return FareModel(float(fitted.intercept), dict(zip(features, (float(w) for w in fitted.coefficients))))


def predict_fares(trips: DataFrame, first_day: str, end_day: str) -> DataFrame:
    """Predict the fare of every trip with a ride date from ``first_day`` to
    before ``end_day``, learning only from trips of earlier days."""
    day = ride_date(F.col("pickup_datetime"))
    model = fit_fares(trips.where(day < F.lit(first_day).cast("date")))
    asked = trips.where((day >= F.lit(first_day).cast("date")) & (day < F.lit(end_day).cast("date")))
    return asked.select("key", "pickup_datetime", "fare_amount", model.fare().alias("predicted_fare"))
