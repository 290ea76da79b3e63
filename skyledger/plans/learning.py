"""Models learned from the bookings: ticket prices, daily demand, customer segments."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import duration_minutes, travel_class_norm

PRICE_TEST_FROM = _dt.date(2025, 1, 1)


# --------------------------------------------------------------------------- ticket prices


def price_features(flights: DataFrame) -> DataFrame:
    return flights.withColumn("_class", travel_class_norm(F.col("travel_class"))).withColumn(
        "_minutes", duration_minutes(F.col("flight_duration"))
    )


def fit_price_model(train: DataFrame) -> DataFrame:
    """Per normalised class: log(price) = a + b * log(minutes), by least squares.

    The fit is a handful of sums per class (``regr_*`` aggregates), computed
    partially on every task, so training scales with the data in one pass.
    Also keeps each class's median price for rows without a usable duration.
    """
    usable = (F.col("price") > 0) & (F.col("_minutes") > 0)
    lp, lm = F.log(F.col("price")), F.log(F.col("_minutes"))
    return train.groupBy("_class").agg(
        F.regr_slope(F.when(usable, lp), F.when(usable, lm)).alias("b"),
        F.regr_intercept(F.when(usable, lp), F.when(usable, lm)).alias("a"),
        F.median("price").alias("class_median"),
    )


def predict_prices(test: DataFrame, model: DataFrame, overall_median: F.Column) -> DataFrame:
    """exp(a + b log minutes) per row; class median, then overall median, as fallbacks."""
    joined = test.join(F.broadcast(model), test["_class"].eqNullSafe(model["_class"]), "left").drop(model["_class"])
    fitted = F.exp(F.col("a") + F.col("b") * F.log(F.col("_minutes")))
    pred = F.when((F.col("_minutes") > 0) & F.col("a").isNotNull() & F.col("b").isNotNull(), fitted)
    return joined.withColumn("predicted_price", F.coalesce(pred, F.col("class_median"), overall_median).cast("double"))


def ticket_price_model(flights: DataFrame, test_from: _dt.date = PRICE_TEST_FROM) -> DataFrame:
    """Learn prices from departures before ``test_from`` and predict the later ones.

    The model table has one row per class (a fixed, small set after
    normalisation), so it is broadcast to the test rows.
    """
    priced = price_features(flights.filter(F.col("price").isNotNull() & F.col("departure_date").isNotNull()))
    cut = F.lit(test_from)
    train = priced.filter(F.col("departure_date") < cut)
    test = priced.filter(F.col("departure_date") >= cut)
    model = fit_price_model(train)
    overall = train.agg(F.median("price")).scalar()
    return predict_prices(test, model, overall).select(
        "trip_id", "flight_number", "seat_number", "price", "predicted_price"
    )


# --------------------------------------------------------------------------- daily demand


def daily_seats(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("departure_date").isNotNull()).groupBy("departure_date").agg(
        F.count(F.lit(1)).alias("seats")
    )


def forecast_daily_seats(
    flights: DataFrame,
    start: _dt.date = _dt.date(2025, 7, 1),
    end: _dt.date = _dt.date(2025, 12, 31),
) -> DataFrame:
    """Seats per departure day from ``start`` to ``end`` from days before ``start``.

    Demand follows the calendar (peak months and their exact boundaries recur
    on the same dates every year, while weekdays barely differ), so each day
    is forecast as the mean seat count of the same calendar date (month and
    day) in all earlier years, a day without rows counting 0.  Averaging
    several years cancels most of the noise a one-year copy carries, and
    aligning on the date instead of a fixed 364-day lag keeps season
    boundaries in place.  Both steps are grouped aggregates over at most 366
    calendar keys.
    """
    dated = flights.filter(F.col("departure_date").isNotNull())
    before = dated.filter(F.col("departure_date") < F.lit(start))
    counts = daily_seats(before)
    first_day = dated.agg(F.min("departure_date")).scalar()
    spark = flights.sparkSession
    last_day = F.date_sub(F.lit(start), 1)
    calendar = spark.range(1).select(
        F.explode(F.when(first_day <= last_day, F.sequence(first_day, last_day))).alias("departure_date")
    )
    history = calendar.join(counts, "departure_date", "left").select(
        F.month("departure_date").alias("m"),
        F.dayofmonth("departure_date").alias("d"),
        F.coalesce("seats", F.lit(0)).alias("seats"),
    )
    by_date = history.groupBy("m", "d").agg(F.avg("seats").alias("forecast_seats"))
    targets = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("departure_date"))
    keyed = targets.select("departure_date", F.month("departure_date").alias("m"), F.dayofmonth("departure_date").alias("d"))
    return keyed.join(by_date, ["m", "d"], "left").select(
        "departure_date", F.coalesce("forecast_seats", F.lit(0.0)).cast("double").alias("forecast_seats")
    )


# --------------------------------------------------------------------------- customer segments

SEGMENT_FEATURES = ("seats", "stays", "spend", "avg_lead_days", "premium_share")


def customer_features(flights: DataFrame, stays: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer: seats, stays, spend, mean booking lead time and premium-class share."""
    cls = travel_class_norm(F.col("travel_class"))
    f = flights.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("seats"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("flight_spend"),
        F.avg(F.datediff("departure_date", F.to_date("booked_at"))).alias("avg_lead_days"),
        F.avg(F.when(cls.isin("business", "first", "premium economy"), 1.0).otherwise(0.0)).alias("premium_share"),
    )
    h = stays.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stays"), F.coalesce(F.sum("price"), F.lit(0)).alias("hotel_spend")
    )
    people = customers.select("customer_id").distinct()
    return (
        people.join(f, "customer_id", "left")
        .join(h, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("seats", F.lit(0)).cast("double").alias("seats"),
            F.coalesce("stays", F.lit(0)).cast("double").alias("stays"),
            (F.coalesce("flight_spend", F.lit(0)) + F.coalesce("hotel_spend", F.lit(0))).cast("double").alias("spend"),
            F.coalesce("avg_lead_days", F.lit(0.0)).cast("double").alias("avg_lead_days"),
            F.coalesce("premium_share", F.lit(0.0)).cast("double").alias("premium_share"),
        )
    )


def customer_segments(flights: DataFrame, stays: DataFrame, customers: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments over standardised behaviour features (MLlib, distributed)."""
    feats = customer_features(flights, stays, customers)
    assembled = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("customer_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)
