"""Regression of trip energy on distance, speed, temperature and vehicle attributes.

Consumption in kWh per kilometre is first fitted on the numeric features, using the normal equations
in one distributed pass. A heavier vehicle model uses proportionally more energy at any speed, so
each drivetrain and model then gets a correction factor: the median ratio of actual to fitted energy
over its trips. The median is robust to outliers from failed sensors.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
)

from fleetmeter.operators.fleet.trips import kwh_per_km
from fleetmeter.operators.skew import measured
from fleetmeter.sources.workspace import materialize

# Consumption is fitted as a linear spline of each feature, with these knots. The spline is
# constant beyond the boundary knots.
_SPLINE_KNOTS = {
    "avg_speed_kmh": (0, 20, 35, 50, 65, 80, 130),
    "battery_temp_c": (-20, 10, 20, 25, 30, 60),
    "ln(distance_km)": (-3, 2, 4, 8),
    "ln(battery_kwh)": (2, 6),
    "model_year": (1990, 2060),
}

# Each category gets a correction factor, shrunk towards 1 by a prior worth this many trips.
_CATEGORICAL_COLUMNS = ("drivetrain", "model")
_PRIOR_TRIPS = 2

# Effects are multiplicative, so consumption is fitted on a log scale, with an offset to allow zero.
_KWH_PER_KM_OFFSET = 0.05
_RIDGE_PENALTY = 1e-4

# Fallback when there is no training data.
_TYPICAL_KWH_PER_KM = 0.18


def predict_energy(trips: DataFrame, vehicles: DataFrame, since: date) -> DataFrame:
    """Train on trips before ``since`` and return the remaining trips with ``predicted_kwh``.

    Trips are filtered to positive distances and deduplicated. Missing features and unregistered
    vehicles are supported. Zero-energy trips are included in training; predictions are never
    negative.
    """
    valid_trips = trips.filter("distance_km > 0").drop("regen_kwh").distinct()
    enriched_trips = materialize(valid_trips.join(vehicles, "vehicle_id", "left"))
    is_training = (col("trip_date") < since) & col("energy_kwh").isNotNull()
    predictions = _predict_from_numeric_features(enriched_trips, is_training)
    for category in _CATEGORICAL_COLUMNS:
        predictions = _apply_category_factor(category, predictions, is_training)
    return predictions.filter(col("trip_date") >= since).select(
        *enriched_trips.columns, "predicted_kwh"
    )


def _predict_from_numeric_features(trips: DataFrame, is_training: Column) -> DataFrame:
    """Add ``predicted_kwh`` using only the numeric features."""
    trips = trips.withColumn("features", _feature_vector())
    label = log1p(greatest(kwh_per_km(), lit(0.0)) / _KWH_PER_KM_OFFSET)
    training = trips.filter(is_training).withColumn("label", label)
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    fitted = lit(min_label).cast("double")
    if min_label != max_label:
        trips = (
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
            .fit(training)
            .transform(trips)
        )
        fitted = least(greatest("prediction", lit(min_label)), lit(max_label))
    consumption = coalesce(expm1(fitted) * _KWH_PER_KM_OFFSET, lit(_TYPICAL_KWH_PER_KM))
    return trips.withColumn("predicted_kwh", consumption * col("distance_km"))


def _apply_category_factor(
    category: str, trips: DataFrame, is_training: Column
) -> DataFrame:
    # Round the ratios to keep the percentile histogram small. Trips are weighted by fitted energy.
    median_ratio = expr("""expm1(percentile(
            round(log1p(try_divide(greatest(energy_kwh, 0), predicted_kwh)), 3),
            0.5,
            bigint(100 * predicted_kwh)
        ))""")
    factor = (count("*") * median_ratio + _PRIOR_TRIPS) / (count("*") + _PRIOR_TRIPS)
    factors = trips.filter(is_training).groupBy(category).agg(factor.alias("factor"))
    adjusted_kwh = col("predicted_kwh") * coalesce("factor", lit(1.0))
    joined = trips.join(measured(factors), category, "left")
    return joined.withColumn("predicted_kwh", adjusted_kwh).drop("factor")


def _feature_vector() -> Column:
    terms = []
    for feature, knots in _SPLINE_KNOTS.items():
        value = f"nanvl(double({feature}), NULL)"
        terms.append(f"double({value} IS NULL)")
        terms += [
            f"least(greatest({value}, {low}), {high})"
            for low, high in zip(knots, knots[1:])
        ]
    return array_to_vector(array(*map(expr, terms)))
