"""Learned baselines and fault scores. Each job fits a model and scores with its persisted copy."""

from __future__ import annotations

import itertools
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    from_json,
    lit,
    log,
    lower,
    rint,
    signum,
    sqrt,
    unix_millis,
    zeroifnull,
)

from fleetgauge.operators.duplicates import get_first_deliveries
from fleetgauge.operators.frames import first_rows, join_lookup, join_summary, last_rows
from fleetgauge.operators.profiles import get_latest_registrations
from fleetgauge.operators.stuck import is_stuck, with_repeats
from fleetgauge.operators.tiers import minutely_throughput
from fleetgauge.sources.outputs import Outputs
from fleetgauge.sources.scratch import job, materialize, run_concurrently
from fleetgauge.sources.tables import (
    DEVICE_KEY,
    DEVICE_INSPECTIONS,
    DEVICES,
    MEASUREMENTS,
    TIER_CATALOG,
)

# Default end of the training period; override with a job's `cutoff` argument.
TRAFFIC_CUTOFF = datetime(2025, 11, 19, 1, tzinfo=UTC)
INSPECTION_CUTOFF = datetime(2025, 11, 26, tzinfo=UTC)

# Minimum readings per device for `has_history`, and the fallback baseline without training data.
HISTORY_ROWS = 10
ROOM_TEMPERATURE = 20.0

# Moving-average spans in minutes for the throughput forecast, weighted in steps of 0.1.
FORECAST_SPANS = (1, 3, 10, 30)
_WEIGHT_STEPS = 10

# Larger deviations from the device's median count as spikes rather than ambient variation.
SPIKE_DEGREES = 15.0
FAULT_FEATURES = (
    "ever_stuck",
    "stuck_share",
    "longest_run",
    "ever_spiked",
    "spike_share",
    "volume",
)


@job
def learned_device_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAFFIC_CUTOFF,
) -> DataFrame:
    """Fit device baselines on readings before `cutoff` and add `expected` to later readings.

    This allows scoring readings in windows too sparse for the sigma test. The baseline is the
    device's median, which is robust to spikes, falling back to the device type's and then the
    fleet's. Writes the model to `device_levels` and `fleet_level`, and the result to `scores`.
    """
    readings = materialize(
        get_first_deliveries(MEASUREMENTS.read(spark, data_dir).drop("ts")).drop(
            "uuid", "arrived_at"
        )
    )
    is_training = col("api_ingest_ts") < unix_millis(lit(cutoff))
    training_data = readings.filter(is_training)
    median = _approx_median_reading()
    device_types = get_latest_registrations(DEVICES.read(spark, data_dir)).select(
        *DEVICE_KEY, lower("device_type").alias("kind")
    )
    device_medians = training_data.groupBy(*DEVICE_KEY).agg(
        median.alias("reading"), count("*").alias("history_rows")
    )
    all_devices = materialize(
        device_medians.join(device_types, list(DEVICE_KEY), "full")
    )
    type_medians = all_devices.groupBy("kind").agg(median.alias("kind_level"))
    device_baselines = join_summary(all_devices, type_medians, ["kind"], "left").select(
        *DEVICE_KEY, "history_rows", coalesce("reading", "kind_level").alias("level")
    )
    fleet_baseline = training_data.agg(
        coalesce(median, lit(ROOM_TEMPERATURE)).alias("level")
    )
    outputs = Outputs(spark, output_dir)
    saved_device_baselines, saved_fleet_baseline = run_concurrently(
        spark,
        lambda: outputs.store("device_levels", device_baselines),
        lambda: outputs.store("fleet_level", fleet_baseline),
    )
    return outputs.store(
        "scores",
        join_lookup(
            readings.filter(~is_training), saved_device_baselines, DEVICE_KEY, "left"
        ).select(
            "delivery_id",
            "reading",
            (zeroifnull("history_rows") >= HISTORY_ROWS).alias("has_history"),
            coalesce("level", lit(saved_fleet_baseline.first()["level"])).alias(
                "expected"
            ),
        ),
    )


def _approx_median_reading() -> Column:
    """Return the median of readings rounded to 0.01 degrees.

    The result is deterministic, and rounding limits the aggregation to 30,001 distinct values.
    """
    return F.median(rint(col("reading") * 100)) / 100


@job
def learned_throughput_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAFFIC_CUTOFF,
) -> DataFrame:
    """Forecast each tier's deliveries one minute ahead, for every minute from `cutoff` on.

    The forecast is a weighted mean of moving averages. Each tier's weights minimize the absolute
    error before `cutoff`, so that traffic bursts do not dominate the fit. Writes the tables
    `model` and `forecasts`.
    """
    throughput = minutely_throughput(
        MEASUREMENTS.read(spark, data_dir),
        TIER_CATALOG.read(spark, data_dir),
        start_by=cutoff,
    )
    tier_window = Window.partitionBy("tier").orderBy("minute_start")
    moving_averages = (
        zeroifnull(F.sum("deliveries").over(tier_window.rowsBetween(-span, -1))) / span
        for span in FORECAST_SPANS
    )
    throughput = materialize(throughput.withColumn("averages", array(*moving_averages)))
    forecast = sum(
        col("weights")[i] * col("averages")[i] for i in range(len(FORECAST_SPANS))
    )
    is_training = col("minute_start") < cutoff
    training_errors = (
        throughput.filter(is_training)
        .withColumn("weights", explode(_candidate_weights()))
        .groupBy("tier", "weights")
        .agg(
            F.sum(F.abs(forecast - col("deliveries")).cast("decimal(28,4)")).alias(
                "error"
            )
        )
    )
    outputs = Outputs(spark, output_dir)
    model = outputs.store(
        "model", first_rows(training_errors, ["tier"], ["error", "weights"])
    )
    uniform_weights = lit([1 / len(FORECAST_SPANS)] * len(FORECAST_SPANS))
    return outputs.store(
        "forecasts",
        throughput.filter(~is_training)
        .join(model, "tier", "left")
        .withColumn("weights", coalesce("weights", uniform_weights))
        .select("tier", "minute_start", "deliveries", forecast.alias("expected")),
    )


def _candidate_weights() -> Column:
    """Return the search grid of weight vectors that sum to 1, with one weight per span."""
    grid = itertools.product(range(_WEIGHT_STEPS + 1), repeat=len(FORECAST_SPANS))
    valid_points = (point for point in grid if sum(point) == _WEIGHT_STEPS)
    weights = [[steps / _WEIGHT_STEPS for steps in point] for point in valid_points]
    return from_json(lit(str(weights)), "array<array<double>>")


@job
def faulty_device_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = INSPECTION_CUTOFF,
) -> DataFrame:
    """Predict each device's probability of being found faulty on inspection.

    Fits a logistic regression on stuck-reading and spike features, using inspections before
    `cutoff` as labels. Writes its weights to the table `model` and the result to `scores`.
    """
    features = materialize(fault_features(MEASUREMENTS.read(spark, data_dir)))
    inspections = DEVICE_INSPECTIONS.read(spark, data_dir).filter(
        (col("inspected_at") < cutoff) & col("faulty").isNotNull()
    )
    labels = last_rows(inspections, DEVICE_KEY, DEVICE_INSPECTIONS.order).select(
        *DEVICE_KEY, col("faulty").cast("double").alias("label")
    )
    fitted_weights = _fit_fault_model(
        materialize(features.join(labels, list(DEVICE_KEY)))
    )
    outputs = Outputs(spark, output_dir)
    model = spark.range(1, numPartitions=1).select(
        *(lit(weight).alias(name) for name, weight in fitted_weights.items())
    )
    weights = outputs.store("model", model).first()
    log_odds = (
        sum(col(name) * weights[name] for name in FAULT_FEATURES) + weights["intercept"]
    )
    score = F.round(1 / (1 + exp(-log_odds)), 6).alias("fault_score")
    return outputs.store("scores", features.select(*DEVICE_KEY, "deliveries", score))


def fault_features(measurements: DataFrame) -> DataFrame:
    """Compute the `deliveries` count and the `FAULT_FEATURES` columns for each device."""
    order_by = ["api_ingest_ts", "delivery_id"]
    readings = materialize(
        get_first_deliveries(measurements.drop("ts")).select(
            *DEVICE_KEY, *order_by, "reading"
        )
    )
    device_stats = measurements.groupBy(*DEVICE_KEY).agg(
        count("*").alias("deliveries"), _approx_median_reading().alias("level")
    )
    stuck_rate = avg(is_stuck().cast("int"))
    spike_rate = avg((F.abs(col("reading") - col("level")) > SPIKE_DEGREES).cast("int"))
    return (
        join_summary(with_repeats(readings, order_by), device_stats, DEVICE_KEY)
        .groupBy(*DEVICE_KEY, "deliveries")
        .agg(
            signum(stuck_rate).alias("ever_stuck"),
            sqrt(stuck_rate).alias("stuck_share"),
            log(F.max("run_position")).alias("longest_run"),
            signum(spike_rate).alias("ever_spiked"),
            sqrt(spike_rate).alias("spike_share"),
            log(count("*")).alias("volume"),
        )
    )


def _fit_fault_model(training_data: DataFrame) -> dict[str, float]:
    """Return the fitted intercept and feature weights, or all zeros if either class is missing."""
    if training_data.select("label").distinct().count() < 2:
        return dict.fromkeys(["intercept", *FAULT_FEATURES], 0.0)
    assembler = VectorAssembler(inputCols=list(FAULT_FEATURES), outputCol="features")
    model = LogisticRegression(regParam=0.02).fit(assembler.transform(training_data))
    weights = dict(zip(FAULT_FEATURES, map(float, model.coefficients)))
    return {"intercept": model.intercept, **weights}
