"""Tests for the ML models: holdout accuracy, data leakage and sparse inputs."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from fleetgauge.plans.learning import (
    INSPECTION_CUTOFF,
    TRAFFIC_CUTOFF,
    faulty_device_scores,
    learned_device_baseline,
    learned_throughput_baseline,
)
from fleetgauge.sources.outputs import read_table
from fleetgauge.sources.tables import ARRIVAL_ORDER, DEVICE_KEY
from tests import fleet
from tests.fleet import MINUTE, make_delivery
from tests.support import (
    assert_same_rows,
    at,
    get_data_dir,
    to_epoch_ms,
    to_sorted_rows,
    write_tables,
)


def sample(table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{get_data_dir('sf0.1')}/{table}.parquet")


def test_device_baseline_is_competitive_with_medians_on_holdout(spark):
    measurements_pdf = (
        sample("measurements")
        .sort_values(list(ARRIVAL_ORDER))
        .drop_duplicates([*DEVICE_KEY, "uuid"])
    )
    train_pdf = measurements_pdf[
        measurements_pdf.api_ingest_ts < to_epoch_ms(TRAFFIC_CUTOFF)
    ]
    medians_pdf = (
        train_pdf.groupby(list(DEVICE_KEY))
        .reading.agg(level="median", known="size")
        .reset_index()
    )
    scores_pdf = (
        learned_device_baseline(spark, get_data_dir("sf0.1")).toArrow().to_pandas()
    )
    scores_pdf = scores_pdf.merge(measurements_pdf[["delivery_id", *DEVICE_KEY]]).merge(
        medians_pdf, how="left"
    )
    assert len(scores_pdf) == len(measurements_pdf) - len(train_pdf)
    assert (scores_pdf.has_history == (scores_pdf.known >= 10)).all()

    known_pdf = scores_pdf[scores_pdf.has_history]
    cold_start_pdf = scores_pdf[~scores_pdf.has_history]
    device_median_error = (known_pdf.reading - known_pdf.level).abs().median()
    assert (
        known_pdf.reading - known_pdf.expected
    ).abs().median() <= 0.05 + 1.2 * device_median_error
    fleet_median_error = (
        (cold_start_pdf.reading - train_pdf.reading.median()).abs().mean()
    )
    assert (
        cold_start_pdf.reading - cold_start_pdf.expected
    ).abs().mean() < fleet_median_error


def test_throughput_forecast_is_competitive_with_naive_baselines(spark):
    measurements_pdf = sample("measurements").merge(sample("tier_catalog"), how="left")
    tier = measurements_pdf.tier.where(
        measurements_pdf.tier.isin(["heavy", "medium"]), "light"
    )
    counts_pdf = pd.crosstab(measurements_pdf.arrived_at.dt.floor("min"), tier).asfreq(
        "min", fill_value=0
    )
    baselines = [counts_pdf.shift(), counts_pdf.shift().rolling(30).mean()]
    best_mae = min(
        (counts_pdf - baseline)[TRAFFIC_CUTOFF:].abs().to_numpy().mean()
        for baseline in baselines
    )
    forecast_pdf = (
        learned_throughput_baseline(spark, get_data_dir("sf0.1")).toArrow().to_pandas()
    )
    assert sorted(forecast_pdf.deliveries) == sorted(
        counts_pdf[TRAFFIC_CUTOFF:].to_numpy().ravel()
    )
    assert (
        forecast_pdf.deliveries - forecast_pdf.expected
    ).abs().mean() <= 1.2 * best_mae


def test_fault_scores_meet_auc_threshold_on_holdout(spark):
    inspections_pdf = sample("device_inspections").sort_values(
        ["inspected_at", "inspection_id"]
    )
    labels_pdf = inspections_pdf.groupby(list(DEVICE_KEY)).agg(
        {"inspected_at": "min", "faulty": "last"}
    )
    holdout_pdf = (
        labels_pdf[labels_pdf.inspected_at >= INSPECTION_CUTOFF].dropna().reset_index()
    )
    scores_pdf = (
        faulty_device_scores(spark, get_data_dir("sf0.1")).toArrow().to_pandas()
    )
    eval_pdf = holdout_pdf.merge(scores_pdf[scores_pdf.deliveries >= 30])
    is_faulty = eval_pdf.faulty.astype(bool)
    positives = is_faulty.sum()
    negatives = (~is_faulty).sum()
    u_statistic = (
        eval_pdf.fault_score.rank()[is_faulty].sum() - positives * (positives + 1) / 2
    )
    assert (
        min(positives, negatives) >= 15 and scores_pdf.fault_score.between(0, 1).all()
    )
    assert u_statistic / (positives * negatives) >= 0.75


def test_readings_after_cutoff_do_not_leak_into_predictions(
    spark, tmp_path, awkward_data
):
    cutoff = at(5 * MINUTE)
    modified_rows = [
        row._replace(reading=199.0) if row.api_ingest_ts >= to_epoch_ms(cutoff) else row
        for row in fleet.measurements()
    ]
    modified_dir = write_tables(
        tmp_path, **fleet.build_all_tables() | {"measurements": modified_rows}
    )
    before_df, after_df = (
        learned_device_baseline(spark, data_dir, cutoff=cutoff).drop("reading")
        for data_dir in (awkward_data, modified_dir)
    )
    assert_same_rows(after_df, before_df)
    assert all(math.isfinite(row[-1]) for row in to_sorted_rows(before_df))


def test_future_traffic_does_not_leak_into_forecasts(spark, tmp_path, awkward_data):
    surge_rows = fleet.measurements() + [
        make_delivery(-n, 61 * MINUTE) for n in range(1, 500)
    ]
    surge_dir = write_tables(
        tmp_path, **fleet.build_all_tables() | {"measurements": surge_rows}
    )
    cutoff = at(30 * MINUTE)
    before, after = (
        to_sorted_rows(
            learned_throughput_baseline(spark, data_dir, cutoff=cutoff).drop(
                "deliveries"
            )
        )
        for data_dir in (awkward_data, surge_dir)
    )
    changed_minutes = {minute for _, minute, _ in set(before) ^ set(after)}
    assert min(changed_minutes) == at(62 * MINUTE)


def test_models_return_predictions_without_training_data(spark, awkward_data):
    baseline_df = learned_device_baseline(spark, awkward_data, cutoff=at(-MINUTE))
    assert {row[2:] for row in to_sorted_rows(baseline_df)} == {(False, 20.0)}
    forecasts = to_sorted_rows(
        learned_throughput_baseline(spark, awkward_data, cutoff=at(-MINUTE))
    )
    assert min(row[1] for row in forecasts) == at(-MINUTE)
    assert all(row[-1] >= 0 for row in forecasts)
    scores = to_sorted_rows(faulty_device_scores(spark, awkward_data))
    assert len(scores) == len(fleet.DEVICES) and {row[-1] for row in scores} == {0.5}


def test_fault_model_trains_only_on_labels_before_cutoff(spark, tmp_path):
    def make_reading(device: int, i: int) -> float:
        is_stuck = device % 3 == 1 and i > 10
        is_spike = device % 3 == 2 and i % 15 == 0
        return 20.0 + (0 if is_stuck else i % 7 / 4) + 60 * is_spike

    rows = [
        make_delivery(
            100 * device + i, i, make_reading(device, i), device=("acme", str(device))
        )
        for device in range(24)
        for i in range(40)
    ]
    train_labels = [(n, "acme", str(n), at(0), n % 3 > 0) for n in range(15)]
    train_labels += [
        (15, "acme", "15", at(0), None),
        (16, "acme", "silent", at(0), True),
    ]
    flipped_labels = [
        (50 + n, "acme", str(n), INSPECTION_CUTOFF, n % 3 == 0) for n in range(24)
    ]
    results = []
    for name, inspections in [
        ("early", train_labels),
        ("all", train_labels + flipped_labels),
    ]:
        data_dir = write_tables(
            tmp_path / name, measurements=rows, device_inspections=inspections
        )
        scores_df = faulty_device_scores(spark, data_dir, f"{data_dir}/out")
        results.append(
            {int(device): score for _, device, _, score in to_sorted_rows(scores_df)}
        )
        assert read_table(spark, f"{data_dir}/out/model").count() == 1
    assert results[0] == pytest.approx(results[1])
    assert all(
        (score > 0.5) == (device % 3 > 0) for device, score in results[0].items()
    )
