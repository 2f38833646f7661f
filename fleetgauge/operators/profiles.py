"""Device profiles: the valid range and anomaly threshold for each sensor type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetgauge.operators.frames import last_rows
from fleetgauge.operators.outliers import SIGMA_LIMIT
from fleetgauge.operators.requests import VALID_RANGE
from fleetgauge.sources.tables import DEVICE_KEY, DEVICES

# Missing or unusable profile values fall back to the thermometer defaults.
DEFAULT_PROFILE = {
    "min_valid": VALID_RANGE[0],
    "max_valid": VALID_RANGE[1],
    "sigma_limit": SIGMA_LIMIT,
}


def get_latest_registrations(devices_df: DataFrame) -> DataFrame:
    """Return the `device_type` and `firmware` from each device's latest registration."""
    registrations_df = devices_df.select(
        *DEVICE_KEY, *DEVICES.order, "device_type", "meta.firmware"
    )
    return last_rows(registrations_df, DEVICE_KEY, DEVICES.order).drop(*DEVICES.order)


def with_profile(df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Join profile thresholds on `device_type`, using defaults for missing, null or NaN values."""
    thresholds_df = profiles_df.select("device_type", *DEFAULT_PROFILE)
    return df.join(thresholds_df, "device_type", "left").fillna(DEFAULT_PROFILE)
