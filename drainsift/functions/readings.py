"""Column expressions for samples, sample pairs and drain rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from drainsift.functions.times import seconds_between

# Maximum length of an Android device id; other platforms use longer ids.
ANDROID_ID_LENGTH = 16

# Maps each flattened reading column to its field path in the nested sample schema.
READING_PATHS = {
    "cpu": "android_fields.cpu_usage",
    "distance": "distance_traveled",
    "temperature": "android_fields.battery.temperature",
    "voltage": "android_fields.battery.voltage",
    "screen": "android_fields.screen_brightness",
    "mobile_network": "android_fields.network_info.mobile_network_type",
    "network": "android_fields.network_info.network_type",
    "wifi_strength": "android_fields.network_info.wifi_signal_strength",
    "wifi_speed": "android_fields.network_info.wifi_link_speed",
}


def is_android(uuid: Column) -> Column:
    """Check whether a device id belongs to an Android device."""
    return F.length(uuid) <= ANDROID_ID_LENGTH


def is_discharging(state: Column) -> Column:
    """Check whether a battery state is exactly ``discharging``. Never returns null."""
    return state.eqNullSafe("discharging")


def is_discharge_pair(first: Column, second: Column) -> Column:
    """Check whether both samples are discharging and the second is strictly later than the first."""
    return (
        is_discharging(first["battery_state"])
        & is_discharging(second["battery_state"])
        & (second["sample_time"] > first["sample_time"])
    )


def drain_rate(first: Column, second: Column) -> Column:
    """Compute the battery percent lost per second between two samples; negative if the level increased."""
    level_drop = first["battery_level"] - second["battery_level"]
    return F.try_divide(
        level_drop, seconds_between(first["sample_time"], second["sample_time"])
    )


def is_non_negative(rate: Column) -> Column:
    """Check whether a rate is non-negative. Spark orders NaN above all numbers, so it is excluded explicitly."""
    return (rate >= 0) & ~F.isnan(rate)


def is_valid_rate(rate: Column) -> Column:
    """Check whether a rate is in [0, 1] and therefore valid for averaging."""
    return rate.between(0.0, 1.0)


def distinct_apps(*app_arrays: Column) -> Column:
    """Return the distinct non-null app names across the arrays, treating null arrays as empty."""
    app_names = F.concat(
        *[F.coalesce(apps, F.array().cast("array<string>")) for apps in app_arrays]
    )
    return F.array_except(app_names, F.array(F.lit(None).cast("string")))
