"""Jobs that report on vehicles from the raw frame table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.config import run_dir
from canopy.operators import asof, encounters, patterns, rollups, vehicles
from canopy.operators.decode import decode_frames
from canopy.operators.validate import validate_frames_keep_payload
from canopy.sources.tables import read_table, spread


def battery_health_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resting voltage, charge trend and hours left per vehicle, for predictive maintenance."""
    raw = spread(read_table(spark, folder, "can_frames"))
    return vehicles.battery_health_forecast(vehicles.vehicle_readings(
        raw, max_clock_error="24 HOURS", sensors=("SPEED", "BATTERY")))


def implausible_jump_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Speed, position and fuel values that change faster than physics allows."""
    raw = spread(read_table(spark, folder, "can_frames"))
    return vehicles.implausible_jump_report(vehicles.vehicle_readings(raw, valid_only=False))


def vehicle_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every vehicle's trips with distance, top speed and fuel used, for fleet and fuel management."""
    raw = spread(read_table(spark, folder, "can_frames"))
    return vehicles.vehicle_trips(vehicles.vehicle_readings(raw, sensors=("SPEED", "FUEL", "GPS")))


def driving_pattern_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles grouped by speed, standstill and acceleration, for driving-pattern analysis."""
    raw = spread(read_table(spark, folder, "can_frames"))
    return patterns.driving_patterns(vehicles.vehicle_readings(raw, sensors=("SPEED", "ACCEL")))


def align_sensors_asof_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every speed reading with the latest known value of each other sensor, for sensors that report at different times."""
    raw = spread(read_table(spark, folder, "can_frames"))
    return asof.complete_speeds(vehicles.vehicle_readings(raw))


def vehicle_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles within a kilometre of each other in the same minute, to spot convoys, meetings and shared incidents."""
    valid = validate_frames_keep_payload(spread(read_table(spark, folder, "can_frames"))).where("is_valid")
    return encounters.vehicle_encounters(decode_frames(valid).withColumn("vin", vehicles.clean_vin()))


def fleet_activity_rollups_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Active vehicles and speed quantiles per minute, hour and day; stores minute summaries under ``root`` and goes on from them."""
    store = rollups.minute_table(f"{root or run_dir(spark, 'activity')}/minutes")
    rollups.add_minutes(spread(read_table(spark, folder, "can_frames")), store)
    return rollups.activity_rollups(spark, store)
