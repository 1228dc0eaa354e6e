"""Checking frames and readings against the layout rules.

Both checks are single projections (no shuffle) that return every input row
with a list of broken rules, so good and bad rows can be routed apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.functions.binary import FrameWords, frame_xor, labels_where, with_frame_words

# Frame rule names, in the order they are reported.
NULL_PAYLOAD = "NULL_PAYLOAD"
BAD_LENGTH = "BAD_LENGTH"
BAD_DLC = "BAD_DLC"
BAD_CHECKSUM = "BAD_CHECKSUM"
UNKNOWN_ID = "UNKNOWN_ID"
FRAME_RULES = (NULL_PAYLOAD, BAD_LENGTH, BAD_DLC, BAD_CHECKSUM, UNKNOWN_ID)


def frame_violations(payload: Column, prefix: str = "_") -> Column:
    """The broken frame rules of a payload, as an array (empty when valid).

    A NULL payload breaks only NULL_PAYLOAD, a payload that is not 20 bytes
    only BAD_LENGTH; the other rules are judged on 20-byte payloads.  Reads
    the word columns of :func:`canopy.functions.binary.with_frame_words`.
    """
    words = FrameWords.from_columns(f"{prefix}w")
    can_id = words.uint(S.ID_OFFSET, S.ID_WIDTH)
    checks = labels_where([
        (words.uint(S.DLC_OFFSET, 1) != F.lit(S.DLC), BAD_DLC),
        (frame_xor(words) != F.lit(0), BAD_CHECKSUM),
        (~can_id.isin(list(S.SENSOR_IDS.values())), UNKNOWN_ID),
    ])
    return (F.when(payload.isNull(), F.array(F.lit(NULL_PAYLOAD)))
            .when(F.length(payload) != F.lit(S.FRAME_LEN), F.array(F.lit(BAD_LENGTH)))
            .otherwise(checks))


def validate_frames(raw: DataFrame) -> DataFrame:
    """Every frame with ``payload_len``, ``violations`` and ``is_valid``."""
    parsed = with_frame_words(raw.select("seq", "vin", "payload", "processed_at"))
    checked = parsed.select("seq", "vin", "processed_at",
                            F.length("payload").cast("int").alias("payload_len"),
                            frame_violations(F.col("payload")).alias("violations"))
    return checked.withColumn("is_valid", F.size("violations") == 0)


VALIDATION_COLUMNS = ("seq", "vin", "processed_at", "payload_len", "violations", "is_valid")


def route_frames(checked: DataFrame, target: str) -> None:
    """Write checked frames once, split by validity into ``is_valid=true|false`` folders."""
    (checked.select("seq", "vin", "payload", "processed_at", "payload_len", "violations", "is_valid")
     .write.mode("overwrite").partitionBy("is_valid").parquet(target))


def validate_frames_keep_payload(raw: DataFrame) -> DataFrame:
    """As :func:`validate_frames`, also keeping the payload (for routing)."""
    parsed = with_frame_words(raw)
    return (parsed.withColumn("payload_len", F.length("payload").cast("int"))
            .withColumn("violations", frame_violations(F.col("payload")))
            .withColumn("is_valid", F.size("violations") == 0)
            .drop("_hex", "_ok", "_w0", "_w1", "_w2"))


# ------------------------------------------------------------------ readings

def encoded_double(value: Column, sig: S.Signal) -> Column:
    """``(value - bias) * divisor`` in double arithmetic, before truncation."""
    return (value - F.lit(sig.bias_float)) * F.lit(sig.divisor_float)


def fits_field(value: Column, sig: S.Signal) -> Column:
    """True when the value is finite and its truncated encoding fits the field.

    ``trunc(x)`` lies in ``[lo, hi]`` (lo <= 0 <= hi) exactly when
    ``lo - 1 < x < hi + 1``; comparing the double avoids an overflowing cast.
    """
    x = encoded_double(value, sig)
    return (value.isNotNull() & ~F.isnan(value)
            & (x > F.lit(float(sig.raw_min - 1))) & (x < F.lit(float(sig.raw_max + 1))))


def reading_violations(signals=S.SIGNALS) -> Column:
    """Names of the fields of a reading that cannot be encoded, in column order."""
    checks = [(F.col("ts_ms").isNull() | (F.col("ts_ms") < 0), "ts_ms")]
    checks += [(~fits_field(F.col(s.name), s), s.name) for s in signals]
    return labels_where(checks)


def validate_readings(readings: DataFrame) -> DataFrame:
    """Every reading with ``bad_signals`` and ``is_encodable``."""
    checked = readings.select("vin", "ts_ms", reading_violations().alias("bad_signals"))
    return checked.withColumn("is_encodable", F.size("bad_signals") == 0)
