"""Decoding CAN frames into typed readings.

One ``select`` over the raw frames: no shuffle, no Python, one output row per
input row.  A payload that is NULL or not exactly 20 bytes decodes to NULL
fields and the label ``UNKNOWN``.  The checksum and DLC are not checked here
(see :mod:`canopy.operators.validate`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.functions.binary import (FrameWords, field_hex, field_int, lower_hex_int, payload_hex,
                                     with_frame_words)
from canopy.functions.numeric import scaled_signal

DECODED_COLUMNS = ("seq", "vin", "ts_ms", "can_id", "can_id_hex", "sensor_type", "data_hex",
                   "speed_kmh", "rpm", "fuel_pct", "latitude", "longitude", "crc_hex",
                   "processed_at")


def sensor_label(can_id: Column) -> Column:
    """SPEED, RPM, FUEL, GPS, ACCEL or BATTERY by CAN id, otherwise UNKNOWN."""
    label = F.lit(S.UNKNOWN)
    for name, ident in reversed(list(S.SENSOR_IDS.items())):
        label = F.when(can_id == F.lit(ident), F.lit(name)).otherwise(label)
    return label


def signal_value(hexed: Column, sig: S.Signal, words: FrameWords | None = None) -> Column:
    """The decoded value of one signal from the hex payload (no id check)."""
    raw = field_int(hexed, sig.offset, sig.width, sig.signed, words)
    bound = max(abs(sig.raw_min), abs(sig.raw_max))
    return scaled_signal(raw, sig.divisor, sig.bias, sig.decimals, bound)


_FIELDS_BUILT: dict = {}


def frame_fields(signals: Sequence[S.Signal] = S.CORE_SIGNALS, prefix: str = "_") -> dict[str, Column]:
    """Column expressions for the decoded fields, over the columns of :func:`with_frame_words`.

    The expressions only name columns, so they are built once per Spark
    context and reused by every decode (building them costs a few thousand
    calls into the JVM).
    """
    key = (id(SparkContext._active_spark_context), tuple(signals), prefix)
    if key not in _FIELDS_BUILT:
        _FIELDS_BUILT[key] = _build_frame_fields(tuple(signals), prefix)
    return dict(_FIELDS_BUILT[key])


def _build_frame_fields(signals: tuple[S.Signal, ...], prefix: str) -> dict[str, Column]:
    hexed = F.col(f"{prefix}hex")
    words = FrameWords.from_columns(f"{prefix}w")
    ok = F.col(f"{prefix}ok")
    can_id = F.when(ok, words.uint(S.ID_OFFSET, S.ID_WIDTH).cast("int"))
    fields = {
        "ts_ms": F.when(ok, words.w0),
        "can_id": can_id,
        "can_id_hex": F.when(ok, lower_hex_int(can_id)),
        "sensor_type": F.when(ok, sensor_label(can_id)).otherwise(F.lit(S.UNKNOWN)),
        "data_hex": F.when(ok, F.lower(field_hex(hexed, S.DATA_OFFSET, S.DATA_WIDTH))),
    }
    for sig in signals:
        fields[sig.name] = F.when(ok & (can_id == F.lit(sig.can_id)), signal_value(hexed, sig, words))
    fields["crc_hex"] = F.when(ok, lower_hex_int(words.uint(S.CRC_OFFSET, 1)))
    return fields


def decode_frames(raw: DataFrame, signals: Sequence[S.Signal] = S.CORE_SIGNALS,
                  keep: Iterable[str] = ("seq", "vin"), payload: str = "payload",
                  arrival: str = "processed_at") -> DataFrame:
    """Decode every frame: one row per input row, repeated rows included.

    Output: the ``keep`` columns, ``ts_ms, can_id, can_id_hex, sensor_type,
    data_hex``, one column per signal in ``signals``, ``crc_hex`` and the
    arrival stamp.  Signals are NULL unless the frame's id carries them.
    """
    keep = [c for c in keep if c in raw.columns]
    fields = frame_fields(signals)
    core = [fields[c].alias(c) for c in ("ts_ms", "can_id", "can_id_hex", "sensor_type", "data_hex")]
    sigs = [fields[s.name].alias(s.name) for s in signals if s in S.CORE_SIGNALS]
    extra = [fields[s.name].alias(s.name) for s in signals if s not in S.CORE_SIGNALS]
    tail = [fields["crc_hex"].alias("crc_hex"), F.col(arrival)]
    parsed = with_frame_words(raw.select(*dict.fromkeys([*keep, payload, arrival])), payload)
    return parsed.select(*[F.col(c) for c in keep], *core, *sigs, *tail, *extra)


def decode_frames_all_signals(raw: DataFrame, keep: Iterable[str] = ("seq", "vin")) -> DataFrame:
    """``decode_frames`` plus the acceleration and battery signals.

    The base columns are unchanged; ``accel_x, accel_y, accel_z, battery_v,
    battery_soc`` follow at the end.
    """
    return decode_frames(raw, S.CORE_SIGNALS + S.EXTENDED_SIGNALS, keep=keep)


# --------------------------------------------------------- dictionary-driven

PLACES = 16  # decimal places of a dictionary's divisors and biases that count


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("decimal(38,0)")


def _fraction(value: str) -> tuple[Column, Column]:
    """A double column as (integer, decimal places): 2.55 gives (255, 2)."""
    exact = F.col(value).cast(f"decimal(38,{PLACES})")  # the shortest text of the double, not its binary expansion
    digits = (exact * F.lit(10 ** PLACES).cast("decimal(17,0)")).cast("decimal(38,0)").cast("string")
    zeros = F.when(exact == 0, F.lit(PLACES)).otherwise(
        F.least(F.length(digits) - F.length(F.rtrim(digits, F.lit("0"))), F.lit(PLACES)))
    number = F.when(exact == 0, F.lit("0")).otherwise(F.substring(digits, F.lit(1), F.length(digits) - zeros))
    return number.cast("decimal(38,0)"), F.lit(PLACES) - zeros


def signal_scales(dictionary: DataFrame) -> DataFrame:
    """The dictionary with each signal's scaling as whole numbers.

    ``raw / divisor + bias``, shifted by ``decimals`` places, is
    ``(raw * _times + _plus) / _over``.  ``_narrow`` tells that all of it fits
    a double's 53 bits, so that plain longs will do.  A field that lies outside
    the frame, or a divisor of zero, gives NULL scales and so a NULL value.
    """
    (div, div_places), (bias, bias_places) = _fraction("divisor"), _fraction("bias")
    inside = ((F.col("byte_offset") >= 0) & F.col("byte_width").between(1, 8)
              & (F.col("byte_offset") + F.col("byte_width") <= S.FRAME_LEN))
    sign = F.signum("divisor").cast("decimal(1,0)")
    parts = dictionary.select("*", div.alias("_div"), div_places.alias("_dp"), bias.alias("_bias"),
                              bias_places.alias("_bp"), sign.alias("_sign"))
    dec = "decimal(38,0)"
    scaled = parts.select(
        *dictionary.columns,
        F.when(inside & (F.col("_div") != 0),
               (_power_of_ten(F.col("_dp") + F.col("_bp") + F.col("decimals")) * F.col("_sign")).cast(dec)).alias("_times"),
        ((F.col("_bias") * F.col("_div")).cast(dec) * _power_of_ten(F.col("decimals")) * F.col("_sign")).cast(dec).alias("_plus"),
        F.when(F.col("_div") != 0, (F.abs("_div") * _power_of_ten(F.col("_bp"))).cast(dec)).alias("_over"))
    most = (F.pow(F.lit(256.0), F.col("byte_width")) * F.abs("_times").cast("double")
            + F.abs("_plus").cast("double")) * 2 + F.col("_over").cast("double")
    return scaled.withColumn("_narrow", F.coalesce(most < F.lit(float(1 << 52)), F.lit(False)))


def _dictionary_value(hexed: Column) -> Column:
    """The value of the joined dictionary row's signal, exact and rounded half up."""
    digits = F.conv(F.substring(hexed, F.col("byte_offset") * 2 + 1, F.col("byte_width") * 2), 16, 10)

    def value(kind: str) -> Column:
        raw, times, plus, over = (c.cast(kind) for c in (digits, F.col("_times"), F.col("_plus"), F.col("_over")))
        root = F.pow(F.lit(16.0), F.col("byte_width")).cast(kind)
        span = (root * root).cast(kind)
        raw = F.when(F.col("is_signed") & (raw * 2 >= span), raw - span).otherwise(raw)
        number = (raw * times + plus).cast(kind)
        twice = (F.abs(number) * 2 + over).cast(kind)
        whole = ((twice - F.pmod(twice, (over * 2).cast(kind))) / (over * 2).cast(kind)).cast(kind)
        return F.when(number < 0, -whole).otherwise(whole)

    # beyond 53 bits a division would round a second time, so the decimal is read as text
    wide = F.concat(value("decimal(38,0)").cast("string"), F.lit("E-"), F.col("decimals").cast("string"))
    return (F.when(F.col("_narrow"), value("long").cast("double") / F.pow(F.lit(10.0), F.col("decimals")))
            .otherwise(wide.cast("double")))


def decode_signals_long(raw: DataFrame, dictionary: DataFrame,
                        keep: Iterable[str] = ("seq", "vin"), with_bounds: bool = False) -> DataFrame:
    """One row per (frame, signal) for 20-byte frames whose id the dictionary knows.

    ``dictionary`` has one row per signal (:data:`canopy.signals.SIGNAL_DICTIONARY`)
    and is joined on the frame's CAN id, so the plan is the same for ten signals
    and for many thousands.  Output: ``keep``, ``ts_ms, processed_at, signal,
    value, unit``, plus the signal's ``min_value`` and ``max_value`` when ``with_bounds``.
    """
    keep = [c for c in keep if c in raw.columns]
    hexed = payload_hex("payload")
    frames = raw.where(F.length("payload") == S.FRAME_LEN).select(
        *[F.col(c).alias(f"_keep_{c}") for c in keep], F.col("processed_at").alias("_arrival"),
        field_int(hexed, S.TS_OFFSET, S.TS_WIDTH, True).alias("_ts"),
        field_int(hexed, S.ID_OFFSET, S.ID_WIDTH, False).cast("int").alias("_id"), hexed.alias("_hex"))
    joined = frames.join(signal_scales(dictionary), F.col("_id") == F.col("can_id"))
    return joined.select(*[F.col(f"_keep_{c}").alias(c) for c in keep], F.col("_ts").alias("ts_ms"),
                         F.col("_arrival").alias("processed_at"), "signal",
                         _dictionary_value(F.col("_hex")).alias("value"), "unit",
                         *["min_value", "max_value"] * with_bounds)
