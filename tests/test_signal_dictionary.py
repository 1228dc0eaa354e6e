"""Decoding by a signal dictionary, against exact decimal arithmetic."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from canopy import signals as S
from canopy.operators.decode import decode_signals_long
from canopy.operators.traffic import out_of_range_signals

EXACT = Context(prec=80)


def _value(payload: bytes, sig) -> float:
    _, _, _, offset, width, signed, divisor, bias, places, *_ = sig
    raw = int.from_bytes(payload[offset:offset + width], "big", signed=signed)
    exact = EXACT.add(EXACT.divide(Decimal(raw), Decimal(repr(divisor))), Decimal(repr(bias)))
    return float(exact.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP, EXACT))


def test_thousands_of_signals_of_every_width(spark):
    rnd = random.Random(5)
    signals = []
    for i in range(5000):
        width = rnd.randint(1, 8)
        signals.append((f"s{i}", i % 1250, "X", rnd.randint(8, 20 - width), width, rnd.random() < 0.5,
                        rnd.choice([1.0, 100.0, 2.55, 4.0, 0.5, 1e5, 0.0078125]), rnd.choice([0.0, -40.0, 12.75]),
                        rnd.randint(0, 5), "u", -1000.0, 1000.0))
    frames = []
    for i in range(500):
        payload = rnd.randbytes(8) + rnd.randrange(1300).to_bytes(2, "big") + rnd.randbytes(10)
        frames.append((i, "v", payload, datetime(2026, 3, 2)))
    frames += [(900, "v", None, None), (901, "v", b"", None), (902, "v", bytes(76), None), frames[0]]
    raw = spark.createDataFrame(frames, S.RAW_FRAMES)
    dictionary = spark.createDataFrame(signals, S.SIGNAL_DICTIONARY)
    by_id = {}
    for sig in signals:
        by_id.setdefault(sig[1], []).append(sig)
    want = sorted((seq, int.from_bytes(p[:8], "big", signed=True), sig[0], _value(p, sig))
                  for seq, _, p, _ in frames if p and len(p) == 20
                  for sig in by_id.get(int.from_bytes(p[8:10], "big"), []))
    got = sorted((r.seq, r.ts_ms, r.signal, r.value) for r in decode_signals_long(raw, dictionary).collect())
    assert got == want and len(got) > 1500
    outside = sorted((r.seq, r.signal) for r in out_of_range_signals(raw, dictionary).collect())
    assert outside == sorted((seq, name) for seq, _, name, value in want if abs(value) > 1000)


def test_entries_that_fit_no_frame_have_no_value(spark):
    raw = spark.createDataFrame([(1, "v", bytes(20), None)], S.RAW_FRAMES)
    dictionary = spark.createDataFrame([
        ("beyond", 0, "X", 18, 4, False, 1.0, 0.0, 0, "u", 0.0, 1.0),
        ("no divisor", 0, "X", 11, 1, False, 0.0, 0.0, 0, "u", 0.0, 1.0)], S.SIGNAL_DICTIONARY)
    assert {(r.signal, r.value) for r in decode_signals_long(raw, dictionary).collect()} == {("beyond", None), ("no divisor", None)}
