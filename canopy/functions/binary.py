"""Byte-level expressions over a binary payload.

Spark has no ``get_byte`` and cannot cast binary to a number, so a frame is
read as three big-endian 64-bit words parsed from its hex text with
``conv``: bytes 0-7, 8-15 and 12-19.  Every field of the frame is then a
shift and a mask of one word -- integer arithmetic inside the generated
code, with only three text conversions per frame.  Fields that fit neither
word fall back to parsing their own hex digits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_STARTS = (0, 8, 12)  # first byte of each 64-bit word


def payload_hex(payload: Column | str) -> Column:
    """Upper-case hex text of the payload, two digits per byte."""
    return F.hex(payload)


def field_hex(hexed: Column, offset: int, width: int) -> Column:
    """Hex digits of ``width`` bytes starting at byte ``offset`` (upper-case)."""
    return F.substring(hexed, 2 * offset + 1, 2 * width)


def word(hexed: Column, start: int) -> Column:
    """The 8 bytes from ``start`` as a signed long (bit pattern kept)."""
    return F.conv(field_hex(hexed, start, 8), 16, -10).cast("long")


@dataclass(frozen=True)
class FrameWords:
    """The three words of a 20-byte frame, as columns."""

    w0: Column
    w1: Column
    w2: Column

    @classmethod
    def of(cls, hexed: Column) -> "FrameWords":
        return cls(*(word(hexed, s) for s in WORD_STARTS))

    @classmethod
    def from_columns(cls, prefix: str = "_w") -> "FrameWords":
        return cls(*(F.col(f"{prefix}{i}") for i in range(3)))

    def columns(self, prefix: str = "_w") -> list[Column]:
        return [self.w0.alias(f"{prefix}0"), self.w1.alias(f"{prefix}1"), self.w2.alias(f"{prefix}2")]

    def uint(self, offset: int, width: int) -> Column | None:
        """Unsigned field of up to 7 bytes (8 for the signed reinterpretation), or None."""
        for start, w in zip(WORD_STARTS, (self.w0, self.w1, self.w2)):
            if start <= offset and offset + width <= start + 8:
                shift = (start + 8 - offset - width) * 8
                value = F.shiftrightunsigned(w, shift) if shift else w
                if width < 8:
                    value = value.bitwiseAND(F.lit((1 << (8 * width)) - 1))
                return value
        return None


def with_frame_words(df, payload: str = "payload", prefix: str = "_"):
    """Add the payload's hex text, 20-byte flag and three words as columns.

    A separate projection: the optimizer keeps these expensive parses as
    columns instead of repeating them in every field that reads them.
    """
    hexed = payload_hex(F.col(payload))
    return df.select("*", hexed.alias(f"{prefix}hex"),
                     (F.length(payload) == F.lit(20)).alias(f"{prefix}ok"),
                     *FrameWords.of(hexed).columns(f"{prefix}w"))


def field_uint(hexed: Column, offset: int, width: int, words: FrameWords | None = None) -> Column:
    """Unsigned big-endian integer of up to 7 bytes, as a long."""
    if width > 7:
        raise ValueError("unsigned fields wider than 7 bytes do not fit a long")
    if words is not None:
        value = words.uint(offset, width)
        if value is not None:
            return value
    return F.conv(field_hex(hexed, offset, width), 16, 10).cast("long")


def field_int(hexed: Column, offset: int, width: int, signed: bool,
              words: FrameWords | None = None) -> Column:
    """Big-endian integer; two's complement when ``signed``."""
    if signed and width == 8:
        if words is not None:
            value = words.uint(offset, 8)
            if value is not None:
                return value
        # conv with a negative target base reads the 64 bits as signed
        return F.conv(field_hex(hexed, offset, width), 16, -10).cast("long")
    raw = field_uint(hexed, offset, width, words)
    if not signed:
        return raw
    half = 1 << (8 * width - 1)
    return F.when(raw >= F.lit(half), raw - F.lit(1 << (8 * width))).otherwise(raw)


def fold_bytes(value: Column, width: int) -> Column:
    """XOR of the ``width`` low bytes of a long."""
    parts = [F.shiftrightunsigned(value, 8 * i).bitwiseAND(F.lit(0xFF)) if i else value.bitwiseAND(F.lit(0xFF))
             for i in range(width)]
    return reduce(lambda a, b: a.bitwiseXOR(b), parts)


def fold_word(value: Column) -> Column:
    """XOR of all 8 bytes of a long, by halving."""
    v = value.bitwiseXOR(F.shiftrightunsigned(value, 32))
    v = v.bitwiseXOR(F.shiftrightunsigned(v, 16))
    v = v.bitwiseXOR(F.shiftrightunsigned(v, 8))
    return v.bitwiseAND(F.lit(0xFF))


def frame_xor(words: FrameWords) -> Column:
    """XOR of bytes 8-19 of a frame (zero when the checksum is right)."""
    return fold_word(words.w1).bitwiseXOR(fold_bytes(words.w2, 4))


def lower_hex_int(value: Column) -> Column:
    """Lower-case hex of an integer without leading zeros ('b0', '1a0', 'b')."""
    return F.lower(F.hex(value))


def hex_field(value: Column, width: int) -> Column:
    """An integer as exactly ``2 * width`` hex digits (two's complement for negatives).

    The caller checks the range first: ``lpad`` would silently cut digits.
    """
    if width < 8:
        value = F.when(value < 0, value + F.lit(1 << (8 * width))).otherwise(value)
    return F.lpad(F.hex(value), 2 * width, "0")


def labels_where(pairs) -> Column:
    """An array of the labels whose condition holds, in order (never NULL).

    Built with ``concat`` of one-element arrays rather than a lambda filter,
    so it stays inside generated code.
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(cond, F.array(F.lit(label))).otherwise(empty) for cond, label in pairs]
    return F.concat(*parts) if len(parts) > 1 else parts[0]
