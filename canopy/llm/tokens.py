"""Token ids of a corpus in a compact, checked archive that many readers can decode in parallel.

An archive is a folder with two tables.  ``frequencies`` has how often each id
occurs in the whole corpus; every block is coded with that one table.
``blocks`` has one row per block of whole documents: the coded ids, their
checkpoints and checksum (see ``rans``), and the documents' ids and lengths.
Documents are in ascending order of id over shards and blocks.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from canopy.config import run_dir
from canopy.llm import rans

END = 2
BLOCK = 4 * rans.PART * rans.LANES
#: Bytes of text whose distinct pieces are looked up together.
SLICE = 8 << 20
#: New pieces that are encoded as one text; longer texts take the tokenizer more time for each.
RUN = 100
#: What a character is: a sign, an ASCII letter or digit, white space, or (by its bytes) not ASCII.
SIGN, LETTER, DIGIT, SPACE, WIDE = range(5)


def _kind(char: str) -> int:
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f":
        return SPACE
    return LETTER if char.isalpha() else DIGIT if char in "0123456789" else SIGN


def _cut(before: int, after: int) -> int:
    """Whether a piece starts between characters of these kinds: 0 no, 1 yes, 2 if the wide character ``before`` allows it."""
    if after == WIDE or before == after:
        return 0
    return 2 if before == WIDE else int(before in (LETTER, DIGIT) or after == SPACE)


#: Kinds by byte, and cuts by 8 * kind before + kind after, both for ``bytes.translate``.
BYTE_KINDS = bytes(_kind(chr(b)) if b < 128 else WIDE for b in range(256))
CUTS = bytes(_cut(*divmod(pair, 8)) for pair in range(256))


@lru_cache(maxsize=1)
def _wide_kinds() -> np.ndarray:
    """Kinds by code point, for characters of up to three bytes."""
    return np.array([_kind(chr(c)) for c in range(1 << 16)], np.uint8)


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start, given their UTF-8 bytes in a row and the places where texts start; the last is the end."""
    kinds = np.frombuffer(data.tobytes().translate(BYTE_KINDS), np.uint8)
    cuts = np.frombuffer(bytearray((kinds[:-1] * 8 + kinds[1:]).tobytes().translate(CUTS)), np.uint8)
    cuts[texts[(texts > 0) & (texts < len(data))] - 1] = 1
    starts = np.flatnonzero(cuts) + 1
    open_ = np.flatnonzero(cuts[starts - 1] == 2)
    at = starts[open_]
    third, second, first = (data[at - k].astype(np.int32) for k in (3, 2, 1))
    low = (second & 0x3F) << 6 | first & 0x3F
    code = np.where(second >= 0xC0, low & 0x7FF, np.where(third >= 0xE0, (third & 0x0F) << 12 | low, 0))
    pairs = _wide_kinds()[code] * 8 + kinds[at]
    starts = np.delete(starts, open_[np.frombuffer(CUTS, np.uint8)[pairs] == 0])
    return np.concatenate([[0], starts, [len(data)]])


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece only once.

    Such a tokenizer never joins white space to what stands before it, nor letters
    or digits to a character of another kind after them.  So a text can be cut at
    those places, and its ids are those of its pieces in a row.  A text that holds
    an added token, such as ``<|endoftext|>``, is encoded as a whole, since those can
    take in white space around them.

    ``known`` maps pieces to their ids, both as bytes.  Once it has ``most`` pieces it
    becomes ``before``, and pieces still in use move on from there.
    """

    def __init__(self, path: str, most: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(map(re.escape, added))
        self.joins = not any(re.search(r"\S\s", token) for token in added)  # pieces in a row can't make up an added token
        vocabulary = self.tokenizer.get_vocab()
        self.width = "<u2" if len(vocabulary) <= 1 << 16 else "<u4"
        self.size = np.dtype(self.width).itemsize
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # of text behind each id
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # written with one character a byte
        self.most = most
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def learn(self, new: list[bytes]) -> None:
        """Encode new pieces.  Those that start with white space and don't end with it are encoded many in one
        text, as the bytes behind its ids show where each piece ends."""
        row, alone = [], []
        for x in new:
            (row if self.joins and x[:1] in (b" ", b"\n") and not x.decode()[-1].isspace() else alone).append(x)
        for pieces in (row[start:start + RUN] for start in range(0, len(row), RUN)):
            ids = np.array(self._encode([b"".join(pieces)])[0].ids, self.width)
            ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(x) for x in pieces])) + 1
            found, start = ids.tobytes(), 0
            for x, end in zip(pieces, (ends * self.size).tolist()):
                self.known[x] = found[start:end]
                start = end
        for pieces in (alone[start:start + RUN] for start in range(0, len(alone), RUN)):
            self.known.update((x, np.array(e.ids, self.width).tobytes()) for x, e in zip(pieces, self._encode(pieces)))

    def _encode(self, texts: list[bytes]) -> list:
        return self.tokenizer.encode_batch_fast([x.decode() for x in texts], add_special_tokens=False)

    def ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces."""
        if len(self.known) > self.most:
            self.known, self.before = {}, self.known
        new = [x for x in pieces if x not in self.known]
        self.known.update((x, self.before[x]) for x in new if x in self.before)
        self.learn([x for x in new if x not in self.before])
        return list(map(self.known.__getitem__, pieces))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as bytes; a NULL text has none."""
        if self.added and pc.any(whole := pc.match_substring_regex(texts, self.added).fill_null(False)).as_py():
            found = self.encode_pieces(pc.if_else(whole, pa.scalar("", texts.type), texts))
            for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
                found[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, self.width).tobytes()
            return found
        return self.encode_pieces(texts)

    def encode_pieces(self, texts: pa.Array) -> list[bytes]:
        """``encode`` for texts without added tokens."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if at[0] == at[-1]:
            return [b""] * len(texts)
        data, at = np.frombuffer(texts.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]
        starts = piece_starts(data, at)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        ids = pa.array(self.ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, at)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]]).to_pylist()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """``encode`` for any number of texts, about ``SLICE`` bytes at a time."""
        slices = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield from self.encode(texts[start:end])


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One per Python worker, so that its tasks share what it has learnt."""
    return PieceEncoder(path)


@dataclass(frozen=True)
class Archive:
    path: str

    @property
    def frequencies(self) -> str:
        return f"{self.path}/frequencies"

    @property
    def blocks(self) -> str:
        return f"{self.path}/blocks"


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> Archive:
    """Encode all texts, an end id after each, into a new archive at ``path``.

    A NULL text is empty and has only its end id.  Rows that share an id stay
    apart, side by side; rows without one come first.  ``tokenizer`` is the
    file of a byte-level BPE, by default the one in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark, archive = docs.sparkSession, Archive(path)
    id_type = docs.schema[id_col].dataType
    arrow_id = to_arrow_type(id_type)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = piece_encoder(tokenizer), TaskContext.get().partitionId()
        counts = np.zeros(max(encoder.tokenizer.get_vocab_size(), END + 1), np.int64)
        end = np.array([END], encoder.width).tobytes()
        size, block = encoder.size, 0
        ids, texts, held = [], [], 0

        def row(last: bool) -> pa.RecordBatch:
            joined = b"".join(texts)
            counts[:] += np.bincount(np.frombuffer(joined, encoder.width), minlength=len(counts))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([block]), pa.array([ids], pa.list_(arrow_id)),
                 pa.array([[len(t) // size for t in texts]], pa.list_(pa.int64())), pa.array([joined], pa.binary()),
                 pa.array([size]), pa.array([counts.tobytes() if last else None], pa.binary())],
                names=["shard", "block", "ids", "lengths", "tokens", "width", "counts"])

        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids.append(doc)
                texts.append(found + end)
                held += len(texts[-1])
                if held >= BLOCK * size:
                    yield row(last=False)
                    ids, texts, held, block = [], [], 0, block + 1
        yield row(last=True)

    schema = (f"shard bigint, block bigint, ids array<{id_type.simpleString()}>, lengths array<bigint>, "
              "tokens binary, width bigint, counts binary")
    plain = run_dir(spark, "token-ids")
    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInArrow(encode, schema).write.option("compression", "zstd").parquet(plain))
    tokens = spark.read.schema(schema).parquet(plain)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for c in batch.column(0).to_pylist():
                c = np.frombuffer(c, np.int64)
                total = c + (total if len(total) else 0)
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    (tokens.where(F.col("counts").isNotNull()).select("counts").mapInArrow(each, "token bigint, n bigint")
     .groupBy("token").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(archive.frequencies))
    shared = spark.sparkContext.broadcast(_counts(spark, archive))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.FrequencyTable.of(shared.value)
        for batch in batches:
            for i in range(len(batch)):
                found = np.frombuffer(batch.column(4)[i].as_py(), f"<u{batch.column(5)[i].as_py()}")
                stream, points = rans.encode(found, table)
                coded = [pa.array([x]) for x in (stream, points, zlib.crc32(points, zlib.crc32(stream)))]
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[i:i + 1] for k in range(4)), *coded],
                                                 names=["shard", "block", "ids", "lengths", "stream", "checkpoints", "crc"])

    (tokens.select("shard", "block", "ids", "lengths", "tokens", "width").where(F.size("ids") > 0)
     .mapInArrow(code, _blocks_schema(id_type.simpleString())).write.option("compression", "none").parquet(archive.blocks))
    return archive


def _blocks_schema(id_type: str) -> str:
    return (f"shard bigint, block bigint, ids array<{id_type}>, lengths array<bigint>, "
            "stream binary, checkpoints binary, crc bigint")


def _counts(spark: SparkSession, archive: Archive) -> np.ndarray:
    """Counts by id; there are no more rows than ids in the vocabulary."""
    rows = spark.read.schema("token bigint, n bigint").parquet(archive.frequencies).collect()
    counts = np.zeros(max((r["token"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["token"]] = r["n"]
    return counts


def read_tokens(spark: SparkSession, archive: Archive, summary: bool = False, id_type: str = "bigint") -> DataFrame:
    """The documents of an archive: ``id, shard, block, at`` (place in the block), ``n_tokens``, and
    ``tokens``, or with ``summary`` their checksum ``crc32`` as little-endian 32-bit integers.

    A block that doesn't match its checksum is an error.
    """
    shared = spark.sparkContext.broadcast(_counts(spark, archive))
    arrow_tokens = pa.int64() if summary else pa.list_(pa.int32())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.FrequencyTable.of(shared.value)
        for batch in batches:
            for i in range(len(batch)):
                shard, block, ids, lengths, stream, points, crc = (batch.column(k)[i] for k in range(7))
                stream, points = stream.as_py(), points.as_py()
                if zlib.crc32(points, zlib.crc32(stream)) != crc.as_py():
                    raise ValueError(f"damaged block {block} of shard {shard}")
                n = np.array(lengths.as_py(), np.int64)
                starts = np.cumsum(n) - n
                found = rans.decode(stream, points, int(n.sum()), table).astype("<u4")
                each = [found[a:a + k] for a, k in zip(starts, n)]
                out = pa.array([zlib.crc32(e) if summary else e.astype(np.int32) for e in each], arrow_tokens)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array([shard.as_py()] * len(n)), pa.array([block.as_py()] * len(n)), pa.array(starts), pa.array(n), out],
                    names=["id", "shard", "block", "at", "n_tokens", "crc32" if summary else "tokens"])

    last = "crc32 bigint" if summary else "tokens array<int>"
    return (spark.read.schema(_blocks_schema(id_type)).parquet(archive.blocks)
            .mapInArrow(decode, f"id {id_type}, shard bigint, block bigint, at bigint, n_tokens bigint, {last}"))


def token_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to an archive and describe each document as read back from it:
    its place in the stream of all ids, its length with the end id, and its ids' checksum."""
    spark = docs.sparkSession
    archive = write_tokens(docs, run_dir(spark, "token-archive"), tokenizer)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sizes = (spark.read.schema(_blocks_schema(id_type)).parquet(archive.blocks)
             .select("shard", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", earlier(Window.orderBy("shard")).alias("before_shard"))
    offsets = sizes.select("shard", "block", earlier(Window.partitionBy("shard").orderBy("block")).alias("before_block")).join(shards, "shard")
    return (read_tokens(spark, archive, summary=True, id_type=id_type).join(offsets, ["shard", "block"])
            .select(F.col("id").alias("doc_id"), (F.col("before_shard") + F.col("before_block") + F.col("at")).alias("start"),
                    "n_tokens", F.col("crc32").alias("ids_crc32")))
