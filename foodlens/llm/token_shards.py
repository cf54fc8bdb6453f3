"""Token ids of a corpus as wavelet matrices, one per shard.

A shard holds the ids of consecutive documents as bit-planes.  A wavelet matrix (Claude, Navarro
and Ordóñez, 2015) sorts the ids stably by each bit in turn, so rank and select on the planes give
the id at a place, how often an id occurs in a range, and where, without unpacking the shard.  Each
plane has a directory of the set bits before every block, so a lookup reads one block per plane.
Shards are rows of Parquet files: any store that Spark writes to can hold them, a task that is
repeated leaves no half-written file behind, and the planes are compressed on disk.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from foodlens.llm.tokens import open_tokenizer

SHARD_TOKENS = 1 << 20
#: Bits per entry of a rank directory, and the 64-bit words these take.
BLOCK_BITS, BLOCK_WORDS = 512, 8


class WaveletMatrix:
    """Access, count and find ids in a sequence stored as bit-planes, highest bit first.

    A plane is a row of big-endian 64-bit words that fill whole blocks; its entry in ``ranks``
    holds the number of set bits before each block.
    """

    def __init__(self, length: int, planes: list[bytes], ranks: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, ">u8") for p in planes]
        self.ranks = [np.frombuffer(r, "<i4") for r in ranks]
        end = np.array([length])
        self.zeros = [length - int(self._ones_before(level, end)[0]) for level in range(len(planes))]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """The bit-planes of ``ids``, as many as the largest id needs, and their rank directories."""
        bits = int(ids.max(initial=0)).bit_length()
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, ranks = [], []
        for bit in range(bits - 1, -1, -1):
            plane = (ids >> bit) & 1 == 1
            packed = np.zeros((len(ids) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
            packed[:-(-len(ids) // 8)] = np.packbits(plane)
            inside = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK_WORDS).sum(axis=1, dtype=np.int32)
            planes.append(packed.tobytes())
            ranks.append((np.cumsum(inside, dtype=np.int32) - inside).astype("<i4").tobytes())
            ids = np.concatenate([ids[np.flatnonzero(~plane)], ids[np.flatnonzero(plane)]])
        return planes, ranks

    def unpack(self) -> np.ndarray:
        """The whole sequence; undoing the planes from the lowest up is faster than to access every place."""
        ids = np.zeros(self.length, dtype=np.uint32)
        for bit, (packed, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            plane = np.unpackbits(packed.view(np.uint8), count=self.length).astype(bool)
            ordered, ids = ids, np.empty_like(ids)
            ids[np.flatnonzero(~plane)] = ordered[:zeros]
            ids[np.flatnonzero(plane)] = ordered[zeros:] | np.uint32(1 << bit)
        return ids

    def _ones_before(self, level: int, places: np.ndarray) -> np.ndarray:
        """Rank: the number of set bits of a plane before each of ``places``."""
        plane, word = self.planes[level], places // 64
        found = self.ranks[level][places // BLOCK_BITS].astype(np.int64)
        first = places // BLOCK_BITS * BLOCK_WORDS
        for step in range(BLOCK_WORDS - 1):
            found += np.where(first + step < word, np.bitwise_count(plane[first + step]), 0)
        rest = (places % 64).astype(np.uint64)
        kept = np.where(rest > 0, plane[word].astype(np.uint64) >> ((np.uint64(64) - rest) % np.uint64(64)), np.uint64(0))
        return found + np.bitwise_count(kept)

    def _place_of(self, level: int, order: np.ndarray, bit: bool) -> np.ndarray:
        """Select: the places in a plane of the bits equal to ``bit`` whose numbers, from 0, are ``order``."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = np.searchsorted(before, order, "right") - 1
        words = self.planes[level].reshape(-1, BLOCK_WORDS)[block]
        words = words if bit else ~words
        order = order - before[block]
        sums = np.cumsum(np.bitwise_count(words), axis=1, dtype=np.int64)
        word = (sums <= order[:, None]).sum(axis=1)
        row = np.arange(len(order))
        order = order - np.where(word > 0, sums[row, word - 1], 0)
        bits = np.unpackbits(words[row, word].astype(">u8").view(np.uint8)).reshape(-1, 64)
        return block * BLOCK_BITS + word * 64 + (np.cumsum(bits, axis=1) > order[:, None]).argmax(axis=1)

    def _down(self, level: int, places: np.ndarray, bit: np.ndarray) -> np.ndarray:
        ones = self._ones_before(level, places)
        return np.where(bit, self.zeros[level] + ones, places - ones)

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at ``places``."""
        ids = np.zeros(len(places), dtype=np.uint32)
        for level, plane in enumerate(self.planes):
            bit = plane[places // 64].astype(np.uint64) >> (63 - places % 64).astype(np.uint64) & np.uint64(1) == 1
            ids = (ids << np.uint32(1)) | bit
            places = self._down(level, places, bit)
        return ids

    def _range(self, token: int, start: int, end: int) -> np.ndarray:
        bounds = np.array([start, end])
        for level in range(len(self.planes)):
            bounds = self._down(level, bounds, np.bool_(token >> (len(self.planes) - 1 - level) & 1))
        return bounds

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        if not 0 <= token < 1 << len(self.planes):
            return 0
        low, high = self._range(token, start, self.length if end is None else end)
        return int(high - low)

    def find(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """The places of ``token`` from ``start`` up to ``end``, ascending."""
        if not 0 <= token < 1 << len(self.planes):
            return np.empty(0, np.int64)
        places = np.arange(*self._range(token, start, self.length if end is None else end))
        for level in range(len(self.planes) - 1, -1, -1):
            bit = bool(token >> (len(self.planes) - 1 - level) & 1)
            places = self._place_of(level, places - self.zeros[level] if bit else places, bit)
        return places


def write_token_shards(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode whole texts and write their ids to new shards at ``path``, in ascending id order.

    Each document is its token ids followed by ``end_id``; NULL counts as empty.  NULL ids come
    first; rows that repeat an id stay next to each other.  A shard closes with the document that
    brings it to ``shard_tokens``.
    """
    ordered = (documents.select(F.col(id_col).alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    id_type = ordered.schema["id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, shard = open_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        owners, parts, size, before = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            lengths = [len(p) // 4 for p in parts]
            planes, ranks = WaveletMatrix.pack(ids)
            columns = {"task": pa.array([task], pa.int32()), "shard": pa.array([shard], pa.int32()),
                       "before": pa.array([before], pa.int64()),
                       "n_tokens": pa.array([len(ids)], pa.int64()), "ids": pa.array([owners]),
                       "lengths": pa.array([lengths], pa.list_(pa.int64())),
                       "planes": pa.array([planes], pa.list_(pa.binary())),
                       "ranks": pa.array([ranks], pa.list_(pa.binary()))}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                owners.append(owner)
                parts.append(encoder.encode(text.as_buffer().to_pybytes()) + end)
                size += len(parts[-1]) // 4
                if size >= shard_tokens:
                    yield close()
                    owners, parts, size, shard, before = [], [], 0, shard + 1, before + size
        if owners:
            yield close()

    schema = (f"task int, shard int, before bigint, n_tokens bigint, ids array<{id_type}>, "
              "lengths array<bigint>, planes array<binary>, ranks array<binary>")
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards at ``path``, each with ``first``: the number of ids in all shards before it.

    Shards know what their own task wrote before them, so only one number per writing task is
    summed up and sent to the shards.
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = shards.groupBy("task").agg(F.sum("n_tokens").alias("written"))
    tasks = tasks.select("task", F.coalesce(F.sum("written").over(before), F.lit(0)).alias("earlier"))
    return (shards.join(F.broadcast(tasks), "task")
            .withColumn("first", F.col("earlier") + F.col("before")).drop("earlier", "before"))


def document_tokens(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of the shards: the id, ``start``, ``n_tokens`` and ``ids_crc32``."""
    id_type = shards.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, matrix, (owners, lengths) in _matrices(batches):
            ids = matrix.unpack().astype("<u4")
            ends = np.cumsum(lengths.values.to_numpy(zero_copy_only=False))
            starts = np.append(0, ends[:-1])
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [owners.values, pa.array(starts + first, pa.int64()), lengths.values, pa.array(sums, pa.int64())],
                [id_col, "start", "n_tokens", "ids_crc32"])

    rows = shards.select("first", "n_tokens", "planes", "ranks", "ids", "lengths")
    return rows.mapInArrow(decode, f"`{id_col}` {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokens_at(shards: DataFrame, places: list[int]) -> DataFrame:
    """(place, token) for the given places in the whole corpus; places outside it are left out."""
    wanted = np.unique(np.array(places, dtype=np.int64))

    def look(first: int, matrix: WaveletMatrix) -> tuple[np.ndarray, np.ndarray]:
        here = wanted[(wanted >= first) & (wanted < first + matrix.length)]
        return here, matrix.access(here - first)

    return _look_up(shards, look, ["place", "token"])


def count_tokens(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """(token, n): how often the whole corpus holds each of the given ids."""
    wanted = np.unique(np.array(tokens, dtype=np.int64))

    def look(first: int, matrix: WaveletMatrix) -> tuple[np.ndarray, np.ndarray]:
        return wanted, np.array([matrix.count(t) for t in wanted.tolist()])

    return _look_up(shards, look, ["token", "n"]).groupBy("token").agg(F.sum("n").alias("n"))


def find_tokens(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """(token, place) for every occurrence of the given ids in the whole corpus."""
    wanted = np.unique(np.array(tokens, dtype=np.int64))

    def look(first: int, matrix: WaveletMatrix) -> tuple[np.ndarray, np.ndarray]:
        found = [matrix.find(t) + first for t in wanted.tolist()]
        return np.repeat(wanted, [len(f) for f in found]), np.concatenate([*found, np.empty(0, np.int64)])

    return _look_up(shards, look, ["token", "place"])


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, WaveletMatrix, list[pa.Scalar]]]:
    """(first, matrix, other columns) of every shard."""
    for batch in batches:
        for row in range(batch.num_rows):
            first, count, planes, ranks, *others = (c[row] for c in batch.columns)
            yield first.as_py(), WaveletMatrix(count.as_py(), planes.as_py(), ranks.as_py()), others


def _look_up(shards: DataFrame, look: Callable[[int, WaveletMatrix], tuple[np.ndarray, np.ndarray]],
             names: list[str]) -> DataFrame:
    """The two columns of numbers that ``look`` finds in each shard."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, matrix, _ in _matrices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in look(first, matrix)], names)

    rows = shards.select("first", "n_tokens", "planes", "ranks")
    return rows.mapInArrow(search, ", ".join(f"{name} bigint" for name in names))
