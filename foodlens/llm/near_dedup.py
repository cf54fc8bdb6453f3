"""Near-duplicate documents: MinHash bands, odd sketches and a final check on full sets.

Every text becomes its set of word shingles.  MinHash values of the set, taken in groups, form
band keys that bring similar documents together.  Further MinHash samples are folded into an odd
sketch, a small bitmap that keeps the parity of what fell on each bit (Mitzenmacher, Pagh and
Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014).  The population
count of two sketches' XOR estimates how far the samples differ, so false candidates fall away
while only sketches move.  Links are confirmed on the full sets of the pairs that remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from foodlens.llm.components import connected_components
from foodlens.llm.text_hash import mix, slices, split_words, window_hashes
from foodlens.workspace import materialize

BANDS, ROWS = 32, 4
SKETCH_BITS = 1024
#: Bins of the hash function whose smallest value per bin is a sample for the sketch.
SAMPLE_BINS = 1 << 16
#: Standard deviations above the expected XOR count at which a pair is given up.
MARGIN = 6.0
#: Members of a shared band key that one task compares with the rest of the key.
BLOCK = 2000

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS | np.uint64(1)).astype(np.uint32)
_SHIFTS = (_SEEDS >> np.uint64(32)).astype(np.uint32)


def find_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (the id is its component's).  Case A-Z is folded.  A text
    with fewer words than a shingle is one shingle; one without words, or NULL, has an empty set
    and links with nothing.  Rows that repeat an id are one document.  A NULL id links with
    nothing and is never kept.  Other columns are ignored.

    Documents with equal sets are first reduced to one representative.  A representative is then
    compared with the smallest id of each of its band keys, and after the links found so have
    been merged, members of one key that are still apart are compared with each other.  Two sets
    at 80% similarity share no key with a probability of about 5e-8.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    features = materialize(_features(texts, shingle_words), "near_dedup", "features")
    filled = features.where("n_shingles > 0 and id is not null")
    classes = materialize(filled.groupBy("digest").agg(F.min("id").alias("rep")), "near_dedup", "classes")
    reps = filled.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    reps = materialize(reps.select("id", "keys", "sketch"), "near_dedup", "representatives")
    sketches, keyed = reps.select("id", "sketch"), reps.select("id", F.explode("keys").alias("key"))
    shared = materialize(keyed.groupBy("key").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").drop("n"), "near_dedup", "shared_keys")
    members = materialize(keyed.join(shared, "key"), "near_dedup", "members")

    led = members.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirm(_similar_sketches(led, sketches, percent), texts, shingle_words, percent, "led")
    merged = materialize(connected_components(links, "a", "b"), "near_dedup", "merged")
    more = _confirm(_pairs_still_apart(members, merged, sketches, percent), texts, shingle_words, percent, "apart")
    if not more.isEmpty():
        merged = materialize(connected_components(links.unionByName(more), "a", "b"), "near_dedup", "merged")

    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "rep", "id"))
    return (features.join(classes, "digest", "left")
            .join(merged.withColumnRenamed("node", "rep"), "rep", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of every row."""
    for part in slices(column):
        words = split_words(part, lower=True)
        hashes = window_hashes(words.hashes, width)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= width:
                yield np.unique(hashes[a:b - width + 1])
            elif b > a:
                yield window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)
            else:
                yield np.empty(0, np.uint64)


def _features(texts: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, digest, keys, sketch) of every row; the digest stands for the whole set."""
    id_type = texts.schema["id"].dataType.simpleString()
    sketch = pa.struct([("size", pa.int64()), ("samples", pa.int64()), ("bits", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys, sketches = [], [], [], []
            for found in shingle_sets(batch.column(1), width):
                samples, bits = odd_sketch(found)
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(band_keys(min_hashes(found)) if len(found) else [])
                sketches.append({"size": len(found), "samples": samples, "bits": bits})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, sketch)],
                ["id", "n_shingles", "digest", "keys", "sketch"])

    return texts.mapInArrow(describe, f"id {id_type}, n_shingles bigint, digest binary, keys array<bigint>, "
                                      "sketch struct<size: bigint, samples: bigint, bits: array<bigint>>")


def min_hashes(found: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the bands' hash functions."""
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 256):
        np.minimum(lowest, (short[start:start + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=lowest)
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band: equal only when all samples of the band agree."""
    bands = samples.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, row])
    return key.view(np.int64)


def odd_sketch(found: np.ndarray) -> tuple[int, np.ndarray]:
    """(samples, bitmap): the set's MinHash samples, each of which flips one bit.

    One hash function deals the set out to ``SAMPLE_BINS`` bins, and the smallest value of every
    bin that is not empty is a sample (one-permutation MinHash).  Samples that two sets share
    cancel in the XOR of their bitmaps.
    """
    hashes = np.sort(mix(found))
    bins = hashes // np.uint64((1 << 64) // SAMPLE_BINS)
    samples = hashes[np.append(True, bins[1:] != bins[:-1])] if len(hashes) else hashes
    odd = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return len(samples), np.packbits(odd.astype(np.uint8)).view(np.int64)


def _numbers(sketch: str, name: str) -> list[F.Column]:
    """A sketch as plain number columns, which a join reads much faster for each pair than a struct."""
    column = F.col(sketch)
    return [column["size"].alias(f"{name}_size"), column["samples"].alias(f"{name}_samples"),
            *(column["bits"][i].alias(f"{name}_{i}") for i in range(SKETCH_BITS // 64))]


def _may_be_similar(left: str, right: str, percent: int) -> F.Column:
    """Whether two sketches, each in the columns of ``_numbers``, allow for a similarity of ``percent``.

    Sets of m and n elements at the threshold differ in at most (m + n) (100 - p) / (100 + p)
    elements.  No more samples than these and the elements that are no sample can differ.  The XOR
    count never exceeds the number of differing samples, and where many fall on the same bits it
    stays close to its expected value.  Sets of many thousands fill the bitmap, so more of their
    false candidates pass.
    """
    x, y = F.col(f"{left}_size"), F.col(f"{right}_size")
    unsampled = x + y - F.col(f"{left}_samples") - F.col(f"{right}_samples")
    differing = (x + y) * ((100 - percent) / (100 + percent)) + unsampled
    load = differing / SKETCH_BITS
    expected = SKETCH_BITS / 2 * (1 - F.exp(-2 * load))
    spread = SKETCH_BITS / 4 * (1 - F.exp(-4 * load)) - differing * F.exp(-4 * load)
    count = sum((F.bit_count(F.col(f"{left}_{i}").bitwiseXOR(F.col(f"{right}_{i}"))) for i in range(SKETCH_BITS // 64)),
                F.lit(0))
    sizes = (percent * x <= 100 * y) & (percent * y <= 100 * x)
    return (sizes & (count <= differing + 1e-6)
            & (count <= expected + MARGIN * F.sqrt(F.greatest(spread, F.lit(0.0))) + 1))


def _similar_sketches(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    side = lambda name: sketches.select(F.col("id").alias(name), *_numbers("sketch", f"sketch_{name}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(_may_be_similar("sketch_a", "sketch_b", percent)).select("a", "b"))


def _pairs_still_apart(members: DataFrame, merged: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs with a common key, similar sketches and different components.

    Members of a key's most common component need no comparison among themselves, so only the
    others are held against all members, in blocks of ``BLOCK``.
    """
    known = sketches.join(merged.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "sketch", F.coalesce("component", "id").alias("component"))
    known = materialize(known, "near_dedup", "known")
    sizes = (members.join(known.select("id", "component"), "id")
             .groupBy("key", "component").agg(F.count(F.lit(1)).alias("m")))
    split = materialize(
        sizes.groupBy("key").agg(F.max_by("component", F.struct("m", "component")).alias("main"),
                                 F.sum("m").alias("n"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1").select("key", "main", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")),
        "near_dedup", "split_keys")
    inside = materialize(members.select("id", "key").join(split, "key").join(known, "id"), "near_dedup", "split_members")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = inside.select("key", block.alias("block"), F.col("id").alias("x"), F.col("component").alias("cx"),
                          *_numbers("sketch", "sx"))
    others = inside.where("component <> main").select(
        "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("id").alias("y"), F.col("component").alias("cy"), *_numbers("sketch", "sy"))
    found = others.join(every, ["key", "block"]).where(
        (F.col("cx") != F.col("cy")) & _may_be_similar("sx", "sy", percent))
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int, step: str) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; only texts of ``pairs`` are moved."""
    pairs = materialize(pairs, "near_dedup", f"{step}_pairs")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near_dedup", f"{step}_ids")
    texts = texts.join(ids, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    id_type = pairs.schema["a"].dataType.simpleString()

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sets = materialize(texts.mapInArrow(collect_sets, f"id {id_type}, shingles binary"), "near_dedup", f"{step}_sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    held = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "set_a", "set_b")
    return materialize(held.mapInArrow(similar, f"a {id_type}, b {id_type}"), "near_dedup", f"{step}_links")
