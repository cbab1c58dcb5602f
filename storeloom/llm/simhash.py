"""Near-duplicates by SimHash, linked with meet-in-the-middle ball hashing.

If two 64-bit fingerprints differ in at most r bits, one of their two halves
differs in at most r/2 bits.  So every fingerprint emits all variants of
each half within half the radius, and Spark shuffles on the variants.  Where
variants collide, the same idea finishes the search on the other half: one
side has flipped up to r/2 bits in all, the other flips the rest, and both
meet in the middle.  A task never compares all pairs of a crowded variant;
it reports, for each fingerprint, a link to the smallest one of its group.

Null texts count as empty; texts without words have fingerprint zero and are
linked like any other.  Equal texts share a fingerprint, so only distinct
fingerprints are searched.  Rows with a null id belong to their component but
never name it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.storage import whole_groups
from storeloom.operators.components import component_of
from storeloom.sources.sinks import run_folder, stored

HALF = 32
LOW = np.uint64((1 << HALF) - 1)


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit fingerprint of a text: each bit by majority over the hashes of its word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    line, last = b" ".join(words), max(1, len(words) - shingle_words + 1)
    spans = zip(ends[:last], ends[min(shingle_words, len(words)):])
    ones = np.zeros(64, dtype=np.int64)
    hashed = xxhash.xxh64_intdigest
    spans = list(spans)
    for i in range(0, last, 1 << 14):
        part = [hashed(line[a : b - 1], seed) for a, b in spans[i : i + (1 << 14)]]
        ones += np.unpackbits(np.array(part, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp) of each row; ``fp`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([simhash(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fp": found.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, fp long")


def _ball(bits: int, radius: int) -> np.ndarray:
    """All masks over ``bits`` bits with at most ``radius`` of them set."""
    masks = [sum(1 << i for i in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    return np.array(masks, dtype=np.uint64)


def _variants(fps: DataFrame, radius: int) -> DataFrame:
    """(variant, fp): each half of a fingerprint with up to ``radius`` of its bits flipped."""
    masks = F.array(*(F.lit(int(m)) for m in _ball(HALF, radius)))
    low, high = F.expr("fp & 4294967295L"), F.shiftrightunsigned("fp", HALF)
    halves = F.array(
        F.struct(F.lit(0).cast("long").alias("side"), low.alias("half")),
        F.struct(F.lit(1 << HALF).alias("side"), high.alias("half")),
    )
    return (
        fps.select("fp", F.explode(halves).alias("h"))
        .select("fp", "h", F.explode(masks).alias("mask"))
        .select((F.col("h.half").bitwiseXOR(F.col("mask")) + F.col("h.side")).alias("variant"), "fp")
    )


def _roots(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The links a-b with every node tied to the smallest of its group: fewer rows than nodes, nothing cut off."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        now = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(now, side, least)
        now = now[now]
        if (now == root).all():
            break
        root = now
    moved = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})


def _meet(frame: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links within ``radius`` bits among fingerprints that share a variant of one half."""
    near = radius // 2
    frame = frame[frame.duplicated("variant", keep=False)]
    fp = frame["fp"].to_numpy().view(np.uint64)
    variant = frame["variant"].to_numpy()
    if not len(fp):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    group = np.unique(variant, return_inverse=True)[1].astype(np.uint64) << np.uint64(HALF)
    upper = variant >> HALF == 1
    half = np.where(upper, fp >> np.uint64(HALF), fp & LOW)
    rest = group | np.where(upper, fp & LOW, fp >> np.uint64(HALF))
    flips = np.bitwise_count(half ^ (variant.view(np.uint64) & LOW))
    meeting, owner = [], []
    for used in range(near + 1):
        own = np.flatnonzero(flips == used)
        masks = _ball(HALF, near - used)
        meeting.append((rest[own, None] ^ masks).ravel())
        owner.append(np.repeat(fp[own], len(masks)))
    meeting, owner = np.concatenate(meeting), np.concatenate(owner)
    order = np.lexsort((owner, meeting))
    meeting, owner = meeting[order], owner[order]
    first = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1]])
    points, least = meeting[first], owner[first]
    a, b = [owner], [np.repeat(least, np.diff(np.r_[first, len(owner)]))]
    masks, exact = _ball(HALF, radius - near), np.flatnonzero(flips == 0)
    for i in range(0, len(exact), 2048):
        own = exact[i : i + 2048]
        tried = rest[own, None] ^ masks
        at = np.minimum(np.searchsorted(points, tried), len(points) - 1)
        hit = points[at] == tried
        a.append(np.broadcast_to(fp[own, None], tried.shape)[hit])
        b.append(least[at[hit]])
    a, b = np.concatenate(a), np.concatenate(b)
    close = (a != b) & (np.bitwise_count(a ^ b) <= radius)
    return _roots(a[close].view(np.int64), b[close].view(np.int64))


def near_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within ``radius`` bits would."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "variant"):
            yield _meet(frame, radius)

    variants = _variants(fps, radius // 2).repartition("variant").sortWithinPartitions("variant")
    return variants.mapInPandas(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per row of ``docs``: id, ``fp`` (signed long) and ``component_id``, the smallest id it reaches."""
    folder = run_folder(docs.sparkSession, "simhash")
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), f"{folder}/fingerprints")
    own = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), f"{folder}/distinct")
    links = stored(near_links(own.select("fp"), max_bits), f"{folder}/links")
    linked = own.join(component_of(links), own.fp == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    linked = stored(linked, f"{folder}/linked")
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(linked.join(least, "component").select("fp", "component_id"), f"{folder}/labels")
    return rows.join(labels, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
