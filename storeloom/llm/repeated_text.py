"""Removal of long byte strings that occurred earlier in the corpus.

A byte goes if it lies in a ``LENGTH``-byte string that also starts earlier: in
a document with a smaller id, or further up in the same one.  Strings never
cross documents.  Sorting every position of a corpus by ever longer prefixes
finds them, but moves the corpus many times over.  Here the same rounds start
from few positions: every string of ``LENGTH`` bytes holds one anchor, the
``SEED``-byte string with the smallest hash, so equal strings agree on it.

1. Spark sorts anchors by the rank pair (hash of the seed, hash of everything
   that the anchor's strings cover).  Seeds that are unique drop out.  Anchors
   whose whole surroundings occurred before are settled: all their strings repeat.
2. Only around the rest, where copies begin, end or were edited, single strings
   are ranked at full length.  Of equal strings in one batch only the first travels.

Hashes have 64 bits: in 10 billion strings around the edges of copies, the chance
of a false match is a few per cent.  Null texts count as empty.  Rows with a null
id come first; rows that repeat an id follow their order in the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.storage import if_small, whole_groups
from storeloom.sources.sinks import run_folder, stored

LENGTH = 100
SEED = 36
HALF = 64
ODD = np.uint64(0x9E3779B97F4A7C15)
OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
PLACE_BITS = np.uint64(22)
PART_BYTES = 1 << 21


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a * ODD) ^ ((b + ODD) * OTHER)
    out ^= out >> np.uint64(31)
    out *= OTHER
    return out ^ (out >> np.uint64(29))


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``SEED`` and the ``HALF`` bytes from each position, by doubling the length."""
    level, size = data.astype(np.uint64), 1
    while size < HALF:
        if size == SEED - 32:
            small = level
        if size == 32:
            seeds = _mix(level[: len(level) - size + 28], small[size:][: len(level) - size + 28])
        level, size = _mix(level[:-size], level[size:]), 2 * size
    return seeds, level


def _strings(halves: np.ndarray) -> np.ndarray:
    """Hashes of the ``LENGTH`` bytes from each position: two overlapping halves."""
    return _mix(halves[: len(halves) - (LENGTH - HALF)], halves[LENGTH - HALF :])


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor: seed hash, hash of its surroundings, first string and number of strings."""
    found = []
    for base in range(0, len(data) - LENGTH + 1, PART_BYTES):
        part = data[base : base + PART_BYTES + LENGTH - 1]
        seeds, halves = _hashes(part)
        least = (seeds >> PLACE_BITS << PLACE_BITS) | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        span = LENGTH - SEED + 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        count = np.diff(np.r_[first, len(place)])
        at, end = place[first], first + count - 1 + LENGTH
        around = _mix(_mix(halves[first], halves[first + LENGTH - HALF]), halves[end - HALF])
        around = _mix(around, ((at - first) * 256 + count).astype(np.uint64))
        found.append((seeds[at], around, first + base, count))
    if not found:
        return tuple(np.zeros(0, dtype=kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found)))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 2000):
            part = batch.iloc[i : i + 2000]
            found = [anchors(_bytes(t)) for t in part["text"]]
            sizes = [len(f[0]) for f in found]
            seed, around, first, count = map(np.concatenate, zip(*found))
            yield pd.DataFrame({
                "seed": seed.view(np.int64), "around": around.view(np.int64),
                "id": pd.array(part["id"].astype("Int64").repeat(sizes)), "row": np.repeat(part["row"].to_numpy(), sizes),
                "first": first, "n": count,
            })


def _rank_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle what a sorted batch shows; groups at its ends may go on elsewhere and stay open."""
    for batch in filter(len, batches):
        seed, around = batch["seed"].to_numpy(), batch["around"].to_numpy()
        new_seed = np.r_[True, seed[1:] != seed[:-1]]
        new = new_seed | np.r_[True, around[1:] != around[:-1]]
        group = np.cumsum(new_seed) - 1
        several = np.bincount(group, weights=new) > 1
        several[[0, -1]] = True
        keep = ~new | several[group]
        out = batch[["row", "first", "n"]].assign(settled=~new)
        yield out[keep]


def _open_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the strings that are still open; runs of repeats within the batch are known at once."""
    for batch in batches:
        for i in range(0, len(batch), 2000):
            part = batch.iloc[i : i + 2000].sort_values(["id", "row"], na_position="first")
            hashes, rows, ids, places = [], [], [], []
            for row, doc_id, text, spans in zip(part["row"], part["id"].astype("Int64"), part["text"], part["spans"]):
                data = _bytes(text)
                wanted = np.zeros(len(data) + 1, dtype=np.int64)
                for span in spans:
                    wanted[span["first"]] += 1
                    wanted[span["first"] + span["n"]] -= 1
                place = np.flatnonzero(np.cumsum(wanted))
                hashes.append(_strings(_hashes(data)[1])[place])
                places.append(place)
                rows.append(row)
                ids.append(doc_id)
            if not rows:
                continue
            sizes = [len(p) for p in places]
            string = np.concatenate(hashes).view(np.int64)
            known = np.ones(len(string), dtype=bool)
            known[np.unique(string, return_index=True)[1]] = False
            frame = pd.DataFrame({
                "string": string, "id": pd.array(ids, dtype="Int64").repeat(sizes), "row": np.repeat(rows, sizes),
                "place": np.concatenate(places), "known": known,
            })
            row, place = frame["row"].to_numpy(), frame["place"].to_numpy()
            goes_on = known[1:] & known[:-1] & (row[1:] == row[:-1]) & (place[1:] == place[:-1] + 1)
            first = np.flatnonzero(np.r_[True, ~goes_on][: len(known)])
            yield frame.iloc[first].assign(n=np.diff(np.r_[first, len(known)]))


def _spans(frame: pd.DataFrame) -> pd.DataFrame:
    """Merge overlapping and adjacent spans of whole documents."""
    frame = frame.sort_values(["row", "a"])
    row, a, b = (frame[c].to_numpy() for c in ("row", "a", "b"))
    doc = np.cumsum(np.r_[True, row[1:] != row[:-1]]) - 1
    wide = int(b.max()) + 2
    reach = np.maximum.accumulate(doc * wide + b)
    new = np.r_[True, (doc * wide + a)[1:] > reach[:-1]]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(a)] - 1
    merged = pd.DataFrame({"row": row[first], "a": a[first], "b": reach[last] - doc[last] * wide})
    return merged.groupby("row", sort=False).agg(a=("a", list), b=("b", list)).reset_index()


def repeated_spans(docs: DataFrame, folder: str) -> DataFrame:
    """(row, a, b): starts and ends of the repeated stretches of each document that has any."""
    found = docs.mapInPandas(_find_anchors, "seed long, around long, id long, row long, first long, n long")
    order = ["seed", "around", "id", "row", "first"]
    ranked = found.repartitionByRange(*order).sortWithinPartitions(*order)
    marks = stored(ranked.mapInPandas(_rank_anchors, "row long, first long, n long, settled boolean"), f"{folder}/marks")
    edges = stored(
        marks.where("not settled").groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("spans")),
        f"{folder}/edges",
    )
    strings = docs.join(edges, "row").mapInPandas(
        _open_strings, "string long, id long, row long, place long, known boolean, n long"
    )

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in filter(len, batches):
            string = batch["string"].to_numpy()
            again = np.r_[string[0] == last, string[1:] == string[:-1]] | batch["known"].to_numpy()
            last = string[-1]
            found = batch[again]
            yield pd.DataFrame({"row": found["row"], "a": found["place"], "b": found["place"] + found["n"] - 1 + LENGTH})

    ordered = strings.repartition("string").sortWithinPartitions("string", "id", "row", "place")
    spans = ordered.mapInPandas(repeats, "row long, a long, b long").unionAll(
        marks.where("settled").select("row", F.col("first").alias("a"), (F.col("first") + F.col("n") - 1 + LENGTH).alias("b"))
    )

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(_spans, whole_groups(batches, "row"))

    merged = spans.repartition("row").sortWithinPartitions("row").mapInPandas(merge, "row long, a array<long>, b array<long>")
    return stored(merged, f"{folder}/spans")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``) for each row; ``kept`` are the remaining bytes."""
    folder = run_folder(docs.sparkSession, "repeated-text")
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(named.withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents")
    spans = repeated_spans(rows, folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, starts, ends in zip(batch["id"].astype("Int64"), batch["text"], batch["a"], batch["b"]):
                data, done, kept = (text or "").encode(), 0, []
                starts, ends = ([], []) if starts is None else (starts, ends)
                for a, b in zip(starts, ends):
                    kept.append(data[done:a])
                    done = b
                kept = b"".join([*kept, data[done:]])
                out.append((doc_id, len(data), len(data) - len(kept), len(starts), kept))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return rows.join(if_small(spans, 256), "row", "left").mapInPandas(run, schema).withColumnRenamed("id", id_col)
