"""Mixture-controlled packing of token ids into training sequences.

Documents wait in one queue per source.  Deficit round-robin fills window
after window: each window credits every source with its share of the
tokens, a source sends documents while it has credit, and what it sends too
much or too little is carried to the next window.  The resulting stream is cut
into sequences of ``max_tokens``, so every window holds the sources in their
target proportions.

For a cluster, documents are dealt at random into slices of bounded size that
are packed independently.  The credit that sources carry into a slice follows
from the token totals of the slices before it.  The end of a slice is cut into
sequences whose lengths are powers of two, so nothing is padded at all.

By default the target is each source's own share of the corpus; then all
queues run dry together.  With another mixture the windows follow it as long
as every queue has documents, and the rest comes last: no token is dropped.
Null texts count as empty, and null sources form a queue of their own.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.storage import if_small
from storeloom.llm.tokens import encode_corpus
from storeloom.sources.sinks import run_folder, stored

WINDOW_TOKENS = 1 << 18
SLICE_TOKENS = 1 << 22
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def round_robin(sizes: list[list[int]], shares: list[float], credit: list[float], window: int) -> Iterator[tuple[int, int]]:
    """(source, position in its queue) in sending order; ``sizes`` has the documents' tokens by source."""
    queues = [deque(enumerate(s)) for s in sizes]
    credit = list(credit)
    while any(queues):
        waiting = sum(shares[i] for i, q in enumerate(queues) if q)
        for i, queue in enumerate(queues):
            if not queue:
                continue
            credit[i] += window * (shares[i] / waiting if waiting else 1 / len(queues))
            while queue and credit[i] > 0:
                at, size = queue.popleft()
                credit[i] -= size
                yield i, at


def sequence_ends(tokens: int, longest: int) -> np.ndarray:
    """Ends of the sequences of a stream: full ones, then the powers of two that make up the rest."""
    full, rest = divmod(tokens, longest)
    tail = [1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]
    return np.cumsum([longest] * full + tail, dtype=np.int64)


def _pack(slice_rows: pd.DataFrame, longest: int, window: int) -> pd.DataFrame:
    rows = slice_rows.sort_values("row", ignore_index=True)
    queues = [group.index.to_numpy() for _, group in rows.groupby("source", dropna=False, sort=True)]
    heads = rows.iloc[[q[0] for q in queues]]
    sizes = [rows["n_tokens"].to_numpy()[q].tolist() for q in queues]
    order = [queues[i][at] for i, at in round_robin(sizes, heads["share"].tolist(), heads["credit"].tolist(), window)]
    ends = sequence_ends(int(rows["n_tokens"].sum()), longest)
    first, begin, now, out = int(rows["first_sequence"].iloc[0]), 0, 0, []
    at = 0
    for row in rows.iloc[order].itertuples(index=False):
        done = 0
        while done < row.n_tokens:
            length = min(row.n_tokens - done, int(ends[now]) - at)
            crc = zlib.crc32(memoryview(row.ids)[4 * done : 4 * (done + length)])
            out.append((row.id, done, length, crc, row.n_tokens, first + now, at - begin))
            done += length
            at += length
            if at == ends[now]:
                begin, now = at, now + 1
    frame = pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])
    return frame.astype({"id": "Int64"})


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    max_tokens: int = 4096,
    mixture: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    window_tokens: int = WINDOW_TOKENS,
    slice_tokens: int = SLICE_TOKENS,
) -> DataFrame:
    """One row per piece of a document: where it starts, its length and its place in a sequence."""
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    named = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    encoded = stored(
        encode_corpus(named, tokenizer, end_id, "id", "text", "source").withColumn("row", F.monotonically_increasing_id()),
        f"{folder}/encoded",
    )
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    slices = -(-total // slice_tokens) or 1
    dealt = encoded.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)))
    queues = _queues(dealt, total, mixture, max_tokens, f"{folder}/queues")
    same = (dealt["slice"] == F.col("in_slice")) & dealt["source"].eqNullSafe(F.col("of_source"))
    return (
        dealt.join(if_small(queues, 128), same)
        .drop("in_slice", "of_source")
        .groupBy("slice")
        .applyInPandas(lambda rows: _pack(rows, max_tokens, window_tokens), PIECES)
        .withColumnRenamed("id", id_col)
    )


def _queues(dealt: DataFrame, total: int, mixture: dict[str, float] | None, longest: int, folder: str) -> DataFrame:
    """For each source in each slice: its target share, the credit it brings along, and the slice's first sequence."""
    queues = stored(dealt.groupBy("slice", "source").agg(F.sum("n_tokens").alias("n")), folder)
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sequences = F.expr(f"n div {longest} + bit_count(n % {longest})")
    slices = queues.groupBy("slice").agg(F.sum("n").alias("n")).select(
        "slice",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum(sequences).over(before), F.lit(0)).alias("first_sequence"),
    )
    if mixture is None:
        shares = queues.groupBy("source").agg((F.sum("n") / F.lit(max(total, 1))).alias("share"))
    else:
        whole = sum(mixture.values())
        given = F.create_map(*(F.lit(x) for k, v in mixture.items() for x in (k, v / whole)))
        shares = queues.select("source").distinct().withColumn("share", F.coalesce(given[F.col("source")], F.lit(0.0)))
    shares = shares.withColumnRenamed("source", "of_source")
    sent = F.coalesce(F.sum("n").over(before.partitionBy("source")), F.lit(0))
    return (
        queues.withColumn("sent", sent)
        .join(slices, "slice")
        .join(shares, queues["source"].eqNullSafe(F.col("of_source")))
        .select(
            F.col("slice").alias("in_slice"),
            "of_source",
            "share",
            (F.col("share") * F.col("tokens_before") - F.col("sent")).alias("credit"),
            "first_sequence",
        )
    )
