"""Token ids of a corpus: encoding, and a compact file format for training readers.

Ids are replaced by their frequency rank, so that common tokens are small
numbers, and ranks are written in one to four bytes.  Their lengths stand
apart from the data: one control byte tells the lengths of four ranks.  A
reader looks control bytes up in a table and gathers all data bytes with a
few numpy operations, without a loop over tokens.

A shard file holds ``magic``, the number of known ids and those ids by rank
(unsigned 32-bit, little-endian like all numbers here), then blocks until the
end of the file.  A block has three 64-bit numbers (documents, tokens, data
bytes), for each document its id, a byte that is 0 for a null id and its
number of tokens, and then the control and the data bytes.  Each document starts
a new control byte.

Null texts count as empty, and rows with a null id come first.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeloom.llm.storage import new_file, one_per_task, open_file
from storeloom.sources.sinks import run_folder, stored

MAGIC = b"RANKIDS1"
BLOCK_TOKENS = 1 << 20
#: Tokens of a shard, and the most shards that a corpus is written to.
SHARD_TOKENS = 4 << 20
MAX_SHARDS = 20_000
#: Lengths in bytes of the four ranks that each control byte describes.
LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], dtype=np.uint8)

#: Chunks that one worker keeps with their ids; later ones are encoded each time.
CACHED_CHUNKS = 400_000
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?:;]*)")
#: These count as white space for Python but not for tokenizers.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + i for i, b in enumerate(others)}


class Encoder(dict):
    """Ids of a text as bytes, like ``tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer drops white space, each chunk between white space is
    encoded once and remembered.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        probe = "Some words, not in one piece."
        ids = self._whole(probe)
        self.by_chunk = ids == b"".join(map(self._whole, probe.split()))
        self.by_word = self.by_chunk and all(self._word(w) == self._whole(w) for w in ("Piece", "élan", "pieces"))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        word = word.lower()
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if self.by_word and chunk.isascii() and chunk.isalpha():
            found = self._word(chunk)
        elif self.by_word and (plain := PLAIN_WORD.fullmatch(chunk)):
            found = self[plain[1]] + self[plain[2]] if plain[2] else self._word(chunk)
        else:
            found = self._whole(chunk)
        if len(self) < CACHED_CHUNKS:
            self[chunk] = found
        return found

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_chunk or any(c in text for c in SEPARATORS):
            return self._whole(text)
        if self.by_word and text.isascii() and "<|" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(path)


def encode_corpus(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", *others: str
) -> DataFrame:
    """(id, others..., n_tokens, ids): ``ids`` are little-endian 32-bit ids with ``end_id`` at the end."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i : i + 1000]
                ids = [encode(t) + end for t in part["text"]]
                yield part.drop(columns="text").assign(n_tokens=[len(x) // 4 for x in ids], ids=ids)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), *others, F.col(text_col).alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInPandas(run, f"{kept}, n_tokens long, ids binary")


def _in_use(sizes: np.ndarray) -> np.ndarray:
    """Which places of the control bytes are taken: each document starts a new byte."""
    padded = (sizes + 3) // 4 * 4
    return np.arange(padded.sum()) - np.repeat(np.cumsum(padded) - padded, padded) < np.repeat(sizes, padded)


def pack_ranks(ranks: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each document, given all ranks and the documents' numbers of tokens."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    places = np.zeros(int(((sizes + 3) // 4 * 4).sum()), dtype=np.uint8)
    places[_in_use(sizes)] = extra
    control = np.bitwise_or.reduce(places.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8), axis=1).tobytes()
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()
    control_ends = np.r_[0, np.cumsum((sizes + 3) // 4)]
    data_ends = np.r_[0, np.cumsum(extra + 1, dtype=np.int64)][np.r_[0, np.cumsum(sizes)]]
    cut = lambda whole, ends: [whole[a:b] for a, b in zip(ends[:-1], ends[1:])]
    return cut(control, control_ends), cut(data, data_ends)


def unpack_ranks(control: bytes, data: bytes, sizes: np.ndarray) -> np.ndarray:
    """All ranks of consecutive documents."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[_in_use(sizes)]
    out = np.zeros((len(lengths), 4), dtype=np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").ravel()


def ids_by_rank(encoded: DataFrame) -> tuple[np.ndarray, int]:
    """All ids that occur, the most frequent first, and the number of tokens.  The vocabulary bounds their number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                count = np.bincount(np.frombuffer(ids, dtype="<u4"))
                if len(count) > len(total):
                    count, total = total, count
                total[: len(count)] += count
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"token": seen, "n": total[seen]})

    counts = encoded.select("ids").mapInPandas(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counts.toPandas().sort_values(["n", "token"], ascending=[False, True])
    return found["token"].to_numpy(dtype="<u4"), int(found["n"].sum())


def shard_bounds(encoded: DataFrame, n_tokens: int) -> np.ndarray:
    """The first document id of each shard but the first, from the stored ids."""
    shards = min(MAX_SHARDS, -(-n_tokens // SHARD_TOKENS))
    if shards < 2:
        return np.zeros(0, dtype=np.int64)
    found = encoded.agg(F.percentile_approx("id", [i / shards for i in range(1, shards)], 2 * MAX_SHARDS)).first()[0]
    return np.unique(np.array(found or [], dtype=np.int64))


def _ranked(encoded: DataFrame, order: np.ndarray, bounds: np.ndarray) -> DataFrame:
    """(part, id, n_tokens, control, data): each document's shard, and its ids as packed ranks, a third of their size."""
    rank_of = np.zeros(int(order.max()) + 1 if len(order) else 1, dtype="<u4")
    rank_of[order] = np.arange(len(order), dtype="<u4")
    shared = encoded.sparkSession.sparkContext.broadcast(rank_of)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i : i + 1000]
                ids = np.frombuffer(b"".join(part["ids"]), dtype="<u4")
                control, data = pack_ranks(shared.value[ids], part["n_tokens"].to_numpy())
                shard = np.where(part["id"].isna(), 0, np.searchsorted(bounds, part["id"].fillna(0), side="right"))
                yield part.drop(columns="ids").assign(part=shard, control=control, data=data)

    return encoded.select("id", "n_tokens", "ids").mapInPandas(run, "part int, id long, n_tokens long, control binary, data binary")


def write_shards(encoded: DataFrame, folder: str) -> DataFrame:
    """Write shards in ascending id order; returns their stored list (part, path, n_tokens)."""
    order, n_tokens = ids_by_rank(encoded)
    bounds = shard_bounds(encoded, n_tokens)
    head = MAGIC + np.array([len(order)], dtype="<u4").tobytes() + order.tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = filter(len, batches)
        if (first := next(batches, None)) is None:
            return
        part, total = int(first["part"].iloc[0]), 0
        path = f"{folder}/shard-{part:06d}-{uuid4().hex}.ids"
        with new_file(path) as out:
            out.write(head)
            for batch in chain([first], batches):
                sizes = batch["n_tokens"].to_numpy()
                cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_TOKENS)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                    rows = batch.iloc[a:b]
                    data = b"".join(rows["data"])
                    out.write(np.array([len(rows), sizes[a:b].sum(), len(data)], dtype="<u8").tobytes())
                    out.write(rows["id"].fillna(0).to_numpy(dtype="<i8").tobytes())
                    out.write(rows["id"].notna().to_numpy(dtype=np.uint8).tobytes())
                    out.write(sizes[a:b].astype("<u8").tobytes())
                    out.write(b"".join(rows["control"]))
                    out.write(data)
                total += int(sizes.sum())
        yield pd.DataFrame({"part": [part], "path": [path], "n_tokens": [total]})

    dealt = _ranked(encoded, order, bounds).repartitionById(len(bounds) + 1, "part")
    return stored(dealt.sortWithinPartitions("id", "data").mapInPandas(run, "part long, path string, n_tokens long"), f"{folder}/list")


def read_shard(path: str) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Blocks of a shard: document ids, their numbers of tokens, and all their token ids."""
    with open_file(path) as source:
        if source.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is no file of ranked ids")
        known = np.frombuffer(source.read(4 * int.from_bytes(source.read(4), "little")), dtype="<u4")
        while head := source.read(24):
            docs, _, size = (int(x) for x in np.frombuffer(head, dtype="<u8"))
            ids = np.frombuffer(source.read(8 * docs), dtype="<i8")
            has_id = np.frombuffer(source.read(docs), dtype=np.uint8)
            sizes = np.frombuffer(source.read(8 * docs), dtype="<u8").astype(np.int64)
            ranks = unpack_ranks(source.read(int(((sizes + 3) // 4).sum())), source.read(size), sizes)
            yield [int(i) if h else None for i, h in zip(ids, has_id)], sizes, known[ranks]


def read_corpus(shards: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids) of each document in the listed shards; ``start`` counts the ids before it."""
    spark = shards.sparkSession
    files = shards.orderBy("part").toPandas()
    files["start"] = files["n_tokens"].cumsum() - files["n_tokens"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                for ids, sizes, tokens in read_shard(path):
                    ends = np.cumsum(sizes)
                    parts = [tokens[e - n : e].tobytes() for e, n in zip(ends, sizes)]
                    yield pd.DataFrame(
                        {"id": pd.array(ids, dtype="Int64"), "start": start + ends - sizes, "n_tokens": sizes, "ids": parts}
                    )
                    start += len(tokens)

    return one_per_task(spark, files[["path", "start"]], "path string, start long").mapInPandas(
        run, "id long, start long, n_tokens long, ids binary"
    )


def token_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs``, write its shards in a new shared folder and return their list."""
    folder = run_folder(docs.sparkSession, "tokens")
    encoded = stored(encode_corpus(docs, tokenizer, end_id, id_col, text_col), f"{folder}/encoded")
    return write_shards(encoded, f"{folder}/shards")
