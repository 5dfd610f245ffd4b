"""Packing documents into training sequences next to related documents.

A document longer than a sequence first fills sequences of its own. What is
left of it waits in a shard with the rests of other documents, which share an
inverted index with BM25 weights. Each seed document looks up its best unused
neighbours there, and they fill its sequence in that order; the last one is cut
to fit, and its own rest waits on. So all sequences are full, but for a few at
the end of a shard whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.lineage import materialized

# How the vocabulary's byte-level tokenizer splits texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Texts that can't be tokenized word by word: a blank before other white space or the end, or a special token.
WHOLE = re.compile(r" (?:\s|\Z)|" + re.escape(END_OF_TEXT))
MOST_WORDS = 400_000
SHARD_TOKENS = 1 << 20
K1, B = 1.2, 0.75

TOKENIZED = "id {id}, doc_tokens long, at long, full array<long>, rest binary, key long, next_key long"
PIECE = "{id} {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def read_ranks(path: str) -> dict[bytes, int]:
    """A local vocabulary file of one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Tokenizer:
    """Token ids of texts, with every word tokenized once and then remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        if len(ranks) >= 1 << 16:
            raise ValueError("the vocabulary has more than 65,535 tokens")
        self.starts_word = np.zeros(len(ranks) + 1, dtype=bool)
        self.starts_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u2").tobytes()

    def _learn(self, words: set[str]) -> None:
        order = list(words)
        ids = self.encoding.encode_to_numpy(" " + " ".join(order), disallowed_special=())
        at = [*(2 * np.flatnonzero(self.starts_word[ids])).tolist(), 2 * len(ids)]
        data = ids.astype("<u2").tobytes()
        self.known.update((w, data[i:j]) for w, i, j in zip(order, at[:-1], at[1:], strict=True))

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, as 16-bit numbers."""
        for at in range(0, len(texts), 256):
            split = [(t or "", [] if not t or WHOLE.search(t) else t.split(" ")) for t in texts[at : at + 256]]
            if len(self.known) > MOST_WORDS:
                self.known.clear()
            new = {w for _, words in split for w in words[1:]} - self.known.keys()
            if new:
                self._learn(new)
            for text, words in split:
                data = self._whole(words[0] if words else text) + b"".join(map(self.known.__getitem__, words[1:]))
                yield np.frombuffer(data, dtype="<u2")


@cache
def _token_hashes() -> np.ndarray:
    return np.random.default_rng(31).integers(0, 1 << 62, (2, 1 << 16))


def ids_checksum(ids: np.ndarray) -> int:
    """The CRC-32 of token ids as little-endian 32-bit numbers."""
    return crc32(ids.astype("<u4").tobytes())


def bm25(rests: Sequence[np.ndarray], frequency: np.ndarray, documents: int, mean_length: float):
    """The inverted index of a shard: where each document's terms begin, all
    terms, where each token's postings begin, and the postings' documents and
    weights. Tokens in half of all documents or more weigh nothing."""
    sizes = np.array([len(r) for r in rests])
    codes = np.concatenate(rests).astype(np.int64) + (np.repeat(np.arange(len(rests)), sizes) << 16)
    codes.sort()
    new = np.append(True, codes[1:] != codes[:-1])
    found = np.flatnonzero(new)
    count = np.diff(np.append(found, len(codes)))
    doc, token = codes[found] >> 16, codes[found] & 0xFFFF
    rarity = np.log(np.maximum(1, (documents - frequency + 0.5) / (frequency + 0.5)))
    telling = rarity[token] > 0
    doc, token, count = doc[telling], token[telling], count[telling]
    weight = rarity[token] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[doc] / mean_length))
    by_token = np.argsort(token, kind="stable")
    postings = np.searchsorted(token[by_token], np.arange((1 << 16) + 1))
    return np.searchsorted(doc, np.arange(len(rests) + 1)), token, postings, doc[by_token], weight[by_token]


def pack_shard(
    rests: Sequence[np.ndarray], frequency: np.ndarray, documents: int, mean_length: float, window: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start in its rest, length)."""
    terms_at, terms, postings_at, posting_doc, posting_weight = bm25(rests, frequency, documents, mean_length)
    sizes = np.array([len(r) for r in rests])
    start = np.zeros(len(rests), dtype=np.int64)
    used = np.zeros(len(rests), dtype=bool)
    pieces: list[tuple[int, int, int]] = []

    def take(doc: int, room: int) -> int:
        length = min(room, int(sizes[doc] - start[doc]))
        pieces.append((doc, int(start[doc]), length))
        start[doc] += length
        used[doc] = start[doc] == sizes[doc]
        return room - length

    for seed in range(len(rests)):
        while not used[seed]:
            own = terms[terms_at[seed] : terms_at[seed + 1]]
            begin, n = postings_at[own], postings_at[own + 1] - postings_at[own]
            chosen = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
            scores = np.bincount(posting_doc[chosen], weights=posting_weight[chosen], minlength=len(rests))
            scores[used] = -1
            room = take(seed, window)
            while room:
                scores[pieces[-1][0]] = -1
                best = int(scores.argmax())
                if scores[best] < 0:
                    break
                room = take(best, room)
            if not room:
                yield pieces
                pieces = []
    left = sum(length for _, _, length in pieces)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            doc, at, length = pieces[0]
            fits = min(room, length)
            sequence.append((doc, at, fits))
            pieces[:1] = [(doc, at + fits, length - fits)] if fits < length else []
            room -= fits
        yield sequence


def pack_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece of a document: its id, the piece's first token and
    length, a checksum of its token ids, the document's tokens, the sequence
    and where in it the piece begins.

    Every text is tokenized whole and followed by ``end_id``. A null or empty
    text is that id alone. Each row of ``docs`` is a document of its own, also
    if it repeats another's id or has none. ``sequence_id`` identifies a sequence by
    the place of its first token in the corpus.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    vocabulary = spark.sparkContext.broadcast(ranks)

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, hashes = Tokenizer(vocabulary.value), _token_hashes()
        at = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for i, ids in zip(batch["id"], tokenizer.encode(batch["text"].tolist()), strict=True):
                ids = np.append(ids, np.uint16(end_id))
                cut = len(ids) - len(ids) % window
                full = [ids_checksum(ids[k : k + window]) for k in range(0, cut, window)]
                key, next_key = hashes[:, ids[cut:]].min(axis=1) if cut < len(ids) else (None, None)
                rows.append((i, len(ids), at, full, ids[cut:].astype("<u2").tobytes(), key, next_key))
                at += len(ids)
            yield pd.DataFrame(rows, columns=["id", "doc_tokens", "at", "full", "rest", "key", "next_key"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokenized = materialized(source.mapInPandas(tokenize, TOKENIZED.format(id=kind)))
    waiting = tokenized.filter("length(rest) > 0")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for rest in batch["rest"]:
                found[np.unique(np.frombuffer(rest, dtype="<u2"))] += 1
        yield pd.DataFrame({"token": np.flatnonzero(found), "n": found[found > 0]})

    counted = waiting.select("rest").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    documents, tokens = waiting.agg(F.count("*"), F.sum(F.length("rest") / 2)).first()
    frequency = np.zeros(1 << 16)
    frequency[counted["token"]] = counted["n"]
    statistics = spark.sparkContext.broadcast((frequency, documents, (tokens or 0) / max(documents, 1)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def packed(shard: pd.DataFrame) -> pd.DataFrame:
            rests = [np.frombuffer(r, dtype="<u2") for r in shard["rest"]]
            ids, sizes, at = shard["id"].tolist(), shard["doc_tokens"].tolist(), shard["at"].tolist()
            rows = []
            for sequence in pack_shard(rests, *statistics.value, window):
                offset, name = 0, None
                for doc, begin, length in sequence:
                    start = sizes[doc] - len(rests[doc]) + begin
                    name = at[doc] + start if name is None else name
                    checksum = ids_checksum(rests[doc][begin : begin + length])
                    rows.append((ids[doc], start, length, checksum, sizes[doc], name, offset))
                    offset += length
            return pd.DataFrame(rows, columns=columns)

        shard, size = [], 0
        for batch in batches:
            ends = batch["rest"].str.len().cumsum() // 2
            while len(batch):
                fits = int((ends + size <= SHARD_TOKENS).sum())
                shard.append(batch[:fits])
                if fits == len(batch):
                    size += int(ends.iloc[-1])
                    break
                if sum(map(len, shard)):
                    yield packed(pd.concat(shard))
                ends -= ends.iloc[fits - 1] if fits else 0
                batch, ends, shard, size = batch[fits:], ends[fits:], [], 0
        if sum(map(len, shard)):
            yield packed(pd.concat(shard))

    schema = PIECE.format(id=f"`{id_col}`", kind=kind)
    columns = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    # Documents that share their least token by two hashes tend to share many others.
    shards = waiting.select("id", "doc_tokens", "at", "rest", "key", "next_key").repartitionByRange("key", "next_key", "at")
    shared = shards.sortWithinPartitions("key", "next_key", "at").mapInPandas(pack, schema)
    alone = tokenized.select("id", "doc_tokens", "at", F.posexplode("full").alias("n", "ids_crc32")).select(
        F.col("id").alias(id_col),
        (F.col("n") * window).cast("long").alias("start"),
        F.lit(window).cast("long").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (F.col("at") + F.col("n") * window).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return alone.union(shared)
