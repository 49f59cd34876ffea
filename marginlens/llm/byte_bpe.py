"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pre-tokens, which are encoded one by one.  A text longer than
`CHUNK` is cut into overlapping chunks that tasks pre-tokenise in parallel.  A
chunk that starts within a pre-token soon falls into step with the one before it:
from the first pre-token boundary that both have in their overlap, their pre-tokens
agree, and there they are stitched.  Chunks without such a boundary are joined and
pre-tokenised again.  Decoding concatenates the bytes of the tokens.

A null text counts as empty and has no tokens.  Copies get equal tokens.  An
empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of its overlap with the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Pre-tokens whose tokens a worker remembers, and the longest of them.
MEMORY, LONGEST = 150_000, 64
#: Bytes of ids or texts in one output batch, about.
BATCH_BYTES = 4 << 20


class Tokenizer(dict):
    """Maps a pre-token to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.split = regex.compile(PATTERN)
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.bpe.encode_ordinary(piece), "<u4").tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= MEMORY:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def round_trip(self, text: str) -> tuple[bytes, bytes]:
        ids = self.encode(text)
        return ids, self.decode(ids)


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> Tokenizer:
    """One tokenizer for each worker process."""
    return Tokenizer(ranks)


@dataclass
class Stream:
    """A chunk's pre-tokens: bounds in the whole text, and where the ids of each begin and end."""

    start: int
    text: str
    bounds: np.ndarray
    cuts: np.ndarray
    ids: bytes

    @classmethod
    def of(cls, start: int, text: str, bpe: Tokenizer) -> Stream:
        pieces = bpe.split.findall(text)
        ids = [bpe[p] for p in pieces]
        return cls(
            start, text, start + np.cumsum([0, *map(len, pieces)], dtype=np.int64),
            np.cumsum([0, *map(len, ids)], dtype=np.int64), b"".join(ids),
        )

    def sure(self) -> np.ndarray:
        """Bounds that don't change if the text goes on: a contraction needs three characters."""
        return self.bounds[self.bounds <= self.start + len(self.text) - 3]

    def part(self, first: int, last: int) -> bytes:
        """Ids of the pre-tokens between two bounds."""
        i, j = np.searchsorted(self.bounds, (first, last))
        return self.ids[self.cuts[i] : self.cuts[j]]


def stitch(streams: list[Stream], bpe: Tokenizer) -> bytes:
    """Ids of the text that overlapping chunks cover, given in order."""
    now, first, done = streams[0], streams[0].start, []
    for following in streams[1:]:
        sure = now.sure()
        sure = sure[sure >= first]
        common = np.intersect1d(sure, following.bounds)
        if len(common):
            done.append(now.part(first, common[0]))
            now, first = following, common[0]
        else:
            rest = int(sure[-1]) if len(sure) else first
            done.append(now.part(first, rest))
            new = following.text[now.start + len(now.text) - following.start :]
            now, first = Stream.of(rest, now.text[rest - now.start :] + new, bpe), rest
    return b"".join([*done, now.part(first, now.bounds[-1])])


def _map_column(docs: DataFrame, column: str, new: list[str], ranks: bytes, method: str) -> DataFrame:
    """`docs` with the binary columns `new`, made from `column` by a method of the tokenizer."""
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new])
    schema = T.StructType(docs.schema.fields + [T.StructField(n, T.BinaryType()) for n in new])
    empty = b"" if len(new) == 1 else (b"",) * len(new)
    at, shared = docs.columns.index(column), docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = getattr(tokenizer(shared.value), method)
        for batch in batches:
            made, size, first = [[] for _ in new], 0, 0
            for i, value in enumerate(batch.column(at)):
                value = value.as_py()
                value = make(value) if value else empty
                for column_made, v in zip(made, value if len(new) > 1 else [value], strict=True):
                    column_made.append(v)
                    size += len(v)
                if size >= BATCH_BYTES or i == len(batch) - 1:
                    part = batch.slice(first, i + 1 - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(m, pa.binary()) for m in made]], schema.names)
                    made, size, first = [[] for _ in new], 0, i + 1

    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, ranks: bytes, column: str = "text", round_trip: bool = False) -> DataFrame:
    """`docs` plus ids, the tokens of `column` as little-endian unsigned 32-bit integers.

    `ranks` is the content of a rank file.  With `round_trip`, the same pass also decodes the
    ids, as `decode_ids` would.  Columns named like new ones are replaced.
    """
    new = ["ids", "decoded"] if round_trip else ["ids"]
    docs = docs.drop(*new)
    is_long = F.coalesce(F.length(column) > CHUNK, F.lit(False))
    short = _map_column(docs.filter(~is_long), column, new, ranks, "round_trip" if round_trip else "encode")
    # Chunks of each different long text, however many documents have it.
    long = docs.filter(is_long).withColumn("_text_key", F.sha2(column, 256))
    texts = long.groupBy("_text_key").agg(F.first(column).alias("_text"))
    starts = F.sequence(F.lit(0), F.length("_text") - 1, F.lit(CHUNK))
    chunks = texts.select("_text_key", "_text", F.explode(starts).alias("start")).select(
        "_text_key", "start", F.substring("_text", F.col("start") + 1, F.lit(CHUNK + OVERLAP)).alias("text")
    ).repartition("_text_key", "start")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pre_tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, start, text in batch.itertuples(index=False):
                s = Stream.of(start, text, tokenizer(shared.value))
                yield pd.DataFrame([(key, start, text, s.bounds.tobytes(), s.cuts.tobytes(), s.ids)])

    def join_up(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["start"])
        streams = [
            Stream(r["start"], r["text"], np.frombuffer(r["bounds"], np.int64), np.frombuffer(r["cuts"], np.int64), r["ids"])
            for r in rows
        ]
        bpe = tokenizer(shared.value)
        ids = stitch(streams, bpe)
        made = {"ids": ids, "decoded": bpe.decode(ids) if round_trip else b""}
        return pa.table({"_text_key": [rows[0]["_text_key"]]} | {n: pa.array([made[n]], pa.binary()) for n in new})

    encoded = (
        chunks.mapInPandas(pre_tokenise, "_text_key string, start int, text string, bounds binary, cuts binary, ids binary")
        .groupBy("_text_key").applyInArrow(join_up, ", ".join(["_text_key string", *[f"{n} binary" for n in new]]))
    )
    return short.unionByName(long.join(encoded, "_text_key").drop("_text_key"))


def decode_ids(docs: DataFrame, ranks: bytes) -> DataFrame:
    """`docs` (with ids as `encode_texts` makes them) plus decoded, the bytes of the text.

    A column named decoded is replaced.
    """
    return _map_column(docs, "ids", ["decoded"], ranks, "decode")


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file from `folder`, or else from the folder in the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ranks = read_ranks()
    return encode_texts(docs, ranks, round_trip=True).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
