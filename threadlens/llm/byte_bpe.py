"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary
resolves every pre-token that is itself a token. The others are merged from
single bytes: a heap yields the adjacent pair of lowest rank, leftmost first,
and linked positions make each merge cheap, so a pre-token of n bytes takes
n log n steps.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.tables import text_key

#: How the vocabulary's training text was cut into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pre-tokens that a worker remembers before it starts afresh, and the longest it keeps.
REMEMBERED = 1 << 20
LONGEST_REMEMBERED = 64

_MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class PerfectHash:
    """A minimal perfect hash: n keys fill n slots, found with one displacement lookup.

    Keys are put into small buckets; starting with the fullest, each bucket
    tries displacements until all its keys land in free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 3)
        groups: list[list[int]] = [[] for _ in range(self.buckets)]
        digests = [xxhash.xxh64_intdigest(key) for key in keys]
        for i, digest in enumerate(digests):
            groups[digest % self.buckets].append(i)
        self.displacement = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.index = [-1] * self.size
        free = set(range(self.size))
        for bucket in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            members = groups[bucket]
            if not members:
                break
            if len(members) == 1:
                # A lone key can take any free slot, stored as a negative displacement.
                slots, shift = [free.pop()], None
                self.displacement[bucket] = -1 - slots[0]
            else:
                shift = 0
                while True:
                    slots = [self._slot(digests[i], shift) for i in members]
                    if len(set(slots)) == len(slots) and all(s in free for s in slots):
                        break
                    shift += 1
                self.displacement[bucket] = shift
                free.difference_update(slots)
            for i, slot in zip(members, slots):
                self.keys[slot], self.index[slot] = keys[i], i

    def _slot(self, digest: int, shift: int) -> int:
        return ((((digest >> 17) + shift * 0x9E3779B97F4A7C15) & _MASK) * 0xBF58476D1CE4E5B9 & _MASK) % self.size

    def find(self, key: bytes) -> int:
        """Position of ``key`` in the keys given, or -1."""
        if not self.size:
            return -1
        digest = xxhash.xxh64_intdigest(key)
        shift = self.displacement[digest % self.buckets]
        slot = -1 - shift if shift < 0 else self._slot(digest, shift)
        return self.index[slot] if self.keys[slot] == key else -1


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.hash = PerfectHash(self.tokens)
        self.split = regex.compile(split)
        self._ranks = ranks
        self._pairs = {tuple(token): rank for token, rank in ranks.items() if len(token) == 2}
        self.by_id = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, bytes] = {}
        lengths = np.zeros(max(self.ids, default=-1) + 1, dtype=np.int64)
        for rank, token in self.by_id.items():
            lengths[rank] = len(token)
        self._lengths = lengths
        self._starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self._bytes = np.frombuffer(b"".join(self.by_id.get(i, b"") for i in range(len(lengths))), dtype=np.uint8)

    def rank(self, piece: bytes) -> int:
        """Rank of a whole token, or -1."""
        at = self.hash.find(piece)
        return self.ids[at] if at >= 0 else -1

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is not itself in the vocabulary."""
        n, rank_of, push = len(piece), self._ranks.get, heapq.heappush
        m = n + 1
        # A part starts at its left byte and ends before end[left]; 0 marks a part merged away.
        end, before = list(range(1, m)), list(range(-1, n - 1))
        # Rank, left and end of a possible merge, packed so that integers sort in that order.
        pairs = self._pairs
        heap = [(rank * m + i) * m + i + 2 for i, pair in enumerate(zip(piece, piece[1:]))
                if (rank := pairs.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rest, stop = divmod(heapq.heappop(heap), m)
            left = rest % m
            right = end[left]
            if not right or right == n or end[right] != stop:
                continue
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (rank := rank_of(piece[left:end[stop]])) is not None:
                    push(heap, (rank * m + left) * m + end[stop])
            left_of = before[left]
            if left_of >= 0 and (rank := rank_of(piece[left_of:stop])) is not None:
                push(heap, (rank * m + left_of) * m + stop)
        out, at = [], 0
        while at < n:
            out.append(rank_of(piece[at:end[at]]))
            at = end[at]
        if None in out:
            raise ValueError("the vocabulary lacks a single byte")
        return out

    def _packed(self, word: str) -> bytes:
        piece = word.encode()
        whole = self.rank(piece)
        packed = np.array([whole] if whole >= 0 else self.merge(piece), dtype="<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, packed = self._known.get, self._packed
        return b"".join([known(word) or packed(word) for word in self.split.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        out = []
        every = np.frombuffer(ids, dtype="<u4")
        for at in range(0, len(every), 1 << 18):
            part = every[at: at + (1 << 18)].astype(np.int64)
            lengths = self._lengths[part]
            ends = np.cumsum(lengths)
            shift = np.repeat(self._starts[part] - ends + lengths, lengths)
            out.append(self._bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(out)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns id, text_key, ids (packed little-endian unsigned 32-bit integers)
    and decoded (bytes). A null or empty text has no ids. Rows are independent,
    so repeated rows repeat their result.
    """
    # The vocabulary is a fixed file, independent of the documents.
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks))

    def run(batches):
        bpe = shared.value
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(ids, pa.binary()),
                     pa.array([bpe.decode(i) for i in ids], pa.binary())], ["id", "text_key", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, text_key long, ids binary, decoded binary")
