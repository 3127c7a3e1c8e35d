"""Aligns the tokens of two tokenizers and counts which tokens share bytes.

Both tokenizers cut a text into tokens; where both end a token at the same byte,
a group closes. A stretch of text gives a ``Fragment``: the tokens before its
first common end (open prefix), closed groups, and the tokens after the last
common end (open suffix). Joining two fragments closes the group between them,
and joining is associative, so a very long text is cut into byte ranges that
different tasks tokenise and a tree of joins puts together.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from zstandard import ZstdCompressor, ZstdDecompressor

from threadlens.llm.byte_bpe import SPLIT
from threadlens.llm.tables import staged, text_key

#: Characters of a text that one task tokenises, fragments that one step of the tree joins, and the longest word cut.
RANGE, FAN_IN, LONG_WORD = 1 << 16, 64, 512
#: Bytes of text that a block of documents holds, unless a single one is longer.
BLOCK = 1 << 20

#: A single space between two other characters: a token of either vocabulary starts here and none crosses it.
_CUT = re.compile(r"(?<=\S) (?=\S)")

_PARTS = ["a", "b", "closes_a", "closes_b"]


@dataclass
class Fragment:
    """Tokens of a stretch of text, and for each whether a group closes behind it."""

    a: np.ndarray
    b: np.ndarray
    closes_a: np.ndarray
    closes_b: np.ndarray
    exact: bool = True

    def __add__(self, other: Fragment) -> Fragment:
        """This stretch followed by ``other``: its open suffix and the other's open prefix become one group."""
        joined = [np.concatenate([getattr(self, part), getattr(other, part)]) for part in _PARTS]
        return Fragment(*joined, self.exact and other.exact)


class TokenizerPair:
    """A byte-level BPE (A) and a vocabulary of pieces (B); both read a text with a space before it.

    Holds the contents of their files, so that it can be broadcast. A worker
    builds the tokenizers when it first needs them.
    """

    def __init__(self, byte_level_path: str, pieces_path: str):
        with open(byte_level_path, encoding="utf-8") as file:
            self.byte_level = file.read()
        with open(pieces_path, "rb") as file:
            self.pieces = file.read()
        self._built = self._names = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_built": None, "_names": None}

    def _tokenizers(self):
        """Both tokenizers, the bytes of their tokens, the numbers of those bytes, and a type that holds every id."""
        if self._built is None:
            # Printable bytes stand for themselves in the vocabulary, the others for code points from 256 on.
            plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
            others = sorted(set(range(256)) - set(plain))
            byte_of = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
            model = json.loads(self.byte_level)["model"]
            special = {token["content"] for token in json.loads(self.byte_level)["added_tokens"]}
            ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
            merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
            if merged != sorted(merged):
                raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
            a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            b = SentencePieceProcessor(model_proto=self.pieces)
            a_bytes = [b""] * (max(ranks.values()) + 1)
            for token, i in ranks.items():
                a_bytes[i] = token
            b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                       b.id_to_piece(i).replace("\u2581", " ").encode() for i in range(b.get_piece_size())]
            lengths = tuple(np.array([*map(len, tokens)], dtype=np.int64) for tokens in (a_bytes, b_bytes))
            kind = np.dtype("<u2" if max(map(len, lengths)) <= 1 << 16 else "<u4")
            self._built = a, b, a_bytes, b_bytes, lengths, kind
        return self._built

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of bytes of each token of A and of B."""
        return self._tokenizers()[4]

    def kind(self) -> np.dtype:
        """The type of packed ids."""
        return self._tokenizers()[5]

    def names(self) -> pa.Array:
        """Every id as text with each mark that may follow it: A's before ``,`` and ``|``, B's before ``,``, ``;`` and nothing."""
        if self._names is None:
            sizes = map(len, self.lengths())
            self._names = pa.array((f"{i}{mark}" for size, marks in zip(sizes, (",|", (",", ";", ""))) for mark in marks
                                    for i in range(size)), pa.large_string())
        return self._names

    def encode(self, texts: list[str]) -> tuple[Fragment, list[tuple[int, int]]]:
        """One fragment of all texts, and the tokens of A and of B in each; none unless their bytes give the text."""
        a, b, a_bytes, b_bytes, lengths, kind = self._tokenizers()
        ids, counts = ([], []), []
        for text, b_ids in zip(texts, b.encode(texts, num_threads=1)):
            a_ids = a.encode_ordinary(" " + text)
            exact = b" " + text.encode() == b"".join([b_bytes[i] for i in b_ids])
            if exact and text:
                ids[0].extend(a_ids)
                ids[1].extend(b_ids)
            counts.append((len(a_ids), len(b_ids)) if exact and text else (0, 0))
        packed = [np.array(x, kind) for x in ids]
        ends = [np.cumsum(length[x]) for length, x in zip(lengths, packed)]
        closes = [np.isin(x, y, assume_unique=True).astype(np.uint8) for x, y in (ends, ends[::-1])]
        return Fragment(*packed, *closes), counts

    def fragment(self, text: str, start: int, stop: int) -> Fragment:
        """The tokens of a space and ``text`` that end after byte ``start`` and at most at byte ``stop``."""
        whole, counts = self.encode([text])
        edges = [np.searchsorted(np.cumsum(length[ids]), [start, stop], "right")
                 for length, ids in zip(self.lengths(), (whole.a, whole.b))]
        parts = [getattr(whole, part)[slice(*edges[i % 2])] for i, part in enumerate(_PARTS)]
        return Fragment(*parts, exact=counts[0] != (0, 0))


def default_tokenizers() -> TokenizerPair:
    folder = os.environ["TOKENIZER_DIR"]
    return TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def _word_start(text: str, at: int, least: int) -> int:
    """Where the word that holds position ``at`` starts; ``least`` is the start of some word."""
    while (at := text.rfind(" ", least + 1, at + 1)) >= 0:
        if at + 1 < len(text) and _CUT.match(text, at):
            return at
        at -= 1
    return least


def ranges(text: str, size: int = RANGE):
    """Cut a space and ``text`` into ranges of about ``size`` characters, at any byte.

    Yields the words that a range touches, and from which to which of their
    bytes it reaches. Only a very long word is not cut, but left to one range.
    """
    text = " " + text
    start = left = 0
    while start < len(text):
        stop = min(start + size, len(text))
        cut = _CUT.search(text, stop)
        right = cut.start() if cut else len(text)
        word = _word_start(text, stop, left) if stop < len(text) else right
        if right - word > LONG_WORD:
            stop = word = right
        before = len(text[left:start].encode())
        yield text[left + 1: right], before, before + len(text[start:stop].encode())
        start, left = stop, word


_TOKENS = ", ".join(f"{part} binary" for part in _PARTS)


def _block(keys: pa.RecordBatch | pa.Table, fragment: Fragment, counts: list[tuple[int, int]], number: int) -> pa.RecordBatch:
    """Some documents as one row: their keys, their numbers of tokens, and all tokens compressed."""
    packed = ZstdCompressor().compress(b"".join([getattr(fragment, part).tobytes() for part in _PARTS]))
    row = {"ids": pa.array([keys.column("id").to_pylist()], pa.list_(keys.schema.field("id").type)),
           "text_keys": pa.array([keys.column("text_key").to_pylist()]), "n_a": pa.array([[n for n, _ in counts]], pa.list_(pa.int64())),
           "n_b": pa.array([[n for _, n in counts]], pa.list_(pa.int64())), "tokens": pa.array([packed], pa.binary()),
           "block": pa.array([number], pa.int64())}
    return pa.RecordBatch.from_pydict(row)


def _encode(shared):
    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            # Rows without a text fill a block as well, and what follows the last row closes it.
            sizes = pc.add(pc.fill_null(pc.binary_length(batch.column("text")), 0), 1)
            start = filled = 0
            for at, size in enumerate([*sizes.to_pylist(), BLOCK]):
                if at > start and filled + size > BLOCK:
                    some = batch.slice(start, at - start)
                    yield _block(some, *shared.value.encode([t or "" for t in some.column("text").to_pylist()]), number)
                    start, filled, number = at, 0, number + 1
                filled += size

    return run


def _cut(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            keys = batch.slice(i, 1).select(["id", "text_key", "row"])
            for part, (words, start, stop) in enumerate(ranges(batch.column("text")[i].as_py())):
                at = [pa.array([part], pa.int64()), pa.array([words]), pa.array([start], pa.int64()), pa.array([stop], pa.int64())]
                yield pa.RecordBatch.from_arrays(keys.columns + at, [*keys.schema.names, "part", "text", "start", "stop"])


def _packed(fragment: Fragment) -> dict[str, pa.Array]:
    return {part: pa.array([getattr(fragment, part).tobytes()], pa.binary()) for part in _PARTS} | {
        "exact": pa.array([fragment.exact])}


def _fragments(shared):
    def run(batches):
        for batch in batches:
            for i, at in enumerate(batch.select(["text", "start", "stop"]).to_pylist()):
                keys = batch.slice(i, 1).select(["id", "text_key", "row", "part"])
                found = _packed(shared.value.fragment(**at))
                yield pa.RecordBatch.from_arrays(keys.columns + [*found.values()], [*keys.schema.names, *found])

    return run


def _unpacked(tokenizers: TokenizerPair, row: dict) -> Fragment:
    kinds = [tokenizers.kind()] * 2 + [np.dtype(np.uint8)] * 2
    return Fragment(*[np.frombuffer(row[part], kind) for part, kind in zip(_PARTS, kinds)], row.get("exact", True))


def _joined(tokenizers: TokenizerPair, table: pa.Table) -> Fragment:
    """All fragments of a table as one, in the order of their parts."""
    parts = [_unpacked(tokenizers, row) for row in table.sort_by("part").select([*_PARTS, "exact"]).to_pylist()]
    while len(parts) > 1:
        parts = [sum(parts[i + 1: i + 2], parts[i]) for i in range(0, len(parts), 2)]
    return parts[0]


def _join(shared):
    def run(table: pa.Table) -> pa.Table:
        keys = table.slice(0, 1).select(["id", "text_key", "row", "above"]).rename_columns(["id", "text_key", "row", "part"])
        return pa.table({**dict(zip(keys.column_names, keys.columns)), **_packed(_joined(shared.value, table))})

    return run


def _whole(shared):
    """The last join of a text, as a block of its own; without tokens if any of its fragments is not exact."""
    def run(table: pa.Table) -> pa.Table:
        found = _joined(shared.value, table)
        if not found.exact:
            found = _unpacked(shared.value, dict.fromkeys(_PARTS, b""))
        # Blocks of short texts have numbers from 0 on.
        number = -1 - table.column("row")[0].as_py()
        return pa.Table.from_batches([_block(table.slice(0, 1), found, [(len(found.a), len(found.b))], number)])

    return run


class _Block:
    """All tokens of a block of documents, with the links between them."""

    def __init__(self, row: dict, tokenizers: TokenizerPair):
        lengths, kind = tokenizers.lengths(), tokenizers.kind()
        #: Tokens of A and of B up to the end of each document.
        self.upto = [np.cumsum([0, *row[c]]) for c in ("n_a", "n_b")]
        n_a, n_b = (int(upto[-1]) for upto in self.upto)
        raw = ZstdDecompressor().decompress(row["tokens"]) if n_a else b""
        ids = np.frombuffer(raw, kind, n_a + n_b).astype(np.int64)
        marks = np.frombuffer(raw, np.uint8, n_a + n_b, offset=ids.size * kind.itemsize)
        self.a, self.b, self.closes = ids[:n_a], ids[n_a:], (marks[:n_a], marks[n_a:])
        ends = [np.cumsum(length[tokens]) for length, tokens in zip(lengths, (self.a, self.b))]
        # Between two neighbouring ends of either kind lies the overlap of one pair of tokens.
        links = np.union1d(*ends)
        self.pair = self.a[np.searchsorted(ends[0], links)] * len(lengths[1]) + self.b[np.searchsorted(ends[1], links)]
        self.links = np.searchsorted(links, np.concatenate([[0], ends[0]])[self.upto[0]], "right")

    @staticmethod
    def _sums(values: np.ndarray, upto: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[upto])

    def numbers(self, counts: np.ndarray, best: np.ndarray) -> dict[str, np.ndarray]:
        """Sums over each document; ``counts`` and ``best`` belong to the links."""
        return {"n_a": np.diff(self.upto[0]), "n_b": np.diff(self.upto[1]),
                "n_groups": self._sums(self.closes[0], self.upto[0]), "n_links": np.diff(self.links),
                "n_best": self._sums(best, self.links), "count_sum": self._sums(counts, self.links)}

    def groups(self, tokenizers: TokenizerPair) -> pa.Array:
        """Each document's groups as text."""
        sizes, names = [len(x) for x in tokenizers.lengths()], tokenizers.names()
        before = [np.concatenate([[0], np.cumsum(c)[:-1]]).astype(np.int64)[: len(c)] for c in self.closes]
        ends = [np.flatnonzero(c) + 1 for c in self.closes]
        # An A token stands behind the B tokens of earlier groups, a B token also behind its own group's A tokens.
        order = np.empty(len(self.a) + len(self.b), np.int64)
        mark_a, mark_b = (c.astype(np.int64) for c in self.closes)
        mark_b[self.upto[1][1:][np.diff(self.upto[1]) > 0] - 1] = 2
        order[np.arange(len(self.a)) + np.concatenate([[0], ends[1]])[before[0]]] = self.a + mark_a * sizes[0]
        order[np.arange(len(self.b)) + (ends[0][before[1]] if len(self.b) else 0)] = 2 * sizes[0] + self.b + mark_b * sizes[1]
        texts = pa.LargeListArray.from_arrays(self.upto[0] + self.upto[1], names.take(pa.array(order)))
        return pc.binary_join(texts, pa.scalar("", names.type))


def _pairs(shared):
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                pairs, n = np.unique(_Block(row, shared.value).pair, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), row["block"], np.int64)), pa.array(pairs),
                                                  pa.array(n.astype(np.int64))], ["block", "pair", "n"])

    return run


def _results(shared):
    def run(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        row, counts = blocks.to_pylist()[0], counts.sort_by("pair")
        block = _Block(row, shared.value)
        at = np.searchsorted(counts.column("pair").to_numpy(), block.pair)
        n, best = (counts.column(c).to_numpy()[at] for c in ("n", "best"))
        return pa.table({"id": pa.array(row["ids"], blocks.schema.field("ids").type.value_type), "text_key": row["text_keys"],
                         **{k: pa.array(v.astype(np.int64)) for k, v in block.numbers(n, best).items()},
                         "groups": block.groups(shared.value).cast(pa.string())})

    return run


def tokenise(docs: DataFrame, tokenizers: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text by both tokenizers, and where their groups close.

    Returns blocks of documents: lists of ids, text_keys and numbers of tokens
    n_a and n_b, tokens (their ids, and for each a byte that is 1 if a group
    closes behind it, compressed) and the block's number. Null
    and empty texts have no tokens, nor have texts that the pieces would not
    give back byte for byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)  # two vocabulary files
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > RANGE, F.lit(False))
    result = (f"ids array<{kind}>, text_keys array<long>, n_a array<long>, n_b array<long>, tokens binary, "
              "block long")
    tokens = rows.where(~is_long).mapInArrow(_encode(shared), result)

    keys = f"id {kind}, text_key long, row long, part long"
    pieces = staged(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _cut, f"{keys}, text string, start long, stop long"), "text-ranges")
    last = pieces.agg(F.max("part")).first()[0]
    if last is not None:
        schema = f"{keys}, {_TOKENS}, exact boolean"
        joined = pieces.repartition("row", "part").mapInArrow(_fragments(shared), schema)
        while last >= FAN_IN:
            last //= FAN_IN
            above = joined.withColumn("above", F.expr(f"part div {FAN_IN}"))
            joined = above.groupBy("row", "above").applyInArrow(_join(shared), schema)
        # The last join also makes the block: a further function would take a Python worker of its own for each core.
        tokens = tokens.unionByName(joined.groupBy("row").applyInArrow(_whole(shared), result))
    return staged(tokens, "tokens")


def align(docs: DataFrame, tokenizers: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links between the tokens of two tokenizers, for every whole text.

    A link is a pair of tokens that share bytes; its count is the number of
    links of the whole corpus between the same two ids. Returns id, text_key,
    n_a, n_b, n_groups, n_links, n_best (links whose count is the highest of
    their B id, ties included), count_sum (over all links) and groups, such as
    ``a1,a2|b1;a3|b2,b3``. Texts without tokens (see ``tokenise``) get zeros and
    no groups. Repeated rows repeat their result, and their links count each time.

    Counts go back to blocks of documents, each block asking once for a pair,
    so no task needs the counts of the whole corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    tokens = tokenise(docs, tokenizers, id_col, text_col)
    asked = staged(tokens.mapInArrow(_pairs(shared), "block long, pair long, n long").groupBy("block", "pair").agg(
        F.sum("n").alias("n")), "token-pairs")
    counts = asked.groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("b", F.col("pair") % len(tokenizers.lengths()[1]))
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    answers = asked.select("block", "pair").join(counts, "pair")
    kind = docs.schema[id_col].dataType.simpleString()
    return tokens.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _results(shared), f"id {kind}, text_key long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                          "count_sum long, groups string")
