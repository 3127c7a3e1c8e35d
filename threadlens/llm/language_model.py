"""Fluency scores from a word-pair language model with stupid backoff.

The corpus is its own training text. A pair seen at least ``min_count`` times
scores its share among the occurrences of its first word. Any other word
scores its share among all words, times a fixed penalty.

Documents are dealt into blocks of even size. A block lists its distinct words
and pairs with their counts, cut by ranges of their hash. Each range adds up
its counts over all blocks and hands every block the totals of what it listed;
the block joins them to the words and pairs of its documents and sums the
scores. A frequent word or pair is one entry a block, however often it occurs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.hashing import mix, texts, word_values
from threadlens.llm.repeats import keyed

#: Bytes of text that a block holds, on average.
BLOCK_BYTES = 1 << 24
#: Entries that stand for the start of a document and for all words.
START, ALL = np.uint64(1), np.uint64(2)


def _block_entries(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a block's texts, the hash of each one's predecessor, and words per text."""
    found = [word_values(text) for text in texts(column)]
    sizes = np.array([len(words) for words in found], dtype=np.int64)
    words = np.concatenate([np.zeros(0, dtype=np.uint64), *found])
    before = np.concatenate([[START], words[:-1]])[: len(words)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    return words, before, sizes


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(before) * np.uint64(3) + words)


def _list_entries(blocks: int):
    edges = np.array([(i << 64) // blocks for i in range(1, blocks)], dtype=np.uint64)

    def run(table: pa.Table) -> pa.Table:
        words, before, sizes = _block_entries(table.column("text"))
        entries, counts = np.unique(np.concatenate([[START, ALL], words, _pairs(before, words)]), return_counts=True)
        counts[np.searchsorted(entries, [START, ALL])] = np.count_nonzero(sizes), len(words)
        cuts = [0, *np.searchsorted(entries, edges).tolist(), len(entries)]
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table({
            "block": pa.array([table.column("block")[0].as_py()] * len(parts), pa.int64()),
            "part": pa.array([i for i, _, _ in parts], pa.int64()),
            "entries": pa.array([entries[a:b].tobytes() for _, a, b in parts], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary())})

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Logarithms of the total counts, in the order in which each block listed its entries."""
    entries = [np.frombuffer(e, dtype=np.uint64) for e in table.column("entries").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, dtype=np.uint32) for c in table.column("counts").to_pylist()])
    _, place = np.unique(np.concatenate(entries), return_inverse=True)
    totals = np.log(np.maximum(np.bincount(place, weights=counts), 1))[place].astype(np.float32)
    ends = np.cumsum([len(e) for e in entries])[:-1]
    return pa.table({"block": table.column("block"), "part": table.column("part"),
                     "totals": pa.array([t.tobytes() for t in np.split(totals, ends)], pa.binary())})


def _score(penalty: float, min_count: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words, before, sizes = _block_entries(docs.column("text"))
        _, place = np.unique(np.concatenate([[START, ALL], words, _pairs(before, words)]), return_inverse=True)
        totals = np.frombuffer(b"".join(answers.sort_by("part").column("totals").to_pylist()), dtype=np.float32)
        totals = totals[place]
        start, every = totals[:2].astype(np.float64)
        alone, together = np.split(totals[2:].astype(np.float64), 2)
        first = np.where(before == START, start, np.roll(alone, 1))
        backed_off = math.log(penalty) + alone - every
        score = np.where(together > math.log(min_count - 0.5), together - first, backed_off)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        sums = np.bincount(owner, weights=score, minlength=len(sizes))
        return pa.table({"id": docs.column("id"), "text_key": docs.column("text_key"), "n_words": pa.array(sizes),
                         "log_score": pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)})

    return run


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", penalty: float = 0.4,
                    min_count: int = 2) -> DataFrame:
    """Mean log score of the words of every whole text.

    Words are runs of other than ASCII white space; the first one follows a
    start mark. Returns id, text_key, n_words and log_score (null without
    words), a row for each input row. All counts cover all rows, so repeated
    rows count each time and repeat their result.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1")
    rows = keyed(docs, id_col, text_col)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    # Dealt by position: copies of one row, however many, spread over all blocks.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    listed = dealt.groupBy("block").applyInArrow(
        _list_entries(blocks), "block long, part long, entries binary, counts binary")
    answers = listed.groupBy("part").applyInArrow(_add_up, "block long, part long, totals binary")
    kind = rows.schema["id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(penalty, min_count), f"id {kind}, text_key long, n_words long, log_score double")
