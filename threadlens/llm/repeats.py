"""Finding repeated windows of tokens without listing every window.

Every window of ``length`` tokens picks an anchor: of the short runs inside
it, the one with the smallest hash. Equal windows pick equal anchors at the
same place, so only windows under equal anchors can be equal. Neighbouring
windows mostly share an anchor; together they are a *stretch*, stored as one
row of a few hashes.

1. Repeated anchors: partitions count their anchors in small fixed sketches,
   which are merged. Counts are never too low, so stretches under an anchor
   that is estimated to occur once are dropped and no repeat is lost.
2. Equal stretches: a stretch seen before has all its windows seen before.
3. Single windows, only where different stretches meet under one anchor, as
   around an edit in a copied text. A sketch of their own drops those that
   occur once.

Tables between the steps lie on shared storage. Everything is keyed by hashes
of content, and equal rows are aggregated before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.hashing import PIECE, Runs, texts
from threadlens.llm.tables import staged, text_key

#: Cells of the merged sketches, held as one bit each, in two rows and in stripes: of anchors, single windows, documents.
ANCHOR_CELLS, WINDOW_CELLS, DOCUMENT_CELLS = 1 << 28, 1 << 27, 1 << 24
#: Places in a stripe fit into 16 bits.
STRIPE = 1 << 16
_NO_BITS = np.zeros(STRIPE // 8, dtype=np.uint8)
#: Cells that a task gathers before it hands on what it has.
GATHERED = 1 << 23


@dataclass(frozen=True)
class Windows:
    """What counts as a window: its length, the anchor's length, and the tokens of a text."""

    length: int
    anchor: int
    tokens: Callable[[np.ndarray], np.ndarray]


def _pieces(values: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Cut a token sequence so that every window lies wholly in exactly one piece."""
    step = PIECE // 2
    for at in range(0, max(len(values) - length + 1, 0), step):
        yield at, values[at: at + step + length - 1]


def stretches(values: np.ndarray, windows: Windows) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, windows, anchor hash, content hash) arrays of a piece's stretches."""
    length, k = windows.length, windows.anchor
    span = length - k + 1
    for at, piece in _pieces(values, length):
        runs = Runs(piece)
        grams = runs.every(k)
        least = (grams & np.uint64(~(2 * PIECE - 1) & (2**64 - 1))) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < span:
            least = np.minimum(least[: len(least) - (span - reach)], least[span - reach:])
        anchors = (least & np.uint64(2 * PIECE - 1)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
        last = np.concatenate([first[1:], [len(anchors)]])
        yield first + at, last - first, grams[anchors[first]], runs.at(first, last - 1 + length)


def _cells(hashes: np.ndarray, size: int) -> np.ndarray:
    """The cell of each hash in both rows of a sketch of ``size`` cells."""
    half = np.uint64(size // 2 - 1)
    first, second = hashes & half, ((hashes >> np.uint64(32)) & half) + np.uint64(size // 2)
    return np.concatenate([first.astype(np.uint32), second.astype(np.uint32)])


def sketch(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int,
           repeated: bool = True) -> np.ndarray:
    """Bits of the merged sketch: whether a cell counted any of the rows' hashes, or more than one.

    Each task sends on, per stripe, the cells it saw once and more than once.
    Merging reads them one by one into two bitmaps of fixed size. The result
    has ``size`` bits whatever the input.
    """

    def count(batches):
        held, gathered = [], 0
        for batch in batches:
            for found in hashes(batch):
                held.append(_cells(found, size))
                gathered += len(held[-1])
                if gathered >= GATHERED:
                    yield _by_stripe(held, size)
                    gathered = 0
        if gathered:
            yield _by_stripe(held, size)

    def merge(batches):
        once, more = {}, {}  # a bit a cell: a task may be given every stripe
        for batch in batches:
            for stripe, single, several in zip(*(batch.column(c) for c in ("stripe", "once", "more"))):
                stripe = stripe.as_py()
                a, b = (np.unpackbits(held.get(stripe, _NO_BITS)).view(bool) for held in (once, more))
                new = np.frombuffer(single.as_py(), dtype=np.uint16)
                b[new[a[new]]] = True
                a[new] = True
                new = np.frombuffer(several.as_py(), dtype=np.uint16)
                a[new] = b[new] = True
                once[stripe], more[stripe] = np.packbits(a), np.packbits(b)
        for stripe, bits in (more if repeated else once).items():
            yield pa.RecordBatch.from_arrays([pa.array([stripe], pa.int32()), pa.array([bits.tobytes()])],
                                             ["stripe", "bits"])

    seen = rows.mapInArrow(count, "stripe int, once binary, more binary")
    merged = seen.repartition("stripe").mapInArrow(merge, "stripe int, bits binary")
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():
        bits[row["stripe"] * STRIPE // 8: (row["stripe"] + 1) * STRIPE // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both cells of each hash are set."""
    cells = _cells(hashes, len(bits) * 8)
    seen = (bits[cells >> np.uint32(3)] >> (np.uint8(7) - (cells & np.uint32(7)).astype(np.uint8))) & 1
    return (seen[: len(hashes)] & seen[len(hashes):]).astype(bool)


def _by_stripe(held: list[np.ndarray], size: int) -> pa.RecordBatch:
    """Sort the gathered cells by stripe; ``held`` is emptied, so that they are in memory once."""
    cells = np.concatenate(held)
    held.clear()
    cells.sort()
    new = np.concatenate([[True], cells[1:] != cells[:-1]])
    single = new & np.concatenate([new[1:], [True]])
    stripes, once, more = [], [], []
    bounds = np.searchsorted(cells, np.arange(0, size + 1, STRIPE))
    for stripe, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if a < b:
            part = (cells[a:b] - np.uint32(stripe * STRIPE)).astype(np.uint16)
            stripes.append(stripe)
            once.append(part[single[a:b]].tobytes())
            more.append(part[new[a:b] & ~single[a:b]].tobytes())
    return pa.RecordBatch.from_arrays([pa.array(stripes, pa.int32()), pa.array(once, pa.binary()),
                                       pa.array(more, pa.binary())], ["stripe", "once", "more"])


def _columns(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    """Join (id, key, arrays...) entries into one batch, the first two repeated per array item."""
    counts = [len(r[2]) for r in rows]
    at = np.repeat(np.arange(len(rows)), counts)
    out = [pa.array([r[i] for r in rows], types[i]).take(pa.array(at)) for i in (0, 1)]
    for i in range(2, len(names)):
        out.append(pa.array(np.concatenate([r[i] for r in rows]).view(np.int64), types[i]))
    return pa.RecordBatch.from_arrays(out, names)


def repeated_stretches(docs: DataFrame, windows: Windows) -> DataFrame:
    """Stretches whose anchor may repeat: id, key, start, windows, anchor, content."""

    def anchors(batch):
        for text in texts(batch.column("text")):
            for _, _, anchor, _ in stretches(windows.tokens(text), windows):
                yield anchor

    shared = docs.sparkSession.sparkContext.broadcast(sketch(docs.select("text"), anchors, ANCHOR_CELLS))
    id_type = docs.schema["id"].dataType

    def find(batches):
        bits = shared.value
        for batch in batches:
            kind, held, size = batch.schema.field("id").type, [], 0
            names, types = ["id", "text_key", "start", "windows", "anchor", "content"], [kind] + [pa.int64()] * 5
            ids, keys = batch.column("id").to_pylist(), batch.column("text_key").to_pylist()
            for id_, key, text in zip(ids, keys, texts(batch.column("text"))):
                for start, count, anchor, content in stretches(windows.tokens(text), windows):
                    keep = np.flatnonzero(_marked(bits, anchor))
                    if len(keep):
                        held.append((id_, key, start[keep], count[keep], anchor[keep], content[keep]))
                        size += len(keep)
                if size >= 1 << 16:
                    yield _columns(held, names, types)
                    held, size = [], 0
            if held:
                yield _columns(held, names, types)

    return docs.mapInArrow(find, f"id {id_type.simpleString()}, text_key long, start long, windows long, "
                                 "anchor long, content long")


def covered(docs: DataFrame, windows: Windows, same_document: bool, label: str) -> DataFrame:
    """Token ranges covered by windows that also start earlier, one row per document that has any.

    ``docs`` has id, text_key and text. Earlier means a smaller id or, with
    ``same_document``, also a smaller start in the same document. Rows without
    an id take no part. Returns id, text_key and ranges (start, end), which
    neither touch nor overlap.
    """
    docs = docs.where(F.col("id").isNotNull())
    found = staged(repeated_stretches(docs, windows), label)
    place = F.struct("id", "start") if same_document else F.struct("id")
    earlier = F.col("first") < place

    first = found.groupBy("content").agg(
        F.min(F.struct("id", "start", "text_key", "windows", "anchor")).alias("holder"), F.count(F.lit(1)).alias("n"))
    first = staged(first, label)
    first_place = F.struct(*[F.col(f"holder.{c}").alias(c) for c in (("id", "start") if same_document else ("id",))])
    again = first.where("n > 1").select("content", first_place.alias("first"))
    whole = found.join(again, "content").where(earlier)
    whole = whole.select("id", "text_key", "start", (F.col("start") + F.col("windows") - 1 + windows.length).alias("end"))

    # Where stretches differ under one anchor, the first holder of each shows its windows one by one.
    holders = _repeated_only(first.select("holder.*", *([] if same_document else ["content", "n"])), "anchor")
    mixed = holders.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    holders = holders.join(mixed, "anchor")
    open_ = holders.select("id", "text_key", "start", "windows")
    if not same_document:
        # Further copies in the holder's own document are not earlier than each other, so they show theirs too.
        own = holders.where("n > 1").select("content", F.col("id").alias("_id"))
        copies = found.join(own, "content").where(F.col("id") == F.col("_id"))
        open_ = open_.unionByName(copies.select(open_.columns)).distinct()
    open_ = open_.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("open"))
    open_ = staged(open_, label)
    single = by_use(open_, ["id", "text_key"])(docs, True).join(open_, ["id", "text_key"]).select("id", "text_key", "text", "open")
    single = staged(single.mapInArrow(
        _single_windows(windows), f"id {docs.schema['id'].dataType.simpleString()}, text_key long, start long, "
                                  "content long"), label)
    single = _repeated_only(single, "content")
    seen = single.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    seen = seen.where(F.col("first") < F.col("last")).drop("last")
    one = single.join(seen, "content").where(earlier)
    one = one.select("id", "text_key", "start", (F.col("start") + windows.length).alias("end"))

    ranges = whole.unionByName(one).groupBy("id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges"))
    return ranges.mapInArrow(_joined_ranges, f"id {docs.schema['id'].dataType.simpleString()}, text_key long, "
                                             "ranges array<struct<start: long, end: long>>")


def _joined_ranges(batches):
    """Put ranges that touch or overlap together."""
    for batch in batches:
        starts, ends, offsets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
        for item in batch.column("ranges"):
            start, end = (item.values.field(c).to_numpy() for c in ("start", "end"))
            order = np.argsort(start)
            start, reach = start[order], np.maximum.accumulate(end[order])
            gaps = np.flatnonzero(start[1:] > reach[:-1])
            starts.append(start[np.concatenate([[0], gaps + 1])])
            ends.append(reach[np.concatenate([gaps, [len(reach) - 1]])])
            offsets.append(offsets[-1] + len(starts[-1]))
        pairs = pa.StructArray.from_arrays([np.concatenate(starts), np.concatenate(ends)], ["start", "end"])
        ranges = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), ranges],
                                         ["id", "text_key", "ranges"])


def by_use(used: DataFrame, keys: list[str]) -> Callable[..., DataFrame]:
    """A function that maps only documents that may be among ``used``, or only those that surely are not.

    A sketch of the used ones' ``keys`` tells, so that the text of the others
    need not be shuffled to join the two. Choosing and mapping share a Python
    worker, as each further one of a task holds its own batches in memory.
    """

    def hashes(batch):
        yield batch.column("_document").to_numpy().view(np.uint64)

    document = F.xxhash64(*keys).alias("_document")
    shared = used.sparkSession.sparkContext.broadcast(
        sketch(used.select(document), hashes, DOCUMENT_CELLS, repeated=False))

    def mapped(docs: DataFrame, wanted: bool, run: Callable = iter, schema=None) -> DataFrame:
        columns = docs.columns

        def chosen(batches):
            for batch in batches:
                keep = _marked(shared.value, next(hashes(batch))) == wanted
                yield batch.filter(pa.array(keep)).select(columns)

        return docs.select("*", document).mapInArrow(lambda batches: run(chosen(batches)), schema or docs.schema)

    return mapped


def _repeated_only(rows: DataFrame, column: str) -> DataFrame:
    """Leave out rows whose hash in ``column`` a sketch counted once, before anything is shuffled."""

    def hashes(batch):
        yield batch.column(column).to_numpy().view(np.uint64)

    bits = sketch(rows.select(column), hashes, WINDOW_CELLS)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_marked(shared.value, next(hashes(batch)))))

    return rows.mapInArrow(keep, rows.schema)


def _single_windows(windows: Windows):
    def run(batches):
        for batch in batches:
            names, types = ["id", "text_key", "start", "content"], [batch.schema.field("id").type] + [pa.int64()] * 3
            held, size = [], 0
            ids, keys = batch.column("id").to_pylist(), batch.column("text_key").to_pylist()
            for i, text in enumerate(texts(batch.column("text"))):
                ranges = batch.column("open")[i].values
                starts, counts = (ranges.field(c).to_numpy() for c in ("start", "windows"))
                wanted = np.zeros(len(text) + 1, dtype=np.int32)
                np.add.at(wanted, starts, 1)
                np.add.at(wanted, starts + counts, -1)
                chosen = np.cumsum(wanted) > 0
                for at, piece in _pieces(windows.tokens(text), windows.length):
                    here = np.flatnonzero(chosen[at: at + len(piece) - windows.length + 1])
                    if len(here):
                        held.append((ids[i], keys[i], here + at, Runs(piece).at(here, here + windows.length)))
                        size += len(here)
                if size >= 1 << 16:
                    yield _columns(held, names, types)
                    held, size = [], 0
            if held:
                yield _columns(held, names, types)

    return run


def mask(size: int, ranges) -> np.ndarray:
    """True for each of ``size`` tokens inside any of an Arrow list item's (start, end) ranges."""
    turns = np.zeros(size + 1, dtype=np.int32)
    if ranges.is_valid and len(ranges.values):
        np.add.at(turns, ranges.values.field("start").to_numpy(), 1)
        np.add.at(turns, ranges.values.field("end").to_numpy(), -1)
    return np.cumsum(turns[:-1]) > 0


def map_with_ranges(docs: DataFrame, ranges: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Map every document with its ranges, or null: id, text_key, text, ranges."""
    ranges = staged(ranges, "ranges")
    mapped = by_use(ranges, ["id", "text_key"])
    joined = mapped(docs, True).join(ranges, ["id", "text_key"], "left").select("id", "text_key", "text", "ranges")

    def without(batches):
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return run(batch.append_column("ranges", pa.nulls(batch.num_rows, spans)) for batch in batches)

    return joined.mapInArrow(run, schema).unionByName(mapped(docs, False, without, schema))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns that the steps work on, whatever else the table holds."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), text.alias("text"))
