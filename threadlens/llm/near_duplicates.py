"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Documents with equal shingle sets form one class, and one of them stands for
it. Each class is posted under its signature coordinates and their values.
Coordinates are read in short runs: two sets above the threshold agree on at
least one whole run, so lists are keyed by run and merging skips every pair
that agrees on none. Inside a list, collisions over the whole signature are
counted, pairs above a match threshold are kept, and the shingle sets decide.

A list gives the links that connect its members, not all its pairs. Long lists
are split into blocks that are compared two by two in separate tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.components import connected_components
from threadlens.llm.hashing import FOLDED_VALUES, PIECE, Runs, mix, texts, word_values
from threadlens.llm.repeats import by_use, keyed
from threadlens.llm.tables import staged

#: Signature coordinates, in runs of RUN. A pair misses all runs once in four million at a similarity of 0.85, in 100,000 at 0.80.
COORDINATES, RUN = 48, 3
#: Collisions that a pair needs from a percentage on. At 0.85, fewer than 28 come twice in a million; at 0.80, fewer than 23 once in six.
MATCHES = {85: 28, 80: 23}
#: Members of a list that one block takes.
BLOCK = 1024

_RNG = np.random.default_rng(48)
_FACTORS = _RNG.integers(1, 2**32, COORDINATES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, COORDINATES, dtype=np.uint32)


def shingle_set(text: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words, or of all its words if fewer."""
    values = word_values(text, FOLDED_VALUES)
    if not len(values):
        return values
    if len(values) < words:
        return Runs(values).at(np.array([0]), np.array([len(values)]))
    step = PIECE // 2
    return np.unique(np.concatenate([Runs(values[at: at + step + words - 1]).every(words)
                                     for at in range(0, len(values) - words + 1, step)]))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash function over a set."""
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(high), 4096):
        np.minimum(least, (np.multiply.outer(high[at: at + 4096], _FACTORS) + _SHIFTS).min(axis=0), out=least)
    return least


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    return tuple(int(mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2))


def _signatures(words: int):
    def run(batches):
        for batch in batches:
            sizes, first, second, signed = [], [], [], []
            for text in texts(batch.column("text")):
                shingles = shingle_set(text, words)
                a, b = _digest(shingles)
                sizes.append(len(shingles))
                first.append(a)
                second.append(b)
                signed.append(signature(shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(signed, pa.binary())],
                ["id", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _sets(words: int):
    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                sets = [shingle_set(text, words) for text in texts(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([_digest(s)[0] for s in sets], pa.int64()),
                     pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "set_a", "signature", "shingles"])

    return run


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    n = len(sets)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    shared = np.bincount(token) > 1
    number = np.cumsum(shared) - 1
    keep = shared[token]
    token, owner = number[token[keep]], owner[keep]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    total, width = int(shared.sum()), max(1, (1 << 22) // n)
    out = np.zeros((n, n), dtype=np.float32)
    for at in range(0, total, width):
        a, b = np.searchsorted(token, [at, at + width])
        member = np.zeros((n, min(width, total - at)), dtype=np.float32)
        member[owner[a:b], token[a:b] - at] = 1
        out += member @ member.T
    return out.astype(np.int64)


def linked(signatures: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set it is connected to through links among the given ones."""
    n = len(sets)
    matches = next(m for least, m in MATCHES.items() if percent >= least)
    close = np.zeros((n, n), dtype=bool)
    for at in range(0, n, 64):
        close[at: at + 64] = (signatures[at: at + 64, None] == signatures[None]).sum(axis=2) >= matches
    np.fill_diagonal(close, False)
    label = np.arange(n)
    some = np.flatnonzero(close.any(axis=1))
    if len(some):
        sizes = np.array([len(sets[i]) for i in some])
        both = intersections([sets[i] for i in some])
        link = close[np.ix_(some, some)] & (100 * both >= percent * (sizes[:, None] + sizes - both))
        np.fill_diagonal(link, True)
        own = np.arange(len(some))
        while True:
            new = np.where(link, own, len(some)).min(axis=1)
            if (new == own).all():
                break
            own = new
        label[some] = some[own]
    return label


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint32)
        label = linked(signatures.reshape(-1, COORDINATES), sets, percent)
        at = np.flatnonzero(label != np.arange(len(label)))
        ids = table.column("id")
        return pa.table({"a": ids.take(pa.array(at)), "b": ids.take(pa.array(label[at]))})

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` % of their union.

    ``percent`` must be 80 or more; below that the match threshold would lose
    links. Words are runs of other than ASCII white space with A-Z as a-z.
    Returns id, n_shingles, component_id (the smallest id reachable over links,
    itself included) and kept (whether that is the document's own id), a row
    for each input row. A null text, or one without words, has an empty set
    and is linked with nothing. Texts under one id share its links. Rows
    without an id are kept, have no component and link nothing.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    rows = keyed(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    signed = staged(rows.select("id", "text").mapInArrow(
        _signatures(words), f"id {kind}, n_shingles long, set_a long, set_b long, signature binary"), "signatures")

    classes = signed.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("class_id"), F.min("signature").alias("signature"))
    classes = staged(classes, "classes")
    runs = F.array(*[F.xxhash64(F.lit(r), F.substring("signature", 4 * RUN * r + 1, 4 * RUN))
                     for r in range(COORDINATES // RUN)])
    posts = classes.select("class_id", "set_a", F.explode(runs).alias("post"))
    lists = posts.groupBy("post").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class_id", "set_a")).alias("x"),
                                      F.bit_xor(F.xxhash64("set_a", "class_id")).alias("y")).where("n > 1")
    # Lists with the same members would repeat the same comparisons.
    lists = lists.groupBy("n", "x", "y").agg(F.min("post").alias("post")).select("post", "n")
    members = staged(posts.join(lists, "post"), "lists")

    # Sets are worked out where the texts are read; few of others come along, and the join below drops those.
    sets = by_use(members.select(F.col("class_id").alias("id")), ["id"])(
        rows.select("id", "text"), True, _sets(words), f"id {kind}, set_a long, signature binary, shingles binary")
    sets = sets.dropDuplicates(["id", "set_a"])
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class_id"), blocks).cast("int")
    placed = members.select(F.col("class_id").alias("id"), "set_a", "post", own.alias("own"),
                            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    placed = placed.select("id", "set_a", "post", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    links = placed.join(sets, ["id", "set_a"]).groupBy("post", "i", "j").applyInArrow(_links(percent), f"a {kind}, b {kind}")

    groups = connected_components(links)
    named = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "class_id").alias("component_id"))
    out = signed.drop("signature").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select("id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
