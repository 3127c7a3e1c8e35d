"""Secrets in text: patterns for the known forms, compression for the others.

Three patterns find assignments of secrets, access keys and long hexadecimal
strings. Other secrets have no form of their own, but stand near words such as
"credential" or "bearer" and repeat nothing: zstandard, primed with the
commonest words of the corpus and given the text around a candidate, needs about
as many more bytes for it as it is long. Names and ordinary words need far fewer.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

from threadlens.llm.tables import text_key

KINDS = ("assign", "access", "hex", "novel")

#: Pattern, the group whose length counts, and its least length.
_BASE = (
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                re.ASCII | re.IGNORECASE), 2, 6),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # A run of fewer digits holds no match, so asking for 24 at once finds the same runs sooner.
    (re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
_SENSITIVE = re.compile(r"(?<![a-z])(?:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|bearer|authori[sz]ation|"
                        r"(?:api|access|private|secret|signing|encryption)[ _-]?key)(?![a-z])", re.ASCII | re.IGNORECASE)
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.~-])[A-Za-z0-9+/_=.~-]{16,}")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
_WORD = re.compile(r"[^\W\d_]{4,20}")

#: Characters after a sensitive word in which a candidate starts, and those around it that may explain it.
NEAR, AROUND = 48, 400
#: A level that looks for matches of three bytes.
LEVEL = 19
#: Different words that a task counts before it hands them on.
COUNTED = 1 << 17


def _count_words(batches):
    def handed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(_WORD.findall(text or ""))
            if len(counts) > COUNTED:
                yield handed_on(counts)
                counts.clear()
    yield handed_on(counts)


def common_words(docs: DataFrame, text_col: str = "text", words: int = 8192) -> bytes:
    """The ``words`` commonest words of all texts, the commonest last, as content that primes the compressor.

    Words are runs of 4 to 20 letters. A secret that many documents repeat
    leaves only its short runs of letters here, which don't explain the rest.
    """
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_words, "word string, n long")
    totals = counted.groupBy("word").agg(F.sum("n").alias("n"))
    most = totals.orderBy(F.col("n").desc(), "word").limit(words).collect()
    return " ".join(row["word"] for row in reversed(most)).encode()


class Novelty:
    """Compressed bytes that a string adds to what is known, as a share of its own."""

    def __init__(self, words: bytes):
        self.words = words

    def of(self, text: str, start: int, end: int) -> float:
        """Known are the common words and the text around the string.

        The surroundings are compressed with and without the string behind
        them. As they are known already, they take only a few bytes, and the
        difference is what the string costs.
        """
        around = (text[max(start - AROUND, 0): start] + "\n" + text[end: end + AROUND]).encode().ljust(32)
        known = ZstdCompressionDict(self.words + around, dict_type=DICT_TYPE_RAWCONTENT)
        compressor = ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
        candidate = text[start:end].encode()
        return (len(compressor.compress(around + candidate)) - len(compressor.compress(around))) / len(candidate)


def spans(text: str, novelty: Novelty, least: float) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Base spans of ``text`` and those added, each as start, position in KINDS, and end."""
    base = [(m.start(), kind, m.end()) for kind, (pattern, group, length) in enumerate(_BASE)
            for m in pattern.finditer(text) if len(m[group]) >= length]
    base.sort()
    found = {}
    for word in _SENSITIVE.finditer(text):
        at = word.end()
        while (m := _CANDIDATE.search(text, at)) and m.start() <= word.end() + NEAR:
            found[m.start()] = at = m.end()
    taken, added = iter([*base, (len(text) + 1, 0, len(text) + 1)]), []
    ahead, reach = next(taken), 0
    for start, end in sorted(found.items()):
        while ahead[0] < end:
            ahead, reach = next(taken), max(reach, ahead[2])
        string = text[start:end]
        mixed = _DIGIT.search(string) and _LETTER.search(string)
        if reach <= start and mixed and novelty.of(text, start, end) >= least:
            added.append((start, KINDS.index("novel"), end))
    return base, added


def find_secrets(docs: DataFrame, words: bytes | None = None, least_novelty: float = 0.6, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Spans of secrets in every whole text.

    Returns id, text_key, base and spans, both sorted lists of start, kind
    (position in KINDS) and end; ``spans`` holds the base spans and those added.
    Offsets count code points. A string is added if it stands shortly behind a
    sensitive word, holds letters and digits, overlaps no base span and has
    ``least_novelty``; ``words`` primes the compressor (default: the commonest
    words of all texts). Null and
    empty texts have no spans. Repeated rows repeat their result.
    """
    words = common_words(docs, text_col) if words is None else words
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        novelty = Novelty(words)
        for batch in batches:
            found = [spans(text or "", novelty, least_novelty) for text in batch.column("text").to_pylist()]
            lists = [[dict(zip(("start", "kind", "end"), s)) for s in some]
                     for some in [b for b, _ in found] + [sorted(b + a) for b, a in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(lists[: len(found)], span),
                 pa.array(lists[len(found):], span)], ["id", "text_key", "base", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    each = "array<struct<start: int, kind: int, end: int>>"
    return rows.mapInArrow(run, f"id {kind}, text_key long, base {each}, spans {each}")


def described(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
