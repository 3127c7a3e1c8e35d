"""Removal of byte strings that already occur earlier in the corpus.

No suffix is sorted. Strings are grouped by hashes of their content: a merged
sketch first drops those whose anchor, a short run that their content picks,
occurs once. Whole stretches of neighbouring strings are then compared by one
hash each, and single strings only where different stretches share an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlens.llm.hashing import BYTE_VALUES, texts
from threadlens.llm.repeats import Windows, covered, keyed, map_with_ranges, mask


def byte_values(text: np.ndarray) -> np.ndarray:
    return BYTE_VALUES.take(text)


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document. Strings are judged on the input and never cross documents.
    Returns id, text_key, n_bytes, n_removed, removed (start and end of each
    maximal removed run) and kept (bytes, as a cut may split a character).
    Null and empty texts have no bytes. Of rows with equal id and text, each
    is judged as that one document; rows without an id are kept whole.
    """
    rows = keyed(docs, id_col, text_col)
    ranges = covered(rows, Windows(length, max(1, length * 2 // 3), byte_values), True, "byte-windows")

    def cut(batches):
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found, total, removed, runs, kept = batch.column("ranges"), [], [], [], []
            for i, text in enumerate(texts(batch.column("text"))):
                gone = mask(len(text), found[i])
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                total.append(len(text))
                removed.append(int(np.count_nonzero(gone)))
                runs.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append((text[~gone] if removed[-1] else text).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, spans), pa.array(kept, pa.binary())],
                ["id", "text_key", "n_bytes", "n_removed", "removed", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_with_ranges(
        rows, ranges, cut, f"id {kind}, text_key long, n_bytes long, n_removed long, "
             "removed array<struct<start: long, end: long>>, kept binary")
