"""Removal of word passages that an earlier document already holds.

A count-min sketch over the whole corpus, merged from one sketch a partition,
overestimates how often passages occur. Only those estimated to repeat are
then grouped exactly, so none is lost and few others are looked at.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlens.llm.hashing import texts, word_values
from threadlens.llm.repeats import Windows, covered, keyed, map_with_ranges, mask


def remove_repeated_words(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove each word covered by ``window`` words that also start in a document with a smaller id.

    Words are runs of other than ASCII white space. Windows are judged on the
    input, not on what is left. Returns id, text_key, n_words, n_removed and
    kept (the remaining words joined by one space). Null and empty texts have
    no words. Rows with equal ids don't count as earlier than each other; rows
    without an id are kept whole and compared with nothing.
    """
    rows = keyed(docs, id_col, text_col)
    ranges = covered(rows, Windows(window, max(1, window * 3 // 5), word_values), False, "word-windows")

    def cut(batches):
        for batch in batches:
            found, total, removed = batch.column("ranges"), [], []
            kept = []
            for i, text in enumerate(texts(batch.column("text"))):
                words = text.tobytes().split()
                gone = mask(len(words), found[i])
                total.append(len(words))
                removed.append(int(np.count_nonzero(gone)))
                kept.append(b" ".join(compress(words, (~gone).tolist()) if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "text_key", "n_words", "n_removed", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_with_ranges(
        rows, ranges, cut, f"id {kind}, text_key long, n_words long, n_removed long, kept string")
