"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One linear classifier per bit predicts
it from hashed character n-grams, and decoding picks the codeword with the
smallest loss, each bit weighted by how reliable it was on the sample. With
codewords several bits apart, one wrong bit does not change the answer.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from threadlens.llm.hashing import texts
from threadlens.llm.tables import text_key

#: The answer for texts without a single letter.
UNDETERMINED = "und"
#: Hash buckets for the n-grams of a text.
FEATURES = 1 << 13

#: A feature that a text has, as it is sent to be learned from; most texts have few of them.
_FEATURE = np.dtype([("at", "<u2"), ("value", "<f4")])

#: Bytes as features see them: A-Z as a-z, other ASCII but letters as a space.
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def features(text: np.ndarray) -> np.ndarray:
    """Square-root frequencies of a text's byte pairs and triples, with unit length."""
    counts = np.zeros(FEATURES)
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    for at in range(0, len(text), 1 << 20):
        b = _FOLD.take(text[at: at + (1 << 20) + 2])
        pairs = b[:-1] * np.uint32(257) + b[1:] + np.uint32(1 << 24)
        triples = pairs[:-1] * np.uint32(263) + b[2:]
        for grams in (pairs, triples):
            counts += np.bincount((grams * np.uint32(2654435761)) >> shift, minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total) if total else counts


def codewords(languages: int) -> np.ndarray:
    """A row of +1/-1 bits per language.

    Up to five languages get every way to split them in two; more get random
    splits, the best of many draws by the distance of the closest two rows.
    """
    if languages <= 5:
        bits = [[1 if i == 0 or (split >> (i - 1)) & 1 else -1 for i in range(languages)]
                for split in range(2 ** (languages - 1) - 1)]
        return np.array(bits, dtype=np.float64).reshape(-1, languages).T
    rng = np.random.default_rng(7)
    width = max(15, int(np.ceil(10 * np.log2(languages))))
    draws = (rng.choice([-1.0, 1.0], size=(languages, width)) for _ in range(200))
    return max(draws, key=lambda c: min(int((c[i] != c[j]).sum()) for i, j in combinations(range(languages), 2)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    bit_weights: np.ndarray

    def losses(self, x: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of every codeword, one row per text."""
        margins = x @ self.weights + self.bias
        agree = np.logaddexp(0, -margins) * self.bit_weights
        against = np.logaddexp(0, margins) * self.bit_weights
        return agree @ (self.codes > 0).T.astype(float) + against @ (self.codes < 0).T.astype(float)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest codeword, its share of the probability, and the lead over the next."""
        loss = self.losses(x)
        p = np.exp(loss.min(axis=1, keepdims=True) - loss)
        p /= p.sum(axis=1, keepdims=True)
        ranked = np.sort(p, axis=1)
        lead = ranked[:, -1] - ranked[:, -2] if p.shape[1] > 1 else np.ones(len(p))
        return loss.argmin(axis=1), ranked[:, -1], lead


def fit(x: np.ndarray, labels: list[str], steps: int = 300, rate: float = 20.0, decay: float = 1e-5) -> LanguageModel:
    """Fit one logistic classifier per code bit by accelerated gradient descent."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    target = codes[[languages.index(label) for label in labels]].astype(x.dtype)
    w, b = np.zeros((x.shape[1], target.shape[1]), x.dtype), np.zeros(target.shape[1], x.dtype)
    last_w, last_b = w, b
    for step in range(steps if target.size else 0):
        push = step / (step + 3)
        look_w, look_b = w + push * (w - last_w), b + push * (b - last_b)
        pull = -target / (1 + np.exp(np.clip(target * (x @ look_w + look_b), -50, 50))) / len(x)
        last_w, last_b = w, b
        w = look_w - rate * (x.T @ pull + decay * look_w)
        b = look_b - pull.sum(axis=0)
    right = ((x @ w + b) * target > 0).mean(axis=0) if target.size else np.ones(0)
    return LanguageModel(languages, codes, w, b, np.maximum(2 * right - 1, 0.01))


def learn(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = 400) -> LanguageModel:
    """Fit on at most ``texts_per_language`` labelled texts a language where ``usable`` holds.

    The sample takes the smallest id digests, so it doesn't depend on how the
    table is stored. Only ids are ranked; texts are read for the chosen rows.
    """
    known = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    ids = known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")).distinct()
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id"))
    # Bounded by languages x texts_per_language.
    chosen = F.broadcast(ids.withColumn("_rank", rank).where(F.col("_rank") <= texts_per_language))
    picked = known.select(F.col(id_col).alias("_key"), F.col(lang_col).alias("_label"), F.col(text_col).alias("_text"))
    picked = picked.join(chosen, (F.col("_key") == F.col("_id")) & (F.col("_label") == F.col("_lang")), "left_semi")
    sample = picked.groupBy("_key", "_label").agg(F.min("_text").alias("_text")).mapInArrow(
        _sample_features, "label string, x binary").collect()
    if not sample:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0), np.zeros(0))
    sample.sort(key=lambda r: (r["label"], bytes(r["x"])), reverse=True)
    x, labels = np.zeros((len(sample), FEATURES), np.float32), []
    while sample:  # each row goes as soon as it is unpacked
        label, row = sample.pop()
        found = np.frombuffer(row, dtype=_FEATURE)
        x[len(labels), found["at"]] = found["value"]
        labels.append(label)
    return fit(x, labels)


def _sample_features(batches):
    for batch in batches:
        rows = []
        for text in texts(batch.column("_text")):
            x = features(text).astype(np.float32)
            found = np.zeros(np.count_nonzero(x), dtype=_FEATURE)
            found["at"] = np.flatnonzero(x)
            found["value"] = x[found["at"]]
            rows.append(found.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(rows, pa.binary())], ["label", "x"])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             min_lead: float = 0.05, with_row: bool = False) -> DataFrame:
    """Predict the language of every whole text.

    Returns id, text_key, lang_pred, score (the share of probability of the
    nearest codeword) and ambiguous (its lead over the next is below
    ``min_lead``). A null text, one without a letter, or a model that has
    learned no language gives ``und`` with score 0. Each row is judged alone,
    so repeated rows repeat their result. ``with_row`` adds the whole input row
    as the struct ``row``, which spares a join back to the documents.
    """
    known = bool(model.languages)

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                lettered = np.array(part.column("lettered").fill_null(False).to_pylist(), dtype=bool)
                best, score, lead = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows), np.ones(part.num_rows)
                if known and lettered.any():
                    x = np.stack([features(t) for t in texts(part.column("text"))])
                    at, p, ahead = model.predict(x)
                    best = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(at, lettered)]
                    score, lead = np.where(lettered, p, 0.0), np.where(lettered, ahead, 1.0)
                found = [pa.array(best, pa.string()), pa.array(score), pa.array(lead < min_lead)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in carried] + found,
                                                 carried + ["lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       *([F.struct("*").alias("row")] if with_row else []),
                       F.col(text_col).alias("text"), F.col(text_col).rlike(r"\p{L}").alias("lettered"))
    carried = rows.columns[:-2]
    schema = StructType([rows.schema[c] for c in carried]).add("lang_pred", "string").add("score", "double").add(
        "ambiguous", "boolean")
    return rows.mapInArrow(run, schema)
