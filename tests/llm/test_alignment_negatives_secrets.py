"""Token alignment, hard negatives and secret scanning against brute force, on rows made here."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from functools import reduce
from operator import add

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadlens.llm import hard_negatives as hard
from threadlens.llm import secret_scan, token_alignment

RNG = random.Random(8)
DOCS = "doc_id long, text string, id string, text_key string, block string, row string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def pair():
    return token_alignment.default_tokenizers()


@pytest.fixture(scope="module")
def tokenizer():
    """The library that the byte-level vocabulary was made for."""
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def made_up_texts() -> list[str | None]:
    """Invented texts with odd white space, scripts without spaces, special strings and one very long text."""
    words = ["the", "Zusammenhang", "naïve", "don't", "1234567", "😀👍", "x_y", "\tif", "東京都", "á", "END", "..."]
    long = " ".join(RNG.choices(words, k=2000)) + "é" * 2000 + " " + " ".join(RNG.choices(words, k=12000))
    return [None, "", " ", "  two  spaces ", "one", "one", "a▁b", "<|endoftext|> </s> <0x0A>", "　x  y", long] + [
        " ".join(RNG.choices(words, k=RNG.randint(1, 60))) for _ in range(12)]


def aligned_by_hand(pair, tokenizer, texts):
    """Overlaps of all token pairs, one text at a time."""
    _, b, a_bytes, b_bytes, *_ = pair._tokenizers()
    found, counts = [], Counter()
    for text in texts:
        spans = []
        for ids, tokens in ((tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes), (b.encode(text or ""), b_bytes)):
            ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
            whole = b"".join(tokens[i] for i in ids) == (" " + (text or "")).encode()
            spans.append([(end - len(tokens[i]), end, i) for i, end in zip(ids, ends)] if text and whole else None)
        if None in spans:
            found.append(None)
            continue
        links, first = [], 0
        for start, end, i in spans[0]:
            while spans[1][first][1] <= start:
                first += 1
            at = first
            while at < len(spans[1]) and spans[1][at][0] < end:
                links.append((i, spans[1][at][2]))
                at += 1
        common = np.intersect1d(*[[s[1] for s in side] for side in spans])
        groups = [["", ""] for _ in common]
        for side in (0, 1):
            for _, end, i in spans[side]:
                group = groups[int(np.searchsorted(common, end))]
                group[side] += f",{i}" if group[side] else str(i)
        found.append((len(spans[0]), len(spans[1]), links, ";".join("|".join(g) for g in groups)))
        counts.update(links)
    most = {}
    for (_, i), n in counts.items():
        most[i] = max(most.get(i, 0), n)
    return [(0,) * 6 + ("",) if f is None else
            (f[0], f[1], f[3].count("|"), len(f[2]), sum(counts[x] == most[x[1]] for x in f[2]), sum(counts[x] for x in f[2]), f[3])
            for f in found]


def test_alignment_matches_brute_force(spark, pair, tokenizer):
    texts = made_up_texts()
    got = {r["id"]: r for r in token_alignment.align(frame(spark, texts), pair).collect()}
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    for i, want in enumerate(aligned_by_hand(pair, tokenizer, texts)):
        assert tuple(got[i][c] for c in columns) == want, texts[i] and texts[i][:40]
    assert token_alignment.align(frame(spark, []), pair).count() == 0


@pytest.mark.parametrize("size", [1, 7, 100])
def test_fragments_join_to_the_whole_in_any_order(pair, size):
    text = " ".join(t for t in made_up_texts()[6:] if t and "▁" not in t and len(t) < 5000)
    parts = [pair.fragment(*r) for r in token_alignment.ranges(text, size)]
    halves = reduce(add, parts[: len(parts) // 3]) + (reduce(add, parts[len(parts) // 3:]))
    whole, _ = pair.encode([text])
    for joined in (halves, reduce(lambda right, left: left + right, reversed(parts))):
        assert joined.exact
        for part in ("a", "b", "closes_a", "closes_b"):
            assert np.array_equal(getattr(joined, part), getattr(whole, part))


def test_hard_negatives_match_brute_force(spark):
    rows = [(i, [RNG.gauss(0, 1) + (i % 3) for _ in range(11)], i % 4) for i in range(120)]
    rows += [(200, rows[0][1], 1), (201, rows[0][1], 2), (202, rows[0][1], 0)]
    odd = [(300, None, 1), (301, [math.nan] * 11, 1), (302, rows[0][1], None), (None, rows[0][1], 1), (303, [], 1),
           (304, [None] * 11, 1), (305, [math.inf] * 11, 1)]
    vectors = spark.createDataFrame([(*r, "clash", "clash") for r in rows + odd + rows[:5]],
                                    "vec_id long, embedding array<double>, label int, id string, vector string")
    got = hard.hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    want = []
    for anchor, v, label in whole:
        if anchor % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in whole if i != anchor)
            for score, positive, _ in [s for s in scored if s[2] == label][:4]:
                fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
                want += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fits, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert hard.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_table_lookups_give_inner_products():
    rng = np.random.default_rng(5)
    anchors, rows = rng.integers(-9000, 9000, (5, 19)), rng.integers(-300, 200, (40, 19))
    got = hard.scores(hard.subset_sums(anchors), hard.bit_planes(rows))
    assert np.array_equal(got, anchors @ rows.T)


def test_secrets(spark):
    # All credentials here are made up for the test.
    loose = "qT7xV2mK9pLw4ZsR8dYc"
    texts = [None, "", 'Password = "hunter22" and password: abc', "secret:token:abcdefgh", "AKIA" + "Q7" * 8 + " AKIASHORT",
             "😀 " + "0a1b2c3d" * 3 + "-" + "ab" * 11, f"Authorization: Bearer {loose} end", f"nothing near {loose} here",
             "the api key is authentication_handler_factory", "ticket 1234567890abcdefGHIJ again: credential 1234567890abcdefGHIJ"]
    plain = "authentication handler factory nothing near here again ticket " * 40
    got = {r["id"]: r for r in secret_scan.find_secrets(frame(spark, texts + [plain])).collect()}
    patterns = [(r"""(?:[Pp]assword|secret|token)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
                (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    for i, text in enumerate(texts):
        want = sorted((m.start(), kind, m.end()) for kind, (p, group, least) in enumerate(patterns)
                      for m in re.finditer(p, text or "") if len(m[group]) >= least)
        assert [tuple(s) for s in got[i]["base"]] == want
        added = [(s["start"], s["end"]) for s in got[i]["spans"] if s["kind"] == 3]
        assert added == ([(22, 42)] if i == 6 else [])
    assert secret_scan.find_secrets(frame(spark, [])).count() == 0
