"""Text-corpus operators against brute force, exact round trips and held-out accuracy, on rows made here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from threadlens.llm import byte_bpe, language_id, language_model, near_duplicates, nearest, repeated_bytes
from threadlens.llm import personal_data, repeated_words, sharding
from threadlens.llm.contamination import contamination
from threadlens.llm.language_model import score_documents
from threadlens.llm.personal_data import described, find_personal_data, redact

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, text_key string"
RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefghijk", k=RNG.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> list[str]:
    return RNG.choices(WORDS, k=n)


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, repeats inside one text, odd rows."""
    base, shared = prose(150), prose(70)
    texts = [" ".join(base), " ".join(base), None, "", "   ", "one", "A b\tc  d\n", "é" * 40 + " ß"]
    for _ in range(12):
        near = list(base)
        for at in RNG.sample(range(150), 2):
            near[at] = RNG.choice(WORDS)
        texts.append(" ".join(near))
        texts.append(" ".join(prose(20) + shared + prose(RNG.randint(0, 30))).upper() if _ == 3 else
                     " ".join(prose(20) + shared + prose(RNG.randint(0, 30))))
    texts.append(" ".join((prose(30) * 5) + ["x"] * 200))
    texts.append(" ".join(prose(5000)))
    # A passage of an earlier text twice in a later one, between other words than there.
    passage, around = prose(60), (prose(40), prose(40))
    texts.append(" ".join(prose(40) + passage + prose(40)))
    texts.append(" ".join((around[0] + passage + around[1]) * 2))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_words_match_brute_force(docs, texts):
    got = {r["id"]: r for r in repeated_words.remove_repeated_words(docs).collect()}
    seen = {}
    for i, text in enumerate(texts):
        w = words(text)
        keep, windows = [True] * len(w), [tuple(w[j:j + 50]) for j in range(len(w) - 49)]
        for j, window in enumerate(windows):
            if seen.get(window, i) < i:
                keep[j:j + 50] = [False] * 50
        for window in windows:
            seen.setdefault(window, i)
        assert got[i]["kept"] == " ".join(x for x, k in zip(w, keep) if k)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), keep.count(False))


def test_repeated_bytes_match_brute_force(docs, texts):
    got = {r["id"]: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        keep = np.ones(len(raw), dtype=bool)
        for j in range(len(raw) - 99):
            if raw[j:j + 100] in seen:
                keep[j:j + 100] = False
            seen.add(raw[j:j + 100])
        assert bytes(got[i]["kept"]) == np.frombuffer(raw, np.uint8)[keep].tobytes()
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == got[i]["n_removed"] == int((~keep).sum())


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for text in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i]["component_id"] for i in range(len(sets))] == root
    assert [got[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_contamination_marks_every_word_of_a_passage(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([(1, f"x {passage.upper()}, y", ""), (2, "alpha beta gamma", ""), (3, None, ""),
                                  (4, "solo-item!", ""), (4, "solo-item!", ""), (None, passage, "")],
                                 "doc_id long, text string, id string")
    items = spark.createDataFrame([(7, passage), (8, "Solo item"), (9, None), (10, "..."), (None, passage)],
                                  "item_id long, text string")
    got = {(r["id"], r["n_words"]): (r["n_hit"], r["items"]) for r in contamination(docs, items).collect()}
    assert got == {(1, 13): (11, ["7"]), (2, 3): (0, []), (3, 0): (0, []), (4, 2): (2, ["8"]), (None, 11): (11, ["7"])}
    assert {r["n_hit"] for r in contamination(docs, items.limit(0)).collect()} == {0}


def test_language_is_right_on_texts_not_learned_from(spark):
    kinds = {"aa": "abcde", "bb": "cdefg", "cc": "fghij"}
    rows = [(i, " ".join("".join(RNG.choices(kinds[k], k=5)) for _ in range(30)), k)
            for i, k in enumerate(list(kinds) * 40)]
    rows += [(900, None, "aa"), (901, "12 34!", "aa"), (902, "abcde", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["id"]: r for r in language_id.identify(docs, language_id.learn(docs, F.col("doc_id") < 60)).collect()}
    held_out = [r for r in rows if 60 <= r[0] < 900]
    assert np.mean([got[i]["lang_pred"] == k for i, _, k in held_out]) > 0.95
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_id.learn(docs.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_personal_data_offsets_and_checks(spark):
    # Invented addresses and numbers; the first card number has a valid checksum.
    text = "é mail a.b@c-d.example.org, host 10.0.0.255 not 10.0.0.256; 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (555) 010-9999"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 3000 + "@")], "doc_id long, text string")
    found = find_personal_data(docs)
    rows = {r["id"]: r for r in found.select("id", described("base").alias("d"), described("spans").alias("s")).collect()}
    want = []
    for kind, part in (("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                       ("phone", "+1 (555) 010-9999")):
        want.append(f"{kind}:{text.index(part)}:{text.index(part) + len(part)}")
    assert rows[1]["d"] == ",".join(want)
    assert set(want) <= set(rows[1]["s"].split(","))
    assert rows[2]["d"] == rows[3]["d"] == rows[4]["d"] == ""
    clean = docs.join(found, docs.doc_id == found.id).where("doc_id = 1").select(redact(docs.text, found.base)).first()[0]
    assert clean.startswith("é mail [email], host [ip] not 10.0.0.256; [card] or")


def test_long_texts_full_of_numbers(spark):
    # Invented addresses and numbers; é and the emoji take several bytes.
    part = "é 10.0.0.{} 🙂 a{}@b.org, +1 555 010 {:04d} or 7 "
    text = "".join(part.format(i % 300, i, i % 10000) for i in range(20000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(docs)
    want = [(m.start(), kind, m.end()) for kind, pattern in enumerate((r"a\d+@b\.org", r"10\.0\.0\.\d+", None, r"\+1 555 010 \d{4}"))
            if pattern for m in re.finditer(pattern, text) if kind != 1 or int(m.group()[7:]) <= 255]
    row = found.join(docs, found.id == docs.doc_id).select("base", redact(docs.text, found.base).alias("clean")).first()
    assert [tuple(s) for s in row["base"]] == sorted(want)
    clean, at = [], 0
    for start, kind, end in sorted(want):
        clean += [text[at:start], f"[{('email', 'ip', 'card', 'phone')[kind]}]"]
        at = end
    assert row["clean"] == "".join(clean) + text[at:]


def test_parts_of_a_text_in_chunks(spark):
    text = "".join(chr(97 + i % 26) if i % 7 else "🙂" for i in range(2500))
    places = [(0, 16), (1010, 14), (1010, 16), (1024, 0), (2040, 16), (2490, 16), (2500, 16), (5, 2400), (0, 2500)]
    chunks = personal_data._chunks(F.lit(text))
    got = spark.range(1).select(*[personal_data._cut(chunks, F.lit(a), F.lit(n)).alias(f"c{i}") for i, (a, n) in enumerate(places)])
    assert list(got.first()) == [text[a: a + n] for a, n in places]


def test_card_numbers_with_a_mark_between_all_digits(spark):
    # Invented card numbers with a valid checksum.
    docs = spark.createDataFrame([(1, "x " + " ".join("4111111111111111")), (2, "-".join("4111111111111111"))], "doc_id long, text string")
    got = {r["id"]: r["d"] for r in find_personal_data(docs).select("id", described("base").alias("d")).collect()}
    assert got == {1: "card:2:33", 2: "card:0:31"}


def test_loosely_written_personal_data_is_added(spark):
    # Invented addresses and numbers.
    loose = {1: ("email", "anna.b (at) host (dot) org"), 2: ("phone", "(555) 010-9999"), 3: ("card", "4111.1111.1111.1111"),
             4: ("ip", "2001:db8:0:0:0:ff00:42:8329"), 5: ("phone", "555-010-9999"), 6: ("email", "anna[at]host[dot]org")}
    other = {11: "order 555-010-9999", 12: "on 2024-01-15 10 30", 13: "of 100 200 300 400", 14: "4111.1111.1111.1112",
             15: "version 192.168.100.300", 16: "you @ 10.30", 17: "me @ home. Then"}
    rows = [(i, f"so {t}. Then we") for i, (_, t) in loose.items()] + [(i, f"so {t} we") for i, t in other.items()]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["id"]: (r["b"], r["s"]) for r in found.select("id", described("base").alias("b"), described("spans").alias("s")).collect()}
    assert got == {i: ("", f"{kind}:3:{3 + len(t)}") for i, (kind, t) in loose.items()} | {i: ("", "") for i in other}


def test_trees_learn_from_every_clear_match(spark, monkeypatch):
    learned = []

    class Counting(personal_data.GBTClassifier):
        def fit(self, dataset, params=None):
            learned.append(dataset.count())
            return super().fit(dataset, params)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counting)
    # Invented addresses and an invented phone number.
    rows = [(i, " ".join(f"name{i}x{j}@host.org" for j in range(100))) for i in range(40)] + [(99, "so 555-010-9999. Then")]
    assert find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).count() == 41
    assert learned[0] > 5000  # half of three cases or more for each of 4000 addresses


def test_language_model_scores(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (2, "a b"), (3, "z"), (4, None)], "doc_id long, text string")
    got = {r["id"]: r for r in score_documents(docs).collect()}
    # Pairs: start-a 2 of 3, a-b 3 of 3, b-a once (so a's share of 7 words counts, penalised), start-z once.
    assert got[2]["log_score"] == pytest.approx((np.log(2 / 3) + np.log(1)) / 2)
    assert got[1]["log_score"] == pytest.approx((np.log(2 / 3) + np.log(0.4 * 3 / 7)) / 4)
    assert got[3]["log_score"] == pytest.approx(np.log(0.4 / 7))
    assert (got[4]["n_words"], got[4]["log_score"]) == (0, None)


def test_language_model_scores_do_not_depend_on_blocks(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)
    split = [words(t) for t in texts] * 2
    pairs = Counter(p for w in split for p in zip(["<start>", *w], w))
    single = Counter(x for w in split for x in (["<start>", *w] if w else []))
    total = sum(map(len, split))

    def score(w):
        return np.mean([np.log(pairs[a, b] / single[a] if pairs[a, b] > 2 else 0.4 * single[b] / total)
                        for a, b in zip(["<start>", *w], w)]) if w else None

    got = score_documents(docs.unionByName(docs), min_count=3).collect()
    assert len(got) == len(split)
    for r in got:
        w = split[r["id"]]
        assert (r["n_words"], r["log_score"]) == (len(w), pytest.approx(score(w), rel=1e-5) if w else None)


def test_sharding_moves_rows_only_to_the_new_shard(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    docs = docs.unionByName(docs.limit(1)).unionByName(spark.sql("select cast(null as long) doc_id, cast(null as string) text"))
    placed = sharding.shard_documents(docs, {0: 1, 1: 1, 2: 2}, {0: 1, 1: 1, 2: 2, 3: 1}).toPandas()
    assert len(placed) == 4002
    assert set(placed[placed.shard != placed.grown_shard].grown_shard) == {3}
    assert 0.45 < (placed["shard"] == 2).mean() < 0.55
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_bpe_equals_the_reference_tokenizer():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    ours, other = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    samples = ["", "a" * 5000, "It's  fine\n\n ", "<|endoftext|>", *filter(None, made_up_texts())]
    samples += ["".join(chr(rng.choice([rng.randint(32, 126), rng.randint(160, 0x2FFF), 0x1F600])) for _ in range(60)) for _ in range(50)]
    for text in samples:
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()
    assert sorted(ours.hash.find(t) for t in ours.tokens) == list(range(len(ranks)))


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 12))
    vectors[5:25] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 12), (1100, [float("nan")] * 12), (1150, [None] * 12), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<double>")
    got = nearest.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        near = np.round(unit @ unit[q], 12)
        want = sorted((i for i in range(600) if i != q), key=lambda i: (-near[i], i))[:5]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(want) & set(mine.found_id))
    assert hits >= 0.9 * 60
    assert got[got.query_id == 0].sort_values("rank").found_id.tolist() == [5, 6, 7, 8, 9]


def test_empty_tables(empty, spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [repeated_words.remove_repeated_words(empty), repeated_bytes.remove_repeated_bytes(empty),
               near_duplicates.near_duplicates(empty), contamination(empty, items), find_personal_data(empty),
               score_documents(empty), sharding.shard_documents(empty, {0: 1}), nearest.nearest(vectors, F.lit(True)),
               language_id.identify(empty, language_id.learn(empty, F.lit(True)))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    first = [f"w{i}" for i in range(200)]
    near = [f"new{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(first)]  # 176 of 216 runs of words in common
    far = [f"other{i}" if i % 36 == 20 else w for i, w in enumerate(first)]  # 171 of 221
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([first, near, far])], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {0, 2}


def test_pipeline_stages_keep_columns_of_any_name(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    # An invented address; the languages are made up too.
    rows = [(i, " ".join(prose(60)) + " a@b.org", "xx", 7) for i in range(6)] + [(6, "ß " * 70, "yy", 7), (7, None, None, 7), (6, "ß " * 70, "yy", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    docs = docs.withColumns({c: F.lit(c) for c in ("_id", "_key", "spans", "row", "doc", "key", "id", "text_key", "clean", "a.b")})
    columns = docs.schema.names
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    got = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(got) == list(range(7)) and docs.count() == 7
    assert got[0]["text"] == rows[0][1].replace("a@b.org", "[email]") and got[0]["n_chars"] == len(got[0]["text"])
    assert (got[6]["text"], got[6]["n_chars"], got[6]["lang"], got[6]["spans"]) == ("ß " * 70, 7, "yy", "spans")


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "n_tokens", "ids", "text"]
    assert 0.7 * raw.count() < out.count() <= raw.count()
    assert out.where("n_tokens = 0").count() == 0
