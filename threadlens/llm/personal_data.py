"""Personal data in text: rules for the clear cases, boosted trees for the rest.

Four patterns with checks (a valid checksum, a plausible number of digits)
find e-mail addresses, IP addresses, card numbers and phone numbers. Looser
patterns propose further spans, which may overlap. Those that cannot be what
they look like, such as a card number with a wrong checksum, are dropped.
Gradient-boosted trees score the others by their format and by the text around
them. They learn from cases made out of the clear matches and a few invented
ones: rewritten as people write them loosely, these are personal data; dates,
number lists and the same digits after words like "order" or "version" are not.
A proposal is redacted if its score passes its kind's threshold, which is
calibrated on cases that the trees did not see. All of it is DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.repeats import keyed
from threadlens.llm.tables import staged

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and look-behinds keep long runs of one character class linear; they match the same spans.
_BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?:\.| \. | ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:.])(?:[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}|[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{1,4}+){7})(?![0-9A-Fa-f:]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}+(?:[\x20.-]?[0-9]{2,6}+){2,4}+(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9]{1,4}+\)?(?:[\x20./-]{1,2}+\(?[0-9]{2,5}+\)?){2,5}+(?![0-9])",
}
#: A cheap test that a text can hold a match at all.
_NEEDS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\.[0-9]|:[0-9A-Fa-f]+:", "card": r"[0-9][\x20.-]?[0-9]", "phone": r"[0-9]"}
_SPAN = "struct<start: int, kind: int, end: int, match: string, before: string, after: string>"
_AROUND = 16
#: Code points of a text, and items of a list, that are worked on at once.
_CHUNK, _BLOCK = 1024, 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once a row; inside a lambda it would be computed for each item."""
    return F.transform(F.array(value), use)[0]


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))


def _cut(chunks: Column, start: Column, length: Column) -> Column:
    """A part of a text given in chunks, found without counting from the start of the text."""
    first = F.floor(start / _CHUNK).cast("int")
    last = F.floor((start + length) / _CHUNK).cast("int")
    # Slicing goes over the whole list, so it is left to parts longer than a chunk.
    held = F.when(last - first < 2, F.concat_ws("", F.get(chunks, first), F.get(chunks, first + 1))).otherwise(
        F.array_join(F.slice(chunks, first + 1, last - first + 1), ""))
    return F.substring(held, start - first * _CHUNK + 1, length)


def _blocks(items: Column) -> Column:
    """A list as lists of at most ``_BLOCK`` items."""
    return _bound(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), F.lit(_BLOCK)),
        lambda at: F.slice(all_, at + 1, _BLOCK)))


def _gathered(items: Column, kind: str, add: Callable[[Column, Column], Column]) -> Column:
    """Fold a list with a running place ``at`` into one list of results, ``out``, and the last place.

    Appending copies a list, so each block of items fills a list of its own.
    """
    def block(done: Column, part: Column) -> Column:
        nothing = F.struct(done["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
        return _bound(F.aggregate(part, nothing, add), lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["out"], F.array(new["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.aggregate(_blocks(items), start, block, lambda done: F.struct(
        done["at"].alias("at"), F.flatten(done["out"]).alias("out")))


def _spans(text: Column, chunks: Column, pattern: str, needs: str, kind: int,
           fits: Callable[[dict[str, Column]], Column]) -> Column:
    """Matches of a pattern that fit, with their place in code points and the text around them.

    Splitting at the matches gives the gaps between them, and the running
    length of gaps and matches gives the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("m"), F.split(text, pattern).alias("g"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["g"])
        end = start + F.coalesce(F.length(pair["m"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["m"].alias("match"),
                        _cut(chunks, F.greatest(start - _AROUND, F.lit(0)), F.least(start, F.lit(_AROUND))).alias("before"),
                        _cut(chunks, end, F.lit(_AROUND)).alias("after"))
        good = pair["m"].isNotNull() & fits({"match": pair["m"], "kind": F.lit(kind)})
        out = F.when(good, F.concat(done["out"], F.array(span).cast(f"array<{_SPAN}>"))).otherwise(done["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    return F.when(text.rlike(needs), _gathered(pairs, _SPAN, add)["out"]).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(span: dict[str, Column]) -> Column:
    """Whether a base match passes its kind's check."""
    digits, match = _digits(span["match"]), span["match"]
    parts = F.split(match, r"\.")
    in_range = F.forall(parts, lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= F.lit(3)) & F.forall(
        parts, lambda p: F.coalesce(F.substring(F.regexp_replace(p, "^0+", ""), 1, 4).try_cast("int"), F.lit(0)) <= 255)
    return (F.when(span["kind"] == 0, F.lit(True)).when(span["kind"] == 1, in_range)
            .when(span["kind"] == 2, F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .otherwise(F.length(digits).between(10, 15)))


def _possible(span: dict[str, Column]) -> Column:
    """Whether a loose match can be what its kind says."""
    four_parts = span["match"].rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$")
    return F.when(span["kind"] == 1, F.contains(span["match"], F.lit(":")) | _valid(span)).otherwise(
        _valid(span) & ~((span["kind"] == 3) & four_parts))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, looked up by block."""
    blocks = F.transform(_blocks(F.array_sort(others)), lambda part: F.struct(
        F.get(part, F.lit(0))["start"].alias("start"), F.array_max(F.transform(part, lambda s: s["end"])).alias("end"), part.alias("part")))
    return _bound(blocks, lambda known: F.filter(spans, lambda s: ~F.exists(F.filter(
        known, lambda b: _overlap(b, s)), lambda b: F.exists(b["part"], lambda o: _overlap(o, s)))))


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a proposal; none of them is a checksum."""
    match, text = span["match"], F.lower(F.concat_ws(" ", span["before"], span["after"]))

    def count(pattern: str) -> Column:
        return F.regexp_count(match, F.lit(pattern)).cast("double")

    def says(pattern: str) -> Column:
        return text.rlike(pattern).cast("double")

    kinds = {f"is_{name}": (span["kind"] == i).cast("double") for i, name in enumerate(KINDS)}
    return kinds | {
        "length": F.length(match).cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "dots": count(r"\."), "spaces": count(" "), "dashes": count("-"), "brackets": count(r"[()\[\]]"),
        "groups": count("[0-9]+"), "plus": F.startswith(match, F.lit("+")).cast("double"), "at": count("@"),
        "after_plus": F.endswith(span["before"], F.lit("+")).cast("double"),
        "inside_word": (span["before"].rlike(r"[\p{L}0-9_.-]$") | span["after"].rlike(r"^[\p{L}0-9_]")).cast("double"),
        "says_mail": says("mail|contact|@"), "says_call": says("phone|tel|call|fax|mobile"),
        "says_card": says("card|visa|account|pay"), "says_host": says(r"\bip\b|host|server|address"),
        "says_number": says("version|isbn|order|invoice|token|number"),
        "date": match.rlike(r"^(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]").cast("double"),
        "isbn": match.rlike("^97[89][ -]").cast("double"), "ends_in_digit": match.rlike("[0-9]$").cast("double"),
        "even": match.rlike(r"^(?:[0-9]{3}(?:[ .][0-9]{3})+|[0-9]{4}(?:[ .][0-9]{4})+)$").cast("double"),
        "pairs": match.rlike("^[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2})+$").cast("double"),
    }


def _invented(spark: SparkSession) -> DataFrame:
    """Clear matches of every kind, for corpora that hold few."""
    code = F.md5(F.col("id").cast("string"))
    digits = F.lpad(F.conv(F.substring(code, 1, 12), 16, 10), 16, "4")
    letters = F.translate(code, "0123456789", "ghijklmnop")
    name = F.concat(F.substring(letters, F.lit(1), F.lit(2) + F.col("id").cast("int") % 9),
                    F.when(F.col("id") % 3 == 0, F.concat(F.lit("."), F.substring(digits, 9, 2))).otherwise(F.lit("")))
    phone = F.regexp_replace(F.substring(digits, 7, 10), "^(...)(...)", "+1 ($1) $2-")
    forms = F.array(F.concat(name, F.lit("@"), F.substring(letters, 20, 6), F.lit(".org")),
                    F.concat(F.lit("10.0.0."), F.col("id").cast("string")), digits, phone)
    each = spark.range(200).select(F.posexplode(forms).alias("kind", "match"))
    return each.select("kind", "match", F.lit(" ").alias("before"), F.lit(" ").alias("after"))


def _cases() -> Column:
    """Labelled cases made from a clear match: its loose forms, and what only looks like them."""
    match, place = F.col("match"), F.col("place")
    name, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
    digits, code = _digits(match), F.md5(match)
    last = F.substring(digits, -10, 10)

    def grouped(text: Column, size: int, mark: str) -> Column:
        return F.regexp_replace(text, f"(.{{{size}}})(?=.)", f"$1{mark}")

    def shaped(form: str) -> Column:
        return F.regexp_replace(last, "^(..)(.)(.)(..)(....)$", form)

    def one_of(*forms: Column) -> Column:
        return F.element_at(F.array(*forms), (F.pmod(F.shiftright(place, 8), F.lit(len(forms))) + 1).cast("int"))

    def by_kind(*forms: Column) -> Column:
        return F.element_at(F.array(*forms), F.col("kind") + 1)

    loose = by_kind(
        one_of(F.concat(name, F.lit(" (at) "), F.replace(host, F.lit("."), F.lit(" (dot) "))),
               F.concat(name, F.lit("[at]"), F.replace(host, F.lit("."), F.lit("[dot]"))),
               F.concat(name, F.lit(" (at) "), host), F.concat(name, F.lit(" @ "), host)),
        one_of(grouped(code, 4, ":"), F.concat(F.lit("2001:db8:0:0:0:"), F.substring(grouped(code, 4, ":"), 1, 14))),
        grouped(digits, 4, "."),
        one_of(shaped("($1$2) $3$4-$5"), shaped("$1$2-$3$4-$5"), shaped("$1$2.$3$4.$5"), shaped("1 $1$2 $3$4 $5"),
               grouped(last, 2, " "), F.substring(match, 2, 40)))
    other = by_kind(
        F.concat(name, F.lit(" @ 10."), F.substring(F.regexp_replace(code, "[a-f]", "3"), 1, 2)),
        grouped(F.substring(code, 1, 16), 2, ":"), F.lit(None).cast("string"),
        one_of(shaped("20$1-0$2-1$3 $4 30"), grouped(F.concat(last, F.lit("00")), 3, " "),
               grouped(F.concat(last, F.lit("00")), 4, " "), shaped("978-$1-$2$3$4-$5")))
    fitting = by_kind(*map(F.lit, ("mail: ", "ip address ", "card number ", "phone number ")))
    misfit = one_of(*map(F.lit, ("version ", "order ", "isbn ", "invoice ", "token ", "number ")))

    def case(form: Column, before: Column, label: Column) -> Column:
        return F.struct(F.struct("kind", form.alias("match"), before.alias("before"), "after").alias("span"),
                        label.cast("double").alias("label"))

    # An address after such a word is still one.
    return F.array(case(loose, F.col("before"), F.lit(1)), case(loose, fitting, F.lit(1)),
                   case(loose, misfit, F.col("kind") == 0), case(other, F.col("before"), F.lit(0)))


def _score(found: DataFrame, proposals: DataFrame, precision: float, rounds: int) -> DataFrame:
    """Proposals that the trees accept."""
    names = list(_features(F.col("span")))
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    clear = found.select(F.explode("base").alias("s")).select("s.kind", "s.match", "s.before", "s.after")
    place = F.xxhash64("match", "before", "after").alias("place")
    clear = clear.select("*", place).dropDuplicates(["place", "kind"])
    source = _invented(found.sparkSession).select("*", place).unionByName(clear)
    cases = source.select("place", F.explode(_cases()).alias("c")).select("place", "c.*")
    fits = F.element_at(F.array(*[F.col("span.match").rlike(f"^(?:{_LOOSE[k]})$") for k in KINDS]), F.col("span.kind") + 1)
    drawn = assembler.transform(cases.where(fits).withColumns(_features(F.col("span"))))
    drawn = staged(drawn.select("features", "label", F.col("span.kind").alias("kind"), "place"), "pii-cases")
    trees = GBTClassifier(maxIter=rounds, maxDepth=5, seed=5, checkpointInterval=-1)
    halves = drawn.where("place % 2 = 0"), drawn.where("place % 2 <> 0")
    with ThreadPoolExecutor(max_workers=3) as pool:
        model, *judges = pool.map(trees.fit, (drawn, *halves))
    # Each half is judged by trees that learned from the other.
    judged = judges[0].transform(halves[1]).unionByName(judges[1].transform(halves[0]))
    chance = vector_to_array("probability")[1]
    # At most 101 steps a kind.
    steps = judged.groupBy("kind", F.floor(chance * 100).alias("step")).agg(
        F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).collect()
    limits = []
    for kind in range(len(KINDS)):
        right = total = 0
        limit = 2.0
        for row in sorted((r for r in steps if r["kind"] == kind), key=lambda r: -r["step"]):
            right, total = right + row["right"], total + row["all"]
            if right >= precision * total:
                limit = row["step"] / 100
        limits.append(limit)
    limit = F.element_at(F.array(*map(F.lit, limits)), F.col("span.kind") + 1)
    ready = assembler.transform(proposals.withColumns(_features(F.col("span"))))
    return model.transform(ready).withColumn("score", chance).where(F.col("score") >= limit)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.98,
                       rounds: int = 8) -> DataFrame:
    """Spans of personal data in every whole text.

    The trees learn from cases made out of all distinct clear matches. All of
    these also set the thresholds, at which ``precision`` of the accepted cases
    is to be right; for that, trees learned from one half judge the other. Returns id, text_key, base and spans, both lists of start, kind
    (position in KINDS) and end, sorted; ``spans`` holds the base spans and
    those added. Offsets count code points. Null and empty texts have none. An
    added span never overlaps a base span. Repeated rows repeat their result.
    """
    rows = keyed(docs, id_col, text_col)
    text = F.col("text")

    def matches(chunks: Column) -> Column:
        base, loose = (F.concat(*[_spans(text, chunks, patterns[k], _NEEDS[k], i, fits) for i, k in enumerate(KINDS)])
                       for patterns, fits in ((_BASE, _valid), (_LOOSE, _possible)))
        return F.struct(base.alias("base"), loose.alias("loose"))

    found = staged(rows.select("id", "text_key", F.inline(F.array(_bound(_chunks(text), matches)))), "pii")
    proposals = found.select("id", "text_key", F.explode(_apart(F.col("loose"), F.col("base"))).alias("span"))
    plain = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    result = found.select("id", "text_key", F.array_sort(plain).alias("base"))
    if proposals.isEmpty():
        return result.withColumn("spans", F.col("base"))
    accepted = _score(found, proposals, precision, rounds)
    picked = F.struct(-F.col("score"), F.col("span.start").alias("start"), F.col("span.kind").alias("kind"),
                      F.col("span.end").alias("end")).alias("p")
    added = accepted.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), picked)
    added = added.groupBy("_id", "_key").agg(F.array_sort(F.collect_set("p")).alias("p"))
    # Best first; a span that overlaps a better one is left out.
    keep = F.aggregate("p", F.array().cast("array<struct<start: int, kind: int, end: int>>"), lambda done, s: F.when(
        F.exists(done, lambda d: _overlap(d, s)), done).otherwise(
        F.concat(done, F.array(F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))))
    added = added.select("_id", "_key", keep.alias("added"))
    out = result.join(added, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return out.select("id", "text_key", "base", F.array_sort(F.when(
        F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))).alias("spans"))


def described(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets; spans may overlap."""
    names = F.array(*map(F.lit, KINDS))

    def clean(chunks: Column) -> Column:
        def add(done: Column, s: Column) -> Column:
            gap = _cut(chunks, done["at"], s["start"] - done["at"])
            mark = F.concat(F.lit("["), F.element_at(names, s["kind"] + 1), F.lit("]"))
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] < done["at"], done["out"]).otherwise(
                F.concat(done["out"], F.array(gap, mark))).alias("out"))

        return _bound(_gathered(spans, "string", add), lambda done: F.concat(
            F.array_join(done["out"], ""), _cut(chunks, done["at"], F.length(text) - done["at"])))

    return F.when(F.size(spans) > 0, _bound(_chunks(text), clean)).otherwise(text)
