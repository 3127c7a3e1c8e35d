"""From raw documents to a tokenised training corpus, in five stages.

Each stage works on what the one before kept, and its result is written as
Parquet and read again before the next begins. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import byte_bpe, language_id
from threadlens.llm.contamination import contamination
from threadlens.llm.near_duplicates import near_duplicates
from threadlens.llm.personal_data import find_personal_data, redact
from threadlens.llm.tables import staged, table, text_key


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows as one column beside their keys, so that no column's name can clash in a join."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"), text_key(F.col("text")).alias("key"))


def _same_document() -> Column:
    return F.col("doc").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key"))


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the language found into ``lang``.

    Drops documents without a letter (null and empty ones too) and those
    between two languages. Repeated rows are judged alike.
    """
    judged = language_id.identify(docs, language_id.learn(docs, F.lit(True)), with_row=True)
    clear = (F.col("lang_pred") != language_id.UNDETERMINED) & ~F.col("ambiguous")
    return judged.where(clear).select(F.col("row").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (80 % in common), and one of rows that repeat.

    The smallest id stays. Null and empty texts are nobody's copies.
    """
    kept = near_duplicates(docs, percent=80).where("kept").select("id").distinct()
    chosen = _packed(docs).join(kept, F.col("doc").eqNullSafe(F.col("id")), "left_semi")
    return chosen.dropDuplicates(["doc", "key"]).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null and empty texts hold none."""
    found = contamination(docs, table(spark, folder, "benchmark")).where("contaminated")
    return _packed(docs).join(found.select("id", "text_key"), _same_document(), "left_anti").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind in place of each e-mail or IP address, card or phone number.

    ``n_chars`` follows the new text. Other rows, null and empty texts stay as they are.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["id", "text_key"])
    joined = _packed(docs).join(found.select("id", "text_key", "spans"), _same_document(), "left")
    joined = joined.select("row", "spans", F.when(F.col("spans").isNotNull(), redact(F.col("row.text"), F.col("spans"))).alias("clean"))
    length = F.length("clean").cast(docs.schema["n_chars"].dataType)
    changed = F.col("row").withField("text", F.col("clean")).withField("n_chars", length)
    return joined.select(F.when(F.col("spans").isNull(), F.col("row")).otherwise(changed).alias("row")).select("row.*")


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit) and the text they decode to."""
    coded = byte_bpe.encode_documents(docs, byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    return coded.select(F.col("id").alias("doc_id"), F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids",
                        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", with_language),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("personal-data redaction", without_personal_data),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus")
    return docs
