"""Clean a corpus of documents and pack it into training sequences, stage by stage.

A stage takes (spark, docs, root), where ``root`` is the folder of all tables, and works on
every document that the stage before it kept.  All but the last return the columns they
were given.  Documents without an id pass the stages that drop documents by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import packing, personal_data, phrase_index, quality_rules, set_join
from bazaar.llm.columns import if_small, stored
from bazaar.llm.jobs import TOKENIZER, table
from bazaar.llm.shipping import ship_package
from bazaar.llm.tokens import tokenizer_file
from bazaar.operators.cleaning import row_digest
from bazaar.session import fresh_folder

#: Words in an n-gram and hundredths of shared n-grams from which documents are near copies.
NEAR_COPY_WIDTH, NEAR_COPY_PERCENT = 5, 80
END_ID = 1
#: Encoded words that a worker keeps between documents; the next stages need the memory.
KEPT_WORDS = 50_000


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The rows as one column, so that no name in them can clash with a stage's own."""
    return docs.select(F.struct("*").alias("_row"))


def reject_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail the quality rules or are outliers of their language and source.

    Rows equal in text, language and source are judged alike, so a digest of the three stands
    for them and no text is stored beside its statistics.
    """
    judged_by = ("text", "lang", "source")
    key = row_digest(docs, judged_by).alias("_key")
    judged = quality_rules.judge(docs.select(*judged_by, key))
    rejected = stored(judged.where("NOT kept").select("_key").distinct(), "dropped")
    return docs.select(F.struct("*").alias("_row"), key).join(if_small(rejected), "_key", "left_anti").select("_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Of rows that repeat an id and its text, one is kept.
    """
    ship_package(spark)
    groups = set_join.link_groups(docs, NEAR_COPY_WIDTH, NEAR_COPY_PERCENT)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    kept = docs.join(if_small(copies), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    repeated = if_small(stored(repeated, "repeated"))
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that repeat ten or more consecutive words of a benchmark item."""
    items = table(spark, root, "benchmark").select("item_id", "text")
    found = phrase_index.contamination(docs.select("doc_id", "text"), items)
    repeating = stored(found.where("n_hit > 0").select("doc_id"), "dropped")
    return docs.join(if_small(repeating), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and updates their lengths."""
    found = personal_data.find_personal_data(_whole_rows(docs), key="_row.doc_id", text="_row.text", keep_text=True)
    text = personal_data.masked(F.col("_row.text"), F.col("spans"))
    new = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return found.select(*(new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encodes the documents and places their pieces in sequences of 2048 tokens."""
    ship_package(spark)
    return packing.pack(packing.token_pieces(docs, tokenizer_file(TOKENIZER), END_ID, kept_words=KEPT_WORDS))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs, folder = table(spark, root, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
