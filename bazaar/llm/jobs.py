"""Jobs over a folder of corpus tables; each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    byte_classifier,
    chat_format,
    language_model,
    line_dedup,
    merkle,
    packing,
    personal_data,
    phrase_index,
    quality_rules,
    set_join,
    token_alignment,
    token_store,
    url_rules,
)
from bazaar.llm.columns import lower_ascii
from bazaar.llm.shipping import ship_package
from bazaar.llm.tokens import tokenizer_file
from bazaar.session import fresh_folder

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder."""
    return ship_package(spark).read.parquet(f"{root}/{name}.parquet")


def token_id_store(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents to an indexed id store and reads every document back by key.

    Returns each document's place among all ids, its length and the CRC-32 of its ids.
    """
    docs, folder = table(spark, root, "documents"), fresh_folder(spark, "token-store")
    token_store.write_store(docs, folder, tokenizer_file(TOKENIZER), end_id=2)
    stored = token_store.read_store(spark, folder, docs.select("doc_id"))
    return stored.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens: every piece with its place."""
    pieces = packing.token_pieces(table(spark, root, "documents"), tokenizer_file(TOKENIZER), end_id=1)
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(checked)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words repeat 10-word windows of benchmark items, and which items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = phrase_index.contamination(docs, table(spark, root, "benchmark").select("item_id", "text"))
    digest = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(docs).select("doc_id", *quality_rules.BASE, "base_failed", "kept", "distance")


#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.apply_rules(table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans found by form, and all spans."""
    found = personal_data.find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal_data.KINDS), digest, personal_data.spans_text(F.col("spans")).alias("spans"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and returns lengths and digests of what was read."""
    ship_package(turns.sparkSession)
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    read = chat_format.read_conversations(chat_format.format_conversations(turns, tokenizer), tokenizer)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sets of 3-word n-grams that agree to nine tenths."""
    return set_join.link_groups(table(spark, root, "documents").select("doc_id", "text"))


def _rest_of_id(divisor: int) -> Column:
    """A stable remainder by which documents are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality classifier's score of every document; a third is held out of its training."""
    docs, held_out = table(spark, root, "documents").select("doc_id", "text"), _rest_of_id(3) == 1
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    network = byte_classifier.train(docs.where(~held_out), labels.where(~held_out))
    scored = byte_classifier.score_texts(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of every document; a seventh is held out of the model's training."""
    held_out = (_rest_of_id(7) == 2).alias("held_out")
    scored = language_model.score_documents(table(spark, root, "documents").select("doc_id", "text", held_out))
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drops long lines that five or more documents hold from all but the last, and digests what is left."""
    found = line_dedup.drop_repeated_lines(table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, scored by how often their ids meet anywhere."""
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(table(spark, root, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.score_documents(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", *token_alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A hash tree over all documents by language, and each document's proof checked against its root.

    To show that the check works, a third of the documents is checked with its text in lower case.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs, text = table(spark, root, "documents").select(*fields), F.col("text")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lower_ascii(text)).otherwise(text)
    own, found = (merkle.digest(*map(F.col, fields[:-1]), t) for t in (text, changed))
    proved = merkle.prove_rows(docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("id"), own.alias("digest"), found.alias("found")))
    proof = F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return proved.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", proof, "folded_root", verified)
