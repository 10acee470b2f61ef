"""Corpus jobs: each applies one operator to a whole table of `folder` and reports a row per document.

`documents` has doc_id, text, lang and source; `conversations` has conv_id, turn, role and text;
`embeddings` has vec_id and embedding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import byte_bpe, chat_examples, conversation_repair, exact_dedup, language_id, language_model, lexical_search, license_scan, near_duplicates, packing, personal_data, secret_scan, vector_search


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def remainder(key: Column, parts: int) -> Column:
    """A stable split of rows: the CRC-32 of the key as text, modulo parts."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % parts


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids, and of the bytes that these ids decode to."""
    tokens = byte_bpe.Vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = read(spark, folder, "documents").select("doc_id", tokens.round_trip(F.col("text")).alias("encoded"))
    return encoded.select(
        "doc_id",
        F.size("encoded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("encoded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("encoded.decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of others, an eighth of them arriving as a new batch."""
    documents = read(spark, folder, "documents")
    texts = exact_dedup.deduplicate(documents, remainder(F.col("doc_id"), 8) == 0)
    groups = texts.select("digest", F.col("kept.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    return documents.select("doc_id", exact_dedup.digest(F.col("text")).alias("digest")).join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions and notices of each document; the score is the share of its words inside them."""
    found = read(spark, folder, "documents").select("doc_id", license_scan.scanner()(F.col("text").cast("string")).alias("found"))
    mentions, notices = F.col("found.mentions"), F.col("found.notices")
    return found.select(
        "doc_id",
        "found.n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(F.transform(mentions, lambda m: m["first"])).alias("first_word"),
        F.array_max(F.transform(mentions, lambda m: m["first"])).alias("last_word"),
        license_scan.joined_labels(mentions).alias("base_labels"),
        license_scan.joined_labels(mentions, notices).alias("labels"),
        F.when(F.col("found.n_words") > 0, F.col("found.covered") / F.col("found.n_words")).otherwise(0.0).alias("score"),
        notices.alias("notices"),
    )


def language_predictions(spark: SparkSession, folder: str, texts_per_language: int = 500) -> DataFrame:
    """The language of each document, by a network that never saw the held-out quarter of them."""
    documents = read(spark, folder, "documents").withColumn("held_out", remainder(F.col("doc_id"), 4) == 2)
    sample = language_id.training_sample(documents.where(~F.col("held_out")), "text", "lang", texts_per_language)
    predict = language_id.predictor(language_id.train(sample))
    predicted = documents.select("doc_id", "held_out", predict(F.col("text").cast("string")).alias("predicted"))
    return predicted.select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), "predicted.score")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a model that never saw the held-out fifth of them."""
    held_out = remainder(F.col("doc_id"), 5) == 1
    scored = language_model.score(read(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and places by the fixed rules, and all places with the tagger's."""
    find = personal_data.finder(personal_data.train_tagger())
    found = read(spark, folder, "documents").select("doc_id", find(F.col("text").cast("string")).alias("found"))
    ruled, tagged = F.col("found.ruled"), F.col("found.tagged")

    def count(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.RULED),
        F.sha2(personal_data.written_spans(ruled), 256).alias("base_sha256"),
        personal_data.written_spans(ruled, tagged).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    return vector_search.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 4,096 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def chat_example_digests(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of all trained replies, read back from the formatted examples of each conversation."""
    return chat_examples.summarise_conversations(chat_examples.format_examples(turns))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns, for every conv_id of `conversations`.

    One without any turn is sound and empty.
    """
    repair = conversation_repair.Repair(turns)
    line = F.concat("role", F.lit(":"), "text")
    texts = repair.repaired().groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
    digests = texts.select(F.col("conv_id").alias("of"), F.sha2(F.array_join(F.transform("lines", lambda x: x["line"]), "\n"), 256).alias("digest"))
    repaired = repair.conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("conv_id", "of")
    joined = conversations.select("conv_id").distinct().join(repaired, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for the words of each benchmark item."""
    return lexical_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and places by the fixed patterns, and all places with linked credentials."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    fixed = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, fixed),
        F.sha2(secret_scan.written_spans(F.filter("spans", lambda s: s["kind"].isin(*fixed))), 256).alias("base_sha256"),
        secret_scan.written_spans(F.col("spans")).alias("spans"),
    )
