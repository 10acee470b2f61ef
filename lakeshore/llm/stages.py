"""Steps of the corpus pipeline: each takes documents (doc_id, text, lang, source, n_chars) and returns those that go on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm import exact_dedup, language_id, near_duplicates, packing, personal_data


def keep_known_languages(documents: DataFrame, texts_per_language: int = 500, least_score: float = 0.4) -> DataFrame:
    """Drop documents without letters and those that no learned language fits, if any was learned."""
    sample = language_id.training_sample(documents, "text", "lang", texts_per_language)
    if not sample:
        return documents.where(language_id.has_letters(F.col("text").cast("string")))
    predict = language_id.predictor(language_id.train(sample))
    predicted = predict(F.col("text").cast("string"))
    return documents.where((predicted["lang"] != language_id.UNKNOWN) & (predicted["score"] >= least_score))


def keep_distinct_texts(documents: DataFrame) -> DataFrame:
    """Keep one row of each text, the one with the largest doc_id."""
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    arrives = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 8 == 0
    texts = exact_dedup.deduplicate(documents, arrives, carried=others)
    return texts.select(*[F.col("text") if c == "text" else F.col(f"kept.`{c}`") for c in documents.columns])


def keep_unlike_texts(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(documents)
    return documents.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace personal data in texts by its kind, such as [EMAIL]."""
    found = personal_data.finder(personal_data.train_tagger())(F.col("text").cast("string"))
    masked = documents.withColumn("text", personal_data.mask(F.col("text"), F.concat(found["ruled"], found["tagged"])))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*documents.columns)


def pack_sequences(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return packing.pack(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
