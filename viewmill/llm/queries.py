"""Queries that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``conversations`` (``conv_id``, ``turn``,
``role``, ``text``), each stored as ``<name>.parquet``. The queries return digests of the output
texts and token IDs, which are enough to audit a run or compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from viewmill.llm.chat import format_conversations, read_conversations
from viewmill.llm.corpus import select_texts
from viewmill.llm.decontamination import find_contamination
from viewmill.llm.exact_dedup import collapse_whitespace, find_exact_duplicates
from viewmill.llm.language import fit_language_model, identify_languages
from viewmill.llm.near_dedup import SimilarityConfig, near_duplicates
from viewmill.llm.packing import SequenceCapacity, pack_pieces
from viewmill.llm.pitman_yor import score_documents
from viewmill.llm.quality import fit_quality_model, score_quality
from viewmill.llm.substring_dedup import remove_repeated_windows
from viewmill.llm.suffix_dedup import remove_repeated_bytes
from viewmill.llm.tokens import tokenize_into_pieces, vocabulary_path
from viewmill.sources.tables import read_raw

CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 1/3 of the labels."""
    docs = read_raw(spark, data_dir, "documents")
    held_out = in_fold(1, of=3)
    labels = read_raw(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    contamination = find_contamination(
        read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "distance"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    cleaned = remove_repeated_bytes(
        read_raw(spark, data_dir, "documents"), min_bytes=200
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("starts").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, matching exactly on whitespace-normalized text."""
    docs = read_raw(spark, data_dir, "documents")
    digest = sha2(collapse_whitespace(col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        select_texts(docs).select("doc_id", digest), "doc_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and summarize the result per document."""
    cleaned = remove_repeated_windows(read_raw(spark, data_dir, "documents"), window=35)
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a 0.85 similarity threshold."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicates(read_raw(spark, data_dir, "documents"), similarity)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 1/3 of the documents from training."""
    docs = read_raw(spark, data_dir, "documents")
    held_out = in_fold(1, of=3)
    languages = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as prefix trees, read them back, and return round-trip digests."""
    vocabulary = vocabulary_path(CHAT_VOCABULARY, tokenizer_dir)
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return read_conversations(
        format_conversations(turns, vocabulary), vocabulary
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out 1/7 of the documents from training."""
    held_out = in_fold(2, of=7)
    scores = score_documents(
        read_raw(spark, data_dir, "documents"), is_training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return packing_plan(read_raw(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token IDs with a checksum."""
    capacity = SequenceCapacity(tokens=2048)
    pieces = tokenize_into_pieces(
        docs, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir), capacity.tokens
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id``, so any tool can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % of == fold
