"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last filter ``docs`` and preserve its columns. Every stage drops rows with a null
``doc_id``, deduplicates by ``doc_id``, and returns an empty result for empty input. Filtering
shuffles document text only for the rows being dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewmill.llm.corpus import deduplicate_by_id, store
from viewmill.llm.decontamination import find_contamination
from viewmill.llm.exact_dedup import find_exact_duplicates
from viewmill.llm.language import fit_language_model, identify_languages
from viewmill.llm.near_dedup import SimilarityConfig, near_duplicates
from viewmill.llm.queries import packing_plan
from viewmill.operators.membership import anti_join_keys
from viewmill.scratch import release_tables
from viewmill.sources.tables import read_raw


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability above 0.5.

    The model is trained on the rows of ``docs`` that have a ``lang``. Texts that are null or
    contain no letters are dropped. If no document is labelled, all other texts are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return deduplicate_by_id(docs).filter(col("text").rlike(r"\p{L}"))
    return _drop_rejected_docs(
        docs, identify_languages(docs, model).filter(col("score") <= 0.5)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id; null counts as empty."""
    return _drop_rejected_docs(docs, find_exact_duplicates(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, plus all blank texts.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles.
    """
    similarity = SimilarityConfig(shingle_words=5, threshold=0.8)
    return _drop_rejected_docs(
        docs, near_duplicates(docs, similarity).filter(~col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null texts are kept."""
    contamination = find_contamination(docs, read_raw(spark, sf_dir, "benchmark"))
    return _drop_rejected_docs(docs, contamination.filter("contaminated"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document segment to a sequence; a null text yields only its end token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_raw(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = store(stage(spark, docs, sf_dir))
        release_tables(docs)
        docs = result
    return docs


def _drop_rejected_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    return anti_join_keys(
        deduplicate_by_id(docs), store(rejected_docs.select("doc_id")), "doc_id"
    )
