"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labeled only at the bag level. Passages are encoded separately
and pooled with learned attention, so a short low-quality section is not averaged out in a long text.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    greatest,
    length,
    lit,
    xxhash64,
)

from viewmill.llm.arrays import (
    group_rows,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
)
from viewmill.llm.attention import GatedAttention
from viewmill.llm.chunks import (
    Chunk,
    Columns,
    list_array,
    map_chunks,
    split_on_whitespace,
)
from viewmill.llm.corpus import select_texts
from viewmill.session import create_local_dataframe

PASSAGE_BYTES = 384

# Character classes that are counted separately. All other bytes share one additional class.
_CHAR_CLASSES = [ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_BAGS_SCHEMA = "doc_id long, bag array<float>"
_WORD_LENGTHS = 16
_WORD_BUCKETS = 48
NUM_FEATURES = len(_CHAR_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 4


def encode_passages(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `NUM_FEATURES` features per passage and the passage count per document.

    Each text is split evenly into passages of at most `PASSAGE_BYTES`; an empty text yields one
    passage. The features are the relative frequencies of character classes, word lengths and hashed
    words, three repetition metrics, and the word count.
    """
    text_sizes = np.diff(chunk.offsets)
    passage_counts = np.maximum(-(-text_sizes // PASSAGE_BYTES), 1)
    doc_idx = lengths_to_segment_ids(passage_counts)
    starts = (
        chunk.offsets[doc_idx]
        + concat_ranges(0, passage_counts)
        * text_sizes[doc_idx]
        // passage_counts[doc_idx]
    )
    passages = Chunk(chunk.rows, chunk.data, np.append(starts, len(chunk.data)))
    words = split_on_whitespace(passages.lower())
    passage_idx = lengths_to_segment_ids(words.counts)
    codes = words.codes

    def sqrt_frequencies(
        lengths: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        bin_idx = (
            np.repeat(np.arange(len(doc_idx), dtype=np.int32) * num_bins, lengths)
            + values
        )
        histograms = np.bincount(bin_idx, minlength=len(doc_idx) * num_bins).reshape(
            -1, num_bins
        )
        return np.sqrt(histograms / np.maximum(lengths, 1)[:, None])

    def duplicate_mask(*columns: np.ndarray) -> np.ndarray:
        first_idx, group_ids = group_rows(columns)
        return first_idx[group_ids] != np.arange(len(group_ids))

    word_lengths = np.fromiter(
        map(len, words.vocabulary.to_numpy(zero_copy_only=False)), np.int64
    )
    repeat_masks = [
        ~run_start_mask(passage_idx, codes),
        duplicate_mask(passage_idx, codes),
        duplicate_mask(
            doc_idx[passage_idx],
            *(_lag_word_codes(codes, words.counts, lag) for lag in range(3)),
        ),
    ]
    features = [
        sqrt_frequencies(
            np.diff(passages.offsets),
            _BYTE_TO_CHAR_CLASS.take(chunk.data),
            len(_CHAR_CLASSES) + 1,
        ),
        sqrt_frequencies(
            words.counts,
            np.minimum(word_lengths, _WORD_LENGTHS)[codes] - 1,
            _WORD_LENGTHS,
        ),
        sqrt_frequencies(
            words.counts,
            (words.hashes() % _WORD_BUCKETS).astype(np.int32),
            _WORD_BUCKETS,
        ),
        *(sqrt_frequencies(words.counts, mask, 2)[:, 1:] for mask in repeat_masks),
        np.log1p(words.counts)[:, None],
    ]
    return np.hstack(features, dtype=np.float32), passage_counts


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
) -> GatedAttention:
    """Fit a quality model on ``labels``, which has ``doc_id`` and a binary ``label`` (0 or 1).

    Training uses a sample of whole documents, selected by ID hash and limited to ``max_documents``
    documents and ``max_passages`` total passages. Null labels and labels for unknown documents are
    ignored. Multiple labels for the same document are averaged.
    """
    texts = select_texts(docs)
    targets = labels.groupBy("doc_id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    num_passages = greatest(ceil(length("text") / PASSAGE_BYTES), lit(1))
    sampled_rows = (
        texts.select("doc_id", num_passages.alias("passages"))
        .join(targets.dropna(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .take(max_documents)
    )
    labels_by_id, passage_budget = {}, max_passages
    for row in sampled_rows:
        if row.passages <= passage_budget:
            labels_by_id[row.doc_id], passage_budget = (
                row.label,
                passage_budget - row.passages,
            )

    def encode_chunk(chunk: Chunk) -> Iterator[Columns]:
        features, passage_counts = encode_passages(chunk)
        bags = list_array(
            features.ravel(), lengths_to_offsets(passage_counts) * NUM_FEATURES
        )
        yield {"doc_id": chunk["doc_id"], "bag": bags}

    sample_ids = create_local_dataframe(
        docs.sparkSession, zip(labels_by_id), "doc_id long"
    )
    sample = texts.join(broadcast(sample_ids), "doc_id", "left_semi")
    encoded = map_chunks(sample, encode_chunk, _BAGS_SCHEMA).toArrow().sort_by("doc_id")
    bags = encoded["bag"].combine_chunks()
    return GatedAttention.fit(
        bags.flatten().to_numpy().reshape(-1, NUM_FEATURES),
        bags.value_lengths().to_numpy() // NUM_FEATURES,
        np.array([labels_by_id[doc_id] for doc_id in encoded["doc_id"].to_pylist()]),
    )


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return each ``doc_id`` with a ``score`` in [0, 1] and per-passage ``attention`` weights.

    Scores depend only on the text. A null or empty text is scored as one empty passage, and a model
    fitted without labels returns 0.5.
    """

    def score_chunk(chunk: Chunk) -> Iterator[Columns]:
        features, passage_counts = encode_passages(chunk)
        scores, weights = model.predict(features, passage_counts)
        attention = list_array(
            weights.astype(np.float32), lengths_to_offsets(passage_counts)
        )
        yield {"doc_id": chunk["doc_id"], "score": scores, "attention": attention}

    return map_chunks(
        select_texts(docs),
        score_chunk,
        "doc_id long, score double, attention array<float>",
    )


def _lag_word_codes(codes: np.ndarray, word_counts: np.ndarray, lag: int) -> np.ndarray:
    """Return the 1-based code of the word ``lag`` positions back in the passage, or 0 if none."""
    return np.where(concat_ranges(0, word_counts) >= lag, np.roll(codes, lag) + 1, 0)
