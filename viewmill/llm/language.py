"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements the method of Jauhiainen, Lindén and Jauhiainen (VarDial 2016). A word seen in any
language is scored by its log frequency in each. An out-of-vocabulary word gets the mean score of
its longest n-grams seen in any language. Features unseen in a language incur a fixed penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log10, make_valid_utf8

from viewmill.llm.arrays import (
    group_rows,
    hash_rows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    window_hashes,
)
from viewmill.llm.chunks import (
    CHUNK_BYTES,
    Chunk,
    Columns,
    code_points,
    hash_strings,
    map_chunks,
    split_lowercase,
)
from viewmill.llm.corpus import store, select_texts
from viewmill.scratch import release_tables

UNDETERMINED = "und"

_WORD_COUNTS_SCHEMA = "lang string, text string, count long"
_FEATURE_COUNTS_SCHEMA = "lang string, length int, key long, count long"
# Unicode categories that form words: letters and combining marks.
_WORD_CATEGORIES = "LM"
# Sentinel n-gram length for whole-word features.
_WHOLE_WORD = 0


@dataclass(frozen=True)
class LanguageModel:
    """Per-language scores for word and character n-gram features.

    For entry ``i``, the feature with hash ``keys[i]`` is ``10 ** gains[i]`` times as likely in
    ``languages[speakers[i]]`` as an unseen feature. Entries are sorted by key.
    """

    languages: list[str]
    longest_gram: int
    keys: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def predict(self, chunk: Chunk) -> Iterator[Columns]:
        """Yield each text's most likely language and its posterior probability."""
        labels = np.full(len(chunk), UNDETERMINED, object)
        scores = np.zeros(len(chunk))
        if self.languages:
            tokens = split_lowercase(chunk, _WORD_CATEGORIES)
            sum_by_text = partial(
                np.bincount, lengths_to_segment_ids(tokens.counts), minlength=len(chunk)
            )
            gains = self.word_gains(tokens.vocabulary)
            totals = np.stack([sum_by_text(column[tokens.codes]) for column in gains.T])
            has_letters = sum_by_text(_has_letter(tokens.vocabulary)[tokens.codes]) > 0
            labels[has_letters] = np.array(self.languages, object)[
                totals.argmax(0)[has_letters]
            ]
            scores[has_letters] = (
                1 / (10.0 ** (totals - totals.max(0))).sum(0)[has_letters]
            )
        yield {"doc_id": chunk["doc_id"], "lang_pred": labels, "score": scores}

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's gain per language, using its longest in-vocabulary features."""
        gains, is_known = self._mean_gains(
            np.arange(len(words)), hash_strings(words), len(words)
        )
        unseen_idx = np.flatnonzero(~is_known)
        for length in range(self.longest_gram, 0, -1):
            word_idx, keys = _hash_ngrams(words.take(unseen_idx), length)
            gains[unseen_idx], is_known = self._mean_gains(
                word_idx, keys, len(unseen_idx)
            )
            unseen_idx = unseen_idx[~is_known]
        return gains

    def _mean_gains(
        self, word_idx: np.ndarray, keys: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gains over its in-vocabulary keys, and whether it has any."""
        keys, inverse = np.unique(keys.view(np.int64), return_inverse=True)
        lo, hi = (
            np.searchsorted(self.keys, keys, s)[inverse] for s in ("left", "right")
        )
        entry_idx = concat_ranges(lo, hi - lo)
        num_langs = len(self.languages)
        flat_idx = np.repeat(word_idx, hi - lo) * num_langs + self.speakers[entry_idx]
        sums = np.bincount(
            flat_idx, self.gains[entry_idx], num_words * num_langs
        ).reshape(num_words, num_langs)
        known_counts = np.bincount(word_idx[hi > lo], minlength=num_words)
        return sums / np.maximum(known_counts, 1)[:, None], known_counts > 0


def fit_language_model(
    docs: DataFrame,
    longest_gram: int = 5,
    max_entries: int = 2**23,
    penalty: float = 7.0,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of documents with a non-null ``lang``.

    The model is broadcast, so features are pruned by relative frequency within their language,
    with a threshold that guarantees at most ``max_entries`` entries of 16 bytes each. Pruned words
    are scored by their n-grams. Unseen features are assigned the frequency ``10 ** -penalty``.
    Languages with no words are omitted.
    """
    lang = make_valid_utf8(col("lang").cast("string"))
    labelled_texts = select_texts(docs, repair=True, lang=lang).filter(
        col("lang").isNotNull()
    )
    word_counts = map_chunks(
        labelled_texts, _count_words, _WORD_COUNTS_SCHEMA, 3 * CHUNK_BYTES // 2
    )
    word_counts = store(
        word_counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    )
    feature_counts = map_chunks(
        word_counts, partial(_count_features, longest_gram), _FEATURE_COUNTS_SCHEMA
    )
    feature_counts = store(
        feature_counts.groupBy("lang", "length", "key").agg(
            F.sum("count").alias("count")
        )
    )

    totals = store(
        feature_counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    )
    relative_freq = col("count") / col("total")
    entries = (
        feature_counts.join(totals, ["lang", "length"])
        .filter(relative_freq >= totals.count() / max_entries)
        .select(
            "lang",
            "key",
            greatest(penalty + log10(relative_freq), lit(0)).cast("float"),
        )
        .toDF("lang", "key", "gain")
        .toArrow()
        .sort_by([("key", "ascending"), ("lang", "ascending")])
    )
    release_tables(word_counts, feature_counts, totals)
    languages = entries["lang"].unique().sort()
    lang_idx = pc.index_in(entries["lang"], languages)
    arrays = (
        column.to_numpy() for column in (entries["key"], lang_idx, entries["gain"])
    )
    return LanguageModel(languages.to_pylist(), longest_gram, *arrays)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with ``lang_pred`` and its posterior probability ``score``.

    Null texts and texts without letters are `UNDETERMINED` with score 0, as are all texts if the
    model has no languages. Ties, such as for an unknown script, resolve to the first language in
    sort order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    return map_chunks(
        select_texts(docs, repair=True),
        lambda chunk: LanguageModel(**broadcast_model.value).predict(chunk),
        "doc_id long, lang_pred string, score double",
    )


def _count_words(chunk: Chunk) -> Iterator[Columns]:
    tokens = split_lowercase(chunk, _WORD_CATEGORIES)
    languages = chunk.rows["lang"].dictionary_encode()
    lang_idx = np.repeat(languages.indices.to_numpy(), tokens.counts)
    first_idx, group_ids = group_rows([lang_idx, tokens.codes])
    yield {
        "lang": languages.dictionary.take(lang_idx[first_idx]),
        "text": tokens.vocabulary.take(tokens.codes[first_idx]),
        "count": np.bincount(group_ids),
    }


def _count_features(longest_gram: int, chunk: Chunk) -> Iterator[Columns]:
    """Aggregate word counts into per-language counts of whole-word and n-gram features."""
    words = chunk.rows["text"]
    word_counts = pa.table(chunk.rows.select(["lang", "count"]))
    for length in range(longest_gram + 1):
        if length == _WHOLE_WORD:
            word_idx = np.arange(len(chunk))
            keys = hash_strings(words)
        else:
            word_idx, keys = _hash_ngrams(words, length)
        features = word_counts.take(word_idx).append_column(
            "key", pa.array(keys.view(np.int64))
        )
        sums = features.group_by(["lang", "key"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        for batch in sums.rename_columns({"count_sum": "count"}).to_batches():
            columns = dict(zip(batch.column_names, batch.columns))
            yield columns | {"length": np.full(len(batch), length)}


def _hash_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's word index and hash. Words are space-padded when ``length`` > 1."""
    padding = " " * (length > 1)
    padded = [
        f"{padding}{word}{padding}" for word in words.to_numpy(zero_copy_only=False)
    ]
    word_lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    ngram_counts = np.maximum(word_lengths - length + 1, 0)
    hashes = window_hashes(hash_rows(code_points("".join(padded))), length)
    return (
        lengths_to_segment_ids(ngram_counts),
        hashes[concat_ranges(lengths_to_offsets(word_lengths)[:-1], ngram_counts)],
    )


def _has_letter(words: pa.Array) -> np.ndarray:
    """Return whether each word contains a character other than a combining mark."""
    return pc.match_substring_regex(words, r"\PM").to_numpy(zero_copy_only=False)
