"""Scores documents with a hierarchical Pitman-Yor bigram model of the corpus (Teh, ACL 2006).

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the tokens that follow it. Each of its tables adds a customer to the shared root restaurant,
whose base distribution is uniform over the vocabulary plus one unknown word. Seating arrangements
are drawn by Gibbs sampling, and a token's probability is averaged over the sweeps after burn-in.

The model holds every word and bigram of the training texts and is always distributed. Bigrams are
sharded by a hash of both words, and words by their own hash. Each task pre-aggregates by key before
sending counts or lookup requests, so frequent words do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from viewmill.llm.arrays import group_rows, hash_rows, lengths_to_offsets
from viewmill.llm.chunks import Chunk, Columns, hash_strings, split_on_whitespace
from viewmill.llm.corpus import Corpus, store
from viewmill.llm.parcels import (
    SHARD_RECORDS,
    Inbox,
    ShardMessage,
    Records,
    collect_messages,
    partition_records,
    map_text_chunks,
    gather,
    filter_by_kind,
    map_messages,
    per_shard,
    gather_responses,
    send_responses,
    shard_count,
    store_messages,
)
from viewmill.llm.seating import RestaurantParams
from viewmill.scratch import release_tables

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_BYTES_PER_TOKEN = 6
# Words and bigrams are deduplicated per chunk, so a chunk sends fewer records than it has tokens.
_TOKENS_PER_WORD, _TOKENS_PER_BIGRAM = 4, 1.5
# Saved per word and sweep: its own restaurant's table count, and its root customers and tables.
_SEATING_COLUMNS = "own", "customers", "tables"


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters for both model levels, and the numbers of burn-in and averaged sweeps."""

    context: RestaurantParams = RestaurantParams(discount=0.85, strength=20.0)
    root: RestaurantParams = RestaurantParams(discount=0.65, strength=100.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0


class _ShardLayout(NamedTuple):
    """Shard counts for words and bigrams. A word's shard is its id modulo ``words``."""

    words: int
    bigrams: int

    def bigram_shards(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return hash_rows(context, word) % self.bigrams


class _ModelTotals(NamedTuple):
    """The training token count, the vocabulary size, and the state of the root restaurant."""

    tokens: int = 0
    words: int = 0
    customers: int = 0
    tables: int = 0
    mass: float = 0.0


def score_documents(
    docs: DataFrame,
    is_training: Column | None = None,
    model: PitmanYor = PitmanYor(),
    shard_records: int = SHARD_RECORDS,
    n_batches: int = 2,
) -> DataFrame:
    """Train on the documents where ``is_training`` is true (default: all) and score every document.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended, so a null
    or empty text has one token. Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, the log10 probability under an add-one unigram model as ``base_score`` and
    under this model as ``score``, and ``perplexity``. Without training texts both scores are 0.

    Scores are deterministic for the same documents, settings and seed. Scoring runs in up to
    ``n_batches`` batches, and only one batch's shuffle data is on disk at a time.
    """
    train_flag = lit(True) if is_training is None else coalesce(is_training, lit(False))
    corpus = Corpus.of(docs, learns=train_flag)
    estimated_tokens = corpus.size / _BYTES_PER_TOKEN + corpus.documents
    layout = _ShardLayout(
        words=shard_count(estimated_tokens / _TOKENS_PER_WORD, shard_records),
        bigrams=shard_count(estimated_tokens / _TOKENS_PER_BIGRAM, shard_records),
    )
    texts = _assign_token_ids(corpus.texts, layout)
    partial_counts = map_messages(texts, partial(_send_bigrams, layout))
    bigram_counts = store_messages(
        per_shard([partial_counts], partial(_aggregate_bigram_counts, layout))
    )
    seating, words, totals = _sample_seatings(bigram_counts, layout, model)

    n_batches = min(n_batches, layout.words)
    scores = []
    for batch in range(n_batches):
        chunks = texts.filter(pmod(xxhash64("shard"), lit(n_batches)) == batch)
        bigram_requests = map_messages(chunks, partial(_request_bigram_stats, layout))
        word_requests = map_messages(chunks, partial(_request_word_stats, layout))
        bigram_inputs = [
            filter_by_kind(bigram_counts, "single"),
            filter_by_kind(seating, "seated"),
            bigram_requests,
        ]
        responses = [
            per_shard(bigram_inputs, _lookup_bigram_stats),
            per_shard(
                [filter_by_kind(words, "words"), word_requests],
                partial(_lookup_word_stats, model.samples),
            ),
        ]
        score_chunk = partial(_score_chunk, layout, model, totals)
        scores.append(
            store(per_shard([chunks, *responses], score_chunk, _SCORES_SCHEMA))
        )
    release_tables(texts, bigram_counts, seating, words)
    return reduce(DataFrame.union, scores).select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(totals[0].tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(lit(10), -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _assign_token_ids(texts: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Tokenize the corpus and materialize its chunks with compact, corpus-wide token ids.

    Words are identified by a 64-bit hash. A chunk's id is the id of its first document.
    """

    def tokenize_chunk(chunk: Chunk) -> Iterator[ShardMessage]:
        words = split_on_whitespace(chunk.lower())
        chunk_id = int(chunk["doc_id"][0])
        hashes = np.append(hash_strings(words.vocabulary), hash_strings(pa.array([""])))
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        shards = hashes % layout.words
        yield from partition_records("hashes", shards, sender=chunk_id, hash=hashes)
        documents = {
            "doc_id": chunk["doc_id"],
            "learns": chunk["learns"],
            "size": words.counts + 1,
        }
        yield ShardMessage(
            chunk_id, "text", documents | {"tokens": codes, "shards": shards}
        )

    def rank_hashes(shard: int, inbox: Inbox) -> Iterator[ShardMessage]:
        ranks = np.unique(*gather(inbox["hashes"], "hash"), return_inverse=True)[1]
        return send_responses("ids", shard, inbox["hashes"], "hash", rank=ranks)

    def attach_global_ids(name: int, inbox: Inbox) -> Iterator[ShardMessage]:
        (text,) = inbox["text"]
        shards = text.pop("shards")
        ids = gather_responses(inbox["ids"], shards)["rank"] * layout.words + shards
        yield ShardMessage(name, "text", text | {"vocabulary": ids})

    tokenized = store_messages(map_text_chunks(texts, tokenize_chunk))
    ids = per_shard([filter_by_kind(tokenized, "hashes")], rank_hashes)
    encoded = store_messages(
        per_shard([filter_by_kind(tokenized, "text"), ids], attach_global_ids)
    )
    release_tables(tokenized)
    return encoded


def _extract_bigrams(text: Records) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct bigrams as vocabulary indices, and each token's bigram index.

    Every document ends with the end token, which is therefore the context of every first word.
    """
    codes = text["tokens"]
    contexts = np.roll(text["tokens"], 1)
    ranks = group_rows([text["vocabulary"]])[1]
    first_rows, bigram_idx = group_rows([ranks[contexts], ranks[codes]])
    return contexts[first_rows], codes[first_rows], bigram_idx


def _send_bigrams(
    layout: _ShardLayout, _: int, text: Records
) -> Iterator[ShardMessage]:
    context, word, bigram_idx = _extract_bigrams(text)
    counts = np.bincount(
        bigram_idx[np.repeat(text["learns"] > 0, text["size"])], minlength=len(word)
    )
    context, word = (text["vocabulary"][codes[counts > 0]] for codes in (context, word))
    shards = layout.bigram_shards(context, word)
    return partition_records(
        "counts", shards, context=context, word=word, count=counts[counts > 0]
    )


def _aggregate_bigram_counts(
    layout: _ShardLayout, shard: int, inbox: Inbox
) -> Iterator[ShardMessage]:
    """Sum a shard's bigram counts and give each bigram one table; singletons need no resampling."""
    context, word, count = gather(inbox["counts"], "context", "word", "count")
    first_rows, bigram_idx = group_rows([context, word])
    context = context[first_rows]
    word = word[first_rows]
    count = _sum_by_group(bigram_idx, count)
    is_singleton = count == 1
    ones = np.ones_like(count)
    yield ShardMessage(
        shard, "single", {"context": context[is_singleton], "word": word[is_singleton]}
    )
    seating = {"context": context, "word": word, "count": count, "further": ones - 1}
    seating = {name: column[~is_singleton] for name, column in seating.items()}
    yield ShardMessage(shard, "seated", seating)
    yield from _send_table_counts(layout, shard, seating, seating["further"])

    ids, context_idx, word_idx = _index_bigram_words(context, word)
    pairs = {
        "count": (word_idx, count),
        "dishes": (context_idx, ones),
        "contexts": (word_idx, ones),
    }
    sums = {name: _sum_by_group(*pair, len(ids)) for name, pair in pairs.items()}
    yield from partition_records("usage", ids % layout.words, id=ids, **sums)


def _sample_seatings(
    bigram_counts: DataFrame, layout: _ShardLayout, model: PitmanYor
) -> tuple[DataFrame, DataFrame, list[_ModelTotals]]:
    """Gibbs-sample both levels in turn; return their DataFrames and each retained sweep's totals.

    The root samples an explicit word distribution, given which the contexts are independent.
    """
    rng = np.random.default_rng(model.seed)

    def resample_root(
        sweep: int, inputs: list[DataFrame], previous: _ModelTotals
    ) -> tuple[DataFrame, _ModelTotals]:
        weight = (
            model.root.draw_openness(previous.tables, rng) / (previous.words + 1)
            if sweep
            else 0.0
        )
        messages = store_messages(
            per_shard(inputs, partial(_resample_root_seating, model, sweep, weight))
        )
        *counts, mass = gather(
            collect_messages(filter_by_kind(messages, "totals")), *_ModelTotals._fields
        )
        return messages, _ModelTotals(
            *(int(c.sum()) for c in counts), _bits_to_floats(mass).sum()
        )

    seating, sweep_totals = bigram_counts, []
    words, totals = resample_root(
        0, [filter_by_kind(bigram_counts, "usage", "tables")], _ModelTotals()
    )
    for sweep in range(1, model.burn_in + model.samples + 1):
        base_mass = rng.gamma(model.root.strength + model.root.discount * totals.tables)
        mass_params = base_mass / (totals.words + 1), totals.mass + base_mass
        resample_contexts = partial(
            _resample_context_seating, layout, model, sweep, *mass_params
        )
        stale_dfs = [words] if seating is bigram_counts else [words, seating]
        context_inputs = [
            filter_by_kind(seating, "seated"),
            filter_by_kind(words, "draws"),
        ]
        seating = store_messages(per_shard(context_inputs, resample_contexts))
        root_inputs = [
            filter_by_kind(words, "words"),
            filter_by_kind(seating, "tables"),
        ]
        words, totals = resample_root(sweep, root_inputs, totals)
        release_tables(*stale_dfs)
        sweep_totals.append(totals)
    return seating, words, sweep_totals[model.burn_in :]


def _resample_context_seating(
    layout: _ShardLayout,
    model: PitmanYor,
    sweep: int,
    least_mass: float,
    all_mass: float,
    shard: int,
    inbox: Inbox,
) -> Iterator[ShardMessage]:
    """Resample the table counts of a shard's repeated bigrams.

    The ``further`` column sums each bigram's tables beyond the first over the retained sweeps.
    """
    (seating,) = inbox["seated"]
    if len(seating["count"]):
        ids, context_idx, word_idx = _index_bigram_words(
            seating["context"], seating["word"]
        )
        draws = gather_responses(inbox["draws"], ids % layout.words)
        parent_probs = (_bits_to_floats(draws["mass"]) + least_mass) / all_mass
        weights = (
            _bits_to_floats(draws["openness"])[context_idx] * parent_probs[word_idx]
        )
        rng = np.random.default_rng([model.seed, 1, sweep, shard])
        extra_tables = model.context.draw_tables(seating["count"], weights, rng) - 1
        seating["further"] += extra_tables * (sweep > model.burn_in)
        yield from _send_table_counts(layout, shard, seating, extra_tables)
    yield ShardMessage(shard, "seated", seating)


def _send_table_counts(
    layout: _ShardLayout, shard: int, seating: Records, extra_tables: np.ndarray
) -> Iterator[ShardMessage]:
    """Sum this shard's extra tables by context and by word, and send the sums to the word shards."""
    ids, context_idx, word_idx = _index_bigram_words(
        seating["context"], seating["word"]
    )
    by_context, by_word = (
        _sum_by_group(idx, extra_tables, len(ids)) for idx in (context_idx, word_idx)
    )
    shards = ids % layout.words
    return partition_records(
        "tables", shards, sender=shard, id=ids, dishes=by_context, contexts=by_word
    )


def _resample_root_seating(
    model: PitmanYor, sweep: int, weight: float, shard: int, inbox: Inbox
) -> Iterator[ShardMessage]:
    """Resample a shard's root tables, each word's mass, and its new-table weight as a context."""
    if inbox["words"]:
        (words,) = inbox["words"]
    else:
        ids, *usage = gather(inbox["usage"], "id", "count", "dishes", "contexts")
        first_rows, word_idx = group_rows([ids])
        words = dict(
            zip(
                ("count", "dishes", "contexts"),
                (_sum_by_group(word_idx, c) for c in usage),
            )
        )
        words["id"] = ids[first_rows]
    requested, extra_by_context, extra_by_word = gather(
        inbox["tables"], "id", "dishes", "contexts"
    )
    requested = np.searchsorted(words["id"], requested)
    n_words = len(words["id"])
    context_tables = words["dishes"] + _sum_by_group(
        requested, extra_by_context, n_words
    )
    customers = words["contexts"] + _sum_by_group(requested, extra_by_word, n_words)

    rng = np.random.default_rng([model.seed, 2, sweep, shard])
    tables = model.root.draw_tables(customers, np.full(n_words, weight), rng)
    mass = rng.gamma(customers - model.root.discount * tables)
    new_table_weights = model.context.draw_openness(context_tables, rng)
    if (sample := sweep - model.burn_in - 1) >= 0:
        seating = zip(_SEATING_COLUMNS, (context_tables, customers, tables))
        words |= {f"{name}{sample}": column for name, column in seating}
    yield ShardMessage(shard, "words", words)
    draws = {
        "mass": _floats_to_bits(mass)[requested],
        "openness": _floats_to_bits(new_table_weights)[requested],
    }
    yield from send_responses("draws", shard, inbox["tables"], "id", **draws)
    counts = words["count"].sum(), n_words, customers.sum(), tables.sum()
    totals = _ModelTotals(*counts, mass=_floats_to_bits(mass.sum()))
    yield ShardMessage(
        shard, "totals", {name: np.array([n]) for name, n in totals._asdict().items()}
    )


def _request_bigram_stats(
    layout: _ShardLayout, name: int, text: Records
) -> Iterator[ShardMessage]:
    context, word = (text["vocabulary"][codes] for codes in _extract_bigrams(text)[:2])
    shards = layout.bigram_shards(context, word)
    return partition_records("asked", shards, sender=name, context=context, word=word)


def _request_word_stats(
    layout: _ShardLayout, name: int, text: Records
) -> Iterator[ShardMessage]:
    return partition_records(
        "asked", text["vocabulary"] % layout.words, sender=name, id=text["vocabulary"]
    )


def _lookup_bigram_stats(shard: int, inbox: Inbox) -> Iterator[ShardMessage]:
    """Respond with the count and extra tables of each requested bigram, or 0 if it is unknown."""
    count, extra_tables = gather(inbox["seated"], "count", "further")
    parts = [inbox["seated"], inbox["single"], inbox["asked"]]
    bigram_idx = group_rows(gather(sum(parts, []), "context", "word"))[1]
    sizes = [sum(len(records["word"]) for records in part) for part in parts]
    repeated, singletons, requested = np.split(bigram_idx, np.cumsum(sizes[:-1]))
    counts, extra_table_counts = np.zeros((2, len(bigram_idx)), np.int64)
    counts[singletons], counts[repeated], extra_table_counts[repeated] = (
        1,
        count,
        extra_tables,
    )
    results = {"count": counts[requested], "further": extra_table_counts[requested]}
    return send_responses("bigrams", shard, inbox["asked"], "word", **results)


def _lookup_word_stats(
    samples: int, shard: int, inbox: Inbox
) -> Iterator[ShardMessage]:
    """Respond with the count and retained seatings of each requested word, or 0 if it is unknown."""
    names = [
        "count",
        *(f"{name}{sample}" for sample in range(samples) for name in _SEATING_COLUMNS),
    ]
    (requested,), (ids, *columns) = gather(inbox["asked"], "id"), gather(
        inbox["words"], "id", *names
    )
    positions = np.searchsorted(ids, requested)
    positions[np.append(ids, -1)[positions] != requested] = len(ids)
    results = {
        name: np.append(column, 0)[positions] for name, column in zip(names, columns)
    }
    return send_responses("words", shard, inbox["asked"], "id", **results)


def _score_chunk(
    layout: _ShardLayout,
    model: PitmanYor,
    totals: list[_ModelTotals],
    _: int,
    inbox: Inbox,
) -> Iterator[Columns]:
    (text,) = inbox["text"]
    context, word, bigram_idx = _extract_bigrams(text)
    ids = text["vocabulary"]
    words = gather_responses(inbox.pop("words"), ids % layout.words)
    bigrams = gather_responses(
        inbox.pop("bigrams"), layout.bigram_shards(ids[context], ids[word])
    )
    # Predictions are linear in the bigram's table count, so its mean can be used for every sample.
    mean_tables = np.minimum(bigrams["count"], 1) + bigrams["further"] / len(totals)
    # Each token has exactly one successor, so a context's customer count equals its word count.
    customers = words["count"][context]

    prob_sums = np.zeros(len(word))
    for sample, root in enumerate(totals):
        seating = (
            words[f"customers{sample}"],
            words[f"tables{sample}"],
            root.customers,
            root.tables,
        )
        parent_probs = model.root.predict(*seating, 1 / (root.words + 1))[word]
        context_tables = words[f"own{sample}"][context]
        prob_sums += model.context.predict(
            bigrams["count"], mean_tables, customers, context_tables, parent_probs
        )
    unigram_probs = (words["count"] + 1) / (totals[0].tokens + totals[0].words + 1)
    doc_starts = lengths_to_offsets(text["size"])[:-1]
    yield {
        "doc_id": text["doc_id"],
        "n_tokens": text["size"],
        "n_known": np.add.reduceat(
            np.minimum(words["count"], 1)[text["tokens"]], doc_starts
        ),
        "base_score": np.add.reduceat(
            np.log10(unigram_probs)[text["tokens"]], doc_starts
        ),
        "score": np.add.reduceat(
            np.log10(prob_sums / len(totals))[bigram_idx], doc_starts
        ),
    }


def _index_bigram_words(
    context: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bigrams' distinct word ids, and the index of each context and word among them."""
    all_ids = np.concatenate([context, word])
    first_rows, indices = group_rows([all_ids])
    return all_ids[first_rows], *np.split(indices, 2)


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(groups, values, min_length).astype(np.int64)


def _floats_to_bits(values: np.ndarray) -> np.ndarray:
    """Cast to float32 and reinterpret the bits as int32, since messages carry only integers."""
    return np.asarray(values, np.float32).view(np.int32)


def _bits_to_floats(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.int32).view(np.float32).astype(float)
