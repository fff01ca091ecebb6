"""Brute-force reference implementations of the operators."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, compress, groupby

from tests.llm.support import Texts, split_words


def unique_window_masks(
    sequences: Mapping[int, Sequence], window_size: int
) -> dict[int, list[bool]]:
    """Return a mask per sequence that is True for elements outside every duplicated window."""
    window_counts = Counter(
        sequence[start : start + window_size]
        for sequence in sequences.values()
        for start in range(len(sequence) - window_size + 1)
    )
    masks = {}
    for doc_id, sequence in sequences.items():
        masks[doc_id] = mask = [True] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            if window_counts[sequence[start : start + window_size]] > 1:
                mask[start : start + window_size] = [False] * window_size
    return masks


def without_repeated_bytes(
    texts: Texts, window_size: int
) -> list[tuple[int, int, int, bytes]]:
    """Return (doc_id, byte count, removed span count, remaining bytes) for each text."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return [
        (
            doc_id,
            len(mask),
            sum(not keep for keep, _ in groupby(mask)),
            bytes(compress(encoded[doc_id], mask)),
        )
        for doc_id, mask in unique_window_masks(encoded, window_size).items()
    ]


def remove_repeated_words(
    texts: Texts, window_size: int
) -> list[tuple[int, int, int, str]]:
    """Return (doc_id, word count, removed word count, remaining text) for each text."""
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    return [
        (
            doc_id,
            len(mask),
            mask.count(False),
            b" ".join(compress(words[doc_id], mask)).decode(),
        )
        for doc_id, mask in unique_window_masks(words, window_size).items()
    ]


def find_component_roots(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def find_near_duplicates(
    texts: Texts, shingle_size: int, threshold: str
) -> list[tuple[int, int, int, bool]]:
    """Return (doc_id, shingle count, component root, whether it is the root) for each text."""
    sizes, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles = {tuple(words[start : start + shingle_size]) for start in starts}
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), count))
    min_jaccard = Fraction(threshold)
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= min_jaccard * (sizes[a] + sizes[b] - n)
    ]
    return [
        (node, sizes[node], root, node == root)
        for node, root in find_component_roots([*texts], edges).items()
    ]
