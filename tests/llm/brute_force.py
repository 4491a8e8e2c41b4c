"""Brute-force reference implementations used to verify the corpus operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

Document = tuple[int | None, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """For each text, return the maximal byte ranges covered by windows that occur more than once in the corpus."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + window_size]
        for content in contents
        for i in range(len(content) - window_size + 1)
    )
    spans = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - window_size + 1):
            if window_counts[content[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        spans.append([match.span() for match in re.finditer(b"\1+", duplicate_mask)])
    return spans


def expected_repeat_report(docs: Sequence[Document], window_size: int) -> list[tuple]:
    report = []
    for (doc_id, text), spans in zip(
        docs, repeated_spans([text for _, text in docs], window_size)
    ):
        content = (text or "").encode()
        deduped = bytearray(content)
        for start, end in reversed(spans):
            del deduped[start:end]
        report.append(
            (
                doc_id,
                len(content),
                len(content) - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    return report


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, 1))
    } - {()}


def near_duplicate_groups(
    docs: Sequence[Document], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_pct * (
            len(left) + len(right) - intersection_size
        )

    roots = smallest_reachable(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in docs
    ]


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by duplicate 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    duplicate_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def normalize_words(text: str | None) -> list[str]:
    return [
        normalized
        for word in words(text)
        if (normalized := "".join(filter(str.isalnum, word.lower())))
    ]


def overlaps(
    text: str | None,
    benchmark_item: str | None,
    window: int = 13,
    substitutions: int = 2,
    min_words: int = 7,
) -> bool:
    doc_words = normalize_words(text)
    item_words = normalize_words(benchmark_item)
    if len(item_words) < window:
        window, substitutions = len(item_words), 0
    return len(item_words) >= min_words and any(
        sum(
            a != b
            for a, b in zip(doc_words[i : i + window], item_words[j : j + window])
        )
        <= substitutions
        for i in range(len(doc_words) - window + 1)
        for j in range(len(item_words) - window + 1)
    )
