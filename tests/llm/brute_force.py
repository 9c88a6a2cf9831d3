"""Brute-force reference implementations of the operators. Texts are passed as ``{doc_id: text}``."""

import math
import re
import string
import zlib
from collections import Counter
from itertools import combinations

from quipuline.llm.tokens import load_tokenizer

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(ASCII_LOWERCASE_MAP))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def near_duplicates(
    texts: dict, shingle_size: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = split_lowercase_words(text)
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    components, degrees = {doc_id: doc_id for doc_id in texts}, Counter()
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees.update([left, right])
            low, high = sorted([components[left], components[right]])
            if low != high:
                components = {
                    doc_id: low if component_id == high else component_id
                    for doc_id, component_id in components.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in texts
    ]


def without_repeats(
    texts: dict, window_size: int = 50
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove byte windows seen in earlier documents, and return each document's removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + window_size]
            for offset in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + window_size] = b"x" * window_size
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 2 * num_repeated_words > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def word_scores(texts: dict, training_texts: list) -> dict[int, tuple[int, int, float]]:
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        scores[doc_id] = (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
        )
    return scores


def tokenize_texts(texts: dict, path: str | None = None) -> dict[int, list[int]]:
    tokenizer = load_tokenizer(path)
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def min_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum number of bins needed, by exhaustive search."""
    states = {()}
    for size in sorted(sizes, reverse=True):
        states = {
            tuple(sorted([*loads[:i], load + size, *loads[i + 1 :]]))
            for loads in states
            for i, load in enumerate([*loads, 0])
            if load + size <= capacity
        }
    return min(map(len, states))


def best_fit_loads(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)
