"""Batch tokenization with a ``tokenizers`` file, encoding each distinct word only once."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quipuline.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 3 << 19
BYTES_PER_CALL = 1 << 13

# UTF-8 leading bytes that never start a whitespace character. Non-ASCII whitespace starts with C2 or E1 to E3.
VISIBLE_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
PUNCTUATION = ".,;:!?"


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_offsets(texts: pa.Array, visible_bytes: bytes) -> np.ndarray:
    """Return word boundary offsets, limited to positions where the byte-level pre-tokenizer is guaranteed to split."""
    data, offsets = arrays.get_string_buffers(texts)
    raw = data.tobytes()

    def byte_mask(members: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in members for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    before_visible = byte_mask(visible_bytes)[1:] & ~is_boundary[1:-1]
    line_break = (data[:-1] == ord("\n")) & before_visible
    is_boundary[1:-1] |= line_break | (
        byte_mask(string.ascii_letters.encode())[:-1]
        & byte_mask(PUNCTUATION.encode())[1:]
    )
    is_boundary[:-2] |= line_break | ((data[:-1] == ord(" ")) & before_visible)
    return np.flatnonzero(is_boundary)


class WordCachingTokenizer:
    """Caching wrapper that returns the same token IDs as encoding whole texts without adding special tokens.

    A byte-level tokenizer never merges across words, and most words in a corpus repeat, so only distinct
    words are encoded and the first few megabytes of them are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core, and each tokenizers thread would retain its own cache indefinitely.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._by_word = self._keeps_words_apart() and vocabulary.keys() >= set(
            ByteLevel.alphabet()
        )
        # An added token terminates the preceding text, so whitespace splits differently before it than before a word.
        leading_bytes = b"".join(
            token.content.encode()[:1]
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._visible = VISIBLE_BYTES.translate(None, leading_bytes)
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.int32)
        self._sizes = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, offsets = arrays.get_string_buffers(texts)
        boundaries = word_offsets(texts, self._visible)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, arrays.to_binary_array(data, np.diff(boundaries))]
        )
        words, word_indices = arrays.dictionary_encode(words)
        new_ids, new_sizes = self._encode_words(words[num_cached:])
        ids = np.append(self._ids, new_ids)
        sizes = np.append(self._sizes, new_sizes)
        token_offsets = arrays.sizes_to_offsets(sizes)
        cache_size = np.searchsorted(
            arrays.get_string_buffers(words)[1][1:], MAX_CACHE_BYTES
        )
        self._words, self._ids, self._sizes = (
            words[:cache_size],
            ids[: token_offsets[cache_size]],
            sizes[:cache_size],
        )

        token_offsets = token_offsets[word_indices[num_cached:]]
        sizes = sizes[word_indices[num_cached:]]
        counts = arrays.segment_sums(
            sizes, np.diff(np.searchsorted(boundaries, offsets))
        )
        return ids[arrays.ranges(token_offsets, sizes)], counts.astype(np.int64)

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        spans_words = (
            token.lstrip
            or token.rstrip
            or not token.content.isascii()
            or set(token.content) & set(" \n" + PUNCTUATION)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            is_supported and self._tokenizer.normalizer is None and not any(spans_words)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words. Space-prefixed words can safely follow any word, so runs of them are concatenated for speed."""
        data, offsets = arrays.get_string_buffers(words)
        starts = offsets[:-1]
        space_prefixed = (data[starts] == ord(" ")) & (np.diff(offsets) > 1)
        space_prefixed[space_prefixed] = np.isin(
            data[starts[space_prefixed] + 1], list(self._visible)
        )
        boundaries = np.union1d(starts[~space_prefixed], [0, len(data)])
        ids, _ = self._encode_whole(arrays.to_binary_array(data, np.diff(boundaries)))
        return ids, np.diff(
            np.searchsorted(arrays.sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.int32)], []
        for rows in arrays.slice_by_bytes(texts, BYTES_PER_CALL):
            batch = texts[rows].cast(pa.string()).to_pylist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            sizes.extend(map(len, encoded))
        return np.concatenate(ids), np.array(sizes, np.int64)
