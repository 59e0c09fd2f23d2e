"""Tokenize text, using a word cache to avoid re-encoding repeated words.

Token ids are passed around as *packed ids*: a binary value of little-endian uint32s that can be
read with `numpy.frombuffer(ids, ID_TYPE)` and sliced or hashed with Spark's binary functions.
"""

import os
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from itertools import accumulate, islice, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from gridcast.llm.batches import ByteStrings

ID_TYPE = np.dtype("<u4")

# Per-worker word cache limits: the number of entries, and the maximum word length in bytes.
CACHED_WORDS = 600_000
_LONGEST_CACHED_WORD = 48

_WORDS_PER_CALL = 16_384
_WORDS_PER_LINE = 128

# If encoding this text word by word changes its token ids, fall back to encoding whole texts.
PROBE_TEXT = (
    "It's one of the\n\n  Two, don't.\n\t'll 12 345 .\r\n é\u00a0 Σ \u0301x!\n/ \n"
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def find_word_boundaries(texts: ByteStrings) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at the start and end of each text, before a space or newline that follows a
    visible character, and before a comma or period that follows a lowercase ASCII letter.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data > 0x7F))
    suffixes = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1] = False
    is_boundary[1:-1] |= ((data[1:] == 0x2C) | (data[1:] == 0x2E)) & (
        data[:-1] - 0x61 < 26
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Batch text encoder that wraps a function mapping strings to packed ids.

    With `by_word`, the function is called only on words (including their leading whitespace) that
    are missing from this worker's cache. The result is exact as long as no token spans a word and
    the whitespace or punctuation after it. If set, `end_id` is appended to every text.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        id_count: int,
        end_id: int | None = None,
        by_word: bool = True,
    ):
        self.id_count = max(id_count, (end_id or 0) + 1)
        self._encode = encode
        self._end_id = end_id
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._cached_words: int | None = None

    def remembering(self, cache_size: int) -> "TextEncoder":
        """Return an equivalent encoder that caches `cache_size` words per worker, to save memory."""
        clone = copy(self)
        clone._known, clone._cached_words = {}, cache_size
        return clone

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids of each text, treating null as empty."""
        chunks = [
            self.encode_run(chunk).to_arrow() for chunk in ByteStrings.of(texts).runs()
        ]
        return (
            pa.chunked_array(chunks, pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )

    def encode_run(self, texts: ByteStrings) -> ByteStrings:
        split_offsets = (
            find_word_boundaries(texts) if self._by_word else np.unique(texts.bounds)
        )
        words = ByteStrings(texts.data, split_offsets).to_arrow().dictionary_encode()
        distinct_word_ids = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, word_bounds = ByteStrings.of(distinct_word_ids.take(words.indices))
        bounds = word_bounds[np.searchsorted(split_offsets, texts.bounds)]
        if self._end_id is None:
            return ByteStrings(data, bounds)
        terminated_ids = np.insert(
            data.view(ID_TYPE), bounds[1:] // ID_TYPE.itemsize, self._end_id
        )
        return ByteStrings(
            terminated_ids.view(np.uint8),
            bounds + ID_TYPE.itemsize * np.arange(len(bounds)),
        )

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        cache_size = self._cached_words or CACHED_WORDS
        if len(self._known) > cache_size:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), cache_size // 2))
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, word_ids in enumerate(ids) if word_ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            strings = [words[index].decode(errors="replace") for index in indices]
            for index, word_ids in zip(indices, self._encode(strings)):
                ids[index] = word_ids
                if len(words[index]) <= _LONGEST_CACHED_WORD:
                    self._known[words[index]] = word_ids
        return pa.array(ids, pa.large_binary())


def _lines(words: list[str]) -> Iterator[list[str]]:
    """Group words into lines that can be concatenated without losing any word boundary."""
    line: list[str] = []
    for word in words:
        can_append = word[0] in " \n" and len(line) < _WORDS_PER_LINE
        if line and not (
            can_append and line[-1][-1] > " " and not line[-1][-1].isspace()
        ):
            yield line
            line = []
        line.append(word)
    yield line


def load_encoder(tokenizer_file: str, end_id: int | None = None) -> TextEncoder:
    """Load an encoder from a `tokenizers` file, which executors do not need access to.

    The tokenizer adds no special tokens, and any that appear in the input are encoded as plain text.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> Encoding:
        # This setting is lost when the tokenizer is serialized to an executor.
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False)

    def encode_texts(texts: list[str]) -> list[bytes]:
        return [packed(encode(text).ids) for text in texts]

    def encode_words(words: list[str]) -> Iterator[bytes]:
        # Per-call overhead dominates for single words, so encode whole lines and split by offset.
        for line in _lines(words):
            encoding = encode("".join(line))
            ids, token_ends = packed(encoding.ids), [end for _, end in encoding.offsets]
            split_offsets = (
                ID_TYPE.itemsize * bisect(token_ends, end)
                for end in accumulate(map(len, line))
            )
            yield from (ids[start:end] for start, end in pairwise([0, *split_offsets]))

    id_count = max(tokenizer.get_vocab().values()) + 1
    by_word = all(
        TextEncoder(encode_fn, id_count)(pa.array([PROBE_TEXT])).to_pylist()
        == encode_texts([PROBE_TEXT])
        for encode_fn in (encode_texts, encode_words)
    )
    return TextEncoder(
        encode_words if by_word else encode_texts, id_count, end_id, by_word
    )
