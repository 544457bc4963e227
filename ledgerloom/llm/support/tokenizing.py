"""Encode texts with a `tokenizers` file, caching the token ids of each distinct word.

BPE never merges across pre-tokenizer boundaries. Texts are therefore split where a boundary is
guaranteed, and the cached ids of their words are concatenated. The result is the same as
tokenizing the whole text.
"""

import os
import string
import sys
from array import array
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerloom.llm.support.arrays import lengths_to_offsets, to_binary_array

# Number of words whose token ids each worker caches. A full cache takes about 150 MB.
REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 4096

# Per-word encoding is only enabled if it matches whole-text encoding on this text.
_PROBE_TEXT = "It's 12.50, isn't it?  Yes:\n\n\tnaïve CAFÉ\r\n«да» a.b!! x;  y \n z... (end).\nOk "

# In each pair, a byte from the first set followed by one from the second marks a word boundary.
_SPLIT_RULES = (
    (string.ascii_letters + string.digits + string.punctuation, " \t\r\n"),
    (string.ascii_letters, ".,:;!?"),
)


class Vocabulary:
    """A tokenizer definition that is serialized with the tasks that use it.

    A relative `path` is resolved against the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, path: str):
        self._definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            "utf-8"
        )

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(
        self, texts: pa.BinaryArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        # This module is shipped with every task, so cache the encoder in one that outlives tasks.
        worker_state = sys.modules.setdefault(
            "ledgerloom_worker", ModuleType("ledgerloom_worker")
        )
        if getattr(worker_state, "definition", None) != self._definition:
            worker_state.encoder, worker_state.definition = (
                _Encoder(self._definition),
                self._definition,
            )
        ids, offsets = worker_state.encoder.encode(texts.to_pylist())
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _Encoder:
    def __init__(self, definition: str):
        # Each task has one core, so leave parallelism to Spark.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._splits = np.zeros((256, 256), bool)
        for before, after in _SPLIT_RULES:
            self._splits[np.ix_(list(before.encode()), list(after.encode()))] = True
        probe = [_PROBE_TEXT.encode()]
        self._splits_words = np.array_equal(
            self._by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self._by_word(texts) if self._splits_words else self._whole(texts)

    def _whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _unpack_token_ids(pa.array(self._ask(texts), pa.large_binary()))

    def _by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        word_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, token_offsets = _unpack_token_ids(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._splits.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        # No two-byte character from U+00C0 on is whitespace, so a space after one ends a word.
        is_boundary[2:-1] |= (
            (data[2:] == ord(" ")) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, distinct_words: pa.BinaryArray) -> pa.LargeBinaryArray:
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        # Common words are cached early, so evict the newest entries first (LIFO).
        for _ in range(
            min(
                len(self._known),
                len(self._known) + len(cache_misses) - REMEMBERED_WORDS,
            )
        ):
            self._known.popitem()
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, word, ids in zip(
                indices, words[indices], self._ask(words[indices])
            ):
                packed_ids[index] = self._known[word] = ids
        return pa.array(packed_ids, pa.large_binary())

    def _ask(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _unpack_token_ids(packed_ids: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat uint32 token ids and the token offset of each value."""
    _, offsets, data = packed_ids.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed_ids) + 1) // 4
    return np.frombuffer(data, np.uint32, offsets[-1]), offsets
