"""Text encoding using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from array import array
from itertools import batched, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roomtide.llm.batches import binary_column, raw_bytes, to_strings

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Target size of the encoder's input slices, large enough that most words in a slice are duplicates.
ENCODING_SLICE_BYTES = 2 * 1024 * 1024

_CACHE_BYTES = 96 * 1024 * 1024
_BYTES_PER_ENTRY = 120
_WORDS_PER_CALL = 128


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_BLANK = _byte_mask(b" \n")
_LETTER = _byte_mask(string.ascii_letters.encode())
_PUNCTUATION = string.punctuation.replace("'", "").replace("_", "")
# In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
_MAY_START_SPACE = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"

_PROBE = "It's  a probe, isn't it?!\n\nYes: 12 345... été   à.\n end;\tof (the) text \n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Fast caching encoder that matches the library's output with ``add_special_tokens=False``.

    Most tokenizers never merge across the start of a word, so texts are split there, each distinct
    word is encoded once, and repeats are served from a bounded cache. If this changes the encoding
    of a probe text, the encoder falls back to tokenizing whole texts.

    ``end_id`` is appended to every text as the EOS id. With ``literal_specials``, special token
    strings in the input are encoded as ordinary text, which prevents special token injection.
    """

    def __init__(self, path: str, end_id: int, literal_specials: bool = False):
        self.end_id = end_id
        self._definition = Path(path).read_text("utf-8")
        self._literal_specials = literal_specials
        self._load()

    def __getstate__(self) -> tuple:
        return self.end_id, self._definition, self._literal_specials

    def __setstate__(self, state: tuple) -> None:
        # Each task has one core, so the library's threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.end_id, self._definition, self._literal_specials = state
        self._load()

    def _load(self) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._literal_specials
        max_id = max(self.end_id, *tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._forget()

        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_lead_bytes = b"".join(
            special.encode()[:1] for special in special_tokens
        )
        self._starts_word = ~_byte_mask(_MAY_START_SPACE + special_lead_bytes)
        special_byte_mask = _byte_mask("".join(special_tokens).encode())
        self._ends_word = _byte_mask(_PUNCTUATION.encode()) & ~special_byte_mask
        probe = " ".join([_PROBE, *special_tokens, "ab".join(_PUNCTUATION), _PROBE])
        self._by_word = True
        probe_ids = self.encode(pa.array([probe]))[0][:-1].tolist()
        self._by_word = (
            probe_ids == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._ids = array(self.dtype.char)
        self._bounds = array("q", [0])
        self._cached_bytes = 0

    def _remember(self, words: pa.Array) -> None:
        for chunk in batched(to_strings(words), _WORDS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                self._ids.extend(encoding.ids)
                self._bounds.append(len(self._ids))
        cache_idx = range(len(self._entries), len(self._entries) + len(words))
        self._entries.update(zip(words.to_pylist(), cache_idx))
        self._cached_bytes += words.nbytes + _BYTES_PER_ENTRY * len(words)

    def _entry_numbers(self, distinct_words: pa.Array) -> np.ndarray:
        if self._cached_bytes > _CACHE_BYTES:
            self._forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        cache_idx = np.fromiter(
            map(self._entries.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._entries) + np.arange(len(misses))
        self._remember(distinct_words.take(misses))
        return cache_idx

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: before a word's leading space or newline, and before trailing punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            positions = np.flatnonzero(data[1:-1] <= ord("?")) + 1
            prev_byte = data[positions - 1]
            curr_byte = data[positions]
            next_byte = data[positions + 1]
            is_word_start = _BLANK[curr_byte] & self._starts_word[next_byte]
            is_boundary[positions] = is_word_start | (
                _LETTER[prev_byte] & self._ends_word[curr_byte]
            )
            # Don't split at a text's last byte, since its lookahead byte belongs to the next text.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and per-text offsets."""
        data, text_offsets = raw_bytes(texts)
        word_offsets = self._word_bounds(data, text_offsets)
        words = binary_column(data, word_offsets).dictionary_encode()
        cache_idx = self._entry_numbers(words.dictionary)
        cache = pa.LargeListArray.from_arrays(
            np.frombuffer(self._bounds, np.int64), np.frombuffer(self._ids, self.dtype)
        )
        encoded = cache.take(cache_idx).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], self.end_id)
        return ids, token_offsets + np.arange(len(token_offsets))
