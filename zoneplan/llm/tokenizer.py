"""A serializable wrapper around a ``tokenizers`` tokenizer, for use on Spark executors."""

import json
import os
import re
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from zoneplan.llm.batches import sizes_to_offsets, list_array, slice_texts
from zoneplan.llm.memo import WordCache
from zoneplan.llm.words import NON_WHITESPACE, as_bytes, split_words

# Limit the batch size, since the library uses about 100 bytes of memory per token.
_BATCH_BYTES = 1 << 16

# Per-call overhead costs as much as encoding a word, so batch words with a separator after each.
_WORDS_PER_CALL = 128
_SEPARATOR = "\x01"

# In UTF-8, no character with a lower leading byte combines with the preceding letter.
_FIRST_COMBINING_BYTE = 0xCC

# Normalizer and pre-tokenizer config, as it appears in the JSON definition, of a tokenizer that
# lowercases text, drops whitespace, and always splits at whitespace and from letter to punctuation.
_WORDWISE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": _WORDWISE_PATTERN,
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by its JSON definition. It does not add special tokens.

    If the definition shows that words are encoded independently, each distinct word is tokenized
    only once. The token ids are the same either way.
    """

    definition: str

    @classmethod
    def load(cls, path: str) -> "Tokenizer":
        """Load a tokenizer file. The file does not need to exist on the executors."""
        return cls(Path(path).read_text("utf-8"))

    @property
    def vocabulary(self) -> int:
        """One more than the largest id."""
        return max(_LoadedTokenizer(self.definition).library.get_vocab().values()) + 1

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        tokenizer = _load_cached_tokenizer(self.definition)
        if not tokenizer.by_word:
            return tokenizer.encode(texts)
        words = split_words(tokenizer.plainer(texts), NON_WHITESPACE)
        return words.spell_out(tokenizer.encode_words(words.distinct))


def supports_wordwise_encoding(definition: str) -> bool:
    """Return whether encoding word by word is known to give the same ids as encoding whole text."""
    config = json.loads(definition)
    return (
        (config.get("normalizer") or {}).get("normalizers") == _WORDWISE_NORMALISERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORDWISE_SPLITTERS
        and not config["model"].get("dropout")
        and not any(
            token["normalized"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in config.get("added_tokens", ())
        )
    )


class _LoadedTokenizer:
    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = tokenizers.Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.by_word = supports_wordwise_encoding(definition)
        self.encode_words = WordCache(self._encode_together, np.int32)
        self._added = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation).difference(*self._added)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            texts[chunk].to_pylist() for chunk in slice_texts(texts, _BATCH_BYTES)
        )
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self.library.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        offsets = sizes_to_offsets(list(map(len, ids)))
        return list_array(
            np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets
        )

    def plainer(self, texts: pa.Array) -> pa.Array:
        """Lowercase A-Z and split off trailing punctuation to reduce the distinct word count."""
        data = b"".join(as_bytes(texts))
        offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        chars = np.frombuffer(data + b" ", np.uint8)
        is_letter = (chars[:-1] | 0x20) - ord("a") < 26
        can_lowercase = is_letter & (chars[1:] < _FIRST_COMBINING_BYTE)
        lowercased = (chars[:-1] | can_lowercase.view(np.uint8) * 0x20).tobytes()
        # Added tokens are matched before lowercasing, so it must not create or remove a match.
        if not any(token.lower().encode() in lowercased for token in self._added):
            data = lowercased
        is_punctuation = np.frombuffer(data.translate(self._is_mark), bool)
        split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:])
        spaced = np.insert(np.frombuffer(data, np.uint8), split_points + 1, ord(" "))
        offsets = (offsets + split_points.searchsorted(offsets)).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode words in joined batches, or individually if any word contains the separator id."""
        separator_ids = self.library.encode(_SEPARATOR, add_special_tokens=False).ids
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        delimited = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        ids = self.encode(
            pc.binary_join(list_array(delimited, batch_offsets), " ")
        ).values.to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(word_ends) != len(words):
            return self.encode(words)
        return list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


# Each worker process reuses its tokenizer and word cache across tasks.
_load_cached_tokenizer = lru_cache(maxsize=1)(_LoadedTokenizer)
