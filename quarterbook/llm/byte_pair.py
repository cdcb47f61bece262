"""Encode texts with the tokenizers library, caching the token IDs of each distinct word."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarterbook.llm.arrays import lengths_to_offsets
from quarterbook.llm.words import unflatten_bytes, distinct, flat_bytes

# Per-worker cache budget for words and token IDs, assuming about 120 bytes of overhead per word.
_CACHE_BYTES = 128 << 20
_WORDS_PER_CALL = 256
# UTF-8 lead bytes that can start a whitespace or control character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Caching encoder that returns the same IDs as the library, without adding special tokens.

    A byte-level BPE never merges across the start of the last whitespace character before a word,
    so texts are split there and the token IDs of each piece are cached. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        # Byte-level tokens use one character per byte.
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        config = json.loads(self._tokenizer.to_str())
        self._splits_at_words = _splits_at_words(config)
        added_lead_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self._starts_word = np.array(
            [
                byte not in _WHITESPACE_LEAD_BYTES + added_lead_bytes
                for byte in range(256)
            ]
        )
        self._memo, self._memo_bytes = {}, 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs as the raw bytes of an `id_type` array."""
        if not self._splits_at_words:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
            )
        data, offsets = flat_bytes(texts)
        space_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions] = self._starts_word.take(
            data.take(space_positions + 1)
        )
        is_boundary[offsets - 1] = False
        # A period or comma after a letter also starts a token. Split there to reduce distinct words.
        punct_positions = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[punct_positions] = (
            data.take(punct_positions - 1) | 0x20
        ) - np.uint8(ord("a")) < 26
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, word_ids = distinct(unflatten_bytes(data, boundaries))
        encoded = pa.array(
            self._look_up(words.to_numpy(False).tolist()), pa.large_binary()
        )
        id_bytes, id_offsets = flat_bytes(encoded.take(word_ids))
        return unflatten_bytes(
            id_bytes, id_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._memo.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        joinable_words = [
            word for word in cache_misses if word[:1] == b" " and word[1:].isalnum()
        ]
        new_entries = self._ask(joinable_words, joined=True)
        new_entries |= self._ask(
            [word for word in cache_misses if word not in new_entries], joined=False
        )
        if self._memo_bytes < _CACHE_BYTES:
            self._memo |= new_entries
            self._memo_bytes += 120 * len(new_entries) + 2 * sum(map(len, new_entries))
        return [ids or new_entries[word] for word, ids in zip(words, cached_ids)]

    def _ask(self, words: list[bytes], joined: bool) -> dict[bytes, bytes]:
        """Tokenize words in batches. Space-prefixed alphanumeric words can be `joined` for speed."""
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            parts = [part.decode() for part in ([b"".join(batch)] if joined else batch)]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [parts], is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
        ids = np.array(ids, self.id_type)
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return dict(
            zip(
                words,
                unflatten_bytes(ids.view(np.uint8), id_offsets * ids.itemsize).to_numpy(
                    False
                ),
            )
        )


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        config["model"]["type"] == "BPE"
        and not any(
            map(
                config["model"].get, ("end_of_word_suffix", "continuing_subword_prefix")
            )
        )
        and not config["model"].get("dropout")
        and config["normalizer"] is None
        and required_settings.items() <= pre_tokenizer.items()
        and all(map(_is_intraword_token, config["added_tokens"]))
    )


def _is_intraword_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        token["content"].isascii()
        and not is_context_sensitive
        and not set(token["content"]) & set(" \n.,")
    )
