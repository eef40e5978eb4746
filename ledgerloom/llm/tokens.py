"""Encode text as little-endian 32-bit token ids using a `tokenizers` tokenizer file."""

import json
import re
import string
from collections.abc import Callable
from struct import pack

from tokenizers import Tokenizer

ID_BYTES = 4
# Maximum number of words in the token id cache (about 100 MB).
CACHED_WORDS = 650_000

# Config of a tokenizer that lowercases, drops whitespace and splits after each run of letters.
# With this config, a word's token ids do not depend on the surrounding words.
_WORD_BY_WORD = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Latin-1 letters, which normalization only lowercases.
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Punctuation that can follow a word without becoming part of a special token.
_MARKS = string.punctuation.encode().translate(None, b"<|>")
_BRACKETED = re.compile(r"<\S+>")


class _WordIdCache(dict):
    """Cache of token ids by word, populated on first use and cleared when full.

    Common words are quickly cached again, and a hit is a plain dict lookup with no LRU bookkeeping.
    """

    def __init__(self, encode_word: Callable[[bytes], bytes]):
        self._encode_word = encode_word

    def __missing__(self, word: bytes) -> bytes:
        token_ids = self._encode_word(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = token_ids
        return token_ids


class TokenEncoder:
    """Encodes full texts without special tokens, caching per word when that gives identical ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = all(
            config[name] == expected for name, expected in _WORD_BY_WORD.items()
        ) and all(
            _BRACKETED.fullmatch(token["content"]) for token in config["added_tokens"]
        )
        if self._by_word:
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            encoded_accented = (
                pre_tokenize(chr(code_point))[0][0] for code_point in range(0xDF, 0x100)
            )
            self._byte_spelling = [*map(chr, range(0xDF)), *encoded_accented]
            self._merge = self._tokenizer.model.tokenize
            token_ids = range(max(self._tokenizer.get_vocab().values()) + 1)
            self._id_bytes = [
                token_id.to_bytes(ID_BYTES, "little") for token_id in token_ids
            ]
        self._word_ids = _WordIdCache(self._encode_word)

    def encode(self, text: bytes) -> bytes:
        if self._by_word:
            return b"".join(map(self._word_ids.__getitem__, text.split()))
        return self._encode_text(text.decode())

    def close(self) -> None:
        """Clear the word cache explicitly, because Python workers are reused across tasks."""
        self._word_ids.clear()

    def _encode_text(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word. Alphabetic words skip preprocessing and reuse their normalized form's ids."""
        letters = word.rstrip(_MARKS)
        if letters.isalpha():
            normalized = letters.lower()
        elif _LETTERS.fullmatch(letters.decode()):
            normalized = letters.decode().lower().encode()
        else:
            return self._encode_text(word.decode())
        if normalized != word:
            return self._word_ids[normalized] + self._word_ids[word[len(letters) :]]
        byte_level_word = (
            word.decode()
            if word.isascii()
            else word.decode().translate(self._byte_spelling)
        )
        return b"".join(
            [self._id_bytes[token.id] for token in self._merge(byte_level_word)]
        )


def pack_ids(token_ids: list[int]) -> bytes:
    return pack(f"<{len(token_ids)}I", *token_ids)
