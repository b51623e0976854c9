"""Loading of public vocabularies, and pre-tokenization that lets BPE merges be cached per distinct word."""

import json
import os
import unicodedata
from collections.abc import Callable
from pathlib import Path

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Default pre-tokenization regex for byte-level tokenizers whose config does not specify one.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(0x100)
]
_UNICODE_TO_BYTE = {
    code_point: byte for byte, code_point in enumerate(_BYTE_TO_UNICODE)
}


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, so the file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class BoundedCache(dict):
    """Memoization cache that stores results only for short string keys and is cleared when full."""

    MOST_ENTRIES = 400_000
    LONGEST_KEY = 64

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: str | bytes) -> object:
        value = self._function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.MOST_ENTRIES:
                self.clear()
            self[key] = value
        return value


class BytePairTokenizer:
    """Byte-level BPE tokenizer for a `tokenizers` JSON file, with separate pre-tokenization and merge steps.

    The library spends most of its time tracking character offsets. A plain regex is much faster, and is used
    for any text whose characters have all been verified to split the same way as in the library.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizers = _get_steps_by_type(config["pre_tokenizer"], "pretokenizers")
        if config["model"]["type"] != "BPE" or "ByteLevel" not in pre_tokenizers:
            raise ValueError("The vocabulary is not a byte-level BPE")
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._merge = self._library.model.tokenize
        self._normalizers = _get_steps_by_type(config["normalizer"], "normalizers")
        pattern = (
            pre_tokenizers.get("Split", {})
            .get("pattern", {})
            .get("Regex", BYTE_LEVEL_PATTERN)
        )
        self._pattern = regex.compile(pattern)
        self._word_end = config["model"]["end_of_word_suffix"] or ""
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._plain: set[str] = set()
        self._unusual: set[str] = set()

    def pre_tokens(self, text: str) -> list[str]:
        """Normalize the text and split it into pre-tokens. Each special token is its own pre-token."""
        pre_tokens = []
        for index, part in enumerate(self._specials.split(text)):
            if index % 2:
                pre_tokens.append(part)
            else:
                pre_tokens += (
                    self._split(part)
                    if self._is_plain(part)
                    else self._split_in_library(part)
                )
        return pre_tokens

    def merge(self, pre_token: str) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids."""
        if pre_token in self._special_ids:
            return [self._special_ids[pre_token]]
        byte_level_text = (
            pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        return [token.id for token in self._merge(byte_level_text)]

    def strings(self) -> set[str]:
        """Return the decoded vocabulary entries, dropping partial UTF-8 sequences, which cannot occur alone."""
        entries = (
            entry.removesuffix(self._word_end)
            for entry in self._library.get_vocab(False)
        )
        encoded = (
            entry.translate(_UNICODE_TO_BYTE).encode("latin-1") for entry in entries
        )
        return {
            entry.decode(errors="ignore") for entry in encoded
        } | self._special_ids.keys()

    def _split(self, text: str) -> list[str]:
        text = (
            unicodedata.normalize("NFC", text) if "NFC" in self._normalizers else text
        )
        text = text.lower() if "Lowercase" in self._normalizers else text
        return self._pattern.findall(text, concurrent=False)

    def _split_in_library(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        parts = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return [
            part.translate(_UNICODE_TO_BYTE).encode("latin-1").decode()
            for part, _ in parts
        ]

    def _is_plain(self, text: str) -> bool:
        """Check whether the regex fast path is safe for this text.

        The regex and the library may use different Unicode versions, so each unseen character is tested next
        to letters, digits, punctuation and whitespace.
        """
        if self._plain.issuperset(text):
            return True
        for character in set(text) - self._plain - self._unusual:
            probe = "a_a 1_1 !_! _ \n_\n'_ A_ __".replace("_", character)
            is_mark_or_unassigned = unicodedata.category(character) in (
                "Mn",
                "Mc",
                "Me",
                "Cn",
            )
            is_safe = not is_mark_or_unassigned and self._split(
                probe
            ) == self._split_in_library(probe)
            (self._plain if is_safe else self._unusual).add(character)
        return self._unusual.isdisjoint(text)


def _get_steps_by_type(component: dict | None, sequence_key: str) -> dict[str, dict]:
    """Return the steps of a normalizer or pre-tokenizer config, keyed by type."""
    return (
        {step["type"]: step for step in component.get(sequence_key, [component])}
        if component
        else {}
    )
