"""Normalise and pre-tokenize text into words for BPE, as specified by a tokenizer file.

The tokenizers library is slow at this because it tracks every character's offset, so the common
steps are reimplemented with Python's standard library. The two use different Unicode versions,
so text containing a character that not all versions define falls back to the tokenizers library,
as do steps that are not implemented here.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import regex
from tokenizers import Tokenizer

from wardflow.llm.batches import find_run_boundaries

# Byte-level vocabularies encode printable Latin-1 bytes as themselves and the rest from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

# Pre-tokenization pattern for byte-level tokenizers that do not specify their own.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches a chunk of a few thousand characters, ending before a space that follows a non-whitespace
# character, so no word spans two chunks.
_CHUNK_PATTERN = re.compile(r".{4096,}?(?<=\S)(?= )|.+", re.DOTALL)


class WordSplitter:
    """Splits text into words, one chunk at a time."""

    def __init__(self, spec: dict):
        empty_model = spec["model"] | {"vocab": {}, "merges": []}
        minimal_spec = spec | {"model": empty_model, "added_tokens": []}
        self._library = Tokenizer.from_str(json.dumps(minimal_spec))
        normaliser = spec["normalizer"] or {"normalizers": []}
        pre_tokenizer = spec["pre_tokenizer"]
        stable_chars = "".join(filter(_is_stable_unicode, map(chr, range(0x10000))))
        self._find_recent = re.compile(f"[^{_to_regex_ranges(stable_chars)}]").search
        self._steps = [
            *[
                _build_normaliser(step, stable_chars)
                for step in normaliser.get("normalizers", [normaliser])
            ],
            _build_split_function(
                pre_tokenizer.get("pretokenizers", [pre_tokenizer]), stable_chars
            ),
        ]

    def split(self, text: str) -> Iterator[list[str]]:
        for chunk in map(re.Match.group, _CHUNK_PATTERN.finditer(text)):
            if None in self._steps or self._find_recent(chunk):
                yield self._by_library(chunk)
            else:
                for step in self._steps:
                    chunk = step(chunk)
                yield chunk

    def _by_library(self, text: str) -> list[str]:
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [token_to_bytes(token).decode() for token, _ in words]


def token_to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


def _is_stable_unicode(character: str) -> bool:
    """Return whether the character and its lowercase form are both assigned in Unicode 3.2."""
    return "Cn" not in map(
        unicodedata.ucd_3_2_0.category, character + character.lower()
    )


def _build_normaliser(spec: dict, alphabet: str) -> Callable[[str], str] | None:
    match spec:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so it has no final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(_compile_pattern(r"\s(?:\s+|(?<! ))", alphabet).sub, " ")
    return None


def _build_split_function(
    specs: list[dict], alphabet: str
) -> Callable[[str], list[str]] | None:
    match specs:
        case [{"type": "ByteLevel", "use_regex": True}]:
            return _compile_pattern(_DEFAULT_WORD_PATTERN, alphabet).findall
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return _compile_pattern(pattern, alphabet).findall
    return None


def _compile_pattern(pattern: str, alphabet: str) -> re.Pattern:
    """Compile for the faster ``re`` engine, which needs Unicode classes expanded into ranges."""

    def expand_char_class(class_match: re.Match) -> str:
        return f"[{_to_regex_ranges(''.join(regex.findall(class_match[0] + '+', alphabet)))}]"

    return re.compile(
        re.sub(r"\[(?:\\.|[^]])*]|\\p{\w+}|\\[sS]", expand_char_class, pattern)
    )


def _to_regex_ranges(characters: str) -> str:
    bounds = find_run_boundaries(
        np.fromiter(map(ord, characters), int) - np.arange(len(characters))
    )
    runs = ((characters[start], characters[end - 1]) for start, end in pairwise(bounds))
    return "".join(f"{re.escape(first)}-{re.escape(last)}" for first, last in runs)
