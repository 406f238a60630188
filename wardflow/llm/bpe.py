"""BPE encoding and decoding with a byte-level ``tokenizer.json``.

Text is split into words using the file's pre-tokenizer rules. Encoding streams each word's bytes
through ``MergeTransducer`` and decoding streams tokens through an incremental UTF-8 decoder, so
both need only constant state apart from a fixed-size cache. Neither requires a shuffle.

Null texts and null token lists are treated as empty. Special tokens that appear literally in a
text are encoded as their ids. Decoding skips null and unknown ids and replaces invalid UTF-8
with U+FFFD. Rows are processed independently, so duplicate rows and empty tables need no special
handling. An output column replaces any existing column with the same name.
"""

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardflow.llm.batches import BatchTransform, add_columns, broadcast_value
from wardflow.llm.merges import MergeTransducer
from wardflow.llm.word_splitter import UNICODE_TO_BYTE, WordSplitter, token_to_bytes

WORD_CACHE_SIZE = 2**18
MAX_CACHED_WORD_LENGTH = 64
TOKENS_PER_STEP = 1024


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without adding tokens, truncating or padding."""
    get_spec = broadcast_value(docs, parse_tokenizer_spec(tokenizer_json))

    def init_task() -> BatchTransform:
        encoder = Encoder(get_spec())
        return lambda texts: [encoder.encode_all(texts)]

    return add_columns(
        docs, col("text"), "token_ids array<int>", init_task, drop=["text"]
    )


def decode(df: DataFrame, tokenizer_json: str, readable: bool = False) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. See ``Decoder`` for ``readable``."""
    get_spec = broadcast_value(df, parse_tokenizer_spec(tokenizer_json))

    def init_task() -> BatchTransform:
        decoder = Decoder(get_spec(), readable)

        def decode_batch(id_lists: pa.ListArray) -> list[list[str]]:
            rows = (
                ids.values.drop_null().to_numpy().tolist()
                for ids in id_lists.fill_null([])
            )
            return [decoder.decode_all(rows)]

        return decode_batch

    return add_columns(df, col("token_ids"), "decoded string", init_task)


def round_trip(
    docs: DataFrame, tokenizer_json: str, readable: bool = False
) -> DataFrame:
    """Run ``encode`` then ``decode`` using one Python worker per task instead of two."""
    get_spec = broadcast_value(docs, parse_tokenizer_spec(tokenizer_json))

    def init_task() -> BatchTransform:
        encoder = Encoder(get_spec())
        decoder = Decoder(get_spec(), readable)

        def round_trip_batch(texts: pa.Array) -> tuple[list, list]:
            ids = encoder.encode_all(texts)
            return ids, decoder.decode_all(ids)

        return round_trip_batch

    output_ddl = "token_ids array<int>, decoded string"
    return add_columns(docs, col("text"), output_ddl, init_task, drop=["text"])


class Encoder:
    """Encodes text as a stream of token ids."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merges = [
            tuple(vocab[token] for token in (*pair, "".join(pair))) for pair in pairs
        ]
        self.transducer = MergeTransducer(merges)
        self._inner = {byte: vocab[chr(code)] for code, byte in UNICODE_TO_BYTE.items()}
        self._final = {
            byte: vocab[chr(code) + suffix] for code, byte in UNICODE_TO_BYTE.items()
        }
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = WordSplitter(spec)
        self._cached = lru_cache(WORD_CACHE_SIZE)(lambda word: tuple(self._word(word)))

    def encode(self, text: str) -> Iterator[int]:
        return chain.from_iterable(self._stretches(text))

    def encode_all(self, texts: pa.Array) -> list[list[int]]:
        return [list(self.encode(text or "")) for text in texts.to_pylist()]

    def _stretches(self, text: str) -> Iterator[Iterable[int]]:
        for segment in self._around_special.split(text):
            if segment in self._special:
                yield [self._special[segment]]
                continue
            for words in self._splitter.split(segment):
                use_cache = max(map(len, words), default=0) <= MAX_CACHED_WORD_LENGTH
                yield chain.from_iterable(
                    map(self._cached if use_cache else self._word, words)
                )

    def _word(self, word: str) -> Iterator[int]:
        data = word.encode()
        symbols = chain(map(self._inner.get, data[:-1]), [self._final[data[-1]]])
        return self.transducer.transduce(symbols)


class Decoder:
    """Decodes token ids to a text stream, buffering only the bytes of an incomplete character.

    If the tokenizer specifies no decoder, the raw token strings are joined with spaces. With
    ``readable``, they are converted to bytes instead and the end-of-word suffix becomes a space.
    """

    def __init__(self, spec: dict, readable: bool = False):
        suffix = spec["model"].get("end_of_word_suffix")
        self._separator = b"" if readable or spec["decoder"] else b" "

        def render_token(token: str) -> bytes:
            if self._separator:
                return token.encode()
            if suffix and token.endswith(suffix) and readable:
                token = token.removesuffix(suffix) + " "
            return token_to_bytes(token)

        self._bytes = {
            idx: render_token(token) for token, idx in spec["model"]["vocab"].items()
        }
        self._bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }

    def widths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by token id."""
        return np.array(
            [len(self._bytes.get(idx, b"")) for idx in range(max(self._bytes) + 1)]
        )

    def decode(self, ids: Iterable[int], step: int = TOKENS_PER_STEP) -> Iterator[str]:
        """Yield the fully decoded characters after each chunk of ``step`` tokens."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = filter(None, map(self._bytes.get, ids))
        prefix = b""
        while chunk := list(islice(tokens, step)):
            yield utf8_decoder.decode(prefix + self._separator.join(chunk))
            prefix = self._separator
        yield utf8_decoder.decode(b"", final=True)

    def decode_all(self, rows: Iterable[Iterable[int]]) -> list[str]:
        return ["".join(self.decode(ids)) for ids in rows]


def parse_tokenizer_spec(tokenizer_json: str) -> dict:
    """Parse the tokenizer JSON, raising ``ValueError`` if it uses unsupported options."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = list(
        filter(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        unsupported += [option] * any(token[option] for token in spec["added_tokens"])
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        unsupported.append("a model other than byte-level BPE")
    elif last_step["add_prefix_space"]:
        unsupported.append("add_prefix_space")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"the tokenizer is not supported: it uses {', '.join(unsupported)}"
        )
    return spec
