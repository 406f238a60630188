"""Format conversations as training examples: rendered text, token ids and a loss mask.

Each conversation is rendered in full and encoded once, with an offset for every token. Both the
trained turn spans and the token spans are sorted, so a binary search finds each turn's tokens.
A turn's text is delimited by control tokens, which never merge with adjacent tokens, so the mask
aligns exactly with the text.

Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are separate
turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form a single
conversation. Other columns are ignored, and empty input produces empty output.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from itertools import count, groupby
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    regexp_replace,
    sort_array,
    struct,
)

from wardflow.llm.batches import (
    Batches,
    BatchTransform,
    add_columns,
    ddl_to_arrow_schema,
    lengths_to_offsets,
    split_batches,
    to_record_batches,
    broadcast_value,
    iter_tuples,
)
from wardflow.llm.bpe import Decoder, Encoder, parse_tokenizer_spec
from wardflow.operators.ordering import SlicedWindow, count_before

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
TURNS_PER_PART = 1024

_CONTROL_TOKEN_PATTERNS = [
    re.escape(token.encode()) for token in (START, SEPARATOR, END)
]
_TURN_PATTERN = re.compile(b"(.*?)".join(_CONTROL_TOKEN_PATTERNS), re.DOTALL)
_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"]


def format_conversations(
    turns: DataFrame,
    tokenizer_json: str,
    trained_roles: Collection[str] = ("assistant",),
    learn_to_stop: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render and tokenize conversations, and build their loss masks.

    The output has ``conv_id``, ``part``, ``is_full``, ``formatted``, ``token_ids`` and
    ``loss_mask``. With ``learn_to_stop``, the mask includes the end token of each trained turn.
    Control tokens missing from the vocabulary are assigned the next available ids.

    Conversations with more than ``turns_per_part`` turns are split into parts that concatenate to
    the same text and tokens as the whole. Every part before the last has ``is_full`` set.
    """
    get_spec = broadcast_value(turns, with_control_tokens(tokenizer_json))
    stop_length = len(END) if learn_to_stop else 0

    def init_task() -> BatchTransform:
        spec = get_spec()
        encoder = Encoder(spec)
        token_lengths = Decoder(spec).widths()

        def encode_with_mask(text: str) -> tuple[np.ndarray, np.ndarray]:
            ids = np.fromiter(encoder.encode(text), np.int32)
            spans = [
                (turn.start(2), turn.end(2) + stop_length)
                for turn in _TURN_PATTERN.finditer(text.encode())
                if unescape(turn[1].decode()) in trained_roles
            ]
            return ids, build_span_mask(lengths_to_offsets(token_lengths[ids]), spans)

        return lambda texts: zip(*map(encode_with_mask, texts.to_pylist()))

    output_ddl = "token_ids array<int>, loss_mask array<boolean>"
    return add_columns(
        apply_chat_template(turns, turns_per_part),
        col("formatted"),
        output_ddl,
        init_task,
    )


def apply_chat_template(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render each conversation part into a ``formatted`` column.

    Roles and texts are escaped by adding a backslash wherever ``<`` and ``|`` are separated by
    zero or more backslashes. This prevents control token injection, and ``unescape`` reverses it.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    order_by = ["unnumbered", "turn", "role", "text"]
    df = turns.select(
        "conv_id", col("turn").isNull().alias("unnumbered"), "turn", role, text
    )
    role, text = (
        regexp_replace(name, r"<(\\*)\|", r"<\\$1|") for name in ("role", "text")
    )
    rendered = concat(lit(START), role, lit(SEPARATOR), text, lit(END))
    sorted_turns = sort_array(collect_list(struct("number", rendered.alias("marked"))))
    return (
        SlicedWindow(df, ["conv_id"], order_by)
        .scan(df, number=count_before())
        .groupBy("conv_id", floor(col("number") / turns_per_part).alias("part"))
        .agg(
            (F.count("*") == turns_per_part).alias("is_full"),
            array_join(sorted_turns["marked"], "").alias("formatted"),
        )
    )


def audit_conversations(formatted_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Compute digests and counts per conversation from only the formatted text, tokens and masks.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each role and text,
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the decoded tokens in the loss
    mask), ``formatted_chars``, ``n_tokens`` and ``loss_tokens``.

    Parts are audited map-side, so tokens are never shuffled. Text is shuffled only for multi-part
    conversations, whose two digests are computed incrementally.
    """
    get_spec = broadcast_value(formatted_df, with_control_tokens(tokenizer_json))
    key_ddl = f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}"
    counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    part_ddl = f"{key_ddl}, part long, is_whole boolean, said binary, learned binary, {counts_ddl}"
    output_ddl = f"{key_ddl}, turns_sha256 string, loss_sha256 string, {counts_ddl}"
    part_schema = ddl_to_arrow_schema(part_ddl)
    schema = ddl_to_arrow_schema(output_ddl)

    def iter_part_audits(batches: Batches) -> Iterator[tuple]:
        decoder = None
        for batch in batches:
            decoder = decoder or Decoder(get_spec())
            for conv_id, part, is_whole, text, ids, mask in zip(*batch.columns):
                ids_and_mask = np.asarray(ids.values), np.asarray(mask.values)
                payloads, counts = _audit_part(text.as_py(), *ids_and_mask, decoder)
                if is_whole.as_py():
                    payloads = [
                        hashlib.sha256(payload).digest() for payload in payloads
                    ]
                yield conv_id.as_py(), part.as_py(), is_whole.as_py(), *payloads, *counts

    def audit_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            iter_part_audits(batches), part_schema, lambda row: len(row[3])
        )

    def aggregate_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            iter_tuples(split_batches(batches, "said")), itemgetter(0)
        )
        return to_record_batches(
            ((key, *_summarise_parts(parts)) for key, parts in conversations), schema
        )

    is_whole = ((col("part") == 0) & ~col("is_full")).alias("is_whole")
    return (
        formatted_df.select(
            "conv_id", "part", is_whole, "formatted", "token_ids", "loss_mask"
        )
        .mapInArrow(audit_batches, part_ddl)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(aggregate_parts, output_ddl)
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            *_COUNT_COLUMNS[2:],
        )
    )


def with_control_tokens(tokenizer_json: str) -> dict:
    """Parse the tokenizer and add any missing control tokens. The tokenizer must be lossless."""
    spec = parse_tokenizer_spec(tokenizer_json)
    if spec["normalizer"] or not spec["decoder"]:
        raise ValueError(
            "conversations need a tokenizer that keeps every byte of a text"
        )
    ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    if not all(content.startswith("<|") for content in ids):
        raise ValueError("only special tokens that begin with <| can be escaped")
    new_ids = count(max(*ids.values(), *spec["model"]["vocab"].values()) + 1)
    added = [
        {"content": t, "id": next(new_ids)}
        for t in (START, SEPARATOR, END)
        if t not in ids
    ]
    return spec | {"added_tokens": spec["added_tokens"] + added}


def build_span_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Flag tokens that overlap any span. Token ``i`` covers ``offsets[i]:offsets[i + 1]``."""
    starts, ends = offsets[:-1], offsets[1:]
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        if start < end:
            mask[
                np.searchsorted(ends, start, side="right") : np.searchsorted(
                    starts, end
                )
            ] = True
    return mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into its original ``(role, text)`` pairs."""
    turns = _TURN_PATTERN.findall(formatted.encode())
    return [(unescape(role.decode()), unescape(text.decode())) for role, text in turns]


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _audit_part(
    formatted: str, ids: np.ndarray, mask: np.ndarray, decoder: Decoder
) -> tuple:
    """Return a part's transcript and loss text as UTF-8, plus its ``_COUNT_COLUMNS`` values."""
    turns = parse_turns(formatted)
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    decoded_spans = decoder.decode_all(ids[start:end].tolist() for start, end in spans)
    loss_text = "".join(map(unescape, decoded_spans))
    counts = (
        len(turns),
        len(loss_text),
        len(formatted),
        len(ids),
        np.count_nonzero(mask),
    )
    return [transcript.encode(), loss_text.encode()], counts


def _summarise_parts(parts: Iterable[tuple]) -> tuple:
    """Return both digests and the summed counts. An ``is_whole`` part is already hashed."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = [0] * len(_COUNT_COLUMNS)
    for _, _, is_whole, turns_payload, loss_payload, *counts in parts:
        if is_whole:
            return turns_payload.hex(), loss_payload.hex(), *counts
        turns_hash.update(turns_payload)
        loss_hash.update(loss_payload)
        totals = list(map(add, totals, counts))
    return turns_hash.hexdigest(), loss_hash.hexdigest(), *totals
