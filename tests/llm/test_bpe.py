"""Test BPE encoding and decoding with ``tokenizers`` as the reference. All texts are synthetic."""

import hashlib
import json
import random
from functools import cache
from itertools import count, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, with_conflicting_columns
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_executed_plan,
    make_df,
    read_rows,
)
from wardflow.llm import bpe, queries
from wardflow.llm.merges import MergeTransducer
from wardflow.llm.word_splitter import WordSplitter

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "'s",
    "'LL",
    "Σ",
    "İ",
    "e\u0301",
]
EDGE_CASE_STRINGS += [
    "\u0301",
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
    "12",
    "a",
    "!",
    "😀",
    "한",
    "\0",
]


@cache
def loaded(name: str) -> tuple[bpe.Encoder, bpe.Decoder, Tokenizer]:
    tokenizer_json = bpe.read_tokenizer(name)
    spec = bpe.parse_tokenizer_spec(tokenizer_json)
    return bpe.Encoder(spec), bpe.Decoder(spec), Tokenizer.from_str(tokenizer_json)


def apply_merges_sequentially(symbols: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged_id in merges:
        merged = []
        for symbol in symbols:
            if merged and (merged[-1], symbol) == (left, right):
                merged[-1] = merged_id
            else:
                merged.append(symbol)
        symbols = merged
    return symbols


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=6)).map("".join))
def test_encode_and_decode_match_reference(name, text):
    encoder, decoder, reference = loaded(name)
    ids = list(encoder.encode(text))
    assert ids == reference.encode(text, add_special_tokens=False).ids
    assert "".join(decoder.decode(ids, step=3)) == reference.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_word_splitter_matches_reference_for_all_bmp_characters(name):
    splitter = WordSplitter(json.loads(bpe.read_tokenizer(name)))
    for code_point in (*range(0xD800), *range(0xE000, 0x10000)):
        text = "a{0}b {0}\u0301 !{0}{0}1".format(chr(code_point))
        assert list(splitter.split(text)) == [splitter._by_library(text)], hex(
            code_point
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "=-", "é😀"])
def test_encodes_word_exceeding_transducer_capacity(name, letters):
    encoder, _, reference = loaded(name)
    word = "".join(
        random.Random(1).choices(letters, k=20 * encoder.transducer.capacity + 1)
    )
    assert (
        list(encoder.encode(word))
        == reference.encode(word, add_special_tokens=False).ids
    )


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(2)
    for _ in range(300):
        pairs = []
        while len(pairs) < 12:
            pair = rng.randrange(3 + len(pairs)), rng.randrange(3 + len(pairs))
            pairs += [pair] * (pair not in pairs)
        merges = [(*pair, merged_id) for merged_id, pair in enumerate(pairs, 3)]
        symbols = rng.choices(range(3), k=500)
        tokens = MergeTransducer(merges).transduce(symbols)
        assert list(tokens) == apply_merges_sequentially(symbols, merges)


def test_cascading_merges_require_full_lookahead():
    merges = [(symbol, symbol + 1, 100 + symbol) for symbol in reversed(range(9))]
    transducer = MergeTransducer(merges)
    assert transducer.lookahead == 9
    assert next(transducer.transduce(range(9))) != next(transducer.transduce(range(10)))


def test_transducer_streams_infinite_input_with_bounded_buffering():
    transducer = MergeTransducer([(0, 1, 2), (2, 2, 3)])
    input_counter = count()
    tokens = transducer.transduce(i % 2 for i in input_counter)
    assert list(islice(tokens, 1000)) == [3] * 1000
    assert next(input_counter) <= 4000 + transducer.capacity


def test_decoder_buffers_partial_characters_and_replaces_invalid_bytes():
    encoder, decoder, reference = loaded("byte_bpe_50k.json")
    assert [
        chunk for chunk in decoder.decode(encoder.encode("𝄞"), step=1) if chunk
    ] == ["𝄞"]
    ids = random.Random(3).choices([*range(300), 10**6], k=2000)
    assert "".join(decoder.decode(ids, step=1)) == reference.decode(
        ids, skip_special_tokens=False
    )


def test_rejects_unsupported_options_and_out_of_order_merges():
    spec = json.loads(bpe.read_tokenizer(TOKENIZER_FILES[0]))
    with pytest.raises(ValueError, match="dropout"):
        bpe.parse_tokenizer_spec(
            json.dumps(spec | {"model": spec["model"] | {"dropout": 0.1}})
        )
    with pytest.raises(ValueError, match="before it is used"):
        MergeTransducer([(5, 0, 6), (0, 1, 5)])


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = [(1, "twice  é\n")] * 2 + [(None, None), (2, ""), (3, "very long " * 80_000)]
    tokenizer = bpe.read_tokenizer(TOKENIZER_FILES[1])
    docs = documents(spark, rows)
    docs = with_conflicting_columns(docs, "token_ids", "DECODED")
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert decoded_df.columns == ["doc_id", "a.b", "token_ids", "decoded"]
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_same_rows(bpe.round_trip(docs, tokenizer), decoded_df)
    assert get_executed_plan(decoded_df).count("Exchange") == get_executed_plan(
        docs
    ).count("Exchange")


def test_decode_skips_null_ids_and_converts_end_of_word_markers_to_spaces(spark):
    ids = list(loaded(TOKENIZER_FILES[0])[0].encode("Größe über"))
    df = make_df(
        spark,
        [{"token_ids": value} for value in (None, [None, *ids])],
        "token_ids array<int>",
    )
    decoded_df = bpe.decode(df, bpe.read_tokenizer(TOKENIZER_FILES[0]), readable=True)
    assert as_tuples(decoded_df.select("decoded")) == [("",), ("größe über ",)]


def test_corpus_digests_match_reference(spark, standard_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    reference = loaded(queries.CORPUS_TOKENIZER)[2]
    expected = []
    for row in read_rows(standard_dir, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    assert_same_rows(queries.token_digests(spark, standard_dir), expected)
