"""Test that each pipeline stage is applied and that clean documents reach the output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.support import read_rows
from wardflow.llm import bpe, queries


def test_each_stage_drops_expected_documents(spark, data_root, tmp_path):
    rows = read_rows(str(data_root / "sf0.001"), "documents")
    original = max(rows, key=lambda row: len(set(row["text"].split())))
    # Synthetic rows: two texts without letters, an exact duplicate and a near duplicate.
    extra_texts = [
        None,
        "1234 ...",
        original["text"].replace(" ", "  "),
        original["text"] + " fin",
    ]
    rows += [
        original | {"doc_id": 9_000 + n, "text": text}
        for n, text in enumerate(extra_texts)
    ]
    rows = [row | {"source": "large" if row["doc_id"] % 4 else "small"} for row in rows]
    docs, stage_outputs = spark.createDataFrame(pa.Table.from_pylist(rows)), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(original)
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = {row.doc_id: row.source for row in docs.collect()}

    assert {row["doc_id"] for row in rows} - set(stage_outputs["language_id"]) == {
        9_000,
        9_001,
    }
    assert (
        9_002 not in stage_outputs["exact_dedup"]
        and 9_003 in stage_outputs["exact_dedup"]
    )
    assert 9_003 not in stage_outputs["near_dedup"] and len(
        stage_outputs["near_dedup"]
    ) > 0.75 * len(rows)
    before, after = (
        Counter(stage_outputs[name].values())
        for name in ("near_dedup", "source_mixing")
    )
    assert after["small"] == before["small"] and after["large"] < 0.9 * before["large"]
    assert stage_outputs["bpe_encoding"] == stage_outputs["source_mixing"]

    reference_tokenizer = Tokenizer.from_str(
        bpe.read_tokenizer(queries.CORPUS_TOKENIZER)
    )
    texts = {row["doc_id"]: row["text"] for row in rows}
    assert all(
        row.token_ids == reference_tokenizer.encode(texts[row.doc_id]).ids
        for row in docs.collect()
    )


def test_pipeline_handles_empty_corpus(spark, standard_dir, tmp_path):
    empty_table = pq.read_schema(f"{standard_dir}/documents.parquet").empty_table()
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).select("token_ids").collect() == []
