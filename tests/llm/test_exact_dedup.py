"""Test exact deduplication and its underlying Bloom filter."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.support import documents, with_conflicting_columns
from tests.support import as_tuples, assert_same_rows, get_executed_plan, settings
from wardflow.llm.bloom import MAX_WORDS, BloomFilter, bloom_anti_join
from wardflow.llm.exact_dedup import drop_duplicates, find_duplicates

LONG_TEXT = "long " * 200_000
DEDUP_CASES = [
    ((5, "a b"), (3, 3, False)),
    ((3, "a\t\r\n b"), (3, 3, True)),
    ((None, "a\x0bb"), (3, 3, False)),
    ((4, " a b"), (4, 1, True)),
    ((6, "a\xa0b"), (6, 1, True)),
    ((7, "A b"), (7, 1, True)),
    ((8, None), (8, 2, True)),
    ((9, ""), (8, 2, False)),
    ((10, LONG_TEXT), (10, 2, True)),
    ((10, LONG_TEXT), (10, 2, False)),
    ((11, LONG_TEXT + "!"), (11, 1, True)),
    ((None, "nameless"), (None, 1, True)),
]


@pytest.mark.parametrize("filter_words", [1, MAX_WORDS])
def test_deduplicates_edge_case_rows_regardless_of_filter_size(spark, filter_words):
    docs = documents(spark, [row for row, _ in DEDUP_CASES])
    docs = with_conflicting_columns(docs, "digest", "kept", "word", "bits", "_salt")
    result_df = find_duplicates(docs, filter_words).drop("text_sha256")
    assert_same_rows(result_df, [(row[0], *expected) for row, expected in DEDUP_CASES])
    deduped_df = drop_duplicates(docs, filter_words)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df,
        [(*row, *["theirs"] * 6) for row, expected in DEDUP_CASES if expected[2]],
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(20_000).select((col("id") % 19_000).alias("key"))
    candidates_df, unique_df = BloomFilter.of_repeats(df, "key").split(df, "key")
    assert unique_df.where("key < 1000").isEmpty()
    assert 2_000 <= candidates_df.count() < 2_200
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)


def test_bloom_anti_join_matches_keys_across_integer_types(spark):
    docs = spark.range(100).selectExpr("int(id) AS doc_id")
    excluded_df = spark.range(3, 100).toDF("doc_id")
    assert_same_rows(bloom_anti_join(docs, excluded_df), [(0,), (1,), (2,)])


def test_hot_key_is_spread_across_tasks_without_python_udfs(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', hex(id)) AS text"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_join_conf):
        result_df = find_duplicates(docs).withColumn("task", spark_partition_id())
        assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
        task_sizes = as_tuples(
            result_df.where("keep_id = 0 AND NOT kept").groupBy("task").count()
        )
    assert (
        sum(size for _, size in task_sizes) == 9_999
        and max(size for _, size in task_sizes) < 2_000
    )
