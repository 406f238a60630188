"""Run each corpus operator with production settings on a directory of ``<table>.parquet`` files."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    sha2,
    size,
    transform,
    trim,
)

from wardflow.llm import bpe, chat, exact_dedup, mixing, near_dedup, substring_dedup
from wardflow.llm.columns import normalise_whitespace
from wardflow.llm.language_id import fit_language_model, identify_languages
from wardflow.llm.sketches import SimilarityConfig
from wardflow.llm.toxicity import fit_severity_model, grade_by_density, score_severity
from wardflow.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from wardflow.llm.vector_search import is_finite_vector, search_top_k
from wardflow.queries.dataset import table

CORPUS_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def get_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL. Only queries expressible in SQL have one."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.read_tokenizer(CORPUS_TOKENIZER)
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(_read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 (harmless) to 3 (highest abuse density)."""
    docs = _read_texts(spark, data_dir)
    grades = grade_by_density(docs, table(spark, data_dir, "labels"))
    return score_severity(docs, fit_severity_model(docs, grades))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, allowing unmatched pages."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 20+ words and return word counts and a text digest."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_words=20
    )
    digest = sha2(trim(normalise_whitespace(col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalised text."""
    return exact_dedup.find_duplicates(_read_texts(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return near_dedup.find_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(3, 0.85)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding, quantising components to 1/256 steps."""
    quantised = transform("embedding", lambda x: floor(256 * x.cast("double")))
    embeddings = table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    return search_top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each document in a mix that downsamples sources larger than the mean."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_documents(docs, mixing.tempered_table(docs))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training on assistant turns and audit the result."""
    tokenizer = bpe.read_tokenizer(CHAT_TOKENIZER)
    return chat.audit_conversations(
        chat.format_conversations(turns, tokenizer), tokenizer
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")
