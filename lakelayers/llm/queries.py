"""Queries that run each operator on a corpus directory of ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.bpe_coding import (
    build_lexicon,
    encode_texts,
    load_tokenizer,
    resolve_tokenizer_uri,
)
from lakelayers.llm.embedding_dedup import find_near_duplicate_vectors
from lakelayers.llm.html_text import extract_main_text
from lakelayers.llm.mixing import schedule_sources, compute_temperature_weights
from lakelayers.llm.near_dedup import SimilarityConfig, find_near_duplicates
from lakelayers.llm.quality import assess_quality, train_line_model
from lakelayers.llm.substring_dedup import remove_repeats
from lakelayers.llm.token_files import read_token_files, write_token_files
from lakelayers.llm.toxicity import score_toxicity, train_toxicity_model
from lakelayers.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from lakelayers.sources.stored import read_table
from lakelayers.tables.scratch import create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked using the rules, falling back to the terms in the URL."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word window that occurs in an earlier document, and return a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return remove_repeats(_texts(spark, data_dir), window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "removed_ranges",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One third of the ids are ``held_out`` from training for evaluation."""
    docs = _texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs.withColumn("held_out", is_held_out), model).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = _texts(spark, data_dir)
    tokenizer = load_tokenizer(spark, resolve_tokenizer_uri())
    return encode_texts(docs, build_lexicon(docs, tokenizer), decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    output_dir = create_scratch_folder(spark)
    write_token_files(
        _texts(spark, data_dir), output_dir, resolve_tokenizer_uri(), end_id=2
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a data mixture that weights each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return schedule_sources(docs, compute_temperature_weights(docs))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, and count each embedding's matches."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and ``kept`` flag, using a line model trained on the quality labels."""
    docs = _texts(spark, data_dir)
    return assess_quality(
        docs, train_line_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
