"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve their input columns. See each stage's operator for how it handles
nulls, empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.bpe_coding import (
    build_lexicon,
    encode_texts,
    load_tokenizer,
    resolve_tokenizer_uri,
)
from lakelayers.llm.mixing import mix_sources, compute_temperature_weights
from lakelayers.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from lakelayers.llm.quality import drop_low_quality, train_line_model
from lakelayers.llm.row_order import with_position
from lakelayers.llm.substring_dedup import drop_repeats
from lakelayers.llm.tasks import freeing_shuffles
from lakelayers.sources.stored import read_table
from lakelayers.tables.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate. Null and empty texts count as too short."""
    return drop_low_quality(
        docs, train_line_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the smallest id per cluster.

    Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-word span that appears in an earlier document, and recompute ``n_chars``.

    A document is dropped if all its words are removed, but kept if it had none to begin with.
    ``n_chars`` is null for a null text.
    """
    return drop_repeats(docs, window=50).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_target_shares(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources in proportion to the square root of their sizes, and drop excess documents.

    Every source gets its own weight, regardless of size. Documents with no source are treated as one source.
    """
    return mix_sources(docs, compute_temperature_weights(docs))


def encode_to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``round_trip`` (true if the ids decode back to the text).

    ``position`` records the document's order in the mixture, since a table's file order does not preserve it.
    A null text is encoded as an empty string. Existing columns with these names are overwritten.
    """
    tokenizer = load_tokenizer(spark, resolve_tokenizer_uri())
    encoded_df = encode_texts(
        with_position(docs), build_lexicon(docs, tokenizer), decode=True
    )
    checks = {
        "n_tokens": F.size("ids").cast("bigint"),
        "round_trip": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded_df.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_shares),
    ("bpe_encoding", encode_to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
