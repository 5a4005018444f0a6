import corpus_pipeline
from lakelayers.llm.mixing import schedule_sources, compute_temperature_weights
from lakelayers.tables.scratch import materialize
from tests.helpers import to_multiset, table
from tests.llm.texts import (
    ODD_TEXTS,
    index_by_id,
    reference_span_dedup,
    paragraphs,
    random_words,
    words_of,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


def write_corpus(spark, output_dir, texts: list) -> None:
    sources = ("hot", "hot", "hot", "hot", "cold", None)
    rows = [
        (doc_id, text, None, sources[doc_id % 6], len(text or ""), "mine")
        for doc_id, text in enumerate(texts)
    ]
    table(spark, DOCUMENT_SCHEMA, *rows, *rows[:2]).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_tokenizer):
    clean = [*map(paragraphs, range(59)), paragraphs("long", 3000)]
    partial_overlap = f"{paragraphs('own')}\n{clean[3]}"
    concatenated = f"{clean[4]}\n{clean[5]}"
    duplicates = [clean[0], f"{clean[1]} And more."]
    low_quality = [" | ".join(random_words(1, 50)), "la " * 100, *ODD_TEXTS]
    write_corpus(
        spark,
        tmp_path,
        [*clean, partial_overlap, concatenated, *duplicates, *low_quality],
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, filtered_df, near_deduped_df, span_deduped_df, mixed_df, encoded_df = results

    assert to_multiset(filtered_df, "doc_id") == to_multiset(zip([0, 1, *range(64)]))
    assert to_multiset(near_deduped_df, "doc_id") == to_multiset(zip(range(62)))
    expected_words = {
        doc_id: words
        for doc_id, words in reference_span_dedup(
            index_by_id(near_deduped_df, "text"), 50
        ).items()
        if words
    }
    assert {
        doc_id: words_of(text)
        for doc_id, text in index_by_id(span_deduped_df, "text").items()
    } == expected_words
    assert (
        len(expected_words) == 61
        and span_deduped_df.filter("n_chars != length(text)").isEmpty()
    )
    assert (
        to_multiset(mixed_df) < to_multiset(span_deduped_df)
        and to_multiset(mixed_df, "source")["hot",]
        < to_multiset(span_deduped_df, "source")["hot",]
    )
    assert (
        to_multiset(mixed_df, "source")["cold",]
        == to_multiset(span_deduped_df, "source")["cold",]
    )
    expected = {
        doc_id: (library_tokenizer.encode(text).ids, True, "mine")
        for doc_id, text in index_by_id(mixed_df, "text").items()
    }
    assert index_by_id(encoded_df, "ids", "round_trip", "kept") == expected
    schedule_df = schedule_sources(
        span_deduped_df, compute_temperature_weights(span_deduped_df)
    ).filter("selected")
    assert index_by_id(encoded_df, "position") == index_by_id(schedule_df, "position")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"doc_id", "ids", "n_tokens", "round_trip"} <= set(
        result_df.columns
    )
