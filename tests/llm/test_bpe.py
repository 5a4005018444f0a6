import hashlib
import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelayers.llm.bpe_coding import (
    build_lexicon,
    count_words,
    decode_ids,
    encode_texts,
    load_tokenizer,
    resolve_tokenizer_uri,
)
from lakelayers.llm.byte_bpe import ByteBpe, split_into_chunks
from lakelayers.llm.library_encoder import LibraryEncoder
from lakelayers.llm.queries import bpe_round_trip
from lakelayers.llm.transducer import Transducer, compile_transducer
from tests.helpers import table
from tests.llm.texts import (
    ODD_TEXTS,
    index_by_id,
    documents,
    random_words,
    sample_rows,
    to_string_array,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZéß漢😀7²,.!?<|'",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
    "ab" * 40,
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=4,
)


def read_tokenizer_definition(filename: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text()


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(read_tokenizer_definition())


def merged_ids(bpe: ByteBpe, texts: list[str]) -> list[int]:
    chunks, _ = split_into_chunks(to_string_array(texts), bpe.special_ids)
    return (
        bpe.merge(bpe.split(chunks.dictionary_decode()).flatten()).flatten().to_pylist()
    )


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXTS)
def test_token_ids_match_library_tokenizer(bpe, encoder, library_tokenizer, texts):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert merged_ids(bpe, texts) == sum(expected, [])
    assert encoder.encode(to_string_array(texts)).to_pylist() == expected


def test_pre_tokenization_matches_library_across_unicode(bpe, library_tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(
        f"a{chr(code_point)}1 {chr(code_point)}." for code_point in code_points
    )
    expected = [
        end - start
        for _, (start, end) in library_tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert pa.compute.utf8_length(bpe.split(to_string_array([text])).flatten()).equals(
        pa.array(expected, pa.int32())
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 50_300) | st.integers(90, 260), max_size=12))
def test_decode_matches_library_for_arbitrary_ids(bpe, library_tokenizer, ids):
    decoded = bpe.decode(
        pa.array([ids, None, [None, -1]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [library_tokenizer.decode(ids, skip_special_tokens=False), "", ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(read_tokenizer_definition("word_bpe_49k.json"))


def compile_lexicon(output_dir: Path, lexicon: dict) -> Transducer:
    (output_dir / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(str(output_dir / "lexicon"))


WORDS = st.text("abé", max_size=4)


@settings(deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_matches_lexicon_lookup(tmp_path_factory, lexicon, extra_words):
    transducer = compile_lexicon(
        tmp_path_factory.mktemp("lexicon"),
        {word.encode(): ids for word, ids in lexicon.items()},
    )
    query_words = [*extra_words, *lexicon]
    accepted, ids = transducer.translate(to_string_array(query_words))
    assert accepted.tolist() == [word in lexicon for word in query_words]
    assert ids.to_pylist() == [lexicon[word] for word in query_words if word in lexicon]


def test_suffixes_with_equal_outputs_share_states(tmp_path):
    lexicon = {
        bytes([stem]) + suffix: [stem, len(suffix)]
        for stem in range(100)
        for suffix in (b"ing", b"ed")
    }
    # Expected states: initial, after any stem, after each of "i", "in" and "e", pre-final, and final.
    assert compile_lexicon(tmp_path, lexicon).states == 7


@pytest.mark.parametrize("learned_from", [0, 100])
def test_texts_round_trip_with_any_lexicon(spark, library_tokenizer, learned_from):
    sentence = "It's a <|endoftext|> test,  isn't it?\n"
    texts = [
        *ODD_TEXTS,
        sentence,
        " ".join(random_words(1, 300)),
        "".join(random_words(2, 3000)),
    ] * 2
    docs_df = table(
        spark,
        "text string, ids string, word int",
        *((text, "old", 7) for text in texts),
    )
    tokenizer = load_tokenizer(spark, resolve_tokenizer_uri())
    lexicon = build_lexicon(docs_df.limit(learned_from), tokenizer, max_words=100)
    rows = decode_ids(encode_texts(docs_df, lexicon), tokenizer).collect()
    expected = [
        (text, library_tokenizer.encode(text or "").ids, 7, text or "")
        for text in texts
    ]
    assert list(map(tuple, rows)) == expected
    assert encode_texts(docs_df.limit(0), lexicon).count() == 0


def test_counts_words_across_documents(spark):
    counts_df = count_words(
        documents(spark, ["a b, b", None, "a  b"]),
        load_tokenizer(spark, resolve_tokenizer_uri()),
    )
    assert index_by_id(counts_df, "count") == {"a": 2, " b": 3, ",": 1, " ": 1}


def test_sample_digests_match_library_tokenizer(spark, sample_data, library_tokenizer):
    def compute_digests(text: str) -> tuple:
        ids = library_tokenizer.encode(text).ids
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    expected = {
        row["doc_id"]: compute_digests(row["text"] or "")
        for row in sample_rows(sample_data, "documents")
    }
    assert (
        index_by_id(
            bpe_round_trip(spark, sample_data),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
