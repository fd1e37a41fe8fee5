"""Tests that the BPE transducer matches tiktoken and that decoding round-trips exactly."""

import codecs
import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import get, lit

from beamledger.llm import queries
from beamledger.llm.batches import utf8_bytes
from beamledger.llm.bpe_machines import MergeTransducer, IncrementalUtf8Decoder
from beamledger.llm.byte_bpe import ByteBpe, TextEncoder, TokenDecoder, read_ranks
from beamledger.llm.text_pieces import SPLIT_PATTERN
from tests.llm.prose import SYLLABLES, generate_prose, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"''stredmlvS  \n\t\xa0 \x1c\x851½é字😀.́\0",
    "re",
    "ll",
    "<|endoftext|>",
]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_encoding_matches_tiktoken_for_edge_cases_and_unicode(ranks):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(10))) for _ in range(20_000)
    ]
    texts += [
        f"a{chr(codepoint)}'s 1{chr(codepoint)}"
        for codepoint in range(0, 0x33000, 23)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts += [character * length for character in "a -0\n字" for length in range(1, 70)]
    actual = TextEncoder(ranks).encode_all(pa.array(texts))
    reference = build_tiktoken_encoding(ranks)
    assert [actual[row].tolist() for row in range(len(texts))] == list(
        map(reference.encode_ordinary, texts)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", min_size=1), min_size=1),
)
def test_encoding_matches_tiktoken_for_any_vocabulary_across_transition_table_resets(
    merges, words
):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merges)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = MergeTransducer(ranks, max_moves=7)
    reference = build_tiktoken_encoding(ranks)
    words = [
        word
        for word in [*words, *map("".join, product("abc", repeat=4))]
        if word not in merges
    ]
    encoded_words = transducer.encode_all(utf8_bytes(pa.array(words)))
    assert encoded_words.to_arrow().to_pylist() == list(
        map(reference.encode_ordinary, words)
    )
    encoded_merges = TextEncoder(ranks).encode_all(pa.array(merges, pa.string()))
    assert encoded_merges.to_arrow().to_pylist() == list(
        map(reference.encode_ordinary, merges)
    )


def test_tokens_are_emitted_after_a_bounded_lookahead(ranks):
    piece = (
        generate_prose(random.Random(0), 1_000).replace(" ", "") + "a" * 500
    ).encode()
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    emitted_bytes = np.cumsum(
        [
            sum(map(token_lengths.get, tokens))
            for tokens in MergeTransducer(ranks).stream(piece)
        ]
    )
    assert emitted_bytes[-1] == len(piece)
    assert (np.arange(len(emitted_bytes)) - emitted_bytes).max() <= max(
        token_lengths.values()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff")
        ).map(bytes)
    )
)
def test_incremental_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_decoder_emits_character_on_its_final_byte(ranks):
    chunks = [np.array([ranks[bytes([byte])]]) for byte in "é😀".encode()]
    assert list(TokenDecoder(ranks).stream(chunks)) == ["", "é", "", "", "", "😀", ""]


def test_document_tokens_query_handles_edge_case_rows(
    documents, spark, ranks, tmp_path
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "ab" * 100_000,
        generate_prose(rng, 100_000),
        *(generate_prose(rng, 50, language) for language in SYLLABLES),
    ]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    documents(rows).withColumn("ids", lit("x")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded = [
        (doc_id, text or "", build_tiktoken_encoding(ranks).encode_ordinary(text or ""))
        for doc_id, text in rows
    ]
    actual_df = queries.document_tokens(spark, tmp_path)
    assert actual_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert collect_sorted_tuples(actual_df) == [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (np.array(ids, "<u4"), text.encode())
            ),
        )
        for doc_id, text, ids in encoded
    ]


def test_decode_handles_null_empty_and_invalid_token_ids(spark, ranks):
    rows = [(None,), ([],), ([ranks[b"a"], None, -5, 10**6, ranks[b"\xc3"]],)]
    df = spark.createDataFrame(rows, "ids array<int>")
    tokenizer = ByteBpe(spark, ranks)
    assert collect_sorted_tuples(df.select(tokenizer.decode("ids"))) == [
        ("",),
        ("",),
        ("a" + "�" * 4,),
    ]
    reencoded_df = df.select(get(tokenizer.encode(tokenizer.decode("ids")), 0))
    assert collect_sorted_tuples(reencoded_df) == [(None,), (None,), (ranks[b"a"],)]
    assert reencoded_df.where("false").collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(spark, {b"a": 0})
