"""Test token counts and SentencePiece ids, spans and decoding against the reference libraries."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tests.support import read_rows
from wallchart.llm import queries
from wallchart.llm.queries import BYTE_VOCABULARY, PIECE_MODEL, tokenizer_path
from wallchart.llm.ragged import Ragged
from wallchart.llm.tokens.counts import TokenCounter, count_tokens
from wallchart.llm.tokens.merging import BpeMerger
from wallchart.llm.tokens.pieces import PieceCodec, decode_pieces, encode_pieces

# Text fragments that exercise edge cases in splitting, merging and normalisation.
FRAGMENTS = [
    *"a b the re 1 23 . ! ' 's 'll é ß ▁ 中 文 😀 � ́ ﬁ ㌔ ① Ａ ｶﾞ ´ <s> <|endoftext|>".split(),
    *[
        " ",
        "  ",
        " " * 20,
        "\n",
        "\r",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        " ",
        "　",
        "᠎",
        "​",
        "=" * 300,
    ],
]


def generate_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 10))) for _ in range(count)]


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_path(BYTE_VOCABULARY))


def _encode_protobuf_field(field_number, payload):
    size, varint_bytes = len(payload), []
    while size > 127:
        varint_bytes.append(size & 127 | 128)
        size >>= 7
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + payload


@pytest.fixture(scope="module", params=["as published", "nfkc", "nmt_nfkc_cf"])
def codecs(request, tmp_path_factory):
    """Return a PieceCodec and a reference processor for the published model or a variant with other normalisation."""
    path = Path(tokenizer_path(PIECE_MODEL))
    if request.param != "as published":
        rules = (
            Path(sentencepiece.__file__).parent
            / "package_data"
            / f"{request.param}.bin"
        ).read_bytes()
        remove_extra_whitespaces = bytes([4 << 3, request.param.startswith("nmt")])
        content = path.read_bytes() + _encode_protobuf_field(
            3, _encode_protobuf_field(2, rules) + remove_extra_whitespaces
        )
        path = tmp_path_factory.mktemp("model") / "normalizing.model"
        path.write_bytes(content)
    return PieceCodec(str(path)), sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    )


@pytest.mark.parametrize("length", [5, 1001])
def test_merge_prefers_lowest_rank_then_leftmost_pair(length):
    merger = BpeMerger({(0, 0): (1, 1), (0, 2): (0, 3)})
    sequences = Ragged.of_lists(pa.array([[0] * length, [], [0, 0, 2], [2]]))
    assert merger.merge(sequences).to_lists().to_pylist() == [
        [1] * (length // 2) + [0],
        [],
        [0, 3],
        [2],
    ]


def test_counts_match_reference_on_edge_case_text(counter, byte_library):
    texts = generate_random_texts(5000)
    assert counter.count(pa.array(texts)).tolist() == [
        len(encoded.ids) for encoded in byte_library.encode_batch(texts)
    ]


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_counts_match_reference_on_arbitrary_unicode(counter, byte_library, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(byte_library.encode(text).ids) for text in texts
    ]


def test_count_tokens_handles_edge_case_rows(spark, byte_library):
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, EDGE_CASE_TEXTS), tokenizer_path(BYTE_VOCABULARY))
    )
    expected = [
        (len((text or "").encode()), len(byte_library.encode(text or "").ids))
        for text in EDGE_CASE_TEXTS
    ]
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_path("word_bpe_49k.json"))


def test_ids_and_decoded_text_match_reference(codecs):
    codec, reference = codecs
    texts = generate_random_texts(4000)
    ids, _, _ = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == reference.encode(texts)
    assert codec.decode(ids) == [
        reference.decode(reference.encode(text)) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_ids_match_reference_on_arbitrary_unicode(codecs, texts):
    codec, reference = codecs
    assert codec.encode(pa.array(texts))[0].to_lists().to_pylist() == reference.encode(
        texts
    )


def test_decode_matches_reference_on_arbitrary_ids(codecs):
    codec, reference = codecs
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        reference.piece_to_id("▁"),
        reference.piece_to_id("▁▁"),
        reference.piece_to_id("▁the"),
    ] * 30
    rows = [
        rng.choices([*edge_case_ids, *range(3, 300)], k=rng.randint(0, 6))
        for _ in range(3000)
    ]
    assert codec.decode(Ragged.of_lists(pa.array(rows, pa.list_(pa.int32())))) == [
        reference.decode(row) for row in rows
    ]


def test_spans_match_reference(codecs):
    codec, reference = codecs
    texts = [f"a{text}" for text in generate_random_texts(1500)] + ["  two  spaces  "]
    _, starts, ends = codec.encode(pa.array(texts))
    for i, text in enumerate(texts):
        expected = reference.encode(text.encode(), return_type="offset_mapping")[
            "offsets"
        ]
        assert np.stack([starts.row(i), ends.row(i)], axis=1).tolist() == list(
            map(list, expected)
        ), text


def test_edge_case_rows_round_trip_with_contiguous_spans(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 30_000)]
    model_path = tokenizer_path(PIECE_MODEL)
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for row in decode_pieces(
        encode_pieces(documents(spark, texts), model_path), model_path
    ).collect():
        text = row.text or ""
        assert row.ids == reference.encode(text)
        assert row.decoded == text.replace("▁", " ")
        assert [0, *row.ends] == [*row.starts, len(text.encode())]


def test_null_ids_decode_to_empty_string(spark):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, 272])], "id int, ids array<int>"
    )
    assert [
        row.decoded
        for row in collect_sorted_by_id(decode_pieces(df, tokenizer_path(PIECE_MODEL)))
    ] == ["", "", "the"]


def test_queries_match_reference_on_sample_data(spark, sample_dir, byte_library):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc.doc_id)
    reference = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    )
    results = collect_sorted_by_id(
        queries.token_counts(spark, sample_dir)
    ), collect_sorted_by_id(queries.piece_digests(spark, sample_dir))
    for doc, count_row, digest_row in zip(docs, *results, strict=True):
        num_tokens = len(byte_library.encode(doc.text).ids)
        ids = reference.encode(doc.text)
        assert tuple(count_row) == (
            doc.doc_id,
            len(doc.text.encode()),
            num_tokens,
            num_tokens > 512,
        )
        digest_inputs = ",".join(map(str, ids)), reference.decode(ids)
        expected = [hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs]
        assert tuple(digest_row)[:4] == (doc.doc_id, len(ids), *expected)
