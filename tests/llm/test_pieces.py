"""Token IDs match the SentencePiece library's and decode back to the original text."""

import os
from pathlib import Path
from struct import pack

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from recordfold.llm import queries
from recordfold.llm.pieces import PieceModel, decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)
from tests.support.tables import get_physical_plan, read_rows

# Synthetic unigram vocabulary where the longest match often isn't the best-scoring segmentation.
UNIGRAM_SCORES = {
    "▁": -3,
    "a": -4.1,
    "b": -4.3,
    "c": -9.7,
    "ab": -2.9,
    "bc": -3.3,
    "▁a": -2.3,
    "abc": -9,
}


def serialize_pieces(entries):
    """Serialize (text, score, type) entries as the `pieces` field of a model protobuf."""
    pieces = (
        b"\x0a%c%b\x15%b\x18%c"
        % (len(text.encode()), text.encode(), pack("<f", score), piece_type)
        for text, score, piece_type in entries
    )
    return b"".join(b"\x0a%c%b" % (len(piece), piece) for piece in pieces)


def serialize_unigram_model(extra_type=1):
    """Return the serialized protobuf of a unigram model without byte fallback."""
    normal_pieces = [(*item, 1) for item in UNIGRAM_SCORES.items()]
    return serialize_pieces([("<unk>", 0, 2), *normal_pieces, ("c▁a", -5, extra_type)])


@pytest.fixture(scope="module")
def bpe():
    model_proto = (
        Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL_FILE
    ).read_bytes()
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text() | st.text("aeinrst=- ▁\n0", max_size=60))
def test_bpe_ids_match_sentencepiece(bpe, text):
    model, reference = bpe
    ids = model.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode(text)]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ")]


def test_bpe_ids_match_sentencepiece_for_adjacent_vocabulary_pieces(bpe):
    model, reference = bpe
    texts = [
        reference.id_to_piece(n) + reference.id_to_piece(n - 1)
        for n in range(1, len(reference))
    ]
    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


@settings(deadline=None, database=None)
@given(st.text("abc xy", max_size=15))
def test_unigram_ids_match_sentencepiece(text):
    reference = SentencePieceProcessor(model_proto=serialize_unigram_model())
    assert PieceModel(serialize_unigram_model()).encode(
        pa.array([text])
    ).to_pylist() == [reference.encode(text)]


@pytest.fixture(scope="module")
def marked_bpe(bpe):
    """Extend the BPE model with user-defined symbols that overlap each other and normal pieces."""
    symbols = ["<turn>", "<turn>>", "n><", "\n", "\n\n", "e▁t", "a.*"]
    model_proto = bpe[1].serialized_model_proto() + serialize_pieces(
        (symbol, 0, 4) for symbol in symbols
    )
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["<turn>", "the", "a.*", *"<>n \n\ta"])).map("".join)
    )
)
def test_bpe_ids_match_sentencepiece_with_user_defined_symbols(marked_bpe, texts):
    model, reference = marked_bpe
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == texts


def test_rejects_unigram_model_with_user_defined_symbols():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(serialize_unigram_model(extra_type=4))


def test_edge_case_texts_round_trip(spark, bpe):
    model, reference = bpe
    texts = [*EDGE_CASE_TEXTS, "ab" * 50_000, " " * 1001]
    docs = make_documents(spark, texts)
    encoded_df = encode(with_clashing_columns(docs.union(docs)), model)
    rows = encoded_df.collect()
    assert len(rows) == 2 * len(texts) and "Exchange" not in get_physical_plan(
        encoded_df
    )
    for row in rows:
        ids = reference.encode(texts[row.doc_id] or "")
        assert (row.ids, row.n_tokens, row.round_trip) == (ids, len(ids), True)
    assert dict(decode(encoded_df, model).collect()) == {
        n: t or "" for n, t in enumerate(texts)
    }


def test_decodes_edge_case_ids(spark, bpe):
    cases = [
        (None, ""),
        ([], ""),
        ([1, 272, 2], "the"),
        ([272, None, -5, 10**6], "the ⁇  ⁇  ⁇ "),
    ]
    cases.append(([258], "�"))
    rows = [(n, ids) for n, (ids, _) in enumerate(cases)]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), bpe[0]
    )
    assert dict(decoded_df.collect()) == {n: text for n, (_, text) in enumerate(cases)}


def test_query_matches_sentencepiece_on_sample_data(spark, sample_dir, bpe):
    actual = collect_by_id(queries.encoded_documents(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        assert actual[row["doc_id"]]["ids"] == bpe[1].encode(row["text"])


def test_handles_empty_input(spark, bpe):
    assert decode(encode(make_documents(spark, []), bpe[0]), bpe[0]).count() == 0
