from __future__ import annotations

import os
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from keyflow.llm.jobs import PIECE_MODEL_FILE, load_piece_model, piece_round_trip
from keyflow.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpora import EDGE_CASE_TEXTS, digest, create_df, write
from tests.support import assert_rows_equal

TOKENIZER_EDGE_CASES = ["▁a▁ ▁", "<s> </s> <0x41> <unk>", "\ufffd"]
TOKENIZER_EDGE_CASES += [
    " " * 1500 + "a",
    "=-" * 900,
    "thetheinthe" * 300,
    "漢字かな" * 400,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def test_job_matches_sentencepiece(spark, tmp_path, library, sample_texts, tiny_blocks):
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "\n".join(sample_texts),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = [
        (key, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for key, ids in encoded
    ]
    assert_rows_equal(
        piece_round_trip(spark, write(tmp_path, "documents", rows)), expected
    )


def test_encoding_random_texts_matches_sentencepiece(library, model):
    rng = Random(1)

    def generate_fragment():
        piece = library.id_to_piece(rng.randrange(model.size))
        text = rng.choice(
            [piece, piece, " ", "\r\n", chr(rng.randrange(0xD800)), "\U0001f9ea"]
        )
        return text * rng.choice([1, 1, 2, 19])

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(12)))
        for _ in range(4000)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]
    assert model.encode(pa.array(["", None])).to_pylist() == [[], []]


def test_decoding_random_ids_matches_sentencepiece(library, model):
    rng = Random(2)
    id_limits = [3, 270, model.size]
    id_sequences = [
        [rng.randrange(rng.choice(id_limits)) for _ in range(rng.randrange(7))]
        for _ in range(4000)
    ]
    assert model.decode(pa.array(id_sequences)).to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]


def test_round_trip_overwrites_conflicting_columns_and_preserves_others(spark, model):
    rows = [(1, " Hello\n", "old", 2), (2, None, None, None)]
    documents = create_df(
        spark, rows, "doc_id bigint, text string, ids string, `a.b` int"
    )
    decoded = decode_pieces(encode_pieces(documents, model), model)
    assert_rows_equal(
        decoded.drop("ids"), [(1, " Hello\n", 2, " Hello\n"), (2, None, None, "")]
    )


def test_null_and_invalid_ids(spark, model):
    df = create_df(spark, [(None,), ([None],), ([-1, model.size],)], "ids array<int>")
    assert_rows_equal(
        decode_pieces(df, model).select("decoded"), [("",), (" ⁇ ",), (" ⁇  ⁇ ",)]
    )


def test_empty_table(spark, model):
    assert_rows_equal(encode_pieces(create_df(spark, []), model), [])
