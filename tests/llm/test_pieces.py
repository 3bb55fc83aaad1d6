import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from roadrisk.llm import pieces

TEXTS = ["", "plain words here", "  two  blanks ", "tab\tand\r\nlines\n\n", "日本語 😀 ﬁ", "▁ the mark itself a▁b", "\u0000", "x" * 3000, "word " * 20_000, " "]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_without_dropout_pieces_equal_the_published_encoder(model_file):
    words = pieces.SegmentedWords(pieces.Vocabulary(model_file), 0.0)
    encoder = SentencePieceProcessor(model_file=model_file)
    for text in TEXTS[1:5] + TEXTS[6:]:
        assert np.frombuffer(words.encode(text, 0), np.int32).tolist() == encoder.encode(text)


def test_round_trip_variation_and_repetition(spark, model_file):
    rows = [(i, text, "p") for i, text in enumerate([*TEXTS, None])] + [(100 + i, "a remarkable segmentation of words", "p") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    found = {r["doc_id"]: r for r in pieces.encoded_documents(df, model_file).collect()}
    assert {i: r["decoded_crc32"] for i, r in found.items()} == {i: zlib.crc32((text or "").encode()) for i, text, _ in rows}
    assert found[0]["n_pieces"] == found[len(TEXTS)]["n_pieces"] == 0
    assert len({tuple(found[100 + i]["pieces"]) for i in range(40)}) > 20
    again = pieces.encode_documents(df.repartition(5), model_file).collect()
    assert {r["doc_id"]: r["pieces"] for r in again} == {i: r["pieces"] for i, r in found.items()}
    assert pieces.encoded_documents(df.limit(0), model_file).count() == 0


def test_every_occurrence_and_copy_draws_its_own_pieces(spark, model_file):
    df = spark.createDataFrame([(1, " remarkable" * 500)] * 3 + [(None, "words")], "doc_id long, text string")
    rows = pieces.encode_documents(pieces.numbered_copies(df, "copy"), model_file, copy_col="copy").filter("doc_id = 1").collect()
    assert len({tuple(r["pieces"]) for r in rows}) == 3
    text = pieces.Vocabulary(model_file).text
    ends = b"".join(text[i] + b"|" for i in rows[0]["pieces"]).split(b"| ")
    assert len(set(ends)) > 5


def test_looked_up_words_equal_those_worked_out(model_file):
    words = pieces.SegmentedWords(pieces.Vocabulary(model_file), 0.3)
    for state in range(3000):
        gap = next(words.gaps(0.0, state))
        direct = words.vocabulary.segment("▁segmentation", words.gaps(gap, state))[0]
        assert np.frombuffer(words.segmented(" segmentation", gap, state), np.int32).tolist() == direct
