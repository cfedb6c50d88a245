import os
import random

import sentencepiece

from blueline.llm.pieces import encoded_round_trip
from tests.conftest import data_dir


def expected(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path).encode([text or "" for text in texts])


def test_odd_texts_encode_like_the_library(documents):
    chooser = random.Random(8)
    texts = [None, "", " ", "   ", "a  b", " lead", "tail ", "x▁y", "\n\n a\t b\n", "\0\x01", "日本語 𝔸 ½ ﬁ é", "internationalisation",
             "                    indented", "a" * 300, "aaa aaaa" * 50, "=" * 70, "Приветствую достопримечательности", "don't"]
    alphabet = "aabcdeeefghiinnorst  \n.,'-éü1"
    texts += ["".join(chooser.choices(alphabet, k=chooser.randint(1, 80))) for _ in range(1500)]
    rows = {row.doc_id: row for row in encoded_round_trip(documents(texts)).collect()}
    for k, ids in enumerate(expected(texts)):
        assert rows[k].ids == ids, texts[k]
        assert rows[k].restored and rows[k].n_pieces == len(ids)
    assert encoded_round_trip(documents([])).collect() == []


def test_corpus_encodes_like_the_library(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    texts = {row.doc_id: row.text for row in docs.collect()}
    rows = encoded_round_trip(docs).collect()
    assert {row.doc_id: row.ids for row in rows} == dict(zip(texts, expected(texts.values())))
    assert all(row.restored for row in rows)
