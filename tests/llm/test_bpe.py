"""Token ids against the tokenizers library on whole texts, and the round trip back to text."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from odd_rows import empty_documents, odd_documents
from tabflow.llm import bpe, queries


@pytest.fixture(scope="module")
def file():
    return queries.tokenizer_file()


def check(documents, file, **settings):
    model = Tokenizer.from_file(file)
    rows = bpe.decode(bpe.encode(documents, file, **settings), file).collect()
    at_once = bpe.encode(documents, file, decoded=True, **settings).collect()
    assert sorted(map(repr, at_once)) == sorted(map(repr, rows))
    want = sorted((r["doc_id"] is None, r["doc_id"], model.encode(r["text"] or "", add_special_tokens=False).ids, r["text"] or "")
                  for r in documents.collect())
    got = sorted((r["id"] is None, r["id"], np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in rows)
    assert got == want


def test_odd_rows(spark, file):
    check(odd_documents(spark), file)
    check(odd_documents(spark).repartition(1), file, block_words=1)
    assert bpe.encode(empty_documents(spark), file).count() == 0


def test_documents(spark, sf001, file):
    check(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text"), file)


def test_pipeline_returns_ids_and_decoded_text(spark, file):
    documents = odd_documents(spark)
    rows = corpus_pipeline.tokenise(spark, documents, "").collect()
    assert all(r["ids"] is not None for r in rows)
    assert sorted((repr(r["doc_id"]), r["text"]) for r in rows) == sorted((repr(r["doc_id"]), r["text"] or "") for r in documents.collect())


def test_packed_numbers():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2_097_151, 2_097_152, (1 << 28) - 1, 5])
    data, sizes = bpe.pack(numbers)
    assert bpe.unpack(data).tolist() == numbers.tolist()
    assert sizes.tolist() == [1, 1, 1, 2, 2, 3, 3, 4, 4, 1]
