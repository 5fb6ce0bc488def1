"""Token files and SentencePiece ids against the tokenizers' own results."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from lakeprep.llm import piece_tokens, token_files
from tests.llm.odd_rows import documents, empty, pairs


@pytest.fixture(scope="module")
def word_json() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def test_token_files_hold_every_text_in_order(spark, scratch_dir, word_json):
    from tokenizers import Tokenizer

    docs = documents(spark)
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", word_json, end_id=1, page_rows=5)
    read = token_files.read_token_files(spark, f"{scratch_dir}/tokens")
    tokenizer = Tokenizer.from_str(word_json)
    expected, start = [], 0
    for doc_id, text in sorted(pairs(docs), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, r.ids) for r in read.orderBy("start").collect()] == expected
    sums = {(r.start, r.ids_crc32) for r in token_files.token_checksums(read).collect()}
    assert sums == {(s, zlib.crc32(np.array(ids, "<u4").tobytes())) for _, s, _, ids in expected}


def test_token_files_of_an_empty_table(spark, scratch_dir, word_json):
    token_files.write_token_files(empty(spark), f"{scratch_dir}/none", word_json, end_id=1)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_pages_and_encodings_of_token_files(spark, scratch_dir, word_json):
    import pyarrow.parquet as pq

    token_files.write_token_files(documents(spark).coalesce(1), f"{scratch_dir}/pages", word_json, end_id=1)
    group = pq.ParquetFile(next(Path(f"{scratch_dir}/pages").glob("*.parquet"))).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert any("DICTIONARY" in e for e in columns["ids.list.element"].encodings)
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert columns["doc_id"].has_column_index and columns["doc_id"].has_offset_index


def test_pieces_equal_the_library(spark, piece_model):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=piece_model)
    rng = random.Random(5)
    texts = ["".join(rng.choice("abthe ing\n▁é1日") for _ in range(rng.randint(1, 80))) for _ in range(500)]
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    got = sorted((r.doc_id or -1, r.ids, r.decoded) for r in piece_tokens.encode_decode(docs, piece_model).collect())
    expected = sorted((i or -1, library.encode(t), library.decode(library.encode(t)) if t else "") for i, t in pairs(docs))
    assert got == expected
    assert piece_tokens.encode_decode(empty(spark), piece_model).count() == 0
