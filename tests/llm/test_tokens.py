"""Token counts and token files against the tokenizer libraries."""

import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from grantwatch.llm.packed_blocks import pack_documents, unpack_block, unpack_document
from grantwatch.llm.settings import tokenizer_path
from grantwatch.llm.token_counts import count_tokens, piece_merger
from grantwatch.llm.token_files import tokenize_documents

PARTS = ["a", " ", "  ", "\n", "the", " th", "ing", "12", ".", "é", "漢", "!!", "<s>", "<|endoftext|>",
         "▁", " ", "\x1c"]


@pytest.fixture(scope="module")
def mixed_texts():
    draw = random.Random(8)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(1500)]


def test_merging_counts_like_the_library(mixed_texts):
    file = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    merger = piece_merger(file)
    assert [merger.count(t) for t in mixed_texts] == [len(ids) for ids in library.encode(mixed_texts)]


def test_counts_of_odd_rows(table, odd_rows):
    file = tokenizer_path("piece_bpe_32k.model")
    rows = count_tokens(table(odd_rows), file, limit=100).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == sorted(
        (len((t or "").encode()), n := len(library.encode(t or "")), n > 100) for _, t in odd_rows)
    assert count_tokens(table([]), file).count() == 0


def test_token_files_round_trip(table, mixed_texts):
    rows = [*enumerate(mixed_texts), (5000, None), (5001, "long text " * 3000)]
    library = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for _, t in rows]
    sizes = [len(found) for found in ids]
    got = tokenize_documents(table(rows).repartition(5)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == sizes
    assert [r.start for r in got] == [sum(sizes[:k]) for k in range(len(sizes))]
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(found, "<u4").tobytes()) for found in ids]
    assert tokenize_documents(table([])).count() == 0


@pytest.mark.parametrize("top", [0, 1, 200, 60_000, 2**32 - 1])
def test_packed_blocks_round_trip(top):
    draw = np.random.default_rng(top % 97)
    documents = [draw.integers(0, top + 1, n, dtype=np.uint32) for n in (0, 1, 7, 1024, 1025, 5000)]
    documents.append(np.where(draw.random(3000) < 0.05, top, 3).astype(np.uint32))  # outliers
    for ids, (blocks, starts) in zip(documents, pack_documents(documents)):
        assert (unpack_document(blocks, starts) == ids).all()
        if len(starts) > 1:
            assert (unpack_block(blocks, starts[1]) == ids[1024:2048]).all()
