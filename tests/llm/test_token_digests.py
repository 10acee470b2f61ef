"""The digests of byte-level BPE against the public library, on made-up texts."""

from __future__ import annotations

import hashlib
import os

import tiktoken

from lakeshore.llm import byte_bpe, queries
from tests.llm.test_text_operators import SPLIT


def test_forgotten_pieces_are_merged_again(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 5_000)
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces, texts = byte_bpe.PieceIds(ranks), [f"made up w{i * 7919} text" for i in range(300)]
    assert [list(memoryview(ids).cast("i")) for ids in byte_bpe.encode_texts(texts, pieces)] == [public.encode_ordinary(t) for t in texts]
    assert len(pieces) < 30


def test_digests_equal_the_public_library(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    texts = [None, "", " ", "\0\n\n x", "it's  ünï \U0001f600‍", "a" * 70_000] + [f"Text {i} of many,  with w{i * 7919}!\n" * (i % 9) for i in range(1300)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_digests(spark, str(tmp_path)).collect()}
    digest = lambda content: hashlib.sha256(content).hexdigest()
    for i, text in enumerate(texts):
        ids = public.encode_ordinary(text or "")
        assert got[i] == (len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())), text[:50]
