"""Ids of words against the public tokenizer, on all words of a corpus and on made-up odd ones."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from lakeshore.llm.packing import SLICE_BYTES, MergeRanks, WordTokens, text_slices
from tests.conftest import data_dir

ODD = ["İstanbul ΣΑΣ σίγμα Ǆ ǅ", "can't WE'VE 'tis 12a3b ...!? <|endoftext|> a\0b \x02 \x1c\x1d x\x85y z\xa0w", "é Å ﬁ 漢字 \U0001f600‍👍🏽 ½ ²x ٣", "\xad soft\xadhyphen a" + "b" * 5000]


def test_ids_equal_the_public_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    public = Tokenizer.from_file(path)
    public.encode_special_tokens = True
    with open(path) as file:
        words = WordTokens(file.read())
    texts = [None, "", *ODD, *pq.read_table(os.path.join(data_dir("sf0.1"), "documents.parquet"), columns=["text"])["text"].to_pylist()[:4000]]
    for at in (0, 1, 2, *range(6, len(texts), 500)):
        part = texts[at : at + (500 if at > 5 else 4)]
        want = public.encode_batch([t or "" for t in part], add_special_tokens=False)
        assert [ids.tolist() for ids in words.encode(part, 2)] == [[*e.ids, 2] for e in want]


def test_each_distinct_word_is_encoded_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        words, encoded, encode = WordTokens(file.read()), [], MergeRanks.encode
    monkeypatch.setattr(MergeRanks, "encode", lambda self, part: encoded.append(list(part)) or encode(self, part))
    texts = [f"We'll say so{n % 3}, she'd SAY so" for n in range(40)]
    assert len(words.encode(texts, 2)) == 40
    assert [sorted(part) for part in encoded] == [["say", "she'd", "so", "so0,", "so1,", "so2,", "we'll"]]


def test_long_texts_are_encoded_few_at_a_time():
    texts = pa.array(["so it goes " * 100_000, None, "x"] * 30)
    slices = list(text_slices(pa.RecordBatch.from_arrays([texts], ["text"])))
    assert pa.concat_arrays([s["text"] for s in slices]).equals(texts)
    assert len(slices) > 3 and max(s.nbytes for s in slices) < 2 * SLICE_BYTES
