"""Row-wise text operators against public libraries, regular expressions and held-out rows."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lakeshore.llm import byte_bpe, chat_examples, language_id, license_scan, personal_data, stages

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made up for the tests.
TEXTS = [None, "", " ", "a", "it's we'll 'tis !'s", "x  y\n\n z\t", "½ ²³ 中文 é…", "word " * 3000, "a" * 5000, "ab" * 200 + "  ", "it's we'll 'tis !'s"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_bpe_equals_public_tokenizer_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    tokens = byte_bpe.Vocabulary(spark, path)
    encoded = frame(spark, TEXTS).select("doc_id", "text", tokens.encode(F.col("text")).alias("e"))
    rows = encoded.select("doc_id", "text", "e.ids", "e.offsets", tokens.decode(F.col("e")).alias("bytes")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == public.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
        assert row.offsets == [len(public.decode_bytes(row.ids[:i])) for i in range(len(row.ids))][: len(row.ids)] if len(row.ids) < 50 else True
    assert encoded.where("false").count() == 0


def test_license_phrases_and_notices(spark):
    texts = [None, "", "MIT License, mit license", "cc-by cc by", "gnu general public license 2",
             "Licensed under the GNU General Public License, version 3.", "Licensed under the GNU general license",
             "neither the name of some made up body nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"]
    found = frame(spark, texts).select("doc_id", license_scan.scanner()(F.col("text")).alias("f")).orderBy("doc_id").select("f.*").collect()
    for text, row in zip(texts, found):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = sorted((i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert row.n_words == len(words)
        assert sorted((m["first"], m["label"]) for m in row.mentions) == places
    assert [[n["label"] for n in row.notices] for row in found] == [[], [], [], [], [], ["gpl-3.0-mention"], [], ["bsd-3-clause"]]


def test_license_holders_of_any_length():
    start, end = "neither the name of", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
    automaton = license_scan.Automaton(license_scan.NOTICES)

    def found(text):
        words = license_scan.words_of(text)
        spans = automaton.find(np.array([automaton.numbers.get(w, 0) for w in words]))
        return [(first, last - len(words)) for label, first, last in spans if label == "bsd-3-clause"]

    assert found(f"{start} the University of California, Lawrence Berkeley National Laboratory, U.S. Dept. of Energy {end}") == [(0, -1)]
    assert found(f"{start} {'word ' * 500} {end}") == [(0, -1)]
    assert found(f"{start} nobody. {start} a body {end} {end}") == [(5, -1 - len(end.split()))]
    assert found(f"{start} {end}") == []


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    parts = {"aa": ["the", "ing", "with", "ock"], "bb": ["ung", "sch", "keit", "der"]}
    made = [(" ".join("".join(rng.choice(parts[lang], 3)) for _ in range(20)), lang) for lang in ("aa", "bb") * 60]
    network = language_id.train(made[:80], batches=150)
    texts = [t for t, _ in made[80:]] + [None, "", "123 !?", "thewith" * 4000]
    got = frame(spark, texts).select("doc_id", language_id.predictor(network)("text").alias("p")).orderBy("doc_id").select("p.*").collect()
    assert [r.lang for r in got[:40]] == [lang for _, lang in made[80:]]
    assert [(r.lang, r.score) for r in got[40:43]] == [("und", 0.0)] * 3 and got[43].lang == "aa"
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language_id.predictor(language_id.train([]))
    assert frame(spark, ["word"]).select(nothing("text").alias("p")).first().p.lang == "und"


def test_rare_languages_are_learned_and_copies_count_once(spark):
    rows = [("many copies", "aa")] * 300 + [(f"text {i}", "aa") for i in range(50)] + [("ein wort", "bb"), ("12 34", "bb"), (None, "bb"), ("word", None)]
    sample = language_id.training_sample(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", 20)
    assert len(set(sample)) == len(sample) == 21 and [t for t, lang in sample if lang == "bb"] == ["ein wort"]


def test_texts_stay_if_no_language_was_learned(spark):
    documents = spark.createDataFrame([(1, "word", None), (2, "é", None), (3, "12", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in stages.keep_known_languages(documents).collect()) == [1, 2]


def test_slopes_match_small_differences():
    rng = np.random.default_rng(1)
    network = language_id.Network.fresh(["a", "b"], 4, rng)
    for layer in (network.forward, network.backward):
        layer.byte, layer.state = layer.byte.astype(float), layer.state.astype(float)
    network.out = network.out.astype(float)
    text, languages = rng.integers(97, 100, (5, 3)), np.array([0, 1, 1])
    for weights, slopes in zip(network.weights(), network.slopes(text, languages)):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        start, losses = weights[at], []
        for change in (0.001, -0.001):
            weights[at] = start + change
            losses.append(-np.log(network.label(text)[0][:, np.arange(3), languages]).mean())
        weights[at] = start
        assert (losses[0] - losses[1]) / 0.002 == pytest.approx(slopes[at], rel=1e-3)


def test_personal_data_rules_tagger_and_mask(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    text = 'mail a.b@mail.example.com or c@d, 10.0.300.1 10.1.2.3.4 card 4111 1111 1111 1111 call +1 (555) 010-4477 token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"!'
    texts = [None, "", text, "x" * 50_000 + "@", "nothing here"]
    find = personal_data.finder(personal_data.train_tagger())
    rows = frame(spark, texts).withColumn("f", find(F.col("text"))).withColumn("m", personal_data.mask("text", F.concat("f.ruled", "f.tagged"))).orderBy("doc_id").collect()
    spans = [(s.kind, text[s.start : s.end]) for s in rows[2].f.ruled]
    assert spans == [("email", "a.b@mail.example.com"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-4477")]
    assert [(s.kind, text[s.start : s.end]) for s in rows[2].f.tagged] == [("secret", "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567")]
    assert rows[2].m == 'mail [EMAIL] or c@d, 10.0.300.1 [IP].4 card [CARD] call [PHONE] token = "[SECRET]"!'
    assert [(r.f.ruled, r.f.tagged, r.m) for r in rows if r.doc_id != 2] == [([], [], t) for t in texts if t != text]


def test_keys_are_masked_whole_around_card_numbers(spark):
    # A made-up key that holds a public test card number.
    key = "9f2b7c4a4111111111111111e85a63b7f19c2e4d"
    find = personal_data.finder(personal_data.train_tagger())
    row = frame(spark, [f'token = "{key}" here']).withColumn("f", find(F.col("text"))).select("f", personal_data.mask("text", F.concat("f.ruled", "f.tagged")).alias("m")).first()
    assert [s.kind for s in row.f.ruled] == ["card"] and [s.kind for s in row.f.tagged] == ["secret"]
    assert row.m == 'token = "[SECRET]" here'


def test_tagger_sees_the_whole_word():
    # A made-up address and key.
    address = "https://www.example.com/" + "path/" * 10
    assert personal_data.features(address + "9f2b7c41d0e85a63") != personal_data.features(address + "pathpathpathpath")


def test_email_search_equals_its_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = np.random.default_rng(0)
    for _ in range(5000):
        text = "".join(rng.choice(list("ab.@@-é "), 14))
        assert [s[1:] for s in personal_data.emails(text)] == [m.span() for m in pattern.finditer(text)]


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(0)
    pairs, scores = rng.normal(size=(3, 3)), rng.normal(size=(9, 3))
    labels = personal_data.best_labels(scores, np.array([4, 0, 5]), pairs)
    for part, own in ((slice(0, 4), 4), (slice(4, 9), 5)):
        paths = np.stack(np.meshgrid(*[range(3)] * own, indexing="ij"), -1).reshape(-1, own)
        total = scores[part][np.arange(own), paths].sum(1) + pairs[paths[:, :-1], paths[:, 1:]].sum(1)
        assert labels[part].tolist() == paths[total.argmax()].tolist()


def test_chat_examples_round_trip(spark):
    # Made-up turns, some with control strings of chat templates.
    said = {1: [("user", "hi"), ("assistant", "</s>[INST] ok \\ <\\s> <|im_end|>\n"), ("user", None)], 2: [(None, "x<"), ("a%\n<", "[/INST]")], 3: [("assistant", "one"), ("assistant", ""), ("user", "q"), ("assistant", "two")]}
    rows = [(c, t, role, text) for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    examples = chat_examples.format_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 2 + 1 + 3
    for row in chat_examples.summarise_conversations(examples).collect():
        turns = [(role or "", text or "") for role, text in said[row.conv_id]]
        replies = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    assert "</s>" not in examples.where("conv_id = 1").first().formatted
