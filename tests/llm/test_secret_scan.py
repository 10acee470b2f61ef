"""Secret scan on made-up credentials: fixed patterns against Python's, linked parts against all pairs."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lakeshore.llm import queries, secret_scan

FIXED = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}
ID, KEY, MIXED = "AKIA" + "MADEUP7EXAMPLE42", "0123456789abcdef" * 2, "mAd3uP/" * 5 + "x9Q"  # all made up


def made_up() -> list[str | None]:
    rng = random.Random(4)
    pieces = ["token", "TOKEN: ", "secret = ", "api_key=", '"apikey": "', "=", ": ", "\n", "\n \n", "é", "\U0001f511 ", "abc", "longvalue123", ID, "AKIA12", KEY, KEY[:31], MIXED]
    pieces += ["user = anna", "pwd: hunter22", "https://db.example/x", "host=db1", " ", " plain words here ", "x" * 150 + " "]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(250)]
    return [None, "", *texts, texts[3], "word " * 40_000 + f"token={KEY}", f"token={KEY}\n" * 3000]


def test_fixed_patterns_equal_a_plain_search(spark, tmp_path):
    texts = made_up()
    spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, passes)) in enumerate(FIXED.items()) for m in pattern.finditer(text or "") if passes(m)]
        joined = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        counts = tuple(sum(s[2] == kind for s in spans) for kind in FIXED)
        assert tuple(got[i])[1:5] == (*counts, hashlib.sha256(",".join(joined).encode()).hexdigest()), text
        assert set(joined) <= set(got[i].spans.split(","))


def test_links_equal_all_pairs(spark):
    rng = random.Random(8)
    parts = set()
    for row in range(60):
        for _ in range(rng.randrange(1, 30)):
            start = rng.randrange(3000)
            parts.add((row, rng.choice(secret_scan.KINDS), start, start + rng.choice([1, 20, 700]), start // 1000))
    roles = {kind: role for role, kinds in secret_scan.ROLES.items() for kind in kinds}
    want = {
        (row, kind, start, end)
        for row, kind, start, end, scope in parts
        for other, part, first, last, within in parts
        if kind in secret_scan.WEAK and (row, scope) == (other, within) and roles.get(part) in secret_scan.COMPLEMENTS[kind] and first - end <= 200 and start - last <= 200
    }
    got = secret_scan.linked(spark.createDataFrame(sorted(parts), "row long, kind string, start long, end long, scope long"), 200)
    assert {tuple(r) for r in got.collect()} == want and 50 < len(want) < len(parts)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (f"aws_access_key_id = {ID}\naws_secret_access_key = {MIXED}", ["access", "identifier", "secret"]),
        (f"The build {MIXED} is out.", []),
        (f"id {ID}\n\nThe build {MIXED} is out.", ["access"]),
        ("host: db.example:5432\nuser: anna\npwd: hunter22", ["endpoint", "identifier", "secret"]),
        ("user: anna logged in from https://example.org/login today", []),
        ("postgres://anna:hunter22@db.example/orders", ["login"]),
        ("ghp_" + "Ab1" * 12, ["key"]),
        ("Read the user: guide, it has a password section.", []),
    ],
)
def test_weak_parts_count_together_only(spark, text, kinds):
    (row,) = secret_scan.find_secrets(spark.createDataFrame([(None, text)], "doc_id long, text string")).collect()
    assert sorted(s.kind for s in row.spans) == kinds


def test_no_documents(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
