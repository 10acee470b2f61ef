"""Secrets in texts, with credentials put together from parts that lie near each other.

Some strings are secrets wherever they stand: named secrets, access keys, long hexadecimal keys, tokens
with a well-known prefix, private keys and addresses with a password. Others are weak candidates:
a password under a rarer name or an unnamed mixed string (`secret`), a user or client name
(`identifier`), an address or host (`endpoint`). A weak secret counts only near an identifier or
endpoint, and these count only near a secret. Near means in the same scope, a stretch of
text without a blank line, and with at most `reach` code points between.

Everything runs on built-in functions. Texts are read once; matches leave them as rows, windows turn
their lengths into places, and an interval join over tiles of the text finds complementary parts. A
tile holds only the first and last place of each role, so that no pairs are made.

Places are code points from 0, the end exclusive. Null texts count as empty. A repeated row is a document
of its own, also without an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.sources.storage import write_through

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
MIXED = "A-Za-z0-9+/_=-"
#: Patterns by kind, in the order in which kinds are listed; a group in an assign's match holds its value.
CERTAIN = {
    "assign": rf"(?i:(?:password|passwd|secret|token|api_?key){VALUE}([A-Za-z0-9+/_.=-]+))",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
    "key": r"\b(?:gh[opsur]_[A-Za-z0-9]{30,}|github_pat_\w{30,}|glpat-[\w-]{20,}|xox[abeprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,}|AIza[\w-]{35}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+)"
    r"|-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----",
    "login": r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/@]{1,200}@[^\s\"'<>]+",
}
WEAK = {
    "secret": rf"(?i:(?<![a-z])(?:pass|pwd|passphrase|(?:private|secret|access|auth|account)_?(?:access_?)?key){VALUE}[^\s\"',;]{{6,}})"
    rf"|(?<![.:@{MIXED}])(?=[{MIXED}]{{20}})(?=[a-zA-Z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[{MIXED}]+",
    "identifier": rf"(?i:(?<![a-z])(?:user|user_?name|user_?id|login|account|client_?id|(?:access_?)?key_?id|app_?id){VALUE}[\w.@+-]{{3,}})",
    "endpoint": rf"\b[a-z][a-z0-9+.-]{{1,20}}://[^\s\"'<>]+|(?i:(?<![a-z])(?:host|host_?name|server|endpoint){VALUE}[\w.-]+(?::[0-9]+)?)",
}
BREAK = r"\n[ \t\r]*\n"
KINDS = [*CERTAIN, *WEAK]
ROLES = {"secret": ["assign", "secret"], "identifier": ["access", "identifier"], "endpoint": ["endpoint"]}
COMPLEMENTS = {"secret": ["identifier", "endpoint"], "identifier": ["secret"], "endpoint": ["secret"]}


def matches(text: Column, kind: str, pattern: str) -> Column:
    """array<struct(kind, number, gap, size, value)>: each match's length and that of the text since the one before."""
    whole = rf"(?s)\G(.*?)({pattern})"
    sizes = [F.transform(F.regexp_extract_all(text, F.lit(whole), F.lit(g)), F.char_length) for g in ((1, 2, 3) if kind == "assign" else (1, 2, 2))]
    numbered = F.transform(F.arrays_zip(*[s.alias(n) for s, n in zip(sizes, ("gap", "size", "value"))]), lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("number"), m["gap"].alias("gap"), m["size"].alias("size"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), numbered).otherwise(F.array().cast("array<struct<kind:string,number:int,gap:int,size:int,value:int>>"))


def placed(documents: DataFrame) -> DataFrame:
    """(row, kind, start, end, scope) of every match."""
    before = Window.partitionBy("row", "kind").orderBy("number")
    ends = documents.select("row", F.inline("parts")).withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
    along = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ends.where("kind != 'assign' OR value >= 8").select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    held = F.max(F.when(F.col("kind").isin(*CERTAIN), F.col("end"))).over(along)
    return (
        parts.withColumn("scope", F.count_if(F.col("kind") == "break").over(along))
        .withColumn("inside", F.coalesce(held >= F.col("end"), F.lit(False)))
        .where(F.col("kind").isin(*CERTAIN) | (F.col("kind").isin(*WEAK) & ~F.col("inside")))
        .drop("inside")
    )


def linked(parts: DataFrame, reach: int) -> DataFrame:
    """The weak candidates that have a complementary part near them."""
    def tiles(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / reach), F.floor(last / reach))).alias("tile")

    bounds = []
    for role, kinds in ROLES.items():
        own = F.col("kind").isin(kinds)
        bounds += [F.min(F.when(own, F.col("start"))).alias(f"{role}_start"), F.max(F.when(own, F.col("end"))).alias(f"{role}_end")]
    offered = parts.select("row", "scope", "kind", "start", "end", tiles(F.col("start"), F.col("end"))).groupBy("row", "scope", "tile").agg(*bounds)
    low, high = F.col("start") - reach, F.col("end") + reach
    seeking = parts.where(F.col("kind").isin(*WEAK)).select("*", tiles(low, high))
    # A candidate's surroundings are wider than a tile, so they hold one of its edges, and its first or last part decides.
    near = F.lit(False)
    for kind, roles in COMPLEMENTS.items():
        for role in roles:
            near |= (F.col("kind") == kind) & (F.col(f"{role}_start") <= high) & (F.col(f"{role}_end") >= low)
    return seeking.join(offered, ["row", "scope", "tile"]).where(near).select("row", "kind", "start", "end").distinct()


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """(document id, spans): array<struct(start, rank, kind, end)> in order of start, then of KINDS."""
    said = F.coalesce(F.col(text).cast("string"), F.lit(""))
    read = documents.select(F.col(id_column).alias("id"), said.alias("text"), F.monotonically_increasing_id().alias("row"))
    certain, weak = ([matches(F.col("text"), k, p) for k, p in kinds.items()] for kinds in (CERTAIN, WEAK))
    read = read.select("id", "row", "text", F.concat(*certain).alias("certain"), F.concat(*weak).alias("weak"))
    scopes = F.when(F.size("weak") > 0, matches(F.col("text"), "break", BREAK)).otherwise(F.slice("weak", 1, 0))
    stored = write_through(read.select("id", "row", F.concat("certain", "weak", scopes).alias("parts")), "secret_parts")
    parts = write_through(placed(stored.where(F.size("parts") > 0)), "secret_places")
    found = parts.where(F.col("kind").isin(*CERTAIN)).select("row", "kind", "start", "end").unionAll(linked(parts, reach))
    rank = F.array_position(F.lit(KINDS), F.col("kind")).alias("rank")
    spans = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", rank, "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rank:bigint,kind:string,end:bigint>>")
    return stored.select("id", "row").join(spans, "row", "left").select(F.col("id").alias(id_column), F.coalesce("spans", none).alias("spans"))


def written_spans(spans: Column) -> Column:
    """kind:start:end of each span, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
