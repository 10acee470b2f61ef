"""Exact ranked search for texts by the words they share with given items, with a tree on both sides.

A document scores, for each word of an item (repeats included), the word's weight times its impact:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = 1000000000 * tf div (1000 * tf + 12 * (75 + 25 * n * N div L))

N documents hold L words in all; n words are in the document, tf of them this one; df documents hold it.

Items form a tree whose nodes hold the greatest weight of each word among their items. Documents form,
batch by batch, a tree whose nodes hold the greatest impact of each word. The product of two nodes bounds
every score between them; where it stays below the weakest k-th score of the node's items, no pair below
needs a look. Tasks search their own documents, and the best of all tasks are merged.

Words are runs of characters other than the ASCII ones that aren't letters or digits; A-Z count as a-z.
Null texts have no words. Documents without an id count in N, L and df, but are no results; items
without an id are left out. A repeated document row is a document of its own, a repeated item row
counts once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.license_scan import words_of
from lakeshore.sources.storage import write_through

#: Bytes of items that are searched at once, in a pass of their own; a longer item goes alone.
BLOCK_BYTES = 4 << 20
#: Words times documents in a batch, and the children of a node.
BATCH_CELLS, FAN = 3 << 20, 8
#: Rounding of a bound, which is a sum of positive numbers.
SLACK = 1 + 1e-9

Scored = tuple[int, int]  # score, then the document's id with its sign changed: the greatest is best


def blocks_of(items: DataFrame, most_bytes: int) -> list[DataFrame]:
    """The items in parts of at most most_bytes, or of one item."""
    parts = 1
    while True:
        part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
        sizes = items.groupBy(part.alias("part")).agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("items"))
        if sizes.where((F.col("bytes") > most_bytes) & (F.col("items") > 1)).isEmpty():
            return [items.where(part == i) for i in range(parts)]
        parts *= 2


def count_words(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc, n, words, counts): each document's number of words, and how often it has each numbered one."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            totals, words, counts = [], [], []
            for text in batch["text"]:
                said = words_of(text.as_py() or "")
                known, often = np.unique(np.array([x for x in map(number, said) if x is not None], np.int32), return_counts=True)
                totals.append(len(said))
                words.append(known)
                counts.append(often.astype(np.int32))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (words, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(totals, pa.int64()), *lists], ["doc", "n", "words", "counts"])

    return documents.mapInArrow(count, "doc bigint, n bigint, words array<int>, counts array<int>")


class ItemNode:
    """Some items: the words that any of them has, with the greatest weight among them."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, first: int, after: int, children: list[ItemNode]):
        self.words, self.weights, self.first, self.after, self.children = words, weights, first, after, children


def item_tree(items: list[tuple[np.ndarray, np.ndarray]]) -> ItemNode:
    """The tree over items, each given as its words and their weights."""
    level = [ItemNode(words, weights, i, i + 1, []) for i, (words, weights) in enumerate(items)]
    while len(level) > 1 or level[0].after - level[0].first < len(items):
        wider = []
        for i in range(0, len(level), FAN):
            own = level[i : i + FAN]
            words, at = np.unique(np.concatenate([n.words for n in own]), return_inverse=True)
            weights = np.zeros(len(words), np.int64)
            np.maximum.at(weights, at, np.concatenate([n.weights for n in own]))
            wider.append(ItemNode(words, weights, own[0].first, own[-1].after, own))
        level = wider
    return level[0]


class Search:
    """The k best documents of each item so far."""

    def __init__(self, root: ItemNode, k: int):
        self.root, self.k = root, k
        self.best: list[list[Scored]] = [[] for _ in range(root.after)]
        self.weakest = np.ones(root.after, np.int64)  # what a score must reach

    def add(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Search a batch; impacts has a row for each word and a column for each document."""
        alike = np.argsort(impacts.argmax(0), kind="stable")
        self.ids, levels = ids[alike], [np.ascontiguousarray(impacts[:, alike])]
        while levels[-1].shape[1] > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], FAN), axis=1))
        self.levels = levels
        self.descend(self.root, len(levels) - 1, np.zeros(1, np.int64))

    def descend(self, items: ItemNode, level: int, nodes: np.ndarray) -> None:
        """Compare an item node with document nodes of one level, the most promising first."""
        bounds = items.weights @ self.levels[level][items.words[:, None], nodes]
        if level == 0 and not items.children:
            self.take(items, nodes[bounds * SLACK >= self.weakest[items.first]])
            return
        order = np.argsort(-bounds)
        step = len(order) if items.children else FAN
        for at in range(0, len(order), step):
            part = order[at : at + step]
            open_nodes = nodes[part[bounds[part] * SLACK >= self.weakest[items.first : items.after].min()]]
            if not len(open_nodes):
                return
            if level:
                below = (open_nodes[:, None] * FAN + np.arange(FAN)).ravel()
                open_nodes = below[below < self.levels[level - 1].shape[1]]
            for child in items.children or [items]:
                self.descend(child, max(0, level - 1), open_nodes)

    def take(self, item: ItemNode, documents: np.ndarray) -> None:
        impacts = self.levels[0][item.words[:, None], documents].astype(np.int64)
        scores = (item.weights[:, None] * impacts).sum(0)
        found = [(s, -i) for s, i in zip(scores.tolist(), self.ids[documents].tolist()) if s > 0]
        best = self.best[item.first] = sorted([*self.best[item.first], *found], reverse=True)[: self.k]
        if len(best) == self.k:
            self.weakest[item.first] = best[-1][0]


def search_documents(counted: DataFrame, n_words: int, items: list[tuple[int, np.ndarray, np.ndarray]], documents: int, total: int, k: int) -> DataFrame:
    """(item, doc, score): the k best documents of each task for each item, given as its id, words and weights."""
    shared = counted.sparkSession.sparkContext.broadcast(items)
    rows = max(FAN, BATCH_CELLS // max(1, n_words))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(item_tree([(words, weights) for _, words, weights in shared.value]), k)
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                n = batch["n"].to_numpy()
                column = np.repeat(np.arange(len(n)), batch["words"].value_lengths().to_numpy())
                tf = batch["counts"].flatten().to_numpy().astype(np.int64)
                impacts = np.zeros((n_words, len(n)))
                impacts[batch["words"].flatten().to_numpy(), column] = 1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * n * documents // total)[column])
                search.add(batch["doc"].to_numpy(), impacts)
        found = [(item, -i, score) for (item, *_), best in zip(shared.value, search.best) for score, i in best]
        yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["item", "doc", "score"])

    return counted.where("doc IS NOT NULL AND size(words) > 0").select("doc", "n", "words", "counts").mapInArrow(find, "item bigint, doc bigint, score bigint")


def rank_block(documents: DataFrame, asked: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    numbers = {word: i for i, word in enumerate(sorted({w for _, words in asked for w in words}))}
    counted = write_through(count_words(documents, numbers), "word_counts")
    n_documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for word, n in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    items = []
    for item, words in asked:
        own, often = np.unique(np.array([numbers[w] for w in words], np.int32), return_counts=True)
        items.append((item, own, weights[own] * often))
    # Items whose most widespread words are the same lie side by side, so that their maxima say more.
    items.sort(key=lambda x: tuple(x[1][np.argsort(-holding[x[1]], kind="stable")[:4]].tolist()))
    return search_documents(counted, len(numbers), items, n_documents, max(1, total), k)


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", item_column: str = "item_id", text: str = "text") -> DataFrame:
    """(item id, rank, document id, score): the k documents of highest score above 0 for each item; ties go to the smaller id."""
    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    asked = items.select(F.col(item_column).cast("long").alias("item"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where("item IS NOT NULL").distinct()
    found = documents.sparkSession.createDataFrame([], "item bigint, doc bigint, score bigint")
    for block in blocks_of(asked, BLOCK_BYTES):
        if wanted := [(item, words) for item, said in block.collect() if (words := words_of(said))]:
            found = found.unionAll(rank_block(texts, wanted, k))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")
