"""Exact duplicates by compressed radix tries.

Texts are equal if they are identical once every run of ASCII white space is
one space.  Each task first puts its own texts into a trie, so that a text with
many copies travels once per task.  The rest is dealt out by length and content
hash, and each receiving task keeps a trie over whole byte strings whose
terminal nodes hold the smallest id and the number of copies.  A trie that
outgrows its memory moves its largest subtrees to temporary files and finishes
them one at a time.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.common import drop_ids, free_worker, read_table, send_small_batches

#: Bytes of text that a task's trie holds before it moves subtrees out.
TRIE_BYTES = 96 << 20


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class Node:
    """A trie node: the bytes on the edge to it, its children by their first
    byte, and, if a text ends here, the text's smallest id and copies."""

    __slots__ = ("children", "copies", "edge", "smallest", "spilled")

    def __init__(self, edge: bytes, smallest=None, copies: int = 0) -> None:
        self.edge, self.smallest, self.copies = edge, smallest, copies
        self.children: dict[int, Node] = {}
        self.spilled = None

    def add_copies(self, smallest, copies: int) -> None:
        self.smallest = smallest if not self.copies else min(self.smallest, smallest)
        self.copies += copies


def shared_bytes(edge: bytes, text: bytes, place: int) -> int:
    """How many bytes of ``edge`` the text repeats from ``place`` on."""
    sure, open_end = 0, min(len(edge), len(text) - place) + 1
    while open_end - sure > 1:
        middle = (sure + open_end) // 2
        if text.startswith(edge[sure:middle], place + sure):
            sure = middle
        else:
            open_end = middle
    return sure


class OwnerTrie:
    """The owner (smallest id) and number of copies of every text put in."""

    def __init__(self, budget: int = TRIE_BYTES) -> None:
        self.root, self.budget, self.held = Node(b""), budget, 0

    def insert(self, text: bytes, smallest, copies: int = 1) -> None:
        node, place = self.root, 0
        while True:
            if node.spilled is not None:
                pickle.dump((text[place:], smallest, copies), node.spilled)
                return
            if place == len(text):
                node.add_copies(smallest, copies)
                return
            child = node.children.get(text[place])
            if child is None:
                node.children[text[place]] = Node(text[place:], smallest, copies)
                self.held += len(text) - place
                break
            edge = child.edge
            if not text.startswith(edge, place):
                shared = shared_bytes(edge, text, place)
                middle = Node(edge[:shared])
                child.edge = edge[shared:]
                middle.children[child.edge[0]] = child
                node.children[text[place]] = child = middle
            node, place = child, place + len(child.edge)
        if self.held > self.budget:
            self.spill()

    def spill(self) -> None:
        """Move the largest subtrees below the root to files, until half of
        the memory is free.  Later texts of a moved subtree join its file."""
        sizes = {first: sum(len(n.edge) for n in walk(child)) for first, child in self.root.children.items()
                 if child.spilled is None}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= self.budget // 2:
                break
            child = self.root.children[first]
            file = tempfile.TemporaryFile()
            for text, smallest, copies in entries(child, b""):
                pickle.dump((text[len(child.edge):], smallest, copies), file)
            child.children, child.copies, child.spilled = {}, 0, file
            self.held -= sizes[first]

    def owners(self) -> Iterator[tuple[bytes, object, int]]:
        """Every distinct text with its smallest id and number of copies."""
        yield from entries(self.root, b"", self.budget)


def walk(node: Node) -> Iterator[Node]:
    stack = [node]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(node.children.values())


def entries(node: Node, before: bytes, budget: int = TRIE_BYTES) -> Iterator[tuple[bytes, object, int]]:
    """Texts that end in a subtree; moved ones get a trie of their own."""
    stack = [(node, before)]
    while stack:
        node, before = stack.pop()
        text = before + node.edge
        if node.spilled is not None:
            part = OwnerTrie(budget)
            node.spilled.seek(0)
            while True:
                try:
                    part.insert(*pickle.load(node.spilled))
                except EOFError:
                    break
            node.spilled.close()
            yield from ((text + rest, smallest, copies) for rest, smallest, copies in part.owners())
        elif node.copies:
            yield text, node.smallest, node.copies
        stack.extend((child, text) for child in node.children.values())


def merge_owners(texts: DataFrame, budget: int) -> DataFrame:
    """One trie per partition over rows of text, smallest, copies."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        trie = OwnerTrie(budget)
        for batch in batches:
            for text, smallest, copies in zip(batch["text"], batch["smallest"], batch["copies"]):
                trie.insert(text.encode(), smallest, copies)
        rows, size = [], 0
        for text, smallest, copies in trie.owners():
            rows.append((text.decode(), smallest, copies, hashlib.sha256(text).hexdigest()))
            size += len(text)
            if size > 8 << 20:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    columns = ["text", "smallest", "copies", "text_sha256"]
    return texts.mapInPandas(merge, f"text string, smallest {dict(texts.dtypes)['smallest']}, copies long, "
                                    "text_sha256 string")


def repeated_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   budget: int = TRIE_BYTES) -> DataFrame:
    """Texts that occur more than once: text_sha256, keep_id (smallest id of
    the group) and group_size.  Null texts count as empty, ids must not be null."""
    texts = documents.select(normalised(F.col(text_col)).alias("text"), F.col(id_col).alias("smallest"),
                             F.lit(1).cast("long").alias("copies"))
    per_task = merge_owners(texts, budget).drop("text_sha256")
    dealt = per_task.repartition(F.length("text"), F.xxhash64("text"))
    return (merge_owners(dealt, budget).where("copies > 1")
            .select("text_sha256", F.col("smallest").alias("keep_id"), F.col("copies").alias("group_size")))


def find_owners(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                budget: int = TRIE_BYTES) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256."""
    rows = documents.select(F.col(id_col).alias("own_id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    return (rows.join(repeated_texts(documents, id_col, text_col, budget), "text_sha256", "left")
            .select(F.col("own_id").alias(id_col), F.coalesce("keep_id", "own_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.coalesce("keep_id", "own_id") == F.col("own_id")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with its text stays."""
    return find_owners(read_table(spark, data_dir, "documents"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those whose text a smaller doc_id has already."""
    send_small_batches(spark)
    return drop_ids(docs, find_owners(docs).where("not kept").select("doc_id"), "doc_id")
