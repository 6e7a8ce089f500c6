"""A Merkle tree over all documents, with a witness that proves each of them.

Every document is a leaf. The leaves of a language, in the order of their ids, form a subtree:
while several nodes remain, every two consecutive ones become one, and a last single one is
hashed alone. The subtrees' roots, in the order of their languages, form the top in the same way.

Leaves are appended one after the other to open subtrees, which keep partial witnesses: when a
subtree's sibling completes, the witnesses of both grow by a step. A task does so for an aligned
block of leaves. The blocks' roots are then appended in the same way, block by block, until each
tree has one root; a leaf's witness is its own steps and those of the blocks above it.

Null fields are hashed as ``-``. Rows without an id come last in their language and rows without
a language form a subtree of their own, the first. Repeated rows are leaves of their own. Columns
other than those of ``documents`` play no part, and an empty table gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.components import shared_folder, stored
from llm.numbering import numbered
from llm.texts import id_order

#: Height of the subtrees that a task builds: each has up to 4096 leaves.
BLOCK_LEVELS = 12

_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_PATH = "array<struct<before: string, after: string>>"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*fields: Column) -> Column:
    """The hash of a record: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in text)), 256)


def folded(node: Column, path: Column) -> Column:
    """The root that a node and its witness lead to."""
    return F.aggregate(path, node, lambda x, step: F.sha2(F.concat(step.before, x, step.after), 256))


class OpenSubtrees:
    """Subtrees of a growing tree; each holds its height, root and the leaves from ``first`` on."""

    def __init__(self):
        self.open: list[tuple[int, str, int]] = []
        self.paths: list[list[tuple[str, str]]] = []

    def append(self, node: str) -> None:
        self.open.append((0, node, len(self.paths)))
        self.paths.append([])
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()

    def _join(self) -> None:
        """The last subtree completes the one before it: both extend their leaves' witnesses."""
        (height, left, first), (_, right, middle) = self.open[-2:]
        for path in self.paths[first:middle]:
            path.append(("", right))
        for path in self.paths[middle:]:
            path.append((left, ""))
        self.open[-2:] = [(height + 1, _hash(left + right), first)]

    def close(self, levels: int) -> str:
        """Raise what is left to a single root at the given height."""
        while len(self.open) > 1 or self.open[0][0] < levels:
            height, node, first = self.open[-1]
            if len(self.open) > 1 and self.open[-2][0] == height:
                self._join()
                continue
            for path in self.paths[first:]:
                path.append(("", ""))
            self.open[-1] = height + 1, _hash(node), first
        return self.open[0][1]


def _append_block(rows: pa.Table, levels: int) -> pa.Table:
    rows, trees = rows.sort_by("place"), OpenSubtrees()
    for node in rows.column("node").to_pylist():
        trees.append(node)
    # Where the tree has more blocks, this one is raised to the height of a full block.
    root = trees.close(min((rows.column("total")[0].as_py() - 1).bit_length(), levels))
    return rows.append_column("path", pa.array(trees.paths, pa.list_(_STEP))).append_column("root", pa.array([root] * len(rows), pa.string()))


def with_witnesses(nodes: DataFrame, folder: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The nodes with their witness ``path`` and the ``root`` of their tree.

    Nodes have their ``tree``, ``place`` in it, its ``total`` nodes and the hash ``node``. A block has up
    to two to the power of ``levels`` of them.
    """
    schema = T.StructType([*nodes.schema.fields, *T.StructType.fromDDL(f"block long, path {_PATH}, root string").fields])
    blocks = nodes.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block").applyInArrow(lambda rows: _append_block(rows, levels), schema)
    blocks = stored(blocks, folder, "subtrees")
    if blocks.where(F.col("total") > 1 << levels).isEmpty():
        return blocks.drop("block")
    tops = blocks.where(F.col("place") == F.shiftleft("block", levels)).select(
        "tree", F.col("block").alias("place"), (F.shiftright(F.col("total") - 1, levels) + 1).alias("total"), F.col("root").alias("node")
    )
    above = with_witnesses(tops, f"{folder}/above", levels).select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), F.col("root").alias("top"))
    joined = blocks.join(above, ["tree", "block"])
    return joined.withColumns({"path": F.concat("path", "rest"), "root": F.col("top")}).drop("block", "rest", "top")


def record_leaf(n_chars: Column | str = "n_chars") -> Column:
    """The leaf of a document."""
    return leaf(F.col("doc_id"), F.col("source"), F.col("lang"), F.col(n_chars) if isinstance(n_chars, str) else n_chars, F.col("text"))


def manifest(docs: DataFrame, folder: str, claim: Column | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``doc_id`` and ``leaf`` of each document, the ``subroot`` of its language, the ``root`` of all and the ``path`` from leaf to root.

    ``claim`` is a further value of the document to carry along, such as a leaf to be proved.
    """
    leaves = docs.select("doc_id", "lang", record_leaf().alias("leaf"), (F.lit(None).cast("string") if claim is None else claim).alias("claim"))
    # Marked, so that a null language comes before the empty one and all others.
    trees = leaves.withColumns({"tree": F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")), "order": id_order(), "node": F.col("leaf")})
    trees = with_witnesses(numbered(trees, "tree", ["order", "leaf"], folder, "leaves"), f"{folder}/languages", levels)
    trees = trees.withColumnRenamed("root", "subroot")
    roots = trees.where("place = 0").select(F.lit("all").alias("tree"), F.col("tree").alias("language"), F.col("subroot").alias("node"))
    top = with_witnesses(numbered(roots, "tree", ["language"], folder, "roots"), f"{folder}/all", levels)
    top = top.select(F.col("language").alias("tree"), F.col("path").alias("rest"), "root")
    return trees.join(top, "tree").withColumn("path", F.concat("path", "rest")).select("doc_id", "leaf", "claim", "subroot", "root", "path")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof, and whether it still holds once one in seven has a changed length."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    proofs = manifest(docs, shared_folder(spark), F.when(changed, record_leaf(F.col("n_chars") + 1)))
    proofs = proofs.withColumn("folded_root", folded(F.coalesce("claim", "leaf"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
