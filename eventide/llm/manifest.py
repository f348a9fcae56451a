"""A Merkle manifest of a dataset: one digest for all of it, and proofs for single rows.

Rows of one source are the leaves of a tree, ordered by id; up to ``FANOUT``
neighbours at a time are hashed into a node, until one is left.  These source
digests form a tree of their own, whose top is the digest of the dataset.

The manifest stores what each digest was made of.  A proof is found by walking
down from the top: the digits of a row's place say which child to follow, and
the children that are passed by are what a verifier needs.  Rows walk together
as long as their ways agree, so each node is looked up once, not once a row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.ordering import saved, with_rank
from eventide.llm.words import read_rows
from eventide.session import shared_dir

FANOUT = 16


class Tree(NamedTuple):
    """Levels of one or more trees, the lowest first, and each tree's top.

    A level has ``tree``, ``rank``, ``digest`` and ``children``; ``tops`` has
    ``tree``, ``digest`` and ``height``.
    """

    levels: list[DataFrame]
    tops: DataFrame


class Manifest(NamedTuple):
    """``leaves`` holds ``tree``, ``rank``, ``leaf`` and ``row``, the columns given."""

    root: str | None
    leaves: DataFrame
    sources: Tree
    top: Tree


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each with its size in bytes ahead; nulls differ from ''."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in text)), 256)


def _grow(leaves: DataFrame, folder: str) -> Tree:
    """Hash runs of neighbours, level by level, until every tree has one node."""
    spark, level, levels, tops = leaves.sparkSession, leaves, [], []
    while not levels or not level.isEmpty():
        path = f"{folder}/{len(levels)}"
        run = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        nodes = (level.groupBy("tree", F.expr(f"rank div {FANOUT}").alias("rank"))
                 .agg(run.alias("children"))
                 # The only node of its level is the top of its tree.
                 .withColumn("top", (F.col("rank") == 0) & (F.size("children") == 1))
                 .withColumn("digest", F.when(F.col("top"), F.col("children")[0])
                             .otherwise(F.sha2(F.concat_ws("", "children"), 256))))
        nodes.write.parquet(path)
        nodes = spark.read.schema(nodes.schema).parquet(path)
        tops.append(nodes.where("top").select("tree", "digest", F.lit(len(levels)).alias("height")))
        level = nodes.where("not top")
        levels.append(level)
    all_tops = tops[0]
    for more in tops[1:]:
        all_tops = all_tops.union(more)
    return Tree(levels[:-1], all_tops)


def build_manifest(rows: DataFrame, id_col: str, source_col: str, leaf_col: str,
                   folder: str | None = None) -> Manifest:
    """Hash ``rows`` into one digest, by source and id; nodes are written to ``folder``.

    ``leaf_col`` holds each row's own digest (see :func:`row_digest`).  Null
    sources form one source, ahead of all others; null ids come first.  Rows
    with equal ids are ordered by digest, so the order of storage changes
    nothing.  An empty table has no root.
    """
    folder = folder or shared_dir(rows.sparkSession, "manifest")
    # Text that sorts like the source, null first, and is never null.
    tree = F.coalesce(F.concat(F.lit(":"), F.col(source_col).cast("string")), F.lit(""))
    leaves = saved(rows.select(tree.alias("tree"), F.col(leaf_col).alias("leaf"),
                               F.struct("*").alias("row")), "leaves")
    leaves = saved(with_rank(leaves, [F.col(f"row.`{id_col}`"), F.col("leaf")], ["tree"]), "ranked")
    sources = _grow(leaves.withColumnRenamed("leaf", "digest").drop("row"), f"{folder}/sources")
    ordered = saved(with_rank(sources.tops.withColumnRenamed("tree", "source"), [F.col("source")]),
                    "sources")
    top = _grow(ordered.withColumn("tree", F.lit("")), f"{folder}/top")
    last = top.tops.first()
    return Manifest(last and last["digest"], leaves, sources._replace(tops=ordered), top)


def _passed_by(children: Column, digit: Column) -> Column:
    """The children on both sides of the one that is followed."""
    return F.struct(F.concat_ws("", F.slice(children, 1, digit)).alias("left"),
                    F.concat_ws("", F.slice(children, digit + 2, FANOUT)).alias("right"))


def _children(at: DataFrame, level: DataFrame) -> DataFrame:
    """Look the digests up among the nodes of one level."""
    return at.join(level.select("digest", "children").dropDuplicates(["digest"]), "digest")


def _step(at: DataFrame, level: DataFrame) -> DataFrame:
    """From nodes to all their children, with what each way passes by."""
    kept = [c for c in at.columns if c not in ("digest", "rank", "path")]
    return (_children(at, level).select("*", F.posexplode("children").alias("digit", "child"))
            .select(*kept, F.col("child").alias("digest"),
                    (F.col("rank") * FANOUT + F.col("digit")).alias("rank"),
                    F.concat("path", F.array(_passed_by(F.col("children"), F.col("digit"))))
                    .alias("path")))


def proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """What proves that rows belong to the dataset, for all or some of the manifest's leaves.

    Returns ``row``, ``leaf``, ``subroot`` (its source's digest), ``root`` and
    ``path``: from the leaf upwards, the digests to the ``left`` and to the
    ``right`` that are hashed together with it.
    """
    spark = manifest.leaves.sparkSession
    wanted = manifest.leaves if leaves is None else leaves
    at = spark.createDataFrame([(manifest.root, 0, [])] if manifest.root else [],
                               "digest string, rank long, path array<struct<left:string,right:string>>")
    for level in reversed(manifest.top.levels):
        at = _step(at, level)
    heads = (at.drop("digest").join(manifest.sources.tops, "rank")
             .select(F.col("source").alias("tree"), "digest", F.col("digest").alias("subroot"),
                     F.lit(0).cast("long").alias("rank"), "path", "height"))

    def entering(height: int) -> DataFrame:
        return heads.where(F.col("height") == height).drop("height")

    levels = manifest.sources.levels
    at = entering(len(levels))
    for height in range(len(levels), 1, -1):
        if leaves is not None:
            at = at.join(wanted.select("tree", F.expr(f"rank div {FANOUT ** height}").alias("rank"))
                         .distinct(), ["tree", "rank"], "left_semi")
        at = _step(at, levels[height - 1]).unionByName(entering(height - 1))
    if levels:
        at = _children(at, levels[0]).unionByName(entering(0), allowMissingColumns=True)
    else:
        at = at.withColumn("children", F.lit(None).cast("array<string>"))

    # The last step is taken for the wanted rows alone, a run of neighbours at a time.
    runs = (wanted.withColumn("digit", (F.col("rank") % FANOUT).cast("int"))
            .groupBy("tree", F.expr(f"rank div {FANOUT}").alias("rank"))
            .agg(F.collect_list(F.struct("digit", "leaf", "row")).alias("wanted")))
    last = F.when(F.col("children").isNull(), F.array()).otherwise(
        F.array(_passed_by(F.col("children"), F.col("to.digit"))))
    return (at.join(runs, ["tree", "rank"]).withColumn("to", F.explode("wanted"))
            .select("to.row", "to.leaf", "subroot", F.lit(manifest.root).alias("root"),
                    F.reverse(F.concat("path", last)).alias("path")))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to; any change of the row gives another one."""
    return F.aggregate(path, leaf, lambda made, at: F.sha2(F.concat(at["left"], made, at["right"]), 256))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the manifest, and a test that changed texts are noticed.

    One document in five is checked with its capital letters lowered, as if its
    copy had been changed after the manifest was made.
    """
    docs = read_rows(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digest = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(
        changed, digest(F.translate("text", capitals, capitals.lower()))).alias("changed"))
    made = proofs(build_manifest(rows, "doc_id", "source", "leaf")).withColumn(
        "folded_root", folded(F.coalesce("row.changed", "leaf"), F.col("path")))
    siblings = F.concat_ws("", F.transform("path", lambda at: F.concat(at["left"], at["right"])))
    return made.select("row.doc_id", "leaf", "subroot", "root",
                       F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
