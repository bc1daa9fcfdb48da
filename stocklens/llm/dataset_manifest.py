"""A Merkle tree over the rows of a dataset, with a proof for each row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.session import checkpointed

# Neighbouring nodes that share a parent.
ARITY = 3
# Levels of the tree that one shuffle builds.
SPAN = 3
# The tree over the roots of all groups. Names of groups' own trees start with "=" or are "".
TOP = "top"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over a row's values, each as its length in bytes, a colon and its text; a null
    is a dash. No two different rows are spelled alike."""
    def spelled(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, columns)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The digest that ``leaf`` leads to along ``path``, whose steps hold the digests to the
    left and right on each level."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(
        F.lower(F.hex(step["left"])), digest, F.lower(F.hex(step["right"]))), 256))


def siblings(path: Column) -> Column:
    """All sibling digests on ``path`` as one text."""
    return F.lower(F.array_join(F.transform(path, lambda step: F.concat(
        F.hex(step["left"]), F.hex(step["right"]))), ""))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, a gapless number from 0 within each ``tree``, and the tree's size ``n``.

    Rows are sorted in parallel ranges; each range numbers its own from the count of those
    before it, so a tree of any size is spread over many tasks.
    """
    place = F.monotonically_increasing_id()
    placed = checkpointed(rows.repartitionByRange("tree", *order).sortWithinPartitions(
        "tree", *order).withColumn("place", place)).withColumn("part", F.shiftright("place", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("tree", "part").agg(
        F.count("*").alias("size"), F.min("place").alias("first")).select(
        "tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy("tree")).alias("n"))
    return placed.join(starts, ["tree", "part"]).withColumn(
        "at", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Put parents over every ``ARITY`` neighbours until each tree has one node left.

    ``nodes(tree, at, n, node, digest)`` are the lowest ones. Each shuffle gathers enough
    neighbours for ``SPAN`` levels. Returns for each shuffle the links ``(node, ancestor,
    path)`` up to that ancestor, and the roots ``(tree, node, digest)`` of all trees.
    """
    together = ARITY**SPAN
    size = nodes.agg(F.max("n")).first()[0] or 0
    links, roots, height = [], [nodes.where("n = 1").select("tree", "node", "digest")], 0
    while size > 1:
        size, height = -(-size // together), height + 1
        runs = nodes.where("n > 1").groupBy("tree", F.expr(f"at DIV {together}").alias("at")).agg(
            F.min("n").alias("n"),
            F.sort_array(F.collect_list(F.struct("at", "node", "digest"))).alias("members"))
        runs = runs.withColumn("level0", F.col("members.digest"))
        for i in range(SPAN):
            runs = runs.withColumn(f"level{i + 1}", F.when(_has_level(i), _parents(
                F.col(f"level{i}"))).otherwise(F.col(f"level{i}")))
        runs = checkpointed(runs.withColumn(
            "node", F.struct("tree", F.lit(height).alias("level"), "at")))
        links.append(runs.select("*", F.posexplode("members").alias("i", "member")).select(
            "member.node", F.col("node").alias("ancestor"), _steps(F.col("i")).alias("path")))
        nodes = runs.select("tree", "at", F.ceil(F.col("n") / together).alias("n"), "node",
                            F.col(f"level{SPAN}")[0].alias("digest"))
        roots.append(nodes.where("n = 1").select("tree", "node", "digest"))
    return links, reduce(DataFrame.unionByName, roots)


def _has_level(i: int) -> Column:
    """Whether a tree of ``n`` nodes has several nodes, and so parents, ``i`` levels higher."""
    return F.col("n") > ARITY**i


def _parents(digests: Column) -> Column:
    """The digests of every ``ARITY`` neighbours together; the last ones may be fewer."""
    last = F.ceil(F.size(digests) / ARITY).cast("int") - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.array_join(
        F.slice(digests, i * ARITY + 1, ARITY), ""), 256))


def _steps(i: Column) -> Column:
    """The path from member ``i`` of a run to the node above the run, from the run's levels."""
    steps = []
    for level in range(SPAN):
        place = F.floor(i / ARITY**level).cast("int")
        before = place % ARITY

        def packed(first: Column, length: Column, digests: str = f"level{level}") -> Column:
            return F.unhex(F.array_join(F.slice(digests, first, length), ""))

        steps.append(F.when(_has_level(level), F.struct(
            packed(place - before + 1, before).alias("left"),
            packed(place + 2, ARITY - 1 - before).alias("right"))))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _paths_to_root(links: DataFrame, root: Column, height: int) -> DataFrame:
    """Let every link reach ``root`` by pointer jumping: each round joins the links to
    themselves, which doubles their length and appends the ancestor's path to the node's.

    Links that have arrived stay out of the join. The others meet either many ancestors,
    which spread over the tasks, or so few that Spark sends them to every task.
    """
    distance = 1
    while distance < height:
        onward = links.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"),
                              F.col("path").alias("rest"))
        jumped = links.where(F.col("ancestor") != root).join(onward, "ancestor").select(
            "node", F.col("next").alias("ancestor"), F.concat("path", "rest").alias("path"))
        links = checkpointed(links.where(F.col("ancestor") == root).unionByName(jumped))
        distance *= 2
    return links


def prove_rows(rows: DataFrame, group: str, key: str) -> DataFrame:
    """``(row, subroot, root, path)`` for each of ``rows(leaf, ...)``; ``row`` holds its columns.

    The rows of each ``group`` form a tree in order of ``key``, nulls first; rows with the same
    key follow the order of their leaves. The groups' roots, in order of the group's text and
    null first, form the tree that ends in ``root``. ``path`` leads from the leaf to the root.
    """
    node = F.struct("tree", F.lit(0).alias("level"), "at").alias("node")
    leaves = _numbered(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.struct("*").alias("row"), F.col(key).alias("key"), F.col("leaf").alias("digest")),
        "key", "digest").withColumn("node", node)
    leaves = checkpointed(leaves.select("tree", "at", "n", "node", "digest", "row"))
    links, subroots = _grow(leaves)
    subroots = checkpointed(subroots)
    top_links, top = _grow(_numbered(subroots.select(
        F.lit(TOP).alias("tree"), F.col("tree").alias("key"), "node", "digest"), "key"))
    no_path = F.array().cast("array<struct<left: binary, right: binary>>")
    root = top.first()
    if root is None:  # no rows at all
        return rows.select(F.struct("*").alias("row"), F.lit("").alias("subroot"),
                           F.lit("").alias("root"), no_path.alias("path"))
    here = F.struct(F.lit(root.node.tree).alias("tree"), F.lit(root.node.level).alias("level"),
                    F.lit(root.node.at).cast("long").alias("at"))
    all_links = reduce(DataFrame.unionByName, links + top_links, leaves.limit(0).select(
        "node", F.col("node").alias("ancestor"), no_path.alias("path")))
    # Parents find their paths first; the many leaves then take over those of their parents.
    upper = _paths_to_root(all_links.where("node.level > 0"), here, len(links) + len(top_links))
    rest = upper.select(F.col("node").alias("ancestor"), F.col("path").alias("rest"))
    paths = all_links.where("node.level = 0").join(rest, "ancestor", "left").select(
        "node", F.concat("path", F.coalesce("rest", no_path)).alias("path"))
    return leaves.join(paths, "node", "left").join(
        subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "row", "subroot", F.lit(root.digest).alias("root"), F.coalesce("path", no_path).alias("path"))


def verify_documents(documents: DataFrame) -> DataFrame:
    """Check the texts found now against the manifest of the recorded documents.

    ``documents(doc_id, source, lang, n_chars, text, found_text)`` hold both texts, and each
    source is a group of the manifest. Returns per row ``(doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified)``: ``proof_sha256`` covers the siblings on the way to
    the root, and ``folded_root`` is where the found text leads with them.
    """
    named = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    proven = prove_rows(documents.select(
        "doc_id", "source", row_digest(*named, F.col("text")).alias("leaf"),
        row_digest(*named, F.col("found_text")).alias("found_leaf")), "source", "doc_id")
    folded = fold(F.col("row.found_leaf"), F.col("path"))
    return proven.select(
        "row.doc_id", "row.leaf", "subroot", "root",
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
