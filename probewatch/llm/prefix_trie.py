"""The trie of conversation prefixes, and what sharing them saves.

Conversations that start with the same turns share a path of nodes from the
root. A node's subtree is counted by the Euler-tour technique: every node has an
arc that enters it and one that leaves it, each arc names the next one, and the
tour through all of them is ranked as a linked list. What a subtree holds is then
the difference of the running sums at its node's two arcs. No step follows a
path or gathers a subtree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.llm.digests import sha256_in_order
from probewatch.llm.list_ranking import suffix_sums
from probewatch.llm.tables import stored
from probewatch.llm.turns import number_turns

# Siblings, and conversations with the same last turn, are handled in stretches of
# so many successive numbers.
STRETCH_BITS = 16


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    has the ``conv_id`` of conversations that may have no turns. Columns:

    * ``conv_id``, the smallest conversation starting with the sequence, and ``depth``
      identify the node; ``parent_conv_id`` is that of the node one turn shorter;
    * ``n_convs`` conversations start with it, ``ends_sha256`` digests the ids of those
      that end with it (in ascending order, joined by commas);
    * ``n_children``, and over the subtree ``n_nodes``, ``n_leaves`` and ``saved_tokens``,
      the characters that need not be read again: each node's last text once
      for every conversation but the first.

    Null roles and texts count as empty. Turns are taken in order of ``turn``, nulls
    first, then by role and text. Rows without a ``conv_id`` are left out; repeated
    rows are turns of their own. Without conversations there is no node.
    """
    members = stored(_memberships(turns, conversations), "prefix-members")
    nodes = stored(members.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
        F.max("n_chars").alias("n_chars")).withColumn("no", F.monotonically_increasing_id()), "prefix-nodes")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("no").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = stored(_with_relatives(nodes.join(parents, ["parent_a", "parent_b"], "left")), "prefix-tree")

    sums = suffix_sums(_tour(linked), ["n_arcs", "n_leaves", "saved_tokens"])
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    subtrees = sums.groupBy(F.shiftright("id", 1).alias("no")).agg(
        *[F.sum(F.col(c) * sign).alias(c) for c in ("n_arcs", "n_leaves", "saved_tokens")])
    return (linked.join(subtrees, "no").join(_digest_ends(members.where("is_last")), ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
                    F.expr("(n_arcs + 1) div 2").alias("n_nodes")))


def _memberships(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation with the key (``a``, ``b``) of every node on its path.

    A key is the exclusive or of the hashes of all turns up to the node, each hashed
    with its depth, so a parent's key follows from the key and the last turn. The two
    halves have 128 bits: different sequences have different keys for all practical purposes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    light = stored(turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), text, role).alias("y"),
        F.char_length(text).cast("long").alias("n_chars")), "turn-digests")
    placed = stored(number_turns(light, ("role", "x", "y")).select(
        "conv_id", F.col("place").cast("long").alias("depth"), "n_chars", (F.col("place") == F.col("n_turns")).alias("is_last"),
        F.xxhash64("place", "x").alias("x"), F.xxhash64("place", "y").alias("y"),
        F.shiftright("place", STRETCH_BITS).alias("stretch")), "placed-turns")

    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    earlier = (placed.groupBy("conv_id", "stretch").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
               .select("conv_id", "stretch", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before")
                                               for c in ("x", "y")]))
    keys = {name: F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}_before")) for name, c in (("a", "x"), ("b", "y"))}
    paths = (placed.join(earlier, ["conv_id", "stretch"]).withColumns(keys)
             .select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                     F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "n_chars", "is_last"))
    has_turns = placed.where("is_last").select("conv_id", F.lit(False).alias("is_last"))
    roots = (conversations.select("conv_id").union(has_turns.select("conv_id")).where("conv_id is not null").distinct()
             .join(has_turns, "conv_id", "left")
             .selectExpr("conv_id", "0L", "0L", "0L", "cast(null as long)", "cast(null as long)", "0L",
                         "coalesce(is_last, true)"))
    return paths.union(roots)


def _with_relatives(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the numbers of their outermost children and of the siblings next to them."""
    siblings = (nodes.where("parent is not null")
                .select("parent", "no", F.shiftright("no", STRETCH_BITS).alias("stretch")))
    stretches = siblings.groupBy("parent", "stretch").agg(
        F.min("no").alias("low"), F.max("no").alias("high"), F.count("*").alias("n"))
    far = Window.partitionBy("parent").orderBy("stretch")
    near = Window.partitionBy("parent", "stretch").orderBy("no")
    beside = (siblings.join(stretches.select("parent", "stretch", F.lead("low").over(far).alias("low_after"),
                                             F.lag("high").over(far).alias("high_before")), ["parent", "stretch"])
              .select("no", F.coalesce(F.lead("no").over(near), "low_after").alias("next_sibling"),
                      F.coalesce(F.lag("no").over(near), "high_before").alias("prev_sibling")))
    children = stretches.groupBy(F.col("parent").alias("no")).agg(
        F.min("low").alias("first_child"), F.max("high").alias("last_child"), F.sum("n").alias("n_children"))
    return (nodes.join(beside, "no", "left").join(children, "no", "left")
            .withColumn("n_children", F.coalesce("n_children", F.lit(0))))


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour: ``2 * no`` enters node ``no``, ``2 * no + 1`` leaves it."""
    enter = F.expr("""struct(2 * no as id,
        if(prev_sibling is null, 2 * parent, 2 * prev_sibling + 1) as prev,
        coalesce(2 * first_child, 2 * no + 1) as next,
        1L as n_arcs, if(n_children = 0, 1L, 0L) as n_leaves, (n_convs - 1) * n_chars as saved_tokens)""")
    leave = F.expr("""struct(2 * no + 1 as id,
        coalesce(2 * last_child + 1, 2 * no) as prev,
        if(next_sibling is null, 2 * parent + 1, 2 * next_sibling) as next,
        1L as n_arcs, 0L as n_leaves, 0L as saved_tokens)""")
    return nodes.select(F.explode(F.array(enter, leave)).alias("arc")).select("arc.*")


def _digest_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node with conversations that end there.

    Ids are joined in stretches first, all over the cluster; one task then only
    runs the digest, which is sequential by nature, over the joined text.
    """
    stretch = F.shiftright("conv_id", STRETCH_BITS)
    joined = (ends.groupBy("a", "b", stretch.alias("stretch"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
                   .alias("ids")))
    return sha256_in_order(joined, ["a", "b"], "stretch", "ids", ",").withColumnRenamed("sha256", "ends_sha256")
