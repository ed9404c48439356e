"""Removing lines that repeat across a corpus, small edits included.

Lines are normalised (lower case, letters and digits only); those that are then equal
repeat each other. Lines of at least ``MIN_WORDS`` words also repeat each other if their
edit similarity is high enough: the share of words that stay when one line is
turned into the other. Of each connected group of lines, the first occurrence in
the corpus stays and the others are removed.

Similar lines are found by their SimHash. It is as wide as the line is long, and each word votes in one of
its blocks only, so a changed word spoils two blocks at most and similar lines
still agree in another one. Lines that share a block are compared word by word.
A block keeps the sum of its votes instead of their signs, which tells more blocks apart.

Before that, their lengths and 256 bits that tell which words a line holds an odd number of times rule out most
pairs that only share common words; neither test can rule out a similar pair.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickscore.llm.components import connected_components
from clickscore.llm.rows import content_key, read_documents, unwrapped, wrapped
from clickscore.operators.enrich import bounded_broadcast
from clickscore.session import brief_shuffles, checkpoint_root, conf_set

MIN_WORDS = 5
MIN_SIMILARITY = 0.8
# Words a block has on average, and the fewest that count: single words are shared by too many lines.
BLOCK_WORDS = 5
LEAST_WORDS = 2
# Tables of up to this many narrow rows are sent to every executor; larger ones are joined by a shuffle.
# Each of them passes through the driver, which keeps it for a while.
LOOKUP_MAX_ROWS = 300_000


def normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _allowed(n: Column, min_similarity: float) -> Column:
    """How many words may change in a line of ``n`` words."""
    return F.floor(n * (1 - min_similarity) + 1e-9).cast("int")


def _lines(rows: DataFrame, text_col: str) -> DataFrame:
    """(row, id, pos, text) for every line with a letter or digit; ``text`` is normalised."""
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    return (
        rows.select("row", "id", F.posexplode(F.split(text, "\n")).alias("pos", "text"))
        .select("row", "id", "pos", normalised(F.col("text")).alias("text")).where("text <> ''")
    )


def _numbers_of_blocks(n: Column) -> Column:
    """The powers of two that give the numbers of blocks for ``n`` words; four blocks at least.

    Lines whose length is near a change of the number have the blocks of both,
    so that they meet shorter and longer ones.
    """
    near = (F.greatest(F.round(F.log2(n * x / BLOCK_WORDS)), F.lit(2)).cast("int") for x in (0.9, 1.0, 1.1))
    return F.array_distinct(F.array(*near))


def simhash_blocks(lines: DataFrame) -> DataFrame:
    """(a, b, block) for the blocks of each line's SimHash; ``lines`` has the key (a, b) and the ``text``.

    Words become rows and are summed by line and block. Where ``lines`` is
    partitioned by its key already, that needs no shuffle.
    """
    words = F.split("text", " ")
    votes = (
        lines.select("a", "b", words.alias("words"), _numbers_of_blocks(F.size(words)).alias("numbers"))
        .select("a", "b", "numbers", F.explode("words").alias("word"))
        .select("a", "b", F.xxhash64("word").alias("vote"), F.explode("numbers").alias("number"))
    )
    place = F.expr("shiftrightunsigned(vote, 33) & (shiftleft(1L, number) - 1)")
    return (
        votes.groupBy("a", "b", "number", place.alias("place"))
        .agg(F.count("*").alias("n"), F.try_sum(F.expr("shiftrightunsigned(vote, 24)")).alias("total"))
        .where(F.col("n") >= LEAST_WORDS).select("a", "b", F.xxhash64("number", "place", "n", "total").alias("block"))
    )


def spelled(words: Column) -> Column:
    """A line's words as one character each, so that an edit is a changed word.

    The characters come from a hash to 20,000 signs: once in that many pairs two
    different words look equal.
    """
    sign = lambda w: F.lpad(F.hex(F.lit(0x4E00) + F.pmod(F.xxhash64(w), F.lit(20_000))), 4, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, sign), "")), "UTF-16BE")


def parities(lines: DataFrame) -> DataFrame:
    """(a, n, odd): each line's number of words, and 256 bits, in four numbers, that tell which words it holds an odd number of times.

    One edit changes two bits at most, so lines with many different bits need no closer comparison.
    """
    votes = lines.select("a", "b", F.explode(F.split("text", " ")).alias("word")).select("a", "b", F.xxhash64("word").alias("vote"))
    bit = F.expr("shiftleft(1L, CAST(vote & 63 AS INT))")
    part = F.shiftrightunsigned("vote", 20).bitwiseAND(3)
    odd = (F.bit_xor(F.when(part == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"odd{i}") for i in range(4))
    return votes.groupBy("a", "b").agg(F.count("*").alias("n"), *odd).select("a", "n", F.array(*(f"odd{i}" for i in range(4))).alias("odd"))


def _may_be_similar(u: str, v: str, min_similarity: float) -> Column:
    """Whether the lengths and parities of two lines allow for the edit similarity."""
    lengths = F.col(f"{u}.n"), F.col(f"{v}.n")
    allowed = _allowed(F.greatest(*lengths), min_similarity)
    bits = sum(F.bit_count(F.get(f"{u}.odd", F.lit(i)).bitwiseXOR(F.get(f"{v}.odd", F.lit(i)))) for i in range(4))
    return (F.abs(lengths[0] - lengths[1]) <= allowed) & (bits <= 2 * allowed)


def _similar(pairs: DataFrame, written: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs`` (u, v) of lines whose edit similarity is high enough."""
    pairs = pairs.distinct().checkpoint()
    ends = pairs.select(F.col("u").alias("a")).union(pairs.select("v")).distinct()
    texts = written.join(bounded_broadcast(ends, LOOKUP_MAX_ROWS), "a", "left_semi")
    left = texts.select(F.col("a").alias("u"), F.col("text").alias("left_text"))
    right = texts.select(F.col("a").alias("v"), F.col("text").alias("right_text"))
    longest = F.greatest(F.length("left_text"), F.length("right_text"))
    edits = F.call_function("levenshtein", F.col("left_text"), F.col("right_text"), _allowed(longest, min_similarity))
    return pairs.join(left, "u").join(right, "v").where(edits >= 0).select("u", "v")


def _line_groups(lines: DataFrame, min_similarity: float) -> DataFrame:
    """(node, component) for different lines, by the first half of their keys, joined by links of high edit similarity.

    Lines are first compared with one line of each of their blocks, and those similar to the same
    line belong together. The second comparison, of all lines that share a
    block, leaves out such pairs, so large groups of near copies stay cheap.
    """
    in_block = Window.partitionBy("block")
    marked = (
        simhash_blocks(lines).select("a", "block")
        .select("a", "block", F.min("a").over(in_block).alias("centre"), F.count("*").over(in_block).alias("n"))
        .where("n > 1").drop("n").checkpoint()
    )
    alike = lines.join(bounded_broadcast(marked.select("a").distinct(), LOOKUP_MAX_ROWS), "a", "left_semi")
    written = alike.select("a", spelled(F.split("text", " ")).alias("text")).checkpoint()
    sketches = parities(alike).checkpoint()
    members = marked.join(sketches, "a").checkpoint()
    to_centre = (
        members.where("a <> centre").alias("v").join(sketches.alias("u"), F.expr("v.centre = u.a"))
        .where(_may_be_similar("u", "v", min_similarity)).select(F.col("u.a").alias("u"), F.col("v.a").alias("v"))
    )
    direct = _similar(to_centre, written, min_similarity).checkpoint()

    nearest = direct.groupBy("v").agg(F.min("u").alias("near"))
    rooted = members.join(nearest, members.a == nearest.v, "left").withColumn("root", F.coalesce("near", "a"))
    # Of two lines of different groups, one at least is outside the group of the block's centre.
    mixed = (
        rooted.groupBy("block").agg(F.min(F.struct(F.col("a") != F.col("centre"), "root")).alias("c"), F.min("root").alias("low"), F.max("root").alias("high"))
        .where("low <> high").select("block", F.col("c.root").alias("main"))
    )
    around = rooted.join(mixed, "block")
    apart = (
        around.where("root <> main").alias("u").join(around.alias("v"), "block").where("u.root <> v.root")
        .where(_may_be_similar("u", "v", min_similarity))
        .select(F.least("u.a", "v.a").alias("u"), F.greatest("u.a", "v.a").alias("v"))
    )
    return connected_components(direct.union(_similar(apart, written, min_similarity)))


def _repeats(rows: DataFrame, text_col: str, min_similarity: float) -> DataFrame:
    """(row, pos) of every line that an earlier one repeats."""
    occurrences = _lines(rows, text_col).select(
        F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), "row", "pos",
        F.struct(F.col("id").isNull().alias("last"), "id", "row", "pos").alias("at"), "text",
    )
    long_text = F.when(F.size(F.split("text", " ")) >= MIN_WORDS, F.col("text"))
    lines = occurrences.groupBy("a", "b").agg(F.min("at").alias("first"), F.count("*").alias("n"), F.first(long_text).alias("text"))
    # A cached table would keep the shuffle that made it, all lines with their texts, on disk beside itself; this doesn't.
    # Without adaptive execution the lines stay partitioned by their key, so their words need no shuffle.
    with conf_set(lines.sparkSession, spark__sql__adaptive__enabled="false"):
        lines = lines.localCheckpoint(storageLevel=StorageLevel.MEMORY_AND_DISK)
    linked = _line_groups(lines.where("text IS NOT NULL"), min_similarity)
    groups = linked.union(linked.select("component", "component").distinct())
    # Lines that occur once and resemble no other need no further look.
    rooted = (
        lines.join(groups, lines.a == groups.node, "left").where("n > 1 OR component IS NOT NULL")
        .select("a", "b", "first", F.coalesce("component", "a").alias("root"), F.when(F.col("component").isNull(), F.col("b")).alias("root_b"))
    )
    firsts = rooted.groupBy("root", "root_b").agg(F.min("first").alias("kept"))
    repeated = rooted.alias("r").join(firsts.alias("f"), F.expr("r.root = f.root AND r.root_b <=> f.root_b")).select("a", "b", "kept").checkpoint()
    return (
        occurrences.drop("text").join(bounded_broadcast(repeated, LOOKUP_MAX_ROWS), ["a", "b"])
        .where("at <> kept").select("row", "pos").distinct().checkpoint()
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines removed from the text, and ``n_dropped_lines``.

    Lines of fewer than five words repeat only lines with the same words, and
    lines without letters or digits always stay. Occurrences are ordered by id
    (null last), then by a hash of the row, then by position. Rows equal in
    every column are one document in this order, and all keep the same lines.
    A null text stays null, and a text that loses every line is empty.
    """
    checkpoint_root(docs.sparkSession)
    columns = [F.col("doc").getField(c) for c in docs.columns]
    rows = wrapped(docs).select("doc", content_key(*columns).alias("row"), F.col("doc").getField(id_col).alias("id"))
    with brief_shuffles(docs.sparkSession):
        dropped = _repeats(rows, text_col, min_similarity)
    few = dropped.count() <= LOOKUP_MAX_ROWS
    repeats = dropped.groupBy("row").agg(F.collect_list("pos").alias("dropped"))
    repeats = F.broadcast(repeats) if few else repeats
    text = F.col("doc").getField(text_col)
    all_lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    out = (
        rows.join(repeats, "row", "left").select("doc", "dropped", F.when(F.col("dropped").isNotNull(), all_lines).alias("lines"))
        .select(
            "doc",
            F.when(F.col("dropped").isNull(), text)
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias(text_col),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped_lines"),
        )
    )
    return unwrapped(out, text_col, "n_dropped_lines")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, as (doc_id, text, n_dropped_lines)."""
    return drop_repeated_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
