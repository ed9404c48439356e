"""Document quality rules with verdicts per host.

Every document is measured and checked against fixed rules. The failures are
then counted per host (the site or source a document came from), and each
host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, so that a small host isn't condemned for one bad
document. Documents of hosts that mostly fail are rejected, good-looking ones
included, because such hosts publish generated or scraped filler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm.rows import WORD, read_documents, spread_join, unwrapped, wrapped
from clickscore.session import checkpoint_root, work_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"
MAX_HOST_FAILURE = 0.5
# Up to this many rejected hosts are sent to every executor; more are joined by a shuffle.
HOST_LOOKUP_MAX_ROWS = 1_000_000

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc, the metrics, base_failed): each row as a struct, with what the rules look at.

    ``n_repeat_words`` counts the words covered by three-word windows that occur
    more than once in the text. Windows are compared by 64-bit hashes; equal
    ones are found by sorting, so a long text costs n log n.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.col("n_words") - REPEAT_WINDOW),
        lambda i: F.xxhash64(*(F.get("words", (i + k).cast("int")) for k in range(REPEAT_WINDOW))),
    )
    places = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.filter(
        "places", lambda p, i: (F.get("places", i - 1)["h"] == p["h"]) | (F.get("places", i + 1)["h"] == p["h"])
    )
    covered = F.aggregate(
        F.array_sort(F.transform(again, lambda p: p["i"])),
        F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(REPEAT_WINDOW), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    return (
        wrapped(docs)
        .select("doc", text.alias("text"))
        .select(
            "doc", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines")
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("windows", F.when(F.col("n_words") >= REPEAT_WINDOW, windows))
        .withColumn("places", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), places))
        .select("doc", F.struct(
            "n_words",
            F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            _count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.when(F.col("places").isNotNull(), covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        ).alias("metrics"))
        # Filters on the metrics stop at this step; moved below it, they would measure each text again.
        .select("doc", F.inline(F.array("metrics")))
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
    )


def host_failures(checked: DataFrame) -> DataFrame:
    """(host, n, failed, failure_rate) from (host, base_failed) rows; the rate is shrunk.

    The prior Beta(m*s, (1-m)*s) has the mean m of all documents and the strength
    s that matches the spread of the hosts' own rates beyond chance (by moments).
    Hosts without any spread get an even stronger pull, one host alone keeps its rate.
    """
    hosts = checked.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n").alias("docs"), (F.sum("failed") / F.sum("n")).alias("mean"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("n") * rate * rate).alias("rate_squares"),
    )
    # Between-host variance: the weighted spread of rates, less what chance alone gives.
    chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("rate_squares") - F.col("docs") * F.col("mean") * F.col("mean")
    room = F.col("docs") - F.col("squares") / F.col("docs")
    between = F.when(room > 0, F.greatest(F.lit(0.0), (spread - (F.col("hosts") - 1) * chance) / room))
    strength = F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(1000.0), chance / between - 1)))
    prior = total.select("mean", F.coalesce(strength, F.when(F.col("hosts") > 1, F.lit(1000.0)), F.lit(0.0)).alias("strength"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select("host", "n", "failed", shrunk.alias("failure_rate"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """(id, the metrics, base_failed, host_failure_rate, kept), one row per row of ``docs``.

    A null text fails as an empty one. Documents without a host are judged by
    the rules alone, as one unnamed host that is never rejected.
    """
    checkpoint_root(docs.sparkSession)
    checked = (
        measured(docs.select(id_col, text_col, host_col), text_col)
        .select(F.col("doc").getField(id_col).alias("id"), F.col("doc").getField(host_col).alias("host"), *METRICS, "base_failed")
        .checkpoint()
    )
    hosts = host_failures(checked.where("host IS NOT NULL"))
    return (
        spread_join(checked, hosts.select("host", "failure_rate"), "host", F.col("id"))
        .select(
            F.col("id").alias(id_col), *METRICS, "base_failed",
            (~F.col("base_failed") & (F.coalesce("failure_rate", F.lit(0.0)) <= max_host_failure)).alias("kept"),
            F.col("failure_rate").alias("host_failure_rate"),
        )
    )


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host isn't rejected.

    Each text is measured once: rows that pass are kept in a table under the
    shared work folder until all hosts are judged.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "quality")
    measured(docs, text_col).select(
        F.when(~F.col("base_failed"), F.col("doc")).alias("doc"), F.col("doc").getField(host_col).alias("host"), "base_failed"
    ).write.parquet(folder)
    checked = spark.read.parquet(folder)
    hosts = host_failures(checked.where("host IS NOT NULL").select("host", "base_failed"))
    bad = hosts.where(F.col("failure_rate") > max_host_failure).select("host").checkpoint()
    passed = checked.where("NOT base_failed")
    if bad.count() <= HOST_LOOKUP_MAX_ROWS:
        return unwrapped(passed.join(F.broadcast(bad), "host", "left_anti"))
    return unwrapped(spread_join(passed, bad, "host", F.col("doc").getField(id_col), "left_anti"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality metrics and the verdict of every document."""
    return quality_verdicts(read_documents(spark, tables_dir))
