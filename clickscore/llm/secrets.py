"""Finding credentials in texts, and telling live ones from copied examples.

Three fixed patterns find passwords in assignments, access keys and long
hexadecimal strings. Any other long token that mixes letters and digits is a
candidate. All findings are then counted across the corpus by hash, over
distinct repositories and distinct owners: one that many owners share is a
widely copied example, one that a single owner has is likely live. A candidate
counts as a secret if its value is varied and it is not a widely copied example.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm.rows import content_key, read_documents, spread_join, unwrapped, wrapped

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# A run of 20 or more token characters with a letter and a digit among them.
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "opaque"]

MIN_ASSIGNED = 6
MIN_ACCESS = 20
MIN_DISTINCT_CHARACTERS = 8
EXAMPLE_OWNERS = 3


def _found(kind: str, text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of a pattern as (start, kind number, end, value), in order; ends are exclusive.

    The text between matches gives the positions: no function returns them directly.
    """
    number = KINDS.index(kind)
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,part:string>>")
    folded = F.aggregate(
        F.filter(matches, lambda m: m["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda acc, m: F.struct(
            (acc["at"] + F.length(m["gap"]) + F.length(m["match"])).alias("at"),
            F.array_append(acc["spans"], F.struct(
                (acc["at"] + F.length(m["gap"])).alias("start"), F.lit(number).alias("kind"),
                (acc["at"] + F.length(m["gap"]) + F.length(m["match"])).alias("end"), m["match"].alias("value"), m["value"].alias("part"),
            )).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(text.rlike(pattern), folded).otherwise(empty)


def scanned(docs: DataFrame, text_col: str) -> DataFrame:
    """(doc, text, base, extra): each row with its base findings and the further candidates outside them."""
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    base = F.array_sort(F.concat(
        F.filter(_found("assign", F.col("text"), ASSIGN, group=1), lambda s: F.length(s["part"]) >= MIN_ASSIGNED),
        F.filter(_found("access", F.col("text"), ACCESS), lambda s: s["end"] - s["start"] >= MIN_ACCESS),
        _found("hex", F.col("text"), HEX),
    ))
    outside = F.filter("opaque", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (
        wrapped(docs).select("doc", text.alias("text"))
        .select("doc", "text", base.alias("base"), _found("opaque", F.col("text"), OPAQUE).alias("opaque"))
        .select("doc", "text", "base", outside.alias("extra"))
    )


def ownership(found: DataFrame) -> DataFrame:
    """(secret, repositories, owners) from (secret, repository, owner) rows; secrets are hashes.

    Counts distinct pairs in steps, so a string that everyone copied is reduced
    in every task before it is dealt out. A missing owner is one more owner.
    """
    return (
        found.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )


def _secret(span: Column) -> Column:
    return F.xxhash64(span["part"])


def find_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
                 corpus: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``secrets``: (start, kind, end, value, part, owners, live) for each finding, by start.

    ``live`` is true for findings of one owner with a varied value, false for
    those of at least three owners, null in between. Null or empty texts have
    an empty list. Copies of a text get the same list.

    Owners are counted over ``docs`` and ``corpus``, the table that ``docs`` was
    taken from: once copies are removed, a widely copied example has one owner left.
    """
    def owners_of(found: DataFrame) -> DataFrame:
        return found.where(F.size("all") > 0).select(
            F.col("doc").getField(repository_col).alias("repository"), F.col("doc").getField(owner_col).alias("owner"),
            F.explode_outer(F.array_distinct(F.transform("all", _secret))).alias("secret"),
        )

    found = scanned(docs, text_col).withColumn("all", F.concat("base", "extra"))
    owned = owners_of(found)
    if corpus is not None:
        columns = dict.fromkeys((repository_col, owner_col, text_col))
        owned = owned.union(owners_of(scanned(corpus.select(*columns), text_col).withColumn("all", F.concat("base", "extra"))))
    per_text = (
        found.where(F.size("all") > 0).select(content_key("text").alias("key"), F.transform("all", _secret).alias("secrets"))
        .groupBy("key").agg(F.first("secrets").alias("secrets"))
        .select("key", F.explode(F.array_distinct("secrets")).alias("secret"))
        .join(ownership(owned), "secret")
        .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("secret", "owners"))).alias("owners"))
    )
    varied = lambda s: F.size(F.array_distinct(F.split(s["part"], ""))) >= MIN_DISTINCT_CHARACTERS
    judged = F.transform("all", lambda s: F.struct(
        *(s[f].alias(f) for f in ("start", "kind", "end", "value", "part")), F.element_at("owners", _secret(s)).alias("owners"),
    ))
    live = F.transform("judged", lambda s: s.withField(
        "live", F.when(s["owners"] >= EXAMPLE_OWNERS, False).when((s["owners"] == 1) & varied(s), True)
    ))
    kept = F.array_sort(F.filter("judged", lambda s: (s["kind"] < KINDS.index("opaque")) | ((s["owners"] < EXAMPLE_OWNERS) & varied(s))))
    out = (
        spread_join(found.withColumn("key", content_key("text")), per_text, "key", F.col("doc").getField(repository_col))
        .select("doc", judged.alias("judged")).select("doc", live.alias("judged")).select("doc", kept.alias("secrets"))
    )
    return unwrapped(out, "secrets")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
                   corpus: DataFrame | None = None) -> DataFrame:
    """``docs`` with every finding replaced: <EXAMPLE_SECRET> for widely copied ones, else <SECRET>.

    All occurrences of a found string go, the longest strings first. ``corpus`` is as for ``find_secrets``.
    """
    found = find_secrets(docs, text_col, repository_col, owner_col, corpus)
    longest_first = F.array_sort(F.transform("secrets", lambda s: F.struct(
        (-F.length(s["value"])).alias("order"), s["value"].alias("value"),
        F.when(s["live"] == F.lit(False), "<EXAMPLE_SECRET>").otherwise("<SECRET>").alias("by"),
    )))
    clean = F.aggregate(longest_first, F.col(text_col), lambda text, s: F.replace(text, s["value"], s["by"]))
    return found.select(*(F.coalesce(clean, text_col).alias(c) if c == text_col else F.col(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts, a digest of the base findings, and all spans."""
    found = find_secrets(read_documents(spark, tables_dir).select("doc_id", "text", "source"))
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("opaque"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_examples"),
    )
