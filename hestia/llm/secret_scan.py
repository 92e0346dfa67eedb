"""Secrets in text, scanned once per content and rule version.

The ledger has one row per distinct content (SHA-256 of the text): the rule
versions it was scanned with, and the findings.  A run scans only what the
ledger lacks, then joins the findings back to every path with that content.
Only built-in functions run here.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.llm.common import spans_text, text_or_empty
from hestia.sources.tables import read_table

SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


class Rule(NamedTuple):
    """A pattern; raise ``version`` with every change, so that old contents are scanned again."""

    kind: str
    version: int
    pattern: str
    group: int = 0  # the group that must have ``least`` characters
    least: int = 0


# A key runs to its END line.  Without one it takes every line that is base64 as a whole, and long base64 behind
# any separator, as in quoted or indented keys.  Line breaks may be escaped.  Possessive repeats keep this linear.
KEY_TO_END = r"(?:(?!-----(?:BEGIN|END) )[\s\S])*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
KEY_LINES = (r"(?:(?:\\[rn]|[^A-Za-z0-9+/=]){0,80}+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
             r"(?:(?:\\[rn]|[^A-Za-z0-9+/=]){1,80}+[A-Za-z0-9+/=]{40,}+"
             r"|[^\S\r\n]*+(?:\\[rn]|[\r\n])(?:\\[rn]|[^A-Za-z0-9+/=\\]){0,80}+[A-Za-z0-9+/=]++(?=[^A-Za-z0-9+/=\r\n\\]{0,80}+(?:[\r\n\\]|\z)))*+")

BASE_RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", 2, rf"-----BEGIN [A-Z ]{{0,40}}PRIVATE KEY-----(?:{KEY_TO_END}|{KEY_LINES})"),
    Rule("code_host_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of the rule's matches, leftmost first and without overlap.

    The pieces between matches and the matches themselves give every position
    by adding up their lengths.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        good = F.char_length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(parts, start, step, lambda seen: seen["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def update_ledger(contents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows of all given contents: ``blob, scanned, spans``.

    ``contents`` has one row per ``blob`` with its ``text``.  A rule runs on a
    content only if the ledger lacks that pair of content and rule version.
    """
    if ledger is None:
        rows = contents.withColumn("scanned", F.create_map().cast("map<string, int>")).withColumn("old", F.array().cast(SPANS))
    else:
        past = ledger.select("blob", "scanned", F.col("spans").alias("old"))
        rows = contents.join(past, "blob", "left")
    found = []
    for rank, rule in enumerate(rules):
        scan = rule_spans(F.col("text"), rule, rank)
        if ledger is not None:
            scan = F.when(F.col("scanned")[rule.kind] == rule.version, of_kinds("old", rule.kind)).otherwise(scan)
        found.append(scan)
    versions = F.create_map(*[F.lit(x) for rule in rules for x in (rule.kind, rule.version)])
    return rows.select("blob", versions.alias("scanned"), F.array_sort(F.concat(*found)).alias("spans"))


def blob_key() -> Column:
    return F.unhex(F.sha2(text_or_empty("text"), 256))


def scan_contents(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``spans`` of every distinct text that has findings.

    Copies of a text are combined before the shuffle, so a text that fills a
    third of the corpus is scanned once and moves once per map task.
    """
    contents = docs.select(blob_key().alias("blob"), text_or_empty("text").alias("text")).dropDuplicates(["blob"])
    return update_ledger(contents, ledger, rules).select("blob", "spans").filter(F.size("spans") > 0)


def scan_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, blob`` and ``spans`` of every row of ``docs``.

    A null text counts as empty, repeated and null ids keep their rows, and
    other columns are ignored.  Positions are code points, ends exclusive.
    """
    paths = docs.select("doc_id", blob_key().alias("blob"))
    return paths.join(scan_contents(docs, ledger, rules), "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per base kind, all spans, and a digest of the base ones."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    count = lambda kind: F.size(of_kinds("spans", kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(spans_text(of_kinds("spans", *kinds)), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; columns unchanged.

    ``n_chars``, if there, follows the new text.  Overlapping spans are
    replaced together.
    """
    found = scan_contents(docs).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    joined = docs.withColumn("_key", blob_key()).join(found, F.col("_key") == F.col("_blob"), "left")

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), (seen["at"] + 1).cast("int"), (span["start"] - seen["at"]).cast("int"))
        fresh = F.struct(span["end"].alias("at"), F.concat(seen["out"], gap, F.lit(mark)).alias("out"))
        return F.when(span["start"] >= seen["at"], fresh).otherwise(
            F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["out"].alias("out")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = lambda seen: F.concat(seen["out"], F.substring(F.col("text"), (seen["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    clean = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", start, step, rest))
    out = joined.withColumn("text", clean)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(
            F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
