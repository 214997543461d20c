"""Secret scanning through a ledger of already scanned texts.

Every text is addressed by its SHA-256 (a blob).  The ledger is a table with
one row per blob and rule version that was ever scanned, with its findings.
A run scans only the pairs the ledger lacks, appends them, and joins the
findings back to every document that holds the blob, so copies and unchanged
texts of later runs cost no pattern matching.

Rules match leftmost and without overlap; a match whose value is too short is
dropped and its characters are not searched again.  Offsets count code points,
end exclusive.  A null text counts as empty; repeated rows are reported once
each; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.storage import read_documents, stored, text_or_empty
from bidwright.plans.workspace import run_folder


@dataclass(frozen=True)
class Rule:
    """A named pattern; matches count when ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: In the order in which spans that start together are listed.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs are maximal, so asking for the length in the pattern finds the same ones.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULE_VERSION = "1"
#: Matches whose offsets are summed up together.
BLOCK = 256
LEDGER_SCHEMA = "blob binary, rule_version string, findings array<struct<start:int,rank:int,kind:string,end:int>>"


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's findings in ``text``, as an array of (start, rank, kind, end).

    The text before, between and after the matches comes from splitting at the
    same pattern; running sums of the lengths of both give the offsets.  They
    are taken within blocks first and over blocks then, so the time of a text
    with very many matches grows with their number, not with its square.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    spans_type = "array<struct<start:int,rank:int,kind:string,end:int>>"
    nothing = F.array().cast(spans_type)

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        found = F.when(F.length(piece["value"]) >= rule.least, F.concat(state["found"], F.array(span(start, end))))
        return F.struct(end.alias("at"), F.coalesce(found, state["found"]).alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: span(s["start"] + state["at"], s["end"] + state["at"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    blocks = F.transform(
        F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK)),
        lambda first: F.aggregate(F.slice(pieces, first, BLOCK), F.struct(F.lit(0).alias("at"), nothing.alias("found")), step),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans_type}>").alias("found"))
    spans = F.aggregate(blocks, start, join, lambda s: F.flatten(s["found"]))
    return F.when(text.rlike(rule.pattern), spans).otherwise(nothing)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings in ``text``, by start and then in rule order."""
    return F.array_sort(F.concat(*(rule_spans(text, rule, k) for k, rule in enumerate(rules))))


def scan(
    docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION
) -> DataFrame:
    """Findings of every row of ``docs``, scanning only blobs new to the ledger folder.

    Returns doc_id, blob and findings.  ``rule_version`` names the rules; give
    a new name when they change, and every blob is scanned again under it.
    """
    spark = docs.sparkSession
    text = text_or_empty()
    paths = stored(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("blob")), "blobs")
    known = _read_ledger(spark, ledger).where(F.col("rule_version") == rule_version)
    # One document stands for each unseen blob; only those texts are moved and matched.
    unseen = (
        paths.groupBy("blob")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(known.select("blob"), "blob", "left_anti")
    )
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    same = texts["doc_id"].eqNullSafe(unseen["doc_id"]) & (texts["blob"] == unseen["blob"])
    scanned = texts.join(unseen.hint("shuffle_hash"), same, "left_semi").select(
        "blob", F.lit(rule_version).alias("rule_version"), find_secrets(F.col("text"), rules).alias("findings")
    )
    scanned.write.mode("append").parquet(ledger)
    # A row repeated with the same id and text was scanned twice; its findings are equal.
    current = _read_ledger(spark, ledger).where(F.col("rule_version") == rule_version)
    found = current.where(F.size("findings") > 0).dropDuplicates(["blob"]).select("blob", "findings")
    return paths.join(found, "blob", "left").select(
        "doc_id",
        "blob",
        F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)).alias("findings"),
    )


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: findings of each kind and their spans, scanned through a new ledger."""
    found = scan(read_documents(spark, folder, "doc_id", "text"), run_folder(spark, "secret-ledger"))
    listed = F.array_join(
        F.transform("findings", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    kinds = F.col("findings.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in RULES
    ]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
