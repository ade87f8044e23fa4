"""Secret scans over all versions of a corpus, with a ledger of what was scanned.

A text is a blob, known by its SHA-256. The ledger holds a row for every blob and rule version that
was ever scanned, with what was found. A scan looks only at pairs that the ledger lacks: new texts
under all rules, known texts under new rule versions. Findings are joined back to every row that
holds the blob, so a secret copied to a thousand places is found once and reported a thousand times.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoint.llm.spans import without_spans
from touchpoint.session import stored


class Rule(NamedTuple):
    """kind and version name the rule; a match counts if `group` of it has `least` characters."""

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: In this order, spans that begin together are listed.
RULES = (
    Rule(
        "assign", 1,
        r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6, 1,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 24),
    Rule("forge", 1, r"(?:gh[oprsu]|github_pat)_[A-Za-z0-9_]{30,}", 30),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 20),
    Rule(
        "pem", 2,
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
        # all up to the END line, however line breaks are written; of a key that was cut off, header lines and base64
        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
        r"|(?:(?:\s|\\+[nr])*+[A-Za-z][A-Za-z0-9-]*+:\x20(?:[^\n\\]|\\(?![nr\\]))*+)*+(?:[A-Za-z0-9+/=\s]|\\+[nrt/])*+)",
        20,
    ),
)
LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start:int,end:int>>"


def blob_of(text: str | Column) -> Column:
    """The blob that a text is; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: Rule) -> Column:
    """For each match of `rule`: characters since the match before, of the match, and of the group that counts.

    One more element holds what follows the last match.
    """
    whole = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    sizes = (F.transform(strings, F.length) for strings in (F.split("text", rule.pattern, -1), whole, counted))
    found = F.when(F.col("text").rlike(rule.pattern), F.arrays_zip(*sizes)).otherwise(F.array())
    return found.cast("array<struct<gap:int,size:int,counted:int>>")


def scan(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger rows that `ledger` (LEDGER_SCHEMA) lacks for the texts of `docs` (text).

    Spans count code points, end exclusive, leftmost first and without overlap within a rule; a match
    whose counted group is too short is passed over as a whole.
    """
    seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    blobs = (
        docs.select(blob_of("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("blob")
        .agg(F.first("text").alias("text"))
        .join(seen, "blob", "left")
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    )
    unseen = [
        F.when(~F.array_contains("seen", rule.name), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.least).alias("least"), _matches(rule).alias("matches")))
        for rule in rules
    ]
    pairs = blobs.select("blob", F.explode(F.array_compact(F.array(*unseen))).alias("scan")).select("blob", "scan.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.sum(F.col("match.gap") + F.coalesce("match.size", F.lit(0))).over(so_far).cast("int")
    span = F.when(F.col("match.counted") >= F.col("least"), F.struct((F.col("end") - F.col("match.size")).alias("start"), "end"))
    return (
        pairs.select("blob", "rule", "least", F.posexplode_outer("matches").alias("number", "match"))
        .withColumn("end", end)
        .groupBy("blob", "rule")
        .agg(F.array_sort(F.collect_list(span)).alias("spans"))
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def updated_ledger(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`ledger` (none: an empty one) with the texts of `docs` scanned; only the new rows are computed, and written."""
    ledger = empty_ledger(docs.sparkSession) if ledger is None else ledger
    return ledger.unionByName(stored(scan(docs, ledger, rules), "ledger"))


def kept_ledger(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger stored at `path`, which grows by what it lacks for `docs`; it begins empty if nothing is there.

    One scan at a time may add to it. A scan that was broken off leaves it as it was.
    """
    spark = docs.sparkSession
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = empty_ledger(spark)
    scan(docs, ledger, rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _found(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, start, kind_order, kind, end) of what the rules in force have found."""
    names, kinds = ([F.lit(getattr(rule, part)) for rule in rules] for part in ("name", "kind"))
    order = F.array_position(F.array(*names), F.col("rule")).cast("int")
    return (
        ledger.where(F.col("rule").isin([rule.name for rule in rules]) & (F.size("spans") > 0))
        .select("blob", order.alias("kind_order"), F.explode("spans").alias("span"))
        .select("blob", "span.start", "kind_order", F.get(F.array(*kinds), F.col("kind_order") - 1).alias("kind"), "span.end")
        .distinct()
    )


def secret_spans(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add `secrets` to `docs` (text): structs (start, kind_order, kind, end) from `ledger`, in order of their first two.

    Every row that holds a blob gets the blob's findings; an existing column secrets is replaced.
    """
    of_blob = _found(ledger, rules).groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind_order", "kind", "end"))).alias("secrets")
    )
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "secrets"]).alias("doc"), blob_of("text").alias("blob"))
    none = F.array().cast(of_blob.schema["secrets"].dataType)
    return rows.join(of_blob, "blob", "left").select("doc.*", F.coalesce("secrets", none).alias("secrets"))


def without_secrets(docs: DataFrame, ledger: DataFrame, filler: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with `filler` in place of every secret in `text`; spans that overlap or touch count as one."""
    by_start = Window.partitionBy("blob").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        _found(ledger, rules)
        .withColumn("apart", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("blob", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cut"))
    )
    rows = docs.select(F.struct("*").alias("doc"), blob_of("text").alias("blob")).join(merged, "blob", "left")
    text = F.when(F.col("cut").isNotNull(), without_spans(F.col("doc.text"), F.col("cut"), filler)).otherwise(F.col("doc.text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
