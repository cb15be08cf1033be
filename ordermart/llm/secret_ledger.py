"""Finding secrets in every version of every file, without scanning anything twice.

A text is a blob, addressed by its SHA-256. The ledger holds a row for each blob that was
scanned: the rules used, each with its version, and the spans found. A scan looks at the pairs
of blob and rule version that the ledger lacks, adds them, and joins the findings to all paths
that hold the blob. A new rule, or a new version of one, is thus run over old blobs too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import fresh_name, new_folder, path_exists, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of one of its groups (0: the match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


KEY_MARK = "-----{} [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----"
#: What parts the lines of a key: also quotes, comment signs and escaped line breaks, as in source code.
BREAK = r"""(?:\\[nrt]?|[\s"'`,;>#*|+])++"""
#: A private key up to its end mark. Where that is missing, the key goes on over header lines and
#: long base64 lines, and over a shorter last line that is whole base64.
PRIVATE_KEY = (KEY_MARK.format("BEGIN") + r"(?:(?:(?!-----)[\s\S])*+" + KEY_MARK.format("END")
               + rf"|(?:{BREAK}[A-Z][A-Za-z0-9-]{{0,30}}:\x20[^\r\n\\]*+)*+(?:{BREAK}[A-Za-z0-9+/]{{16,}}+={{0,2}})*+"
               + rf"(?:{BREAK}(?:[A-Za-z0-9+/]{{4}}){{0,15}}[A-Za-z0-9+/]{{2}}(?:==|[A-Za-z0-9+/]=|[A-Za-z0-9+/]{{2}})(?=[\r\n\\\"']|$))?)")

#: Tokens of code hosts, chat, payment, mail and cloud services, by the prefixes that they publish.
SERVICE_TOKEN = (r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}|npm_[A-Za-z0-9]{36}|xox[abeoprs]-[A-Za-z0-9-]{10,}"
                 r"|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}|AIza[A-Za-z0-9_-]{35}|sk-[A-Za-z0-9_-]{20,})")

#: In the order in which kinds are listed where spans start at the same place.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, version=3),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
    Rule("service_token", SERVICE_TOKEN),
    Rule("bearer", r"(?i)\bbearer\x20+([A-Za-z0-9._~+/-]{20,}=*)"),
    Rule("address_password", r"\b[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s:/@?#]{0,100}:[^\s/@?#]{3,200}@(?=[A-Za-z0-9\[])"),
)
BASE = ("assign", "access", "hex")
SPANS = "array<struct<start:int,listed:int,kind:string,stop:int>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"


def spans_of(rule: Rule, listed: int) -> Column:
    """The spans of a rule in the column text, by code points; the end is exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    sized = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length)
    # The texts between matches give each match its place.
    steps = F.zip_with(F.transform(F.split("text", rule.pattern, -1), F.length), F.zip_with(found, sized, lambda m, n: F.struct(
        F.length(m).alias("length"), n.alias("held"))), lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def step(state: Column, one: Column) -> Column:
        begin, length = state["at"] + one["gap"], one["match"]["length"]
        span = F.struct(begin.alias("start"), F.lit(listed).alias("listed"), F.lit(rule.kind).alias("kind"), (begin + length).alias("stop"))
        fits = length.isNotNull() & (one["match"]["held"] >= rule.least)
        return F.struct((begin + F.coalesce(length, F.lit(0))).alias("at"), F.when(fits, F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    return F.when(F.col("text").rlike(rule.pattern), F.aggregate(steps, start, step, lambda s: s["out"])).otherwise(F.array().cast(SPANS))


def blob_of(text: str = "text") -> Column:
    """A text's address; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def update_ledger(docs: DataFrame, path: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in the folder ``path`` lacks for the texts of ``docs``, add it, and
    return the ledger: one row for each blob, with the spans of the newest version of ``rules``.

    Without ``path`` the ledger starts empty in a new folder; at a path where nothing is yet, it
    starts empty there.
    """
    spark, names = docs.sparkSession, [r.name for r in rules]
    # Partial aggregation leaves one copy of a repeated text for each task before the shuffle.
    blobs = docs.select(blob_of().alias("blob"), F.coalesce("text", F.lit("")).alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*map(F.lit, names))
    path = path or new_folder(spark)
    if not path_exists(spark, path):
        todo = blobs.withColumn("rules", wanted)
    else:
        seen = spark.read.schema(LEDGER).parquet(path).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        todo = blobs.join(seen, "blob", "left").withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))).where(F.size("rules") > 0)
    spans = [F.when(F.array_contains("rules", r.name), spans_of(r, i)).otherwise(F.array().cast(SPANS)) for i, r in enumerate(rules)]
    todo.select("blob", "rules", F.concat(*spans).alias("spans")).write.mode("append").parquet(path)
    ledger = spark.read.schema(LEDGER).parquet(path)
    # Spans of rules or versions that aren't asked for don't count.
    valid = F.filter("spans", lambda s: F.exists("rules", lambda n: F.array_contains(wanted, n) & (F.substring_index(n, "@", 1) == s["kind"])))
    return ledger.select("blob", valid.alias("spans")).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))


def find_secrets(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The spans of secrets of every row of ``docs`` (doc_id, text).

    Returns doc_id and spans, sorted by start and then by the order of the rules. A NULL or
    empty text has none, and repeated rows have the same. ``path`` is the ledger to go on from.
    """
    return docs.select("doc_id", blob_of().alias("blob")).join(update_ledger(docs, path), "blob").select("doc_id", "spans")


def described(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def without_secrets(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with every secret's characters replaced by asterisks; all else stays the same.

    NULL and empty texts stay as they are, and repeated rows are each kept.
    """
    blob, spans = fresh_name(docs, "_blob"), fresh_name(docs, "_spans")
    # Stored, so that the planner knows its size: few texts hold secrets, and then only these few move.
    found = stored(update_ledger(docs, path).where(F.size("spans") > 0).select(F.col("blob").alias(blob), F.col("spans").alias(spans)))
    hidden = F.aggregate(spans, F.col("text"), lambda text, s: F.overlay(
        text, F.repeat(F.lit("*"), s["stop"] - s["start"]), s["start"] + 1, s["stop"] - s["start"]))
    return docs.withColumn(blob, blob_of()).join(found, blob, "left").withColumn(
        "text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(hidden)).select(*docs.columns)
