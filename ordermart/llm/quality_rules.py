"""Quality rules whose cutoffs are fitted so that few good documents are rejected.

Each rule measures one fault of a text and rejects what lies above its cutoff. Cutoffs are
chosen for each stratum (language) on labelled documents. The rules are tightened together, in
an order fixed beforehand. At each step the exact binomial tail must rule out that the rules
together reject more than the allowed share of good documents; the first step that fails ends
the search. In such a sequence every test may use the whole risk, so only the strata divide it.
"""

from __future__ import annotations

from functools import reduce
from math import lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import fresh_name, small_batches, stored, text_bytes

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Parts of a text, in thousandths: symbols and exclamation marks among its characters, words
#: in repeated windows, repeated lines, upper-case letters among letters, and words that equal
#: the word before them.
RULES = ("symbols", "repeats", "lines", "capitals", "stutter")
#: Steps of the cutoffs, in thousandths, from the mildest. Good texts also repeat passages and
#: lines (lists, refrains) and have headings in capitals, so these rules stay milder by a factor.
CUTOFFS = (900, 700, 500, 400, 300, 200, 150, 100, 70, 50, 30)
MILDER = {"symbols": 1, "repeats": 2, "lines": 4, "capitals": 4, "stutter": 1}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ", ".join(f"{name} long" for name in COUNTS + RULES)


def measure(text: bytes) -> tuple[int, ...]:
    """The counts and faults of one text: an entry for each of COUNTS and RULES."""
    words = text.split()
    count = len(words)
    if not count:
        return (0,) * 5 + (0,) * len(RULES)
    joined = b"".join(words)
    raw = np.frombuffer(joined, np.uint8)
    bytes_of = np.bincount(raw, minlength=256)
    chars = int(len(joined) - bytes_of[0x80:0xC0].sum())
    symbols = int(bytes_of[list(SYMBOLS)].sum())
    lines = [line for line in text.split(b"\n") if line.split()]
    repeated_lines = len(lines) - len(set(lines))
    ids = np.fromiter(map(hash, words), np.int64, count).view(np.uint64)
    stutter = int((ids[1:] == ids[:-1]).sum())
    repeats = 0
    if count > WINDOW:
        mixed = ids * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        windows = np.zeros(count - WINDOW + 1, np.uint64)
        for at in range(WINDOW):
            windows = windows * np.uint64(0xBF58476D1CE4E5B9) + mixed[at:count - WINDOW + 1 + at]
        order = np.sort(windows)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            marks = np.zeros(count + 1, np.int64)
            begin = np.flatnonzero(np.isin(windows, twice))
            np.add.at(marks, begin, 1)
            np.add.at(marks, begin + WINDOW, -1)
            repeats = int((np.cumsum(marks) > 0).sum())
    upper, lower = int(bytes_of[65:91].sum()), int(bytes_of[97:123].sum())
    return (count, chars, symbols, repeated_lines, repeats,
            1000 * (symbols + int(bytes_of[33])) // chars, 1000 * repeats // count, 1000 * repeated_lines // len(lines),
            1000 * upper // max(upper + lower, 1), 1000 * stutter // count)


def with_features(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of the counts and faults of its text (NULL: empty)."""
    @F.pandas_udf(FEATURES)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[*COUNTS, *RULES], dtype="int64")

    small_batches(docs.sparkSession)
    return docs.withColumn(name, of(text_bytes()))


def tail(rejected: int, good: int, share: float) -> float:
    """The chance of at most ``rejected`` out of ``good`` if each is rejected with probability ``share``."""
    if rejected >= good:
        return 1.0
    terms = [lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1) + k * log(share) + (good - k) * log1p(-share)
             for k in range(rejected + 1)]
    top = max(terms)
    return min(1.0, float(np.exp(np.array(terms) - top).sum() * np.exp(top)))


def fit_cutoffs(labelled: DataFrame, false_rejections: float = 0.05, risk: float = 0.05) -> DataFrame:
    """Cutoffs from ``labelled`` (stratum, quality and the faults): stratum, rule, cutoff.

    A stratum has the cutoffs of the last step of the sequence that passes the test, and none if
    the first one fails. Rows with a NULL quality are left out, and a NULL stratum is one.
    """
    known = labelled.where("quality IS NOT NULL")
    level = risk / max(1, known.select("stratum").distinct().count())
    above = [F.sum(reduce(lambda a, b: a | b, [F.col(r) > c * MILDER[r] for r in RULES]).cast("long")).alias(f"above_{c}") for c in CUTOFFS]
    counts = known.where("quality = 1").groupBy("stratum").agg(F.count(F.lit(1)).alias("good"), *above)

    @F.pandas_udf("int")
    def lowest(good: pd.Series, rejected: pd.DataFrame) -> pd.Series:
        chosen = []
        for n, row in zip(good, rejected.to_numpy()):
            best = None
            for cutoff, k in zip(CUTOFFS, map(int, row)):
                # Beyond the expected number the tail is over one half.
                if k > false_rejections * n or tail(k, int(n), false_rejections) > level:
                    break
                best = cutoff
            chosen.append(best)
        return pd.Series(chosen, dtype="Int32")

    fitted = stored(counts.select("stratum", lowest("good", F.struct(*[f"above_{c}" for c in CUTOFFS])).alias("step"))).where("step IS NOT NULL")
    cutoffs = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), (F.col("step") * MILDER[r]).alias("cutoff")) for r in RULES]))
    return fitted.select("stratum", cutoffs.alias("one")).select("stratum", "one.*")


def base_failed(features: str = "") -> Column:
    """Too few words, or too many of them in repeated windows."""
    field = (features + "." if features else "") + "{}"
    words, repeats = F.col(field.format("n_words")), F.col(field.format("n_repeat_words"))
    return (words < 20) | (100 * repeats > 30 * words)


def with_verdict(rows: DataFrame, cutoffs: DataFrame, stratum: str, features: str, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: false where the base rule or a fitted one rejects."""
    limits, key = fresh_name(rows, "_limits"), fresh_name(rows, "_stratum")
    table = cutoffs.groupBy(F.col("stratum").alias(key)).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(limits))
    over = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"{features}.{r}") > F.col(limits)[r], F.lit(False)) for r in RULES])
    return rows.join(table, F.col(stratum).eqNullSafe(F.col(key)), "left").withColumn(
        name, ~(base_failed(features) | over)).drop(limits, key)


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document of ``docs`` (doc_id, lang, text) with its counts, base_failed and kept.

    Cutoffs are fitted on ``labels`` (doc_id, quality) of those documents that pass the base
    rule; without labels only the base rule rejects. Repeated rows stay, and a text that is NULL, empty or blank fails.
    """
    rows = stored(with_features(docs.select("doc_id", F.col("lang").alias("stratum"), "text"), "f").drop("text"))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = fit_cutoffs(rows.join(known, "doc_id").where(~base_failed("f")).select("stratum", "quality", "f.*"))
    return with_verdict(rows, cutoffs, "stratum", "f", "kept").select(
        "doc_id", *[f"f.{c}" for c in COUNTS], base_failed("f").alias("base_failed"), "kept")


def without_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judged`` would reject; all columns are kept."""
    found, kept = fresh_name(docs, "_features"), fresh_name(docs, "_kept")
    # Stored with their features, so that the labels meet narrow rows and no text is measured twice.
    rows = stored(with_features(docs, found))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = rows.select("doc_id", F.col("lang").alias("stratum"), F.col(found).alias("f")).where(~base_failed("f")).join(known, "doc_id")
    cutoffs = fit_cutoffs(stored(labelled.select("stratum", "quality", "f.*")))
    return with_verdict(rows, cutoffs, "lang", found, kept).where(F.col(kept)).select(*docs.columns)
