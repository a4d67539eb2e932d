"""Quality rules per document and per host, in Spark SQL functions only.

Rules fail single documents. Their failures are then counted per host, and
each host's failure rate is drawn towards the rate that hosts have in
general: a beta prior fitted to all hosts' rates counts like some documents
seen before. A host with few documents is so not condemned by one of them.
Documents of a host whose rate stays above a limit are rejected with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeml.functions import ident
from lakeml.llm.common import saved, words_of

#: Characters that stand out in markup, tables and code.
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: Rule name -> condition under which a document fails it.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}

_WINDOWS = f"""transform(array(transform(words, w -> xxhash64(w))), h -> if(size(h) < {WINDOW}, cast(array() as array<bigint>),
    transform(sequence(0, greatest(0, size(h) - {WINDOW})), i -> xxhash64({", ".join(f"get(h, i + {k})" for k in range(WINDOW))}))))[0]"""
# Windows in the order of their hash; one equal to a neighbour is repeated. Each repeated
# window adds the words up to the next repeated one's start, a whole window at most.
_SORTED = "sort_array(transform(windows, (h, i) -> struct(h, i)))"
_REPEATED = f"""transform(array({_SORTED}), s -> sort_array(transform(
    filter(s, (x, k) -> coalesce(x.h = get(s, k - 1).h, false) or coalesce(x.h = get(s, k + 1).h, false)), x -> x.i)))[0]"""
_COVERED = f"""transform(array({_REPEATED}), p -> aggregate(
    transform(p, (x, k) -> least({WINDOW}, coalesce(get(p, k + 1) - x, {WINDOW}))), 0L, (a, x) -> a + x))[0]"""


def measures(docs: DataFrame, host: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, host and the counts that rules use; a NULL text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words inside
    windows of 8 words that occur more than once in the text). The columns in
    ``keep`` come along as a struct ``row``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    row = [F.struct(*map(ident, keep)).alias("row")] if keep else []
    counted = (docs.select("doc_id", F.col(host).alias("host"), text.alias("text"), *row)
               .withColumn("words", words_of(F.col("text"))).withColumn("windows", F.expr(_WINDOWS))
               .withColumn("lines", lines))
    return counted.select(
        "doc_id", "host", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(f"if(size(array_distinct(windows)) = size(windows), 0L, {_COVERED})").alias("n_repeat_words"), *(["row"] if keep else []))


def beta_prior(mean: float, variance: float) -> tuple[float, float]:
    """The beta distribution with the mean and variance of the hosts' rates; equal rates give a very firm one."""
    strength = min(1e6, max(1.0, mean * (1 - mean) / variance - 1)) if variance else 1e6
    return mean * strength, (1 - mean) * strength


def judge(docs: DataFrame, host: str = "source", rules: dict[str, str] = RULES, limit: float = 0.5,
          keep: Sequence[str] = ()) -> DataFrame:
    """The measures of each document, base_failed (it fails a rule itself) and kept.

    A document is kept if it fails no rule and its host's shrunken failure
    rate is ``limit`` or less for each rule. Documents without a host are
    judged by themselves alone. Repeated rows are judged and counted each;
    an empty table gives no rows.

    The columns in ``keep`` come along as a struct ``row``; they are saved
    with the measures, since taking these twice costs more than a copy.
    """
    measured = saved(measures(docs, host, keep), "quality")
    failed = {name: F.expr(f"coalesce({rule}, false)") for name, rule in rules.items()}
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("docs"), *[F.sum(f.cast("bigint")).alias(n) for n, f in failed.items()])
    stats = hosts.agg(*[f(F.col(n) / F.col("docs")) for n in rules for f in (F.avg, F.var_pop)]).first()
    bad = F.lit(False)
    for i, name in enumerate(rules):
        a, b = beta_prior(stats[2 * i] or 0.0, stats[2 * i + 1] or 0.0)
        bad |= (F.col(name) + a) / (F.col("docs") + a + b) > limit
    verdicts = saved(hosts.select(F.col("host").alias("judged"), bad.alias("rejected")), "hosts")  # of known size: few are broadcast
    base = F.lit(False)
    for f in failed.values():
        base |= f
    return (measured.withColumn("base_failed", base).join(verdicts, F.col("host") == F.col("judged"), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False)))
            .drop("judged", "rejected"))
