"""Rules for clean prose, judged per document and per host.

Two rules are absolute: a document with too few words, or with too many of them in
repeated eight-word windows, goes.  Softer rules limit symbols and repeated lines, and
the host sets the limit: its failure rate is shrunk towards all hosts by a beta prior
fitted to them, and the more often a host fails compared with the corpus, the less its
documents may hold.  So the same borderline document stays on a clean host and goes on a
bad one, while a document without symbols and repeated lines stays wherever it comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import WORD, let, stored

WINDOW = 8
#: Symbols a word, or repeated lines a line, that a document of an average host may hold.
LIMIT = 0.3
_SALTS = 16  # parts of a host's documents, so that none meets in one task


def repeated_words(words: Column) -> Column:
    """How many words lie in eight-word windows that occur twice or more, the first included."""

    def covered(keys: Column) -> Column:
        def positions(ordered: Column) -> Column:
            def twin(j: Column, other: Column) -> Column:
                return F.coalesce(F.get(ordered, j)["key"] == F.get(ordered, other)["key"], F.lit(False))

            again = F.filter(
                F.sequence(F.lit(0), F.size(ordered) - 1),
                lambda j: F.when(j > 0, twin(j, j - 1)).otherwise(False) | twin(j, j + 1),
            )
            return F.sort_array(F.transform(again, lambda j: F.get(ordered, j)["at"]))

        def add(state: Column, at: Column) -> Column:
            new = at + WINDOW - F.greatest(at, state["end"])
            return F.struct((at + WINDOW).alias("end"), (state["words"] + new).alias("words"))

        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys),
            F.aggregate(let(ordered, positions), zero, add, lambda s: s["words"]),
        ).otherwise(0)

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
        return let(F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(WINDOW)))), covered)

    return F.when(F.size(words) > WINDOW, let(F.transform(words, lambda w: F.xxhash64(w)), windows)).otherwise(0)


def measures(text: Column) -> Column:
    """Counts that the rules need, in one struct."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    from_words = let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")),
    )
    return let(
        F.struct(from_words.alias("words"), lines.alias("lines")),
        lambda m: F.struct(
            m["words"]["n"].cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size(m["lines"]) - F.size(F.array_distinct(m["lines"]))).cast("long").alias("n_dup_lines"),
            m["words"]["repeated"].cast("long").alias("n_repeat_words"),
            F.size(m["lines"]).cast("long").alias("n_lines"),
        ),
    )


def host_limits(judged: DataFrame) -> DataFrame:
    """(host, host_rate, soft_limit) from ``judged`` (host, failed).

    ``host_rate`` is the host's share of failing documents, shrunk by an empirical beta prior
    whose mean and strength come from the mean and variance of all hosts' rates; hosts that
    hardly differ are drawn together strongly.  ``soft_limit`` is :data:`LIMIT` times the
    odds of failing in the corpus over those on the host, from half to twice the limit.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    prior = hosts.agg(
        ((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("mean"),
        F.coalesce(F.var_samp(F.col("bad") / F.col("n")), F.lit(0.0)).alias("var"),
    )
    spread = F.col("mean") * (1 - F.col("mean"))
    strength = F.least(F.greatest(spread / F.greatest("var", F.lit(1e-6)) - 1, F.lit(1.0)), F.lit(1000.0))
    rates = hosts.crossJoin(F.broadcast(prior.select("mean", strength.alias("strength")))).select(
        "host", "mean", ((F.col("bad") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))).alias("host_rate")
    )
    odds = lambda rate: F.col(rate) / (1 - F.col(rate))
    trust = F.least(F.greatest(odds("mean") / odds("host_rate"), F.lit(0.5)), F.lit(2.0))
    return rates.select("host", "host_rate", (LIMIT * trust).alias("soft_limit"))


def judge_quality(documents: DataFrame, host: str = "source") -> DataFrame:
    """Measures, ``base_failed``, ``host_rate``, ``soft_limit`` and ``kept`` for every row of ``documents``.

    ``documents`` has doc_id, text and the ``host`` column.  A null text is a text without
    words.  Documents without a host form one of their own.
    """
    measured = documents.select("doc_id", F.col(host).cast("string").alias("host"), measures(F.col("text")).alias("m"))
    judged = measured.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "host"), F.lit("")).alias("host"),
        F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).alias("salt"),
        "m.*",
    )

    def beyond(limit: Column) -> Column:
        return (F.col("n_symbols") > limit * F.col("n_words")) | (F.col("n_dup_lines") > limit * F.col("n_lines"))

    judged = judged.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    judged = stored(judged.withColumn("failed", F.col("base_failed") | beyond(F.lit(LIMIT))), "judged")
    # Written, the table's size is known: few hosts are broadcast, and no document is shuffled.
    limits = stored(host_limits(judged), "hosts")
    limits = limits.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))))
    kept = ~F.col("base_failed") & ~beyond(F.col("soft_limit"))
    return judged.join(limits, ["host", "salt"], "left").withColumn("kept", kept).drop("host", "salt", "failed", "n_lines")
