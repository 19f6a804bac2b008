"""The corpus operators applied to a corpus folder, with production parameters.

A corpus folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    chat,
    jaccard,
    kdtree,
    mixing,
    neighbours,
    order_minhash,
    packing,
    pii,
    quality_rules,
    repeats,
    toxicity,
    turn_repair,
    whitening,
)
from crashlens.llm.common import stored, training_row
from crashlens.llm.vectors import scaled


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def whole_vectors(spark: SparkSession, folder: str, scale: int) -> DataFrame:
    """(vec_id, vector): embeddings times ``scale``, rounded down; without those that lack a number."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vectors.select("vec_id", scaled(F.col("embedding"), scale).alias("vector")).where("vector is not null")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by a vote of its nearest labelled neighbours."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = neighbours.fit_neighbours(docs, labels(spark, folder))
    return neighbours.score_quality(docs, model, score="score").select(
        "doc_id",
        (~training_row(F.col("doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity by a lexicon learned from the training labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    lexicon = toxicity.fit_lexicon(docs, labels(spark, folder))
    return toxicity.score_toxicity(docs, lexicon, score="score").select(
        "doc_id",
        (~training_row(F.col("doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens; ids appear as checksums."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(documents(spark, folder), tokenizer, keep_ids=False)


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word shingles, by group."""
    return jaccard.jaccard_groups(documents(spark, folder), words=3, percent=90)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts by kind and all spans as text."""
    found = pii.with_spans(documents(spark, folder).select("doc_id", "text")).drop("text")

    def written(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("pii_spans", lambda s: s["kind"] != "term")
    kinds = F.transform("pii_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("pii_spans")).alias("spans")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document, and for which shards."""
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"])
    return mixing.draw_documents(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform("draws", lambda d: d["shard"]).alias("shards")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the rules for clean prose, in the light of their source."""
    return quality_rules.judge_quality(documents(spark, folder))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) rendered for training, as digests of what reads back."""
    events = conversations.select(
        "conv_id",
        F.monotonically_increasing_id().alias("message_id"),
        F.col("turn").alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )
    shown = chat.rendered(chat.final_messages(events)).select(
        "conv_id", chat.formatted(F.col("segments")).alias("formatted"), chat.learned(F.col("segments")).alias("loss")
    )
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return shown.withColumn("turns", chat.read_back(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def edit_fingerprints(edited: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike they and the next texts are.

    ``edited`` has doc_id, text, edited_text and next_id.
    """
    marked = stored(
        edited.select(
            "doc_id",
            "next_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited_text", 256).alias("edited_sha256"),
            order_minhash.order_minhash(F.col("text")).alias("own"),
            order_minhash.order_minhash(F.col("edited_text")).alias("changed"),
        ),
        "fingerprints",
    )
    following = marked.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return marked.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        order_minhash.written(F.col("own")).alias("fingerprint"),
        order_minhash.written(F.col("changed")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        order_minhash.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occurred earlier."""
    left = repeats.without_repeats(documents(spark, folder))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most like every twentieth one, by inner product in 64ths."""
    points = whole_vectors(spark, folder, 64)
    asked = points.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return kdtree.top_k(points, asked, k=20)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest components of every embedding, in units of their spread."""
    return whitening.whiten(whole_vectors(spark, folder, 256))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of conversations (conv_id, turn, role, text); repaired texts as digests."""
    repairs = turn_repair.repair_conversations(conversations)
    return repairs.withColumn("repaired_sha256", F.sha2("repaired", 256)).drop("repaired")
