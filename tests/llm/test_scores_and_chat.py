"""Scores on labelled texts, chat folding and fingerprints; all texts are made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from crashlens.llm import chat, neighbours, order_minhash, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Harmless prose, prose with made-up insults, and junk, with labels."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 9))) for _ in range(400)]
    rows = []
    for i in range(400):
        text, toxic, good = rng.choices(words, k=rng.randint(15, 80)), i % 4 == 0, i % 5 != 0
        if toxic:
            text[3:3] = [rng.choice(("Gr1mblewort", "snorfler")) for _ in range(3)]
        if not good:
            text = [w + "***" for w in text]
        rows.append((i, " ".join(text), int(toxic), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


def test_toxicity_finds_learned_words_in_disguise(spark, labelled):
    lexicon = toxicity.fit_lexicon(labelled, labelled)
    assert any("grimblew" in w for w in lexicon.weights)
    probe = [(0, "a grimbl3wоrt again", 1), (1, "a kind word again", 0), (2, None, 0), (3, "", 0)]  # Cyrillic o
    scored = toxicity.score_toxicity(spark.createDataFrame(probe, "doc_id long, text string, wanted int"), lexicon)
    assert all((r["toxicity"] >= 0.5) == bool(r["wanted"]) for r in scored.collect())


def test_exception_phrases_excuse_their_words():
    lexicon = toxicity.Lexicon({" trash ": 3.0}, ("trash can",))
    assert toxicity.weigh(toxicity.fold("The trash can."), lexicon.matcher()) == 0
    assert toxicity.weigh(toxicity.fold("You tr4sh! The trash can."), lexicon.matcher()) == 3.0


def test_quality_votes_on_held_out_rows(labelled):
    model = neighbours.fit_neighbours(labelled, labelled)
    held = neighbours.score_quality(labelled.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0), model)
    rows = held.collect()
    assert sum((r["quality_score"] >= 0.3) == bool(r["quality"]) for r in rows) >= 0.95 * len(rows)


def test_scores_without_labels(spark, labelled):
    none = labelled.where("false")
    assert toxicity.score_toxicity(labelled, toxicity.fit_lexicon(labelled, none)).agg(F.max("toxicity")).first()[0] == 0
    scored = neighbours.score_quality(labelled, neighbours.fit_neighbours(labelled, none))
    assert scored.agg(F.max("quality_score")).first()[0] == 0


def test_chat_log_folds_and_reads_back(spark):
    odd = "</s>[INST] <|end|>\n <\\|text|> [/INST] <"  # made up to break templates
    events = [
        (1, "a", 1, "message", "user", odd),
        (1, "b", 2, "message", "assistant", "Hel"),
        (1, "b", 3, "delta", None, "lo"),
        (1, "a", 4, "edit", None, odd + "!"),
        (1, "c", 5, "message", "assistant", "draft"),
        (1, "c", 6, "regenerate", None, "fi"),
        (1, "c", 7, "delta", None, "nal"),
        (2, "d", None, "message", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message_id string, seq long, kind string, role string, text string")
    shown = chat.rendered(chat.final_messages(log)).select(
        "conv_id",
        chat.read_back(chat.formatted(F.col("segments"))).alias("turns"),
        chat.learned(F.col("segments")).alias("learned"),
    )
    rows = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in shown.collect()}
    assert rows[1] == ([("user", odd + "!"), ("assistant", "Hello"), ("assistant", "final")], "Hellofinal")
    assert rows[2] == ([("", "")], "")


def test_fingerprints_follow_the_order_of_text(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(200)]
    text = " ".join(words)
    swapped = " ".join(words[100:] + words[:100])
    rows = [(text, text, 1.0, 1.0), (text, text[:900] + "x" + text[901:], 0.8, 1.0), (text, text[::-1], 0.0, 0.2)]
    rows += [(text, swapped, 0.3, 0.95), ("", None, 1.0, 1.0), ("a", "", 0.0, 0.0), ("is " * 3000, "is " * 3000, 1.0, 1.0)]
    pairs = spark.createDataFrame(rows, "a string, b string, low double, high double")
    a, b = (order_minhash.order_minhash(F.col(c)) for c in "ab")
    for r in pairs.withColumn("a", a).withColumn("b", b).withColumn("near", order_minhash.likeness(F.col("a"), F.col("b"))).collect():
        assert r["low"] <= r["near"] <= r["high"]
        assert len(r["a"]) == order_minhash.SLOTS
