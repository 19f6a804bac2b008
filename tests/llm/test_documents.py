"""Corpus operators against brute-force versions, over small rows made up for these tests."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from crashlens.llm import jaccard, mixing, packing, pii, quality_rules, repeats
from crashlens.llm.tokens import WordEncoder

SCHEMA = "doc_id long, text string, source string, extra int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list:
    """Random words, near copies, shared passages, junk, nulls and empty texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(25)]
    out = [None, "", " \n\t", "one", "ONE two", "one TWO", "is " * 900, "ab" * 400, "x" * 150]
    for _ in range(160):
        kind, text = rng.random(), rng.choice(base)
        if kind < 0.5:
            changed = text.split(" ")
            changed[rng.randrange(len(changed))] = rng.choice(words)
            text = " ".join(changed)
        elif kind < 0.7:
            text = text + "\n" + rng.choice(base)[rng.choice((0, 0, 11)) :]
        elif kind < 0.8:
            text = "\n".join([text[:40]] * 4)
        out.append(text)
    return out


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(3 * i + 1, t, [None, "a", "b", "b", "b"][i % 5], 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


def texts_of(df) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect()}


def shingles(text: str, n: int) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_jaccard_groups_lose_no_link(corpus, words, percent):
    sets = {i: shingles(t, words) for i, t in texts_of(corpus).items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = jaccard.jaccard_groups(corpus, words, percent).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(s), group[i]) for i, s in sets.items()
    }


def test_similar_sets_share_a_slice():
    rng = np.random.default_rng(1)
    for percent in (60, 80, 90):
        for n in (*range(5, 60), 300):
            tokens = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
            fewer = tokens[rng.permutation(len(tokens))[: -(-len(tokens) * percent // 100)]]
            if len(fewer) < len(tokens):
                shared = np.intersect1d(jaccard.slice_keys(tokens, percent), jaccard.slice_keys(np.sort(fewer), percent))
                assert len(shared)


def test_unrelated_short_sets_share_no_key():
    rng = np.random.default_rng(4)
    for percent in (80, 90):
        sets = [np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in rng.integers(5, 60, 4000)]
        keys = np.concatenate([np.unique(jaccard.slice_keys(s, percent)) for s in sets])
        assert len(np.unique(keys)) == len(keys)


@pytest.mark.parametrize("crowd", [2000, 3, 0])
def test_repeats_are_exact_to_the_byte(corpus, crowd):
    seen, wanted = set(), {}
    for i, text in sorted(texts_of(corpus).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\x01" * 100
            seen.add(data[p : p + 100])
        runs = len(re.findall(b"\x01+", bytes(gone)))
        wanted[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    found = repeats.without_repeats(corpus, crowd=crowd).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == wanted


def test_repeated_rows_keep_their_text(spark):
    one, two, both = (" ".join(f"{w}{i}" for i in range(40)) for w in ("left", "right", "shared"))
    rows = [(5, one), (5, one), (5, two + both), (7, both + one), (7, both + one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    kept = sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in repeats.without_repeats(docs).collect())
    assert kept == sorted([(5, one), (5, one), (5, two + both), (7, ""), (7, "")])


def test_quality_measures(corpus):
    texts = texts_of(corpus)
    for r in quality_rules.judge_quality(corpus).collect():
        words, windows, twice = WORD.findall(texts[r["doc_id"]]), defaultdict(list), set()
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        for places in windows.values():
            if len(places) > 1:
                twice.update(j for p in places for j in range(p, p + 8))
        lines = [line for line in texts[r["doc_id"]].split("\n") if WORD.search(line)]
        assert not (r["kept"] and r["base_failed"])
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(twice))


def test_a_host_decides_its_borderline_documents(spark):
    """The same text, with a few more or fewer symbols than usual, on hosts that differ only in other rows."""
    words = [f"word{i}" for i in range(40)]
    text = lambda symbols: " ".join(words) + " " + "#" * symbols
    rows = [(i, text(0), host) for host in ("clean", "mixed", "bad") for i in range(200)]
    rows = [(i, text(30) if host == "bad" and i % 2 or host == "mixed" and i % 4 == 0 else t, host) for i, t, host in rows]
    for host in ("clean", "mixed", "bad"):
        rows += [(1000, text(10), host), (1001, text(14), host), (1002, text(0), host), (1003, text(30), host)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = defaultdict(dict)
    for r in judged.where("doc_id >= 1000").orderBy("host_rate", "doc_id").collect():
        kept[r["host_rate"]][r["doc_id"]] = r["kept"]
    assert [list(k.values()) for k in kept.values()] == [
        [True, True, True, False],
        [True, False, True, False],
        [False, False, True, False],
    ]


def test_the_tree_decides_what_a_mix_takes(corpus):
    def taken(**options):
        rows = mixing.draw_documents(corpus, **options).collect()
        return {r["doc_id"]: sum(d["words"] for d in r["draws"]) for r in rows}

    one, other, wider = taken(shards=4), taken(shards=4, seed=1), taken(shards=8)
    assert one != other and one != wider
    assert abs(sum(one.values()) - sum(other.values())) <= 3


def test_shards_draw_disjoint_blocks(spark):
    blocks = spark.createDataFrame([(k, b, 5 + b) for k, n in (("a", 9), ("b", 4)) for b in range(n)], "key string, block long, words long")
    quotas = spark.createDataFrame([(0, "a", 2), (1, "a", 3), (0, "b", 3), (1, "b", 2)], "shard int, key string, blocks long")
    rows = mixing.drawn_blocks(blocks, quotas, turns=2).join(blocks, ["key", "block"]).collect()
    for key, n, quota in (("a", 9, {0: 2, 1: 3}), ("b", 4, {0: 3, 1: 2})):
        order = sorted((d["begin"], d["turn"], r["block"], d["shard"], r["words"]) for r in rows if r["key"] == key for d in r["draws"])
        assert len({o[1:3] for o in order}) == len(order) == 2 * n
        assert [o[0] for o in order] == [sum(o[4] for o in order[:i]) for i in range(2 * n)]
        assert [o[1] for o in order] == [0] * n + [1] * n  # no block comes again before all have come
        drawn = [o[3] for o in order[: sum(quota.values())]]
        assert {s: drawn.count(s) for s in quota} == quota


def test_mix_meets_its_targets(corpus):
    drawn = mixing.draw_documents(corpus, shards=4)
    rows = drawn.join(corpus.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        words = sum(d["words"] for d in r["draws"])
        assert words <= 2 * r["size"] and all(0 <= d["shard"] < 4 for d in r["draws"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += words
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 2 * sizes[s] for s in sizes)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    again = mixing.draw_documents(corpus, shards=4)
    assert sorted(map(str, again.collect())) == sorted(map(str, drawn.collect()))


def test_split_quotas_keep_every_block(spark):
    quotas = spark.createDataFrame([("a", 100), ("b", 7), ("c", 0), ("d", 21)], "key string, blocks long")
    rows = mixing.split_quotas(quotas, 8).collect()
    assert {k: sum(r["blocks"] for r in rows if r["key"] == k) for k in "abcd"} == {"a": 100, "b": 7, "c": 0, "d": 21}
    assert all(sum(r["blocks"] for r in rows if r["shard"] == s) == 16 for s in range(8))


BASE = [  # the patterns read plainly, with what a match must pass
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 12 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_personal_data_spans(spark):
    rng = random.Random(3)
    texts = [None, "", "é😀 4111-1111-1111-1111", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1", "1 " * 4000, "a" * 9000 + "@b"]
    texts += ["".join(rng.choice("a12.@-+ %5é0") for _ in range(60)) for _ in range(800)]  # made-up strings
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in rows.select("text", pii.base_spans(F.col("text")).alias("spans")).collect():
        wanted = sorted(
            (m.start(), rank, kind, m.end())
            for rank, (kind, pattern) in enumerate(BASE)
            for m in re.finditer(pattern, r["text"] or "")
            if passes(kind, m[0])
        )
        assert [(s["start"], s["rank"], s["kind"], s["end"]) for s in r["spans"]] == wanted


def test_terms_beside_one_number_are_masked_too(spark):
    """Names and numbers are made up."""
    fill = ["river stone", "green field", "quiet morning", "early train", "paper boat", "winter light", "old bridge"]
    rows = [(i, f"{f} with Zebedias at +1 (555) 010-0199 today {f}") for i, f in enumerate(fill)]
    rows += [(100 + i, f"{f} with others at +1 (555) 010-{1000 + i} today {f}") for i, f in enumerate(fill * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.with_spans(docs).select("doc_id", pii.masked(F.col("text"), F.col("pii_spans")).alias("text"))
    texts = texts_of(found)
    assert texts[0] == "river stone with  at [PHONE] today river stone"
    assert texts[100] == "river stone with others at [PHONE] today river stone"


def test_terms_are_counted_and_masked_everywhere(spark):
    """Names and numbers are made up."""
    fill = ["river stone", "green field", "quiet morning", "early train", "paper boat", "winter light", "old bridge"]
    rows = [(i, f"{f} when Zebedias called +1 (555) 010-0199 today {f}{' far' * 30} Zebedias left") for i, f in enumerate(fill)]
    rows += [(None, "nobody but Zebedias knew"), (50, None)]
    rows += [(100 + i, f"they called again when {i} came today or left far behind") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.with_spans(docs).select("doc_id", pii.masked(F.col("text"), F.col("pii_spans")).alias("text"))
    texts = texts_of(found)
    assert texts[0] == f"river stone when  called [PHONE] today river stone{' far' * 30}  left"
    assert texts[None] == "nobody but  knew"
    assert texts[100] == rows[9][1]


def test_names_of_any_form_are_terms(spark):
    """Names and numbers are made up."""
    forms = ["{} {}", "“{}” {}", "({}) {}", "{}: {}", "{}, {}", "'{}' {}"]
    rows = [(f.format(name, f"+1 (555) 010-{n}"),) for n, name in ((1000, "Kim"), (2000, "Anne-Marie"), (3000, "O’Neé")) for f in forms]
    rows += [("Kim's friend met Anne-Marie",), ("Kimono and Akim",), ("by O’Neé",)] + [(f"others {i}",) for i in range(100)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string")
    texts = texts_of(pii.with_spans(docs).select("doc_id", pii.masked(F.col("text"), F.col("pii_spans")).alias("text")))
    assert [texts[i] for i in range(18)] == [f.format("", "[PHONE]") for f in forms] * 3
    assert [texts[i] for i in range(18, 22)] == ["'s friend met ", "Kimono and Akim", "by ", "others 0"]


def test_packing_covers_every_token(corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, texts = WordEncoder(path).tokenizer, texts_of(corpus)
    rows = packing.pack(corpus, path, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = [t for r in own for t in r["ids"]]
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 1]
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes()) and r["doc_tokens"] == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) * 256 * 0.9 <= sum(r["length"] for r in rows)


def test_token_ids_of_odd_texts():
    """Strings put together at random from letters that change when lowered, marks and punctuation."""
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remembered=20_000)
    rng = random.Random(11)
    signs = ["İ", "Σ", "ς", "ß", "ẞ", "ǅ", "ŉ", "é", "e\u0301", "\u0307", "Å", "한", "中", "ﬁ", "Ⅷ", "a", "B", "z", "9", ".", ",", "!", "'", "-", " ", "\n", "\t", "\u00a0", "\u200b", "😀"]
    texts = ["İ. Σ", "İ.", "ΑΣ. İ!", "Σ"] + ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_frames_of_a_worker_are_bounded_by_tokens(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('word ', 50) as text")
    whole = packing.tokenized_pieces(docs, path).collect()
    monkeypatch.setattr(packing, "FRAME_TOKENS", 64)
    assert sorted(packing.tokenized_pieces(docs, path).collect()) == sorted(whole) and len(whole) == 300


def test_empty_tables(corpus):
    none = corpus.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        jaccard.jaccard_groups(none),
        repeats.without_repeats(none),
        quality_rules.judge_quality(none),
        mixing.draw_documents(none, shards=2),
        mixing.mixed_documents(none, shards=2),
        pii.with_spans(none),
        packing.pack(none, path),
    ):
        assert result.count() == 0


def test_rows_without_an_id_or_repeated(spark):
    rows = [(None, "a b c d e f", None, 0), (5, "a b c d e f", "a", 0), (5, "a b c d e f", "a", 0), (2, "a b c d e f", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = sorted(((r["doc_id"] or 0, r["component_id"]) for r in jaccard.jaccard_groups(docs).collect()))
    assert groups == [(0, None), (2, 2), (5, 2), (5, 2)]
    assert repeats.without_repeats(docs).count() == quality_rules.judge_quality(docs).count() == 4
    assert pii.with_spans(docs).columns == [*docs.columns, "pii_spans"]
