"""Personal data in texts: found by pattern, and terms that give it away by co-occurrence.

Base spans are e-mail addresses, IP addresses, payment cards and phone numbers.  Terms
near them can disclose the same entity: a name that stands beside one phone number all
over the corpus reveals the number even when it is masked.  How much a term discloses is
its pointwise mutual information with the entity, as a share of the entity's own
information.  The observations are the distinct surroundings of all entities in the
corpus, so a passage copied a thousand times counts once, and for each different document
the words away from its entities, so a word common in the corpus discloses nothing.  Terms
beyond one threshold are generalised to a placeholder, beyond a higher one removed, both
wherever they stand.

All of it is DataFrame work on the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import let, stored

# Runs that can't match are passed in one step: no pattern goes back over a long run.
_LOCAL = r"[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_LETTER = r"[\p{L}\p{M}]"
_START, _WORD, _END = rf"(?<!{_LETTER})", rf"{_LETTER}++(?:['’-]{_LETTER}++)*+", rf"(?!{_LETTER})"
_SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True if the digits pass the check sum of payment cards."""

    def total(digits: Column) -> Column:
        def add(sum_: Column, i: Column) -> Column:
            digit = F.substring(digits, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
            return sum_ + F.when(digit > 9, digit - 9).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)

    return let(F.reverse(_digits(value)), total) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _valid(kind: str):
    return lambda span: _VALID[kind](span["value"])


def matches(text: Column, pattern: str | Column, kind: str = "", rank: int = 0) -> Column:
    """Leftmost, non-overlapping matches as spans, in code points from 0, end exclusive."""
    pattern = F.lit(pattern)

    def place(found: Column) -> Column:
        def spans(gaps: Column) -> Column:
            def step(state: Column, i: Column) -> Column:
                start = state["at"] + F.length(F.get(gaps, i))
                end = start + F.length(F.get(found, i))
                span = F.struct(start, F.lit(rank), F.lit(kind), end, F.get(found, i)).cast(_SPAN)
                return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

            zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), zero, step, lambda s: s["spans"])

        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), spans)).otherwise(F.array().cast(f"array<{_SPAN}>"))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def base_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, cards and phone numbers, by start, then in this order."""
    text, none, kinds = F.coalesce(text, F.lit("")), F.array().cast(f"array<{_SPAN}>"), []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        found = F.filter(matches(text, pattern, kind, rank), _valid(kind))
        kinds.append(F.when(F.contains(text, F.lit(_NEEDS[kind])), found).otherwise(none) if kind in _NEEDS else found)
    return F.array_sort(F.concat(*kinds))


def _terms(text: Column) -> Column:
    """The different terms of a text, as written: its words, and the parts of those with hyphens or apostrophes."""

    def with_parts(words: Column) -> Column:
        joined = F.filter(words, lambda w: w.rlike("['’-]"))
        return F.array_distinct(F.concat(words, F.flatten(F.transform(joined, lambda w: F.split(w, "['’-]")))))

    return let(F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))), with_parts)


def _surroundings(text: Column, reach: int) -> Column:
    """Each entity of a text with a hash of what stands around it and the terms in there."""

    def around(s: Column) -> Column:
        # One character more on either side tells whether the outermost word is whole.
        begin = F.greatest(s["start"] - reach - 1, F.lit(0))
        before = F.substring(text, begin + 1, s["start"] - begin)
        before = F.when(begin > 0, F.regexp_replace(before, rf"\A{_LETTER}++", "")).otherwise(before)
        after = F.substring(text, s["end"] + 1, F.lit(reach + 1))
        after = F.when(F.length(after) > reach, F.regexp_replace(after, rf"(?<!{_LETTER}){_LETTER}++\z", "")).otherwise(after)
        terms = F.transform(F.concat(_terms(before), _terms(after)), F.lower)
        return F.struct(
            F.lower(s["value"]).alias("entity"), F.xxhash64(before, after).alias("context"), F.array_distinct(terms).alias("terms")
        )

    return F.transform(base_spans(text), around)


def disclosing_terms(
    documents: DataFrame,
    reach: int = 60,
    least_contexts: int = 5,
    generalise: float = 0.5,
    remove: float = 0.8,
) -> DataFrame:
    """(term, how): the terms that disclose an entity, in lower case, ``removed`` or else ``term``.

    Candidates are words within ``reach`` characters of an entity, in ``least_contexts``
    different surroundings of it or more.  They are counted over the words of all documents.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select(F.explode_outer(_surroundings(text, reach)).alias("p")).select("p.*").where("entity is not null")
    contexts = stored(found.groupBy("entity", "context").agg(F.first("terms").alias("terms")), "contexts")
    entities = contexts.groupBy("entity").agg(F.count("*").alias("n_entity"))
    pairs = contexts.select("entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    beside = pairs.groupBy("term").agg(F.sum("n_both").alias("n_beside"))
    likely = pairs.where(F.col("n_both") >= least_contexts).join(entities, "entity").join(beside, "term")
    # Written, its size is known, and the planner needn't shuffle all words for a few terms.
    likely = stored(likely, "likely-terms")

    copy = F.xxhash64(text).alias("copy")
    near = F.flatten(F.transform(_surroundings(text, reach), lambda p: p["terms"]))
    words = documents.select(copy, F.explode_outer(F.array_except(F.transform(_terms(text), F.lower), near)).alias("term"))
    away = words.join(likely.select("term").distinct(), "term", "left_semi").distinct().groupBy("term").agg(F.count("*").alias("n_away"))
    total = float(max(contexts.count() + documents.select(copy).distinct().count(), 1))

    information = F.log(F.lit(total) / F.col("n_entity"))
    n_term = F.col("n_beside") + F.coalesce("n_away", F.lit(0))
    shared = F.log(F.col("n_both") * total / (F.col("n_entity") * n_term))
    return (
        likely.join(away, "term", "left")
        .withColumn("disclosure", F.when(information > math.log(1.001), shared / information))
        .where(F.col("disclosure") >= generalise)
        .groupBy("term")
        .agg(F.when(F.max("disclosure") >= remove, "removed").otherwise("term").alias("how"))
    )


def _term_spans(text: Column, named: Column) -> Column:
    """Where the terms of ``named`` (word, how) stand in the text."""
    # In falling order a word comes before its own beginning.
    words = F.array_join(F.sort_array(F.transform(named, lambda n: n["word"]), asc=False), "|")
    found = matches(text, F.concat(F.lit(_START + "(?:"), words, F.lit(")" + _END)), "term", len(PATTERNS))
    return let(F.map_from_entries(named), lambda how: F.transform(found, lambda s: s.withField("value", how[s["value"]])))


def with_spans(documents: DataFrame, text: str = "text", spans: str = "pii_spans", **thresholds) -> DataFrame:
    """All rows of ``documents`` plus ``spans``: what identifies a person, in order of place.

    Each span has start, kind, end and value; for a disclosing term the value tells whether
    it is to be generalised (``term``) or ``removed``.  A term that discloses an entity is
    found wherever it stands, in every document.  Null and empty texts have no spans.  An existing
    column named as ``spans`` is replaced.
    """
    source = documents.select(F.col(text).cast("string").alias("text"))
    telling = stored(disclosing_terms(source, **thresholds), "terms")
    # Texts are told apart by their digest: ids can be missing or repeated.
    words = source.select(F.md5("text").alias("key"), F.explode_outer(_terms(F.col("text"))).alias("word"))
    named = words.join(telling, F.lower("word") == F.col("term")).groupBy("key").agg(F.collect_set(F.struct("word", "how")).alias("named"))

    content = F.col("own")[text].cast("string")

    def joined(base: Column) -> Column:
        apart = lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
        return F.array_sort(F.concat(base, F.filter(_term_spans(content, F.col("named")), apart)))

    found = F.when(F.col("named").isNull(), base_spans(content)).otherwise(let(base_spans(content), joined))
    others = [c for c in documents.columns if c != spans]
    return (
        documents.select(F.struct(*documents.columns).alias("own"), F.md5(F.col(text).cast("string")).alias("key"))
        .join(stored(named, "named"), "key", "left")
        .select("own", found.alias("found"))
        .select(*[F.col("own")[c].alias(c) for c in others], F.col("found").alias(spans))
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; removed terms leave nothing."""

    def step(state: Column, s: Column) -> Column:
        name = F.when(s["value"].eqNullSafe("removed") & (s["kind"] == "term"), "").otherwise(
            F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        )
        piece = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), name)
        apart = s["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), F.when(apart, piece).otherwise(state["out"]).alias("out")
        )

    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, zero, step, rest)).otherwise(text)
