"""Personal data by format, and by the words that usually stand before it.

E-mail and IP addresses, card and phone numbers are found by their formats.
They are the seeds of a bootstrap: the words before them become patterns, a
pattern is trusted as far as what follows it is personal data, and number-like
strings that trusted patterns introduce are personal data too, which in turn
raises other patterns. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framekit.llm.shared import cut_lineage

# Possessive quantifiers (++) keep long runs from being tried again and again;
# \G is the end of the last match.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{10}", "phone": r"\+[0-9]"}
SPAN = "struct<start:int,kind:int,end:int,value:string>"
NUMBER_LIKE = r"(?<![A-Za-z0-9])(?:[A-Z]{1,3}-?)?[0-9][0-9A-Za-z-]{5,}+"

ROUNDS = 3
SUPPORT = 3  # distinct pieces of personal data that a pattern needs
TRUST = 0.8  # confidence from which a string counts as personal data
BEFORE = 40  # characters in which a pattern's two words are looked for


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _holds(kind: str, text: Column) -> Column:
    digits = _digits(text)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return text.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Start, end and value of each match, in characters: the lengths of the
    matches and of the text between them add up to the places."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["found"], span).alias("found"))

    # The text after the last match has no match beside it.
    parts = F.filter(parts, lambda p: p["hit"].isNotNull())
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda done: done["found"])


def _found(text: Column, kind: str) -> Column:
    order = list(FORMATS).index(kind)
    kept = F.filter(_matches(text, FORMATS[kind]), lambda m: _holds(kind, m["value"]))
    spans = F.transform(kept, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def _pattern(text: Column, start: Column) -> Column:
    """The two words before a place, in lower case; null where there are fewer."""
    first = F.greatest(start - BEFORE, F.lit(0))
    words = F.regexp_extract(F.substring(text, first + 1, start - first), r"(?:^|\s)(\S+\s+\S+?)[\s:=#\"']*$", 1)
    return F.nullif(F.lower(F.regexp_replace(words, r"\s+", " ")), F.lit(""))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, FORMATS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text.

    Returns doc_id, the number of e-mail addresses, IP addresses, card and phone
    numbers found by format, base_sha256 (the hash of their list) and spans (all
    finds as kind:start:end in characters, with those that patterns add). A null
    text is empty. There is one row for each row of ``docs``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kinds = list(FORMATS)
    rows = texts.select("*", *[_found(F.col("text"), k).alias(k) for k in kinds])
    numbers = F.when(F.col("text").rlike("[0-9][0-9A-Za-z-]{5}"), _matches(F.col("text"), NUMBER_LIKE)).otherwise(F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)"))
    rows = rows.select("doc_id", "text", F.array_sort(F.concat(*kinds)).alias("base"), *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds], numbers.alias("numbers"))
    # What is found already is no candidate.
    fresh = F.filter("numbers", lambda n: ~F.exists("base", lambda b: (b["start"] < n["end"]) & (n["start"] < b["end"])))
    fresh = F.transform(fresh, lambda n: F.struct(n["start"].alias("start"), F.lit(-1).alias("kind"), n["end"].alias("end"), n["value"].alias("value")))
    seen = F.transform(F.concat("base", fresh), lambda s: F.struct(s.alias("span"), _pattern(F.col("text"), s["start"]).alias("pattern")))
    rows = rows.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "base", *[f"n_{k}" for k in kinds], seen.alias("seen"))
    rows = cut_lineage(rows)

    places = rows.where(F.size("seen") > 0).select("row", F.explode("seen").alias("s")).select("row", "s.span", "s.pattern")
    values = _trusted_values(places.where("pattern is not null").select("pattern", "span.kind", "span.value").distinct())
    added = places.where("span.kind = -1").select("row", "span", F.col("span.value").alias("value")).join(values, "value")
    added = added.groupBy("row").agg(F.collect_set(F.struct("span.start", "kind", "span.end", "value")).alias("added"))
    out = rows.join(added, "row", "left")
    every = F.array_sort(F.concat("base", F.coalesce("added", F.expr(f"cast(array() as array<{SPAN}>)"))))
    return out.select("doc_id", *[f"n_{k}" for k in kinds], F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(every).alias("spans"))


def _trusted_values(graph: DataFrame) -> DataFrame:
    """value and kind of the strings that the patterns show to be personal data.

    ``graph`` links patterns with the distinct values after them; kind is -1
    where a value's format says nothing.
    """
    graph = cut_lineage(graph)
    sizes = graph.groupBy("pattern").agg(F.countDistinct("value").alias("size"))
    seeds = graph.where("kind >= 0").select("pattern", "kind", F.lit(1.0).alias("sure"))
    open_values = graph.where("kind = -1").select("pattern", "value")
    known = seeds
    values = None
    for _ in range(ROUNDS):
        scores = known.groupBy("pattern", "kind").agg(F.sum("sure").alias("sure")).where(F.col("sure") >= SUPPORT)
        scores = scores.join(sizes, "pattern").select("pattern", "kind", (F.col("sure") / (F.col("size") + 1)).alias("score"))
        linked = open_values.join(scores, "pattern")
        # Each pattern that introduces a value leaves less doubt about it.
        values = linked.groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("sure"))
        values = cut_lineage(values)
        if values.isEmpty():
            break
        known = seeds.union(open_values.join(values, "value").select("pattern", "kind", "sure"))
    best = values.groupBy("value").agg(F.max(F.struct("sure", (-F.col("kind")).alias("kind"))).alias("best"))
    return best.where(F.col("best.sure") >= TRUST).select("value", (-F.col("best.kind")).alias("kind"))
