"""Personal data in texts: identifiers by pattern, and words that give a
protected identifier away. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import running_totals, stored, text_or_empty
from sensorium.sources.tables import read_table

# Java patterns of the identifiers. A match may start at the first character of
# a run or where the last match ended, and runs are taken whole; that finds the
# leftmost matches of the plain patterns without trying every start in a run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this holds no match and is not searched.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
KINDS = [*PATTERNS]
# Words that give an identifier away: generalised, or removed where they do so
# almost surely.
TERM, REMOVED = "term", "removed_term"
WORD = r"[\p{L}\p{N}]++"
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
# Characters on either side of an identifier in which words are related to it.
CONTEXT_CHARS = 100
# A word is related to an identifier if it stands near it in this many different
# surroundings, and gives it away if this share of the documents with the word
# have the identifier near it; from the higher share on, the word is removed.
MIN_CONTEXTS = 3
GENERALISE_AT = 0.5
REMOVE_AT = 0.9
SPAN = "struct<kind:string,start:int,end:int>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right; every second digit from the right counts
    double, less nine if that has two digits."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(f"^{OCTET}(?:\\.{OCTET}){{3}}$"),
    "card": lambda match: F.when(F.length(_digits(match)).between(13, 19), _luhn(_digits(match))).otherwise(False),
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
}


def with_matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """`df` with a column per pattern, named like it: its matches in `text` as an
    array of (match, start), in code points from 0."""
    names = [*patterns]
    needed = {k: F.contains(F.col(text), F.lit(NEEDED[k])) if NEEDED.get(k) else F.lit(True) for k in names}
    none = F.array().cast("array<string>")
    df = df.withColumns({f"_{k}": F.when(needed[k], F.regexp_extract_all(text, F.lit(patterns[k]), F.lit(0))).otherwise(none)
                         for k in names})
    # The gap before each match, plus the length of the match before that gap.
    df = df.withColumns({f"_{k}_steps": F.when(F.size(f"_{k}") > 0, F.zip_with(
        F.transform(F.slice(F.split(text, patterns[k], -1), F.lit(1), F.size(f"_{k}")), F.length),
        F.concat(F.array(F.lit(0)), F.transform(F.slice(f"_{k}", F.lit(1), F.size(f"_{k}") - 1), F.length)),
        lambda gap, before: gap + before)) for k in names})
    found = "array<struct<match:string,start:int>>"
    df = df.withColumns({k: F.when(F.size(f"_{k}") > 0, F.zip_with(
        f"_{k}", running_totals(F.col(f"_{k}_steps")), lambda match, start: F.struct(match.alias("match"), start.alias("start"))))
        .otherwise(F.array().cast(found)) for k in names})
    return df.drop(*[f"_{k}" for k in names], *[f"_{k}_steps" for k in names])


def with_identifiers(df: DataFrame, text: str = "_text") -> DataFrame:
    """`df` with a column per kind of identifier: its valid matches (match, start).
    A match that fails its check is dropped and nothing inside it is tried."""
    df = with_matches(df, text, PATTERNS)
    return df.withColumns({k: F.filter(k, lambda m: VALID[k](m["match"])) for k in KINDS})


def _spans(kind: str, found: str | Column) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                 (m["start"] + F.length(m["match"])).alias("end")))


def _nearby_words(df: DataFrame) -> DataFrame:
    """(entity, context, term): words near each identifier, once per document."""
    entities = df.select("_text", F.explode(F.array_distinct(F.concat(*[
        F.transform(k, lambda m: F.struct(F.concat(F.lit(f"{k}:"), m["match"]).alias("entity"), m["start"].alias("start"),
                                               F.length(m["match"]).alias("length"))) for k in KINDS]))).alias("e"))
    before = F.substring("_text", F.greatest(F.lit(1), F.col("e.start") + 1 - CONTEXT_CHARS),
                         F.least(F.col("e.start"), F.lit(CONTEXT_CHARS)))
    after = F.substring("_text", F.col("e.start") + F.col("e.length") + 1, F.lit(CONTEXT_CHARS))
    near = entities.select(F.xxhash64("_text").alias("text_id"), "e.entity", F.lower(F.concat(before, F.lit(" "), after)).alias("context"))
    words = F.array_distinct(F.regexp_extract_all("context", F.lit(WORD), F.lit(0)))
    return near.select("text_id", "entity", F.xxhash64("context").alias("context"), F.explode(words).alias("term"))


def _document_words(df: DataFrame, *columns: str) -> DataFrame:
    words = F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(WORD), F.lit(0)))
    return df.select(*columns, F.explode(words).alias("term"))


def disclosing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, disclosure): words that give an identifier away.

    A word's disclosure is the largest estimate of P(identifier | word): of the
    different texts that hold the word, the share in which it stands near that
    identifier. Copies of a text count once. Only words seen near an identifier
    in several different surroundings are considered, since fewer tell nothing.
    All documents count.
    """
    df = docs.select(text_or_empty(text).alias("_text"))
    near = _nearby_words(with_identifiers(df))
    together = near.groupBy("entity", "term", "text_id").agg(F.min("context").alias("context"))
    related = (together.groupBy("entity", "term").agg(F.count("*").alias("together"), F.count_distinct("context").alias("contexts"))
               .where(F.col("contexts") >= MIN_CONTEXTS).groupBy("term").agg(F.max("together").alias("together")))
    # Texts with the word near any identifier are no more than all texts with it, so
    # common words can be ruled out before the words of all documents are counted.
    anywhere = near.groupBy("term", "text_id").agg(F.lit(1)).groupBy("term").agg(F.count("*").alias("texts"))
    related = stored(related.join(anywhere, "term").where(F.col("together") / F.col("texts") >= GENERALISE_AT).drop("texts"), "pii_related")
    texts = _document_words(df.withColumn("text_id", F.xxhash64("_text")), "text_id").join(related.select("term"), "term", "left_semi")
    counts = texts.distinct().groupBy("term").agg(F.count("*").alias("texts"))
    return (related.join(counts, "term").select("term", (F.col("together") / F.col("texts")).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISE_AT))


def find_private_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with private_spans: array of (kind, start, end) in code points, by
    kind (email, ip, card, phone, term, removed_term), then start.

    The first four are identifiers; spans of different kinds may overlap. Terms
    are the words of `disclosing_terms` outside identifiers. Null and empty texts
    have no spans. Rows that share an id are looked up together, and each text is
    searched on its own; a column named private_spans is replaced.
    """
    terms = stored(disclosing_terms(docs, text), "pii_terms")
    df = docs.withColumn("_text", text_or_empty(text))
    of_docs = stored(_document_words(df.withColumn("_id", F.col(doc_id)), "_id").join(terms, "term")
                     .groupBy("_id").agg(F.collect_set("term").alias("_terms"),
                                         F.collect_set(F.when(F.col("disclosure") >= REMOVE_AT, F.col("term"))).alias("_removed")),
                     "pii_document_terms")
    clash = [c for c in docs.columns if c in (*KINDS, TERM)]
    df = df.withColumnsRenamed({c: f"_own_{c}" for c in clash})
    df = df.join(of_docs, df[f"_own_{doc_id}" if doc_id in clash else doc_id].eqNullSafe(of_docs["_id"]), "left").drop("_id")
    df = with_identifiers(df).withColumn("_base", F.concat(*[_spans(k, k) for k in KINDS]))
    df = df.withColumn("_searched", F.when(F.col("_terms").isNotNull(), F.col("_text")).otherwise(""))
    df = with_matches(df, "_searched", {TERM: WORD})
    named = F.filter(TERM, lambda m: F.array_contains("_terms", F.lower(m["match"])) & ~F.exists(
        "_base", lambda s: (s["start"] < m["start"] + F.length(m["match"])) & (m["start"] < s["end"])))
    df = df.withColumn(TERM, F.when(F.col("_terms").isNotNull(), named).otherwise(F.slice(TERM, 1, 0)))
    removed = F.filter(TERM, lambda m: F.array_contains("_removed", F.lower(m["match"])))
    general = F.filter(TERM, lambda m: ~F.array_contains("_removed", F.lower(m["match"])))
    df = df.withColumn("private_spans", F.concat("_base", F.when(F.size(TERM) > 0, F.concat(
        _spans(TERM, general), _spans(REMOVED, removed))).otherwise(F.slice("_base", 1, 0))))
    return df.drop("_text", "_terms", "_removed", "_base", "_searched", *KINDS, TERM).withColumnsRenamed({f"_own_{c}": c for c in clash})


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with every private span of the text replaced by its kind in
    brackets; removed terms leave nothing. Of overlapping spans, the one that starts first (then the longer)
    names the replacement, which covers them all. Null texts stay null."""
    df = find_private_spans(docs, doc_id, text)
    ordered = F.array_sort(F.transform("private_spans", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("minus_end"), s["kind"].alias("kind"))))
    # Parts of the new text so far, and how far the old text is used up.
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        new = F.concat(done["parts"], F.array(between, F.when(s["kind"] == REMOVED, "").otherwise(
            F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))))
        return F.struct(F.when(s["start"] >= done["at"], new).otherwise(done["parts"]).alias("parts"),
                        F.greatest(done["at"], -s["minus_end"]).alias("at"))

    done = F.aggregate("_ordered", start, step, lambda d: F.concat(
        F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))
    df = df.withColumn("_ordered", ordered)
    return df.withColumn(text, F.when(F.size("_ordered") > 0, done).otherwise(F.col(text))).drop("_ordered", "private_spans")


def private_span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, and where it stands."""
    found = find_private_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("private_spans", lambda s: ~s["kind"].isin(TERM, REMOVED))
    counts = [F.size(F.filter("private_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("private_spans")).alias("spans"))
