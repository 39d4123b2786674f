"""Toxicity scores from a learned lexicon that tolerates misspellings."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.linear import Logistic, fit_logistic
from sensorium.llm.tables import stored
from sensorium.session import ship_package
from sensorium.sources.tables import read_table

# Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 12_000
# Candidate word beginnings whose counts are compared, and entries kept, at most.
CANDIDATES = 50_000
MAX_TERMS = 500
SHORTEST_STEM, LONGEST_STEM = 4, 10
# A beginning enters the lexicon if it is this many times likelier in toxic
# documents, by a margin of so many standard errors.
MIN_RATIO = 4.0
MIN_STANDARD_ERRORS = 2.7
# Evidence counts less for each edit, and inside quotation marks.
EDIT_DISCOUNT = 0.5
QUOTE_DISCOUNT = 0.3
WINDOW_WORDS = 50
N_FEATURES = 4
MAX_STATES = 100_000
OPENING = 4
WORDS = re.compile(r"\w+")
QUOTED = re.compile(r'"[^"\n]{1,1000}"|“[^”\n]{1,1000}”|«[^»\n]{1,1000}»|„[^“”\n]{1,1000}[“”]')


def edits_allowed(term: str) -> int:
    """Longer terms stay recognisable with more misspelt letters."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """Weighted terms in a trie, matched by a Levenshtein automaton.

    Both run together: a state is the set of trie nodes that the letters read so
    far can have led to, each with its fewest edits. States and their moves are
    worked out once, when first needed. Most words leave the trie after a few
    letters. A term matches a word that begins with it, or that differs from it
    by at most `edits_allowed` inserted, dropped or changed letters. Ordinary
    words are never taken for misspellings.
    """

    def __init__(self, weights: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.weights, self.ordinary = weights, ordinary
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.reach = [0]
        for term in weights:
            node = 0
            for letter in term:
                self.reach[node] = max(self.reach[node], edits_allowed(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.reach.append(0)
                node = self.children[node][letter]
            self.reach[node] = max(self.reach[node], edits_allowed(term))
            self.term[node] = term
        self.letters = set("".join(weights))
        self._reset()

    def _reset(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.begun: list[float] = []
        self.ended: list[float] = []
        self.known: dict[str, float] = {}
        self.hopeless: set[str] = set()
        self.dead = self._state({})
        self.start = self._state(self._with_dropped({0: 0}))

    def _with_dropped(self, nodes: dict[int, int]) -> dict[int, int]:
        """Adds nodes reached by letters of a term that the word leaves out."""
        queue = list(nodes.items())
        for node, edits in queue:
            for child in self.children[node].values():
                if edits < self.reach[child] and edits + 1 < nodes.get(child, 99):
                    nodes[child] = edits + 1
                    queue.append((child, edits + 1))
        return nodes

    def _state(self, nodes: dict[int, int]) -> int:
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            found = [(self.weights[self.term[n]] * EDIT_DISCOUNT ** e, e) for n, e in key
                     if self.term[n] and e <= edits_allowed(self.term[n])]
            self.begun.append(max((w for w, e in found if not e), default=0.0))
            self.ended.append(max((w for w, _ in found), default=0.0))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.members[state]:
            steps = [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            for to, cost in [*steps, (node, edits + 1)]:
                if cost <= self.reach[to] and cost < nodes.get(to, 99):
                    nodes[to] = cost
        return self._state(self._with_dropped(nodes))

    def weight_of(self, word: str) -> float:
        """Weight of the best matching term; 0 for none."""
        if word in self.known:
            return self.known[word]
        state, best = self.start, 0.0
        for read, letter in enumerate(word, 1):
            letter = letter if letter in self.letters else "\0"
            to = self.moves[state].get(letter)
            if to is None:
                to = self.moves[state][letter] = self._move(state, letter)
            state = to
            if state == self.dead:
                if read <= OPENING and not best:
                    self.hopeless.add(word[:OPENING])
                break
            best = max(best, self.begun[state])
        if word not in self.ordinary:
            best = max(best, self.ended[state])
        if best:
            self.known[word] = best
        if max(len(self.members), len(self.known), len(self.hopeless)) > MAX_STATES:
            self._reset()
        return best

    def matches(self, words: set[str]) -> dict[str, float]:
        """Weights of those of the words that match. Most words are ruled out by
        their first letters, which are remembered."""
        hopeful = [w for w in words if w[:OPENING] not in self.hopeless]
        return {w: weight for w in hopeful if (weight := self.weight_of(w))}


def context_features(text: str, lexicon: Lexicon) -> tuple[float, ...]:
    """Evidence in the whole text, in its worst window, of its worst term, and per
    hundred words.

    Terms inside quotation marks are more likely reported than meant, so they
    count less.
    """
    lowered = text.lower()
    words = WORDS.findall(lowered)
    hits = lexicon.matches(set(words))
    if not hits:
        return (0.0,) * N_FEATURES
    quoted = [m.span() for m in QUOTED.finditer(lowered)]
    places, evidence, at_quote = [], [], 0
    for place, m in enumerate(WORDS.finditer(lowered)):
        if m[0] in hits:
            while at_quote < len(quoted) and quoted[at_quote][1] <= m.start():
                at_quote += 1
            inside = at_quote < len(quoted) and quoted[at_quote][0] <= m.start()
            places.append(place)
            evidence.append(hits[m[0]] * (QUOTE_DISCOUNT if inside else 1))
    totals = np.concatenate([[0], np.cumsum(evidence)])
    first = np.searchsorted(places, np.array(places) - WINDOW_WORDS, side="right")
    worst = (totals[1:] - totals[first]).max()
    return math.log1p(totals[-1]), math.log1p(worst), max(evidence), math.log1p(100 * totals[-1] / len(words))


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, float]
    ordinary: frozenset[str]
    logistic: Logistic

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null and empty texts get that of a text
        without any listed term."""
        model = self

        @F.arrow_udf("double")
        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon(model.terms, model.ordinary)
            for batch in texts:
                features = np.array([context_features(t or "", lexicon) for t in batch.to_pylist()]).reshape(-1, N_FEATURES)
                yield pa.array(model.logistic.probability(features))

        return score(text)


def _stems(text: str) -> set[str]:
    """Beginnings of the words of a text; shorter words only whole."""
    return {w[:n] for w in set(WORDS.findall(text.lower())) for n in range(min(SHORTEST_STEM, len(w)), min(len(w), LONGEST_STEM) + 1)
            if len(w) > 2}


def _document_frequency(docs: DataFrame, only: set[str] | None = None) -> DataFrame:
    """(stem, n): in each half of the documents, how many have a word that begins so."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, half in zip(*(c.to_pylist() for c in batch.columns)):
                seen[half].update(_stems(text or "") if only is None else only & _stems(text or ""))
        stems = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([h[w] for w in stems], pa.int64()) for h in seen)],
                                         names=["stem", "n0", "n1"])

    counts = docs.select("text", "half").mapInArrow(count, "stem string, n0 long, n1 long")
    return counts.groupBy("stem").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def choose_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Word beginnings that toxic documents hold much more often, with the
    logarithm of how much more, less one standard error. The arguments are counts
    of documents, by beginning and in all."""
    found = {}
    for stem, n in toxic.items():
        other = clean.get(stem, 0)
        ratio = math.log((n + 0.5) / (n_toxic + 1)) - math.log((other + 0.5) / (n_clean + 1))
        error = math.sqrt(1 / (n + 0.5) + 1 / (other + 0.5))
        if ratio > math.log(MIN_RATIO) and ratio / error > MIN_STANDARD_ERRORS:
            found[stem] = ratio - error
    # Of beginnings of the same words, the longest says most exactly what is meant.
    for stem in sorted(found, key=len, reverse=True):
        for n in range(SHORTEST_STEM, len(stem)):
            if stem[:n] in found and toxic[stem] >= 0.9 * toxic[stem[:n]]:
                del found[stem[:n]]
    # A longer beginning that adds nothing to a shorter one is left out.
    for stem in sorted(found, key=len):
        if any(found.get(stem[:n], -1) > found[stem] - 0.7 for n in range(SHORTEST_STEM, len(stem))):
            del found[stem]
    return dict(sorted(found.items(), key=lambda x: (-toxic[x[0]] * x[1], x[0]))[:MAX_TERMS])


def learn_terms(labelled: DataFrame) -> list[dict[str, float]]:
    """The lexicons of the first half of the documents, of the second, and of all."""
    sizes = {(r.toxic, r.half): r["count"] for r in labelled.groupBy("toxic", "half").count().collect()}
    frequent = (_document_frequency(labelled.where("toxic = 1")).where("n0 + n1 >= 3")
                .orderBy(F.desc(F.col("n0") + F.col("n1")), "stem").limit(CANDIDATES).collect())
    others = _document_frequency(labelled.where("toxic = 0"), {r.stem for r in frequent}).collect()
    return [choose_terms(*({r.stem: sum(r[1 + h] for h in halves) for r in rows} for rows in (frequent, others)),
                         *(sum(sizes.get((toxic, h), 0) for h in halves) for toxic in (1, 0)))
            for halves in ((0,), (1,), (0, 1))]


def ordinary_words(clean: DataFrame, terms: dict[str, float]) -> frozenset[str]:
    """Words of at least two clean documents that look like misspelt terms; the
    most frequent, up to a fixed number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, lexicon = Counter(), Lexicon(terms)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(lexicon.matches(set(WORDS.findall((text or "").lower()))).keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    counts = clean.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(r.word for r in counts.where("n >= 2").orderBy(F.desc("n"), "word").limit(CANDIDATES).collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from the documents whose id is in `labels` (doc_id, toxic: 0 or 1).

    Of these, at most `sample_rows` are used, the same ones each time. Each half
    of them is judged with the lexicon of the other half to learn what evidence
    is worth, so chance finds carry no weight; the model's own lexicon comes from
    all. Null labels are ignored; an id with several labels is toxic if any says
    so. Without both labels, every score is the share of toxic documents.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("half", half), "toxicity_sample")
    *of_halves, terms = learn_terms(sample)
    ordinary = ordinary_words(sample.where("toxic = 0"), terms)

    @F.arrow_udf("array<double>")
    def features(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lexicons = [Lexicon(t, ordinary) for t in reversed(of_halves)]
        for texts, halves in columns:
            yield pa.array([context_features(t or "", lexicons[h]) for t, h in zip(texts.to_pylist(), halves.to_pylist())],
                           pa.list_(pa.float64()))

    rows = sample.select("doc_id", "toxic", features("text", "half").alias("x")).orderBy("doc_id", "x").collect()
    return ToxicityModel(terms, ordinary, fit_logistic(np.array([r.x for r in rows]).reshape(-1, N_FEATURES), np.array([float(r.toxic) for r in rows])))


def held_out_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of a fixed
    fifth of the documents, on which it can be judged."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """`docs` without those that score at least the threshold."""
    model = fit_toxicity(docs, labels)
    return docs.where(model.score(F.col("text")) < threshold)
