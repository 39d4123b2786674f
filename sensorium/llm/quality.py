"""Document quality by co-training two classifiers: one reads the text, the
other only the page's metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.linear import Logistic, fit_logistic
from sensorium.llm.tables import stored, text_or_empty
from sensorium.session import ship_package
from sensorium.sources.tables import read_table

# Documents with and without a label that the classifiers are fitted on, at most.
LABELLED_ROWS = 6_000
UNLABELLED_ROWS = 8_000
ROUNDS = 4
# In each round a view labels documents for the other one: those for which it is
# this many times less likely to err than the labels' proportion alone, up to this
# share of the unlabelled sample.
CERTAINTY = 20
ROUND_SHARE = 0.1
SOURCE_SLOTS, LANG_SLOTS = 32, 8


# Words and pairs of neighbouring words are counted in this many slots (a power of
# two), by hashes of whole blocks of text at a time.
WORD_SLOT_BITS = 8
BLOCK_BYTES = 1 << 20
MIX = 0x9E3779B97F4A7C15
PLACES = np.array([pow(MIX, k + 1, 1 << 64) for k in range(64)], np.uint64)


def word_shares(raw: bytes) -> np.ndarray:
    """Shares of the hashed words and word pairs of a text (their square roots). Its
    blocks are hashed one by one, so memory stays bounded; a word on their edge
    counts as two."""
    counts = np.zeros(1 << WORD_SLOT_BITS)
    for at in range(0, len(raw), BLOCK_BYTES):
        codes = np.frombuffer(raw[at:at + BLOCK_BYTES].lower(), np.uint8)
        inside = codes > 32
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if not len(starts):
            continue
        codes, starts = (codes * inside)[starts[0]:], starts - starts[0]
        place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
        words = np.add.reduceat(codes * PLACES[place & 63], starts)
        hashes = np.append(words, words[:-1] * np.uint64(MIX) + words[1:])
        slots = ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(MIX)) >> np.uint64(64 - WORD_SLOT_BITS)
        counts += np.bincount(slots.astype(np.int64), minlength=len(counts))
    return np.sqrt(counts / max(1, counts.sum()))


def text_features(text: str) -> np.ndarray:
    """What the text says, by its words and word pairs; how it is written, by the shares
    of the byte values (their square roots); and how varied words and lines are."""
    raw = text.encode()
    shares = np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw)))
    words, lines = raw.split(), raw.split(b"\n")
    varied = [len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines), len(raw) / max(1, len(words)) / 100]
    return np.concatenate([word_shares(raw), shares, varied])


TEXT_FEATURES = (1 << WORD_SLOT_BITS) + 256 + 3
METADATA_FEATURES = 3 + SOURCE_SLOTS + LANG_SLOTS


def metadata_features() -> Column:
    """Size, lines and line length, source and language; nothing the text says.
    Null source and language have a slot like any other value."""
    def slots(column: str, n: int) -> Column:
        own = F.pmod(F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(n))
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: (k == own).cast("double"))

    lines = F.length("_text") - F.length(F.replace("_text", F.lit("\n"), F.lit(""))) + 1
    return F.concat(F.array(F.log1p(F.length("_text")), F.log(lines), F.log1p(F.length("_text") / lines)),
                    slots("source", SOURCE_SLOTS), slots("lang", LANG_SLOTS))


@dataclass(frozen=True)
class QualityModel:
    """Both views' classifiers, and the one that weighs their calibrated scores."""

    text: Logistic
    metadata: Logistic
    both: Logistic

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: the text's score, the metadata's, and the combined one."""
        views = np.stack([self.text.probability(text), self.metadata.probability(metadata)], axis=1)
        return np.column_stack([views, self.both.probability(log_odds(views))])


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def co_train(views: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS) -> QualityModel:
    """Fits both views on the labelled rows and what the other view is sure of in
    the unlabelled pool; labels from either are given again each round, so a
    mistake can be taken back. A quarter of the labelled rows isn't trained on: it
    calibrates the views' scores, so that a view that knows little is sure of
    little, and weighs them against each other."""
    aside = np.arange(len(labels)) % 4 == 3
    own = [v[~aside] for v in views]
    given = [(np.zeros(0, int), np.zeros(0))] * 2
    for done in range(rounds + 1):
        models = [fit_logistic(np.vstack([x, p[rows]]), np.append(labels[~aside], guess),
                               np.append(np.ones(len(x)), np.full(len(rows), 0.5)), steps=12)
                  for x, p, (rows, guess) in zip(own, pool, given)]
        if done < rounds:
            given = [_confident(_calibrated(m, v[aside], labels[aside], p), labels[~aside], done + 1)
                     for m, v, p in zip(models, views, pool)][::-1]
    scores = np.stack([m.probability(v[aside]) for m, v in zip(models, views)], axis=1)
    return QualityModel(*models, fit_logistic(log_odds(scores), labels[aside]))


def _calibrated(model: Logistic, judged: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scale = fit_logistic(log_odds(model.probability(judged))[:, None], labels)
    return scale.probability(log_odds(model.probability(rows))[:, None])


def _confident(p: np.ndarray, labels: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The pool's rows that a view is surest of, and their labels."""
    most, share = ROUND_SHARE * rounds * len(p), labels.mean() if len(labels) else 0.5
    order = np.argsort(p, kind="stable")
    bad, good = order[:round(most * (1 - share))], order[::-1][:round(most * share)]
    bad, good = bad[p[bad] <= share / CERTAINTY], good[1 - p[good] <= (1 - share) / CERTAINTY]
    return np.append(bad, good), np.append(np.zeros(len(bad)), np.ones(len(good)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _text_view(text: str) -> Column:
    @F.arrow_udf("array<float>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([text_features(t).astype(np.float32) for t in batch.to_pylist()], pa.list_(pa.float32()))

    return features(text)


def fit_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> QualityModel:
    """A model from the documents in `labels` (doc_id, quality: 0 or 1) and others
    without a label; of each, at most the given number, the same ones each time.
    An id with several labels is good if all say so. Without both labels, every
    score is the share of good documents."""
    ship_package(docs.sparkSession)
    order = F.xxhash64("doc_id", F.lit("quality"))
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(order, "doc_id").limit(labelled_rows)
    others = (docs.where("doc_id is not null").select("doc_id").join(known, "doc_id", "left_anti").orderBy(order, "doc_id").limit(unlabelled_rows)
              .select("doc_id", F.lit(None).cast("int").alias("quality")))
    sample = stored(chosen.unionByName(others), "quality_sample")
    rows = (docs.withColumn("_text", text_or_empty()).join(F.broadcast(sample), "doc_id")
            .select("doc_id", "quality", _text_view("_text").alias("t"), metadata_features().alias("m")).orderBy(order, "doc_id").toArrow())
    quality = rows["quality"].to_numpy().astype(float)
    labelled = ~np.isnan(quality)
    views = [_matrix(rows["t"], TEXT_FEATURES), _matrix(rows["m"], METADATA_FEATURES)]
    return co_train([v[labelled] for v in views], quality[labelled], [v[~labelled] for v in views])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`docs` (text, source, lang and others) with text_score, metadata_score and
    quality_score, from 0 to 1. Null texts are empty; repeated rows stay; columns
    named like the new ones are replaced."""
    @F.arrow_udf("array<double>")
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, metadata in columns:
            x = np.array([text_features(t) for t in texts.to_pylist()]).reshape(-1, TEXT_FEATURES)
            found = model.score(x, _matrix(pa.chunked_array([metadata]), METADATA_FEATURES))
            yield pa.array(list(found), pa.list_(pa.float64()))

    df = docs.withColumn("_text", text_or_empty()).withColumn("_scores", score("_text", metadata_features()))
    return df.withColumns({name: F.col("_scores")[k] for k, name in enumerate(["text_score", "metadata_score", "quality_score"])}).drop("_text", "_scores")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, by a model that never saw the labels of a fixed
    fifth of the documents, on which it can be judged."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "text_score", "metadata_score", "quality_score",
                                             (F.col("quality_score") >= 0.5).alias("keep"))
