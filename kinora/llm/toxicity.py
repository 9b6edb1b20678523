"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only which documents are toxic. Training tokens get theirs from the fewest word forms
that explain the toxic documents and hardly occur in clean ones. The chain then tags every word of
every text as clean or toxic; forward-backward marginals give the spans, and a document scores as
high as its most toxic word, so that long texts do not add up to toxic ones.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.labels import held_out, labels, training_labels
from kinora.llm.tables import documents, id_and_text
from kinora.llm.textblocks import LOWER, NO_LETTERS, RollingHash, text_blocks, word_spans

#: Labelled documents that the chain is fitted on, at most: toxic and clean ones.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1200, 1800
#: Bytes of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Hashed features: whole words in the lower half, beginnings in the upper.
BUCKETS = 1 << 20
#: Share of a form's documents that must be toxic for it to explain them.
SURE = 0.95
#: Share of the toxic documents from which on a form that is sure is toxic, whatever else explains them.
COMMON = 0.03
ROUNDS = 50
#: Words of the sample that are worked on at once.
SLICE = 200_000
#: From this score on, a document counts as toxic; words do from one half.
TOXIC = 0.7

_WORDS = RollingHash(6)
_log = logging.getLogger(__name__)


def block_words(block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hashed features of every word, and the words' bounds by document."""
    begin, end, bounds = word_spans(block, NO_LETTERS)
    sums = _WORDS.prefix(LOWER[block.data])
    forms = [_WORDS.slices(sums, begin, end)]
    forms += [_WORDS.slices(sums, begin, np.minimum(begin + n, end)) + np.uint64(n) for n in BEGINNINGS]
    features = (np.column_stack(forms) % np.uint64(BUCKETS // 2)).astype(np.int32)
    features[:, 1:] += BUCKETS // 2
    return begin, end, features, bounds


def _steps(values: np.ndarray, width: int, fill: float) -> np.ndarray:
    """``values`` in ``width`` stretches side by side, one row for each step within them."""
    length = -(-len(values) // width)
    out = np.full(length * width, fill)
    out[:len(values)] = values
    return np.ascontiguousarray(out.reshape(width, length).T)


def marginals(logits: np.ndarray, opens: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each word to be toxic, and the expected number of each pair of neighbouring tags.

    ``opens`` marks first words, which follow a clean word as it were. The chain is cut into about
    as many stretches as each has words, and these advance together: once to see what a stretch
    makes of either tag before it, then with the right start from both sides.
    """
    n = len(logits)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    bound = np.exp(np.minimum(logits, 0)), np.exp(-np.maximum(logits, 0))
    t = np.exp(links - links.max())
    flat = [bound[1] * t[0, 0], bound[0] * t[0, 1], bound[1] * np.where(opens, t[0, 0], t[1, 0]),
            bound[0] * np.where(opens, t[0, 1], t[1, 1])]
    width = max(1, int(np.sqrt(n)))
    a, b, c, d = (_steps(x, width, fill) for x, fill in zip(flat, (1.0, 0.0, 0.0, 1.0)))
    p, q, r, s = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for i in range(len(a)):
        p, q, r, s = p * a[i] + q * c[i], p * b[i] + q * d[i], r * a[i] + s * c[i], r * b[i] + s * d[i]
        size = p + q + r + s
        p, q, r, s = p / size, q / size, r / size, s / size
    before, after = np.ones((width, 2)), np.ones((width, 2))
    before[0] = 1, 0
    whole = np.stack([p, q, r, s], axis=1).tolist()
    x, y = 1.0, 0.0
    for i in range(width - 1):
        p, q, r, s = whole[i]
        x, y = x * p + y * r, x * q + y * s
        x, y = x / (x + y), y / (x + y)
        before[i + 1] = x, y
    x, y = 0.5, 0.5
    for i in range(width - 1, 0, -1):
        p, q, r, s = whole[i]
        x, y = p * x + q * y, r * x + s * y
        x, y = x / (x + y), y / (x + y)
        after[i - 1] = x, y
    forward, backward = np.empty((2, len(a) + 1, width)), np.empty((2, len(a) + 1, width))
    x, y = before.T
    forward[:, 0] = x, y
    for i in range(len(a)):
        x, y = x * a[i] + y * c[i], x * b[i] + y * d[i]
        size = x + y
        x, y = x / size, y / size
        forward[0, i + 1], forward[1, i + 1] = x, y
    x, y = after.T
    backward[:, -1] = x, y
    for i in range(len(a) - 1, -1, -1):
        x, y = a[i] * x + b[i] * y, c[i] * x + d[i] * y
        size = x + y
        x, y = x / size, y / size
        backward[0, i], backward[1, i] = x, y
    clean, toxic = forward[:, 1:] * backward[:, 1:]
    chance = (toxic / (clean + toxic)).T.ravel()[:n]
    pairs = np.stack([forward[i, :-1] * m * backward[j, 1:]
                      for (i, j), m in zip(((0, 0), (0, 1), (1, 0), (1, 1)), (a, b, c, d))])
    pairs = (pairs / pairs.sum(axis=0)).transpose(0, 2, 1).reshape(4, -1)[:, :n]
    # What precedes a first word counts as clean, whatever stands there.
    pairs = np.where(opens, [pairs[0] + pairs[2], pairs[1] + pairs[3], 0 * pairs[0], 0 * pairs[0]], pairs)
    return chance, pairs.sum(axis=1).reshape(2, 2)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    links: np.ndarray
    #: Toxic documents of the sample that no chosen form explains; the chain is fitted without them.
    unexplained: int = 0

    def chances(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        opens = np.zeros(len(features) + 1, dtype=bool)
        opens[bounds[:-1]] = True
        return marginals(self.weights[features].sum(axis=1) + self.bias, opens[:-1], self.links)[0]


def explain(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray, slices: list[tuple[int, int]]) -> np.ndarray:
    """The forms that make documents toxic: those that explain most of them, one after the other.

    ``slices`` cut the words between documents.
    """
    pairs = np.concatenate([
        np.unique(np.repeat(doc[a:b], features.shape[1]).astype(np.int64) * BUCKETS + features[a:b].ravel())
        for a, b in slices])
    pair_doc, form = pairs // BUCKETS, pairs % BUCKETS
    bad = toxic[pair_doc]
    in_toxic, in_clean = (np.bincount(form[x], minlength=BUCKETS) for x in (bad, ~bad))
    # Both kinds of documents count alike, however many there are of each.
    clean_share = in_clean * (toxic.sum() / max((~toxic).sum(), 1))
    usable = (in_toxic >= 2) & (in_toxic >= SURE * (in_toxic + clean_share))
    keep = bad & usable[form]
    pair_doc, form = pair_doc[keep], form[keep]
    chosen = usable & (in_toxic >= max(3, COMMON * toxic.sum()))
    chosen[BUCKETS // 2:] = False
    while len(form):
        gain = np.bincount(form, minlength=BUCKETS).astype(float)
        # A beginning has to explain clearly more than any whole word does.
        gain[BUCKETS // 2:] *= 0.7
        best = int(gain.argmax())
        if gain[best] < max(1.5, 0.01 * toxic.sum()):
            break
        chosen[best] = True
        explained = np.isin(pair_doc, pair_doc[form == best])
        pair_doc, form = pair_doc[~explained], form[~explained]
    return chosen


def _slices(bounds: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of about ``SLICE`` words, cut between documents."""
    size = int(bounds[-1])
    cuts = np.unique(np.append(bounds[np.searchsorted(bounds, np.arange(0, size, SLICE))], size))
    return list(zip(cuts.tolist(), cuts[1:].tolist()))


def fit_toxicity(features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Maximum likelihood for the tags of the sampled words, by gradient steps with own rates."""
    model = ToxicityModel(np.zeros(BUCKETS), -4.0, np.zeros((2, 2)))
    if not len(features) or not toxic.any():
        return model
    doc = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    chosen = explain(features, doc, toxic, _slices(bounds))
    tags = (chosen[features].any(axis=1) & toxic[doc]).astype(np.int64)
    # Some word of a toxic document is toxic. Where none is known to be, none may count as clean.
    told = ~toxic | (np.bincount(doc, tags, len(toxic)) > 0)
    model.unexplained = int((~told).sum())
    if model.unexplained:
        _log.warning("%d of %d toxic documents have no word that explains them", model.unexplained, toxic.sum())
        features, tags = features[told[doc]], tags[told[doc]]
        bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[told])])
    slices = _slices(bounds)
    # Other beginnings would only pass on what is known of one word to others that start alike.
    fixed = np.flatnonzero(~chosen[BUCKETS // 2:]) + BUCKETS // 2
    opens = np.zeros(len(tags), dtype=bool)
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    before = np.where(opens, 0, np.concatenate([[0], tags[:-1]]))
    seen = np.bincount(before * 2 + tags, minlength=4).reshape(2, 2)
    parameters = np.zeros(BUCKETS + 5)
    parameters[-5] = model.bias
    slope, power = np.zeros(len(parameters)), np.zeros(len(parameters))
    for step in range(1, ROUNDS + 1):
        gradient = -1e-3 * parameters
        gradient[-4:] += seen.ravel()
        for a, b in slices:
            own = features[a:b]
            logits = parameters[own].sum(axis=1) + parameters[-5]
            chance, pairs = marginals(logits, opens[a:b], parameters[-4:].reshape(2, 2))
            error = tags[a:b] - chance
            gradient[:BUCKETS] += np.bincount(own.ravel(), np.repeat(error, own.shape[1]), BUCKETS)
            gradient[-5] += error.sum()
            gradient[-4:] -= pairs.ravel()
        gradient[fixed] = 0
        slope = 0.9 * slope + 0.1 * gradient
        power = 0.99 * power + 0.01 * gradient**2
        parameters += 0.3 * slope / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-3)
    return ToxicityModel(parameters[:BUCKETS].astype(np.float32), float(parameters[-5]), parameters[-4:].reshape(2, 2),
                         model.unexplained)


def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over ``(label, text)``: the features of each text's words."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            _, _, features, bounds = block_words(block)
            rows = [features[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first_row, len(block)), pa.array(rows, pa.binary())], names=["label", "features"])


def learn_toxicity(docs: DataFrame, labelled: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
                   clean_sample: int = CLEAN_SAMPLE) -> ToxicityModel:
    """Fit the chain on a bounded sample of the labelled rows of ``docs`` that are not held out."""
    known = training_labels(labelled, "toxic")
    by_hash = F.xxhash64("doc_id")
    sample = known.where("label = 1").orderBy(by_hash).limit(toxic_sample).unionByName(
        known.where("label = 0").orderBy(by_hash).limit(clean_sample))
    rows = docs.join(F.broadcast(sample), "doc_id").select("label", "text").mapInArrow(
        list_features, "label int, features binary").collect()
    words = [np.frombuffer(r[1], dtype=np.int32).reshape(-1, 1 + len(BEGINNINGS)) for r in rows]
    if not words:
        return fit_toxicity(np.zeros((0, 1), dtype=np.int32), np.zeros(1, dtype=np.int64), np.zeros(0, dtype=bool))
    bounds = np.cumsum([0] + [len(w) for w in words])
    return fit_toxicity(np.concatenate(words), bounds, np.array([r[0] == 1 for r in rows]))


def tag_texts(shared):
    """For ``mapInArrow`` over ``(doc_id, text)``: score and toxic spans of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                begin, end, features, bounds = block_words(block)
                chance = model.chances(features, bounds)
                scores = np.zeros(len(block))
                full = np.flatnonzero(np.diff(bounds))
                if len(full):
                    scores[full] = np.maximum.reduceat(chance, bounds[full])
                tagged = chance >= 0.5
                doc = np.searchsorted(bounds, np.arange(len(chance)), side="right") - 1
                joined = np.zeros(len(chance), dtype=bool)
                joined[1:] = tagged[1:] & tagged[:-1] & (doc[1:] == doc[:-1])
                first = np.flatnonzero(tagged & ~joined)
                last = np.flatnonzero(tagged & ~np.append(joined[1:], False))
                # Spans are told in characters: bytes that continue one do not count.
                places = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                base = places[block.offsets[doc[first]]]
                spans = pa.StructArray.from_arrays(
                    [pa.array((places[begin[first]] - base).astype(np.int32)), pa.array((places[end[last]] - base).astype(np.int32))],
                    names=["start", "end"])
                counts = np.bincount(doc[first], minlength=len(block))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first_row, len(block)), pa.array(scores),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), spans),
                ], names=["doc_id", "score", "spans"])

    return run


def toxic_spans(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(doc_id, score, spans)`` for every row of ``docs``.

    ``labelled`` has ``doc_id`` and ``toxic``. ``score`` runs from 0 to 1, and ``spans`` are the
    ``start`` and ``end`` of toxic words in characters; neighbouring ones are joined. Texts without
    words, nulls included, score 0. Without toxic labels to learn from, no word is toxic.
    """
    docs = id_and_text(docs)
    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labelled))
    return docs.mapInArrow(tag_texts(model), "doc_id long, score double, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, verdict and toxic spans of every document."""
    tagged = toxic_spans(documents(spark, data_dir), labels(spark, data_dir))
    return tagged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")
