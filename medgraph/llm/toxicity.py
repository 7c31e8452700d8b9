"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents carry labels.  Word starts that occur in toxic documents and
hardly elsewhere mark the training tokens; a two-state chain is then trained on these
labelled tokens, so that a word is judged with its neighbours.  Forward-backward
marginals give every token of a text a probability; their sum over the document and
their peak feed a small logistic model of the document label.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medgraph.llm.common import ChunkCache, plain_words

# Labelled documents the model is fitted on; a bound on one task's work, not on what is scored.
TRAINING_DOCUMENTS = 4_000
# Word chains without a suspicious word that the model is fitted on, at most.
PLAIN_CHAINS = 2_000
PREFIX_LENGTHS = (4, 5, 6)
# Words per chain; longer texts are cut into chains of this length.
CHAIN = 64
_MIN_CONTEXTS = 5
_MIN_EVIDENCE = 3.0


def word_features(word: bytes) -> list[str]:
    """The word itself and its starts, which survive inflection."""
    text = word.decode("utf-8", "replace")
    return [f"={text}", *(text[:n] for n in PREFIX_LENGTHS if len(text) >= n)]


def marginals(odds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for every token of equally long chains.

    ``odds`` holds each token's own odds, one chain per row; ``moves[a, b]`` is the
    weight of state ``b`` after state ``a``.  The forward and the backward message of a
    two-state chain are each a single ratio, updated for all chains at once.
    """
    ahead, behind = np.empty_like(odds), np.empty_like(odds)
    ratio = odds[:, 0]
    ahead[:, 0] = ratio
    for t in range(1, odds.shape[1]):
        ratio = odds[:, t] * (moves[0, 1] + ratio * moves[1, 1]) / (moves[0, 0] + ratio * moves[1, 0])
        ahead[:, t] = ratio
    ratio = np.ones(len(odds), odds.dtype)
    behind[:, -1] = ratio
    for t in range(odds.shape[1] - 2, -1, -1):
        later = odds[:, t + 1] * ratio
        ratio = (moves[1, 0] + later * moves[1, 1]) / (moves[0, 0] + later * moves[0, 1])
        behind[:, t] = ratio
    both = ahead * behind
    return both / (1 + both)


def _chains(values: np.ndarray, fill: float) -> np.ndarray:
    rows = max(1, -(-len(values) // CHAIN))
    out = np.full(rows * CHAIN, fill, values.dtype)
    out[: len(values)] = values
    return out.reshape(rows, CHAIN)


class ToxicityModel:
    """Token weights, state moves and document weights."""

    def __init__(self, weights: dict[str, float], bias: float, moves: np.ndarray, document: np.ndarray):
        self.weights, self.bias, self.moves, self.document = weights, bias, moves, document
        self.cache = ChunkCache(self._odds)

    def __getstate__(self) -> tuple:
        return self.weights, self.bias, self.moves, self.document

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _odds(self, words: list[bytes]) -> list[float]:
        get = self.weights.get
        return [float(np.exp(np.clip(self.bias + sum(get(f, 0.0) for f in word_features(w)), -20, 20)))
                for w in words]

    def token_probabilities(self, documents: list[list[bytes]]) -> list[np.ndarray]:
        """Toxic-state probability of every word, per document."""
        odds = [_chains(np.array(o, np.float32), 0.0) for o in self.cache.lookup(documents)]
        found = marginals(np.concatenate(odds), self.moves.astype(np.float32)) if odds else np.zeros((0, CHAIN))
        ends = np.cumsum([len(o) for o in odds])
        return [found[e - len(o):e].ravel()[: len(d)] for e, o, d in zip(ends, odds, documents, strict=True)]

    def document_score(self, tokens: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-document_features(tokens) @ self.document)))


def document_features(tokens: np.ndarray) -> np.ndarray:
    """What the document model sees: a constant, the peak and the expected number of toxic tokens."""
    return np.array([1.0, tokens.max(initial=0.0), np.log1p(tokens[tokens > 0.01].sum())])


def fit(texts: list[str | None], toxic: list[int], plain_chains: int) -> ToxicityModel:
    """Fit on whole texts with document labels; repeated passages count once."""
    labels = np.array(toxic, bool)
    documents = [plain_words(t) for t in texts]
    numbers: dict[bytes, int] = {}
    ids = [np.array([numbers.setdefault(w, len(numbers)) for w in d], np.int64) for d in documents]
    flat = np.concatenate([*ids, np.zeros(0, np.int64)])
    owner = np.repeat(labels, [len(i) for i in ids]) if len(ids) else np.zeros(0, bool)

    # A word counts once per pair of neighbours, so copied passages add no evidence.
    around = np.concatenate(([0], flat, [0]))
    context = (flat * 1_000_003 + around[:-2]) * 1_000_003 + around[2:]
    context = context * 2 + owner
    _, once = np.unique(context, return_index=True)
    counts = np.zeros((2, len(numbers)))
    for state in (0, 1):
        counts[state] = np.bincount(flat[once][owner[once] == state], minlength=len(numbers))
    features: dict[str, np.ndarray] = {}
    for word, k in numbers.items():
        for name in word_features(word):
            if name in features:
                features[name] += counts[:, k]
            else:
                features[name] = counts[:, k].copy()
    totals = counts.sum(axis=1) + 1
    evidence = {
        name: e for name, (clean, bad) in features.items()
        if bad >= _MIN_CONTEXTS and (e := np.log((bad + 0.5) / totals[1]) - np.log((clean + 0.5) / totals[0]))
        > _MIN_EVIDENCE
    }
    names = {name: k for k, name in enumerate(evidence)}
    listed = [[names[f] for f in word_features(w) if f in names] for w in numbers]
    marked = np.array([bool(x) for x in listed] or [False])

    # Train the chain on every chain with a marked token and a bounded number of others.
    rows, states = [], []
    plain = 0
    for words, is_toxic in zip(ids, labels, strict=True):
        for chain in _chains(words, -1):
            hit = (chain >= 0) & marked[chain]
            if hit.any() or plain < plain_chains:
                plain += not hit.any()
                rows.append(chain)
                states.append(hit & is_toxic)
    weights, bias, moves = _fit_chain(np.array(rows or [[-1] * CHAIN]), np.array(states or [[False] * CHAIN]), listed, len(names))
    model = ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), bias, moves, np.zeros(3))
    seen = np.array([document_features(t) for t in model.token_probabilities(documents)] or [[1.0, 0.0, 0.0]])
    model.document = _fit_logistic(seen, labels if len(labels) else np.zeros(1, bool))
    return model


def _fit_chain(rows, states, listed, n_features) -> tuple[np.ndarray, float, np.ndarray]:
    """Gradient ascent on the likelihood of labelled chains."""
    present = rows >= 0
    token, feature = [], []
    for place in np.flatnonzero(present.ravel()).tolist():
        found = listed[rows.ravel()[place]]
        token += [place] * len(found)
        feature += found
    token, feature = np.array(token, np.int64), np.array(feature, np.int64)
    theta = np.concatenate((np.zeros(n_features), [-3.0, 0.0, 0.0]))  # weights, bias, into toxic, staying toxic
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def gradient_part(p: np.ndarray) -> np.ndarray:
        pairs = p[:, :-1] * p[:, 1:]
        return np.concatenate((np.bincount(feature, p.ravel()[token], n_features),
                               [p[present].sum(), p[:, 1:].sum() - pairs.sum(), pairs.sum()]))

    target = gradient_part(states.astype(float))
    for step in range(1, 81):
        score = np.bincount(token, theta[:n_features][feature], rows.size).reshape(rows.shape) + theta[-3]
        odds = np.where(present, np.exp(np.clip(score, -20, 20)), 0.0)
        moves = np.array([[1.0, np.exp(theta[-2])], [1.0, np.exp(theta[-1])]])
        slope = (target - gradient_part(marginals(odds, moves))) / max(1, len(rows)) - 1e-3 * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta += 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        theta[-2:] = np.clip(theta[-2:], -3, 3)
    return theta[:n_features], float(theta[-3]), np.array([[1.0, np.exp(theta[-2])], [1.0, np.exp(theta[-1])]])


def _fit_logistic(seen: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Newton steps with a small penalty, which keeps separable labels finite."""
    weights = np.zeros(seen.shape[1])
    penalty = 0.05 * np.eye(len(weights))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))
        curve = (seen * (p * (1 - p))[:, None]).T @ seen + penalty
        weights = weights + np.linalg.solve(curve, seen.T @ (labels - p) - penalty @ weights)
    return weights


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS,
          plain_chains: int = PLAIN_CHAINS) -> bytes:
    """Fit on at most ``limit`` labelled documents, picked by a hash of their id.

    Chains of words without any suspicious one say little; ``plain_chains`` of them are used.

    ``labels`` has ``doc_id`` and ``toxic``; rows where either is null are left out, and
    leave out the held-out ones before the call.  Runs in one task, whose work ``limit``
    bounds, and returns the pickled model.
    """
    picked = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(limit)
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        rows.sort(key=lambda r: (r[0] or "", r[1]))
        model = fit([r[0] for r in rows], [r[1] for r in rows], plain_chains)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select("text", "toxic")
    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return bytes(found.model) if found else pickle.dumps(fit([], [], plain_chains))


@lru_cache(maxsize=2)
def _load(model: bytes) -> ToxicityModel:
    return pickle.loads(model)


def toxicity(docs: DataFrame, model: bytes, text: Column) -> Column:
    """Score and toxic spans of a text column: ``score`` and ``words``, the numbers of toxic words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, words array<int>")
    def judge(texts: pa.Array) -> pa.Array:
        own, out = _load(shared.value), []
        for start in range(0, len(texts), 256):
            documents = [plain_words(t) for t in texts.slice(start, 256).to_pylist()]
            out += [{"score": own.document_score(p), "words": np.flatnonzero(p >= 0.5).tolist()}
                    for p in own.token_probabilities(documents)]
        return pa.array(out, pa.struct([("score", pa.float64()), ("words", pa.list_(pa.int32()))]))

    return judge(text)


def score_toxicity(docs: DataFrame, model: bytes) -> DataFrame:
    """Toxicity per document: ``doc_id, score, toxic_words``.

    ``docs`` needs ``doc_id`` and ``text``; nothing else is looked at.  The score runs
    from 0 to 1; ``toxic_words`` numbers the words judged toxic, from 0.  Null and empty
    texts have no words and get the score of a text without any toxic one.
    """
    found = docs.select("doc_id", toxicity(docs, model, F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", F.col("found.score").alias("score"), F.col("found.words").alias("toxic_words"))


def drop_toxic(docs: DataFrame, model: bytes, limit: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more; all columns are kept.

    Null and empty texts have no toxic word, so they stay.
    """
    return docs.where(toxicity(docs, model, F.col("text").cast("string"))["score"] < limit)
