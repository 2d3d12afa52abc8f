"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is described by counts that its text gives
(letter case, marks, word lengths, repetition, hashed words) and encoded by a small layer;
gated attention decides how much each passage weighs; the weighted sum is classified. Only
documents carry labels, so the weights are learnt from those alone.

The model is trained on the driver from a bounded sample of labelled documents and has a few
thousand numbers. Scoring runs in the tasks that read the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import free_worker_memory, map_rows, prepare, texts
from gazette.llm.hashing import word_hashes

SAMPLE_DOCS = 12_000  # labelled documents to learn from
PASSAGE_WORDS = 64
ACCEPTED = 0.7

_WORD_BUCKETS = 48
_HIDDEN, _GATES = 24, 12
_STEPS, _BAGS, _RATE, _DECAY = 1500, 384, 0.01, 1e-4

_BYTES = np.arange(256)
#: Shares of these kinds of bytes are features of a passage.
_KINDS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        _BYTES >= 128,
        np.isin(_BYTES, list(b".,;:'\"()-?")),
        np.isin(_BYTES, list(b"!")),
        np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
        np.isin(_BYTES, list(b"\n")),
    ]
).astype(np.float32)

SCORES = "doc_id long, held_out boolean, score double, predicted int"


def passages(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages start.

    A text without words has one passage, all of whose features are zero.
    """
    words, begins = word_hashes(batch)
    counts = np.diff(begins)
    each = np.maximum(1, -(-counts // PASSAGE_WORDS))
    starts = np.concatenate([[0], np.cumsum(each)])
    total = int(starts[-1])
    of_text = np.repeat(np.arange(len(batch)), counts)
    where = starts[of_text] + (np.arange(len(words)) - begins[of_text]) // PASSAGE_WORDS
    size = np.bincount(where, minlength=total)
    share = 1 / np.maximum(size, 1)

    data = np.frombuffer("\n".join([*batch, ""]).encode("utf-8", "surrogatepass"), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if len(first):
        cut = first[np.flatnonzero(np.diff(where, prepend=-1))]  # where each passage with words begins
        kinds = np.stack([np.add.reduceat(k[data], cut) for k in _KINDS], 1)
        length = np.diff(np.append(cut, len(data)))
    shares, chars = np.zeros((total, len(_KINDS))), np.zeros(total)
    if len(first):
        filled = np.flatnonzero(size)
        shares[filled], chars[filled] = kinds / length[:, None], length

    order = np.argsort(words, kind="stable")
    order = order[np.argsort(where[order], kind="stable")]
    w, p = words[order], where[order]
    new = np.ones(len(w), bool)
    new[1:] = (w[1:] != w[:-1]) | (p[1:] != p[:-1])
    distinct = np.bincount(p[new], minlength=total)
    again = np.bincount(where[1:][(words[1:] == words[:-1]) & (where[1:] == where[:-1])], minlength=total)
    bucket = (words % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    sign = 1.0 - 2.0 * ((words >> np.uint64(40)) & np.uint64(1))
    hashed = np.bincount(where * _WORD_BUCKETS + bucket, sign, total * _WORD_BUCKETS).reshape(total, -1)
    plain = np.stack([distinct * share, again * share, np.log1p(size), chars * share / 10], 1)
    return np.concatenate([shares, plain, hashed * np.sqrt(share)[:, None]], 1).astype(np.float32), starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over encoded passages."""

    def __init__(self, features: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights = {
            "encode": normal(features, _HIDDEN),
            "encode_bias": np.zeros(_HIDDEN),
            "attend": normal(_HIDDEN, _GATES),
            "gate": normal(_HIDDEN, _GATES),
            "importance": normal(_GATES),
            "classify": normal(_HIDDEN),
            "bias": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        w, counts = self.weights, np.diff(starts)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        u, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        q = (u * g) @ w["importance"]
        a = np.exp(q - np.repeat(np.maximum.reduceat(q, starts[:-1]), counts))
        a /= np.repeat(np.add.reduceat(a, starts[:-1]), counts)
        z = np.add.reduceat(a[:, None] * h, starts[:-1])
        return h, u, g, a, z, _sigmoid(z @ w["classify"] + w["bias"])

    def score(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        return self._forward((x - self.mean) / self.scale, starts)[-1]

    def _gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, counts = self.weights, np.diff(starts)
        h, u, g, a, z, p = self._forward(x, starts)
        error = (p - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["classify"], counts, 0)
        pull = (to_bag * h).sum(1)
        dq = a * (pull - np.repeat(np.add.reduceat(a * pull, starts[:-1]), counts))
        spread = dq[:, None] * w["importance"]
        du, dg = spread * g * (1 - u**2), spread * u * g * (1 - g)
        dh = (a[:, None] * to_bag + du @ w["attend"].T + dg @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ dh,
            "encode_bias": dh.sum(0),
            "attend": h.T @ du,
            "gate": h.T @ dg,
            "importance": (u * g).T @ dq,
            "classify": z.T @ error,
            "bias": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> AttentionModel:
        """Learn from bags of passage features by Adam over random batches of bags."""
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 1e-3
        bags = [(b - self.mean) / self.scale for b in bags]
        draw, first, second = np.random.default_rng(seed), {}, {}
        for step in range(1, _STEPS + 1):
            pick = draw.integers(0, len(bags), min(_BAGS, len(bags)))
            chosen = [bags[i] for i in pick]
            starts = np.concatenate([[0], np.cumsum([len(b) for b in chosen])])
            rate = _RATE * (1 - step / (_STEPS + 1))
            for name, slope in self._gradients(np.concatenate(chosen), starts, labels[pick]).items():
                slope = slope + _DECAY * self.weights[name]
                first[name] = 0.9 * first.get(name, 0) + 0.1 * slope
                second[name] = 0.999 * second.get(name, 0) + 0.001 * slope**2
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                self.weights[name] = self.weights[name] - rate * move
        return self


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> AttentionModel | None:
    """A model of ``labels.quality`` learnt from at most ``sample`` labelled documents.

    The sample is the labelled ids that come first by a hash. It is small, so it is sent to
    the documents rather than the other way round. Without labels there is no model.
    """
    prepare(docs.sparkSession)
    marked = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def build():
        free_worker_memory()

        def apply(batch: pd.DataFrame) -> pd.DataFrame:
            x, starts = passages(batch["text"].tolist())
            rows = [x[a:b].tobytes() for a, b in zip(starts, starts[1:], strict=False)]
            return pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "features": rows})

        return apply

    joined = texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    rows = map_rows(joined, build, "doc_id long, quality int, features binary").orderBy("doc_id").collect()
    if not rows:
        return None
    width = passages([""])[0].shape[1]
    bags = [np.frombuffer(r["features"], np.float32).reshape(-1, width).astype(float) for r in rows]
    return AttentionModel(width).fit(bags, np.array([r["quality"] for r in rows], float))


def score_documents(docs: DataFrame, model: AttentionModel | None, *keep: str) -> DataFrame:
    """doc_id, ``keep`` columns and score (0 to 1, higher is better) of every document.

    Null and empty texts are scored like any other; without a model every score is 0.5.
    """
    prepare(docs.sparkSession)
    rows = texts(docs, *[c for c in keep if c != "text"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = model.score(*passages(batch["text"].tolist())) if model and len(batch) else 0.5
            yield batch[["doc_id", *keep]].assign(score=score)

    kinds = dict(rows.dtypes)
    return rows.mapInPandas(run, ", ".join(f"`{c}` {kinds[c]}" for c in ("doc_id", *keep)) + ", score double")


def score_of(text: Column, model: AttentionModel) -> Column:
    """The score of a text column (null counts as empty); only the texts pass through Python."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        free_worker_memory()
        for batch in batches:
            yield pd.Series(model.score(*passages(batch.tolist())) if len(batch) else [], dtype="float64")

    return score(F.coalesce(text.cast("string"), F.lit("")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; a quarter of them, by a hash of the id, teaches the model nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
