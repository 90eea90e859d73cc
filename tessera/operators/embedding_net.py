"""A small review classifier trained on Spark, and its per-token explanations.

The network: a 1,000 x 64 token embedding with padding (id 0) masked, mean
pooling over the unmasked positions, a 16-unit ReLU layer and a softmax over
the classes.  Its arithmetic is a few NumPy matrix products per batch.

Training is synchronous: the documents are dealt to a fixed number of mini-batches by a
hash of their id.  In each step every partition adds up the gradient of its share of one
batch under the current weights, Spark sums these, and one Adam step follows.  A larger
corpus has larger batches, not other steps, so the method is the same at every size and
the weights depend on the data and the settings only, not on how the input is
partitioned.  One summed gradient (about 66k numbers) a step reaches the driver.
Evaluation, class probabilities and integrated-gradient
attributions run per partition through ``mapInPandas`` with broadcast weights.
"""

from __future__ import annotations

import json
import sys
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path

# The per-partition functions below are shipped to executors by value, so
# workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class NetConfig:
    vocab: int = 1000
    dim: int = 64
    hidden: int = 16
    classes: int = 3
    steps: int = 8  # mini-batches an epoch
    learning_rate: float = 0.03
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7
    seed: int = 42

    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "E": (self.vocab, self.dim), "W1": (self.dim, self.hidden), "b1": (self.hidden,),
            "W2": (self.hidden, self.classes), "b2": (self.classes,),
        }

    def size(self) -> int:
        return int(sum(np.prod(s) for s in self.shapes().values()))


def init_params(cfg: NetConfig) -> np.ndarray:
    """Uniform(-0.05, 0.05) embeddings, Glorot-uniform dense kernels, zero biases."""
    rng = np.random.default_rng(cfg.seed)
    parts = []
    for name, shape in cfg.shapes().items():
        if name == "E":
            parts.append(rng.uniform(-0.05, 0.05, shape))
        elif name.startswith("W"):
            lim = np.sqrt(6.0 / (shape[0] + shape[1]))
            parts.append(rng.uniform(-lim, lim, shape))
        else:
            parts.append(np.zeros(shape))
    return np.concatenate([p.ravel() for p in parts])


def unpack(flat: np.ndarray, cfg: NetConfig) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for name, shape in cfg.shapes().items():
        n = int(np.prod(shape))
        out[name] = flat[i:i + n].reshape(shape)
        i += n
    return out


def _pool(ids: np.ndarray, E: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = (ids != 0).astype(np.float64)
    cnt = np.maximum(mask.sum(axis=1, keepdims=True), 1.0)
    h = (E[ids] * mask[:, :, None]).sum(axis=1) / cnt
    return h, mask, cnt


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


DOCS_AT_ONCE = 256  # a document's embeddings take 25 KB, those along its gradient path as much again


def _pieces(ids: np.ndarray) -> list[slice]:
    """The documents in slices that bound the memory of a batch, however many rows it has."""
    return [slice(lo, lo + DOCS_AT_ONCE) for lo in range(0, len(ids), DOCS_AT_ONCE)]


def forward(ids: np.ndarray, p: dict[str, np.ndarray]) -> np.ndarray:
    prob = np.empty((len(ids), len(p["b2"])))
    for part in _pieces(ids):
        h, _, _ = _pool(ids[part], p["E"])
        a = np.maximum(h @ p["W1"] + p["b1"], 0.0)
        prob[part] = _softmax(a @ p["W2"] + p["b2"])
    return prob


def path_attributions(ids: np.ndarray, y: np.ndarray, p: dict[str, np.ndarray], alphas: np.ndarray) -> np.ndarray:
    """Attribution of each document's probability of class ``y`` to each position, along the points ``alphas`` of the path."""
    out = np.empty(ids.shape)
    for part in _pieces(ids):
        h, mask, cnt = _pool(ids[part], p["E"])
        hs = alphas[None, :, None] * h[:, None, :]
        pre = hs @ p["W1"] + p["b1"]
        a = np.maximum(pre, 0.0)
        z = a @ p["W2"] + p["b2"]
        z = z - z.max(axis=2, keepdims=True)
        pr = np.exp(z)
        pr /= pr.sum(axis=2, keepdims=True)
        b = np.arange(len(h))
        pc = pr[b, :, y[part]]
        dz = -pr * pc[:, :, None]
        dz[b, :, y[part]] += pc
        dh = ((dz @ p["W2"].T) * (pre > 0)) @ p["W1"].T
        avg = ((dh[:, :-1, :] + dh[:, 1:, :]) / 2.0).mean(axis=1)
        out[part] = (p["E"][ids[part]] * (avg / cnt)[:, None, :]).sum(axis=2) * mask
    return out


def loss_and_grad(ids: np.ndarray, y: np.ndarray, flat: np.ndarray, cfg: NetConfig) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of a batch and its gradient as a flat vector."""
    p = unpack(flat, cfg)
    h, mask, cnt = _pool(ids, p["E"])
    pre = h @ p["W1"] + p["b1"]
    a = np.maximum(pre, 0.0)
    prob = _softmax(a @ p["W2"] + p["b2"])
    b = len(y)
    loss = float(-np.log(np.clip(prob[np.arange(b), y], 1e-15, None)).mean())
    dz = prob.copy()
    dz[np.arange(b), y] -= 1.0
    dz /= b
    g = {"W2": a.T @ dz, "b2": dz.sum(axis=0)}
    dpre = (dz @ p["W2"].T) * (pre > 0)
    g["W1"] = h.T @ dpre
    g["b1"] = dpre.sum(axis=0)
    dh = dpre @ p["W1"].T / cnt
    in_doc = np.bincount((np.arange(b)[:, None] * cfg.vocab + ids).ravel(), mask.ravel(), b * cfg.vocab)
    g["E"] = in_doc.reshape(b, cfg.vocab).T @ dh
    return loss, np.concatenate([g[k].ravel() for k in cfg.shapes()])


def _gradient_sums(weights: np.ndarray, cfg: NetConfig, rows: int = 1024):
    """Per partition: the gradient, the loss and 1, each summed over its documents."""

    def run(batches):
        total = np.zeros(cfg.size() + 2)
        for pdf in batches:
            ids, y = _ids(pdf), pdf["label"].to_numpy(np.int64)
            for lo in range(0, len(y), rows):
                loss, g = loss_and_grad(ids[lo:lo + rows], y[lo:lo + rows], weights, cfg)
                n = len(y[lo:lo + rows])
                total += n * np.concatenate([g, [loss, 1.0]])
        yield pd.DataFrame({"sums": [total]})

    return run


def _ids(pdf: pd.DataFrame, col: str = "token_ids") -> np.ndarray:
    return np.stack([np.asarray(x, dtype=np.int64) for x in pdf[col]]) if len(pdf) else np.zeros((0, 1), np.int64)


DOCS_PER_FILE = 100_000


def _in_batches(fit: DataFrame, cfg: NetConfig) -> DataFrame:
    """``fit`` written by mini-batch, so that a step reads only the files of its own."""
    draw = F.xxhash64(F.lit(cfg.seed), "review_id")
    files = 1 + fit.count() // (cfg.steps * DOCS_PER_FILE)
    dealt = fit.select("review_id", "label", "token_ids", F.pmod(draw, F.lit(cfg.steps)).cast("int").alias("batch"))
    folder = scratch_path(fit.sparkSession, "training-batches")
    dealt.repartition("batch", F.pmod(F.hash("review_id"), F.lit(files))).write.partitionBy("batch").parquet(folder)
    return fit.sparkSession.read.schema(dealt.schema).parquet(folder)


def train(
    spark: SparkSession, fit: DataFrame, val: DataFrame, epochs: int = 5, cfg: NetConfig | None = None
) -> tuple[np.ndarray, list[tuple[int, float, float, float]]]:
    """Train on ``fit`` (review_id, label, token_ids); evaluate on ``val`` each epoch.

    Returns the flat weights and one (epoch, train_loss, val_loss,
    val_accuracy) tuple per epoch.
    """
    cfg = cfg or NetConfig()
    weights = init_params(cfg)
    m, v = np.zeros_like(weights), np.zeros_like(weights)
    data = _in_batches(fit, cfg)
    filled = {r["batch"] for r in data.select("batch").distinct().collect()}
    if not filled:
        raise ValueError("no training documents")
    history, t = [], 0
    for epoch in range(1, epochs + 1):
        loss_sum = n_docs = 0.0
        for batch in np.random.default_rng([cfg.seed, epoch]).permutation(cfg.steps):
            if batch not in filled:
                continue
            parts = data.where(F.col("batch") == int(batch)).mapInPandas(_gradient_sums(weights, cfg), "sums array<double>")
            total = parts.select(Summarizer.sum(array_to_vector("sums")).alias("total")).first()["total"].toArray()
            loss, n = total[-2:]
            t, loss_sum, n_docs, g = t + 1, loss_sum + loss, n_docs + n, total[:-2] / n
            m = cfg.beta1 * m + (1 - cfg.beta1) * g
            v = cfg.beta2 * v + (1 - cfg.beta2) * g * g
            rate = cfg.learning_rate * np.sqrt(1 - cfg.beta2 ** t) / (1 - cfg.beta1 ** t)
            weights = weights - rate * m / (np.sqrt(v) + cfg.eps)
        history.append((epoch, float(loss_sum / n_docs), *evaluate(spark, val, weights, cfg)))
    return weights, history


def evaluate(spark: SparkSession, docs: DataFrame, weights: np.ndarray, cfg: NetConfig) -> tuple[float | None, float | None]:
    """Mean cross-entropy and accuracy of ``docs`` under ``weights``."""
    probs = predict(spark, docs, weights, cfg)
    y = F.col("label").cast("int")
    p_true = F.get(F.col("probs"), y)
    row = probs.agg(
        F.avg(-F.log(F.greatest(p_true, F.lit(1e-15)))).alias("loss"),
        F.avg((F.col("predicted") == y).cast("double")).alias("acc"),
    ).first()
    return row["loss"], row["acc"]


def predict(spark: SparkSession, docs: DataFrame, weights: np.ndarray, cfg: NetConfig | None = None) -> DataFrame:
    """(review_id, label, probs, predicted) with the largest-probability class, lower index on ties."""
    cfg = cfg or NetConfig()
    bw = spark.sparkContext.broadcast(weights)

    def run(batches):
        p = unpack(bw.value, cfg)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            prob = forward(_ids(pdf), p)
            yield pd.DataFrame({
                "review_id": pdf["review_id"].to_numpy(),
                "label": pdf["label"].to_numpy(),
                "probs": list(prob),
                "predicted": prob.argmax(axis=1).astype(np.int32),
            })

    return docs.select("review_id", "label", "token_ids").mapInPandas(
        run, "review_id long, label long, probs array<double>, predicted int"
    )


def integrated_gradients(
    spark: SparkSession, docs: DataFrame, weights: np.ndarray, steps: int = 50, cfg: NetConfig | None = None
) -> DataFrame:
    """Attribution of each document's true-class probability to each non-padding position.

    The path runs from a zero embedding baseline to the document's embeddings
    in ``steps`` equal steps; gradients at the ``steps + 1`` points are
    averaged by the trapezoid rule, multiplied by the embeddings and summed
    over the embedding dimensions.  Mean pooling is linear, so the pooled
    vector along the path is alpha times the document's pooled vector and
    every step of every document is one batched matrix product.
    """
    cfg = cfg or NetConfig()
    bw = spark.sparkContext.broadcast(weights)
    alphas = np.linspace(0.0, 1.0, steps + 1)

    def run(batches):
        p = unpack(bw.value, cfg)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            ids = _ids(pdf)
            y = pdf["label"].to_numpy(np.int64)
            attr = path_attributions(ids, y, p, alphas)
            rows_doc, rows_pos = np.nonzero(ids != 0)
            yield pd.DataFrame({
                "review_id": pdf["review_id"].to_numpy()[rows_doc],
                "position": rows_pos.astype(np.int32),
                "token_id": ids[rows_doc, rows_pos].astype(np.int32),
                "attribution": attr[rows_doc, rows_pos],
            })

    return docs.select("review_id", "label", "token_ids").mapInPandas(
        run, "review_id long, position int, token_id int, attribution double"
    )


@dataclass
class ReviewModel:
    """A trained network with the vocabulary its token ids stand for."""

    weights: np.ndarray
    words: list[str]
    cfg: NetConfig

    def save(self, spark: SparkSession, folder: str) -> None:
        row = (json.dumps(asdict(self.cfg)), self.words, self.weights.tolist())
        spark.createDataFrame([row], "settings string, words array<string>, weights array<double>").coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ReviewModel:
        row = spark.read.parquet(folder).first()
        return cls(np.asarray(row["weights"]), row["words"], NetConfig(**json.loads(row["settings"])))


def embedding_table(spark: SparkSession, weights: np.ndarray, cfg: NetConfig | None = None) -> DataFrame:
    """(token_id, embedding): one row per vocabulary entry, bounded by the vocabulary size."""
    cfg = cfg or NetConfig()
    E = unpack(weights, cfg)["E"]
    return spark.createDataFrame([(i, E[i].tolist()) for i in range(E.shape[0])], "token_id int, embedding array<double>")
