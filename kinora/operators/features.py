"""Feature engineering and anomaly scoring with Spark ML plus Arrow batches.

Payload text becomes hashed TF-IDF through Spark ML (``Tokenizer``,
``HashingTF``, ``IDF``). The autoencoder is trained data-parallel: every
round, each partition runs a few local Adam epochs from the current weights in
``mapInPandas`` and returns its weights with its row count; the driver keeps
only the averaged parameters (a few hundred floats).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from kinora.operators.common import attach_scalars


def tokenize(df: DataFrame, text_col: str = "param", out_col: str = "tokens") -> DataFrame:
    """Null as '', lower-cased, split at every single white-space character (trailing empties dropped)."""
    tok = Tokenizer(inputCol="_text", outputCol=out_col)
    return tok.transform(df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))).drop("_text")


def tfidf_pipeline(n_features: int = 20, text_col: str = "param") -> Pipeline:
    return Pipeline(stages=[
        Tokenizer(inputCol="_text", outputCol="_tokens"),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=n_features),
        IDF(inputCol="_tf", outputCol="_tfidf"),
    ])


def fit_tfidf(df: DataFrame, n_features: int = 20, text_col: str = "param") -> PipelineModel:
    return tfidf_pipeline(n_features, text_col).fit(df.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))))


def apply_tfidf(model: PipelineModel, df: DataFrame, text_col: str = "param", out_col: str = "features") -> DataFrame:
    out = model.transform(df.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))))
    return out.withColumn(out_col, vector_to_array("_tfidf", "float64")).drop("_text", "_tokens", "_tf", "_tfidf")


def min_max_scale(df: DataFrame, col: str, n: int, out_col: str = "scaled") -> tuple[DataFrame, DataFrame]:
    """Scale each position of an array column to ``(x - min) / (max - min)``, 0 when max = min.

    Returns the scaled DataFrame and the one-row table of bounds (kept with the model).
    """
    bounds = df.agg(*[F.min(F.col(col)[i]).alias(f"mn{i}") for i in range(n)],
                    *[F.max(F.col(col)[i]).alias(f"mx{i}") for i in range(n)])
    j = attach_scalars(df, bounds)
    scaled = F.array(*[
        F.when(F.col(f"mx{i}") > F.col(f"mn{i}"), (F.col(col)[i] - F.col(f"mn{i}")) / (F.col(f"mx{i}") - F.col(f"mn{i}")))
        .otherwise(F.lit(0.0)) for i in range(n)])
    return j.withColumn(out_col, scaled).drop(*[f"mn{i}" for i in range(n)], *[f"mx{i}" for i in range(n)]), bounds


# ---------------------------------------------------------------- autoencoder

def init_autoencoder(n_in: int = 20, hidden: int = 8, seed: int = 42) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    lim1, lim2 = np.sqrt(6.0 / (n_in + hidden)), np.sqrt(6.0 / (hidden + n_in))
    return {"w1": rng.uniform(-lim1, lim1, (n_in, hidden)), "b1": np.zeros(hidden),
            "w2": rng.uniform(-lim2, lim2, (hidden, n_in)), "b2": np.zeros(n_in)}


def _forward(p, x):
    h_pre = x @ p["w1"] + p["b1"]
    h = np.maximum(h_pre, 0.0)
    y = 1.0 / (1.0 + np.exp(-(h @ p["w2"] + p["b2"])))
    return h_pre, h, y


def reconstruction_errors(p: dict, x: np.ndarray) -> np.ndarray:
    return ((_forward(p, x)[2] - x) ** 2).mean(axis=1)


def _local_adam(p: dict, x: np.ndarray, epochs: int, lr: float, batch: int, seed: int) -> dict:
    """Adam on mean squared error over one partition's rows."""
    p = {k: v.copy() for k, v in p.items()}
    m = {k: np.zeros_like(v) for k, v in p.items()}
    v2 = {k: np.zeros_like(v) for k, v in p.items()}
    b1, b2, eps, t = 0.9, 0.999, 1e-8, 0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for s in range(0, len(x), batch):
            xb = x[order[s:s + batch]]
            h_pre, h, y = _forward(p, xb)
            dy = 2.0 * (y - xb) / xb.size
            dz2 = dy * y * (1 - y)
            dh = dz2 @ p["w2"].T
            dz1 = dh * (h_pre > 0)
            grads = {"w2": h.T @ dz2, "b2": dz2.sum(0), "w1": xb.T @ dz1, "b1": dz1.sum(0)}
            t += 1
            for k, g in grads.items():
                m[k] = b1 * m[k] + (1 - b1) * g
                v2[k] = b2 * v2[k] + (1 - b2) * g * g
                p[k] -= lr * (m[k] / (1 - b1 ** t)) / (np.sqrt(v2[k] / (1 - b2 ** t)) + eps)
    return p


def _flat(p: dict) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in ("w1", "b1", "w2", "b2")])


def _unflat(v: np.ndarray, n_in: int, hidden: int) -> dict:
    sizes = [("w1", (n_in, hidden)), ("b1", (hidden,)), ("w2", (hidden, n_in)), ("b2", (n_in,))]
    out, i = {}, 0
    for k, shp in sizes:
        n = int(np.prod(shp))
        out[k] = v[i:i + n].reshape(shp)
        i += n
    return out


def fit_autoencoder(df: DataFrame, col: str = "scaled", n_in: int = 20, hidden: int = 8, rounds: int = 8,
                    local_epochs: int = 25, lr: float = 0.001, batch: int = 64, seed: int = 42) -> dict:
    """Train 20 -> 8 (ReLU) -> 20 (sigmoid) on MSE with Adam, data-parallel with weight averaging."""
    p = init_autoencoder(n_in, hidden, seed)
    data = df.select(F.col(col).alias("x"))
    for r in range(rounds):
        flat = _flat(p)

        def train_part(batches, flat=flat, r=r):
            xs = [np.stack(b["x"].to_numpy()) for b in batches if len(b)]
            if not xs:
                return
            x = np.concatenate(xs).astype(np.float64)
            q = _local_adam(_unflat(flat, n_in, hidden), x, local_epochs, lr, batch, seed + r)
            yield pd.DataFrame({"n": [len(x)], "w": [_flat(q).tolist()]})

        # One row per partition: the collected result is bounded by the partition count.
        parts = data.mapInPandas(train_part, "n long, w array<double>").collect()
        total = sum(r["n"] for r in parts)
        avg = sum(np.array(r["w"]) * r["n"] for r in parts) / total
        p = _unflat(avg, n_in, hidden)
    return p


def score_reconstruction(df: DataFrame, params: dict, col: str = "scaled", out_col: str = "error") -> DataFrame:
    """Per-row mean squared reconstruction error, computed per Arrow batch with broadcast weights."""
    flat = _flat(params)
    n_in, hidden = params["w1"].shape
    bc = df.sparkSession.sparkContext.broadcast(flat)
    schema = StructType(list(df.schema.fields) + [StructField(out_col, DoubleType())])

    def score(batches):
        p = _unflat(bc.value, n_in, hidden)
        for b in batches:
            x = np.stack(b[col].to_numpy()).astype(np.float64) if len(b) else np.zeros((0, n_in))
            b[out_col] = reconstruction_errors(p, x) if len(b) else []
            yield b

    return df.mapInPandas(score, schema)


def params_table(spark, params: dict) -> DataFrame:
    """Network weights as a (name, idx, value) table for saving."""
    rows = [(k, i, float(v)) for k in ("w1", "b1", "w2", "b2") for i, v in enumerate(params[k].ravel())]
    return spark.createDataFrame(rows, "name string, idx int, value double")


def one_hot_by_frequency(df: DataFrame, col: str, key: str = "user_id") -> DataFrame:
    """Index values by falling frequency (ties by text ascending) and one-hot encode, dropping none."""
    from kinora.operators.common import global_index

    counts = df.groupBy(F.col(col).cast("string").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    idx = global_index(counts, [F.col("_c").desc(), F.col("_v").asc()], "_i")
    size = counts.agg(F.count(F.lit(1)).alias("_d"))
    j = attach_scalars(df.withColumn("_v", F.col(col).cast("string")).join(idx, "_v"), size)
    vec = F.transform(F.sequence(F.lit(0), F.col("_d") - 1), lambda i: F.when(i == F.col("_i"), 1.0).otherwise(0.0))
    return j.select(key, F.col("_i").cast("int").alias("seg_index"), vec.alias("seg_vector"))
