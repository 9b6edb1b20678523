"""Two-tower inference and batch text generation with caller-supplied models.

Embedding lookups are joins; the dense layers run per Arrow batch with
broadcast weights, so every executor holds one copy of the (small) network.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

LAYER_SIZES = (256, 128, 32)
BN_EPS = 1e-5


def lookup_embeddings(entities: DataFrame, id_col: str, tables: dict[str, DataFrame], dims: dict[str, int]) -> DataFrame:
    """Concatenate the embedding of every looked-up column (zeros for unknown keys) into ``x``.

    Each table has columns ``key`` and ``vec``; ``tables`` maps an entity
    column to its table, in concatenation order.
    """
    out = entities
    parts = []
    for i, (col, table) in enumerate(tables.items()):
        name = f"_e{i}"
        out = out.join(table.select(F.col("key").alias(col), F.col("vec").alias(name)), col, "left")
        parts.append(F.coalesce(F.col(name), F.array_repeat(F.lit(0.0).cast("float"), dims[col])))
    return out.select(id_col, F.concat(*parts).alias("x"))


def _tower(x: np.ndarray, w: dict) -> np.ndarray:
    h = x
    for layer in (1, 2):
        h = h @ w[f"w{layer}"] + w[f"b{layer}"]
        h = (h - w[f"mean{layer}"]) / np.sqrt(w[f"var{layer}"] + BN_EPS) * w[f"gamma{layer}"] + w[f"beta{layer}"]
        h = np.maximum(h, 0.0)
    out = h @ w["w3"] + w["b3"]
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norm > 0, norm, 1.0)


def embed_entities(inputs: DataFrame, id_col: str, weights: dict[str, np.ndarray]) -> DataFrame:
    """Apply Linear-BatchNorm-ReLU twice and a final Linear, then L2-normalize, per Arrow batch."""
    bc = inputs.sparkSession.sparkContext.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in weights.items()})
    id_type = inputs.schema[id_col].dataType
    schema = StructType([StructField(id_col, id_type), StructField("vector", ArrayType(FloatType()))])

    def run(batches):
        w = bc.value
        for b in batches:
            if not len(b):
                continue
            x = np.stack(b["x"].to_numpy()).astype(np.float64)
            y = _tower(x, w).astype(np.float32)
            yield pd.DataFrame({id_col: b[id_col].to_numpy(), "vector": list(y)})

    return inputs.mapInPandas(run, schema)


def generate_text(prompts: DataFrame, model_factory: Callable[[], Callable[[list[str]], list[str]]],
                  text_col: str = "prompt", batch_size: int = 4, out_col: str = "generated") -> DataFrame:
    """Batch generation over a prompt table, keeping every other column (request ids).

    ``model_factory`` is called once per Python worker and returns a function
    from a list of prompts to a list of texts; decoding options belong to it.
    """
    from pyspark.ml.functions import predict_batch_udf

    def make_predict():
        model = model_factory()

        def predict(texts: np.ndarray) -> np.ndarray:
            return np.array(model([str(t) for t in texts]), dtype=object)

        return predict

    udf = predict_batch_udf(make_predict, return_type=StringType(), batch_size=batch_size)
    return prompts.withColumn(out_col, udf(F.coalesce(F.col(text_col), F.lit(""))))


def conversation_prompts(conversations: DataFrame) -> DataFrame:
    """One prompt per conversation: its user turns in order, joined by newlines (repeats once)."""
    turns = conversations.distinct().where((F.col("role") == "user") & F.col("text").isNotNull())
    g = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "text"))).alias("_t"))
    return g.select("conv_id", F.array_join(F.col("_t.text"), "\n").alias("prompt"))
