import numpy as np
import pytest

from kinora.operators import towers


def _weights(n_in, seed=0):
    rng = np.random.default_rng(seed)
    sizes = (n_in, *towers.LAYER_SIZES)
    w = {}
    for i in range(3):
        w[f"w{i + 1}"] = rng.normal(size=(sizes[i], sizes[i + 1]))
        w[f"b{i + 1}"] = rng.normal(size=sizes[i + 1])
    for i in (1, 2):
        n = sizes[i]
        w[f"mean{i}"], w[f"var{i}"] = rng.normal(size=n), rng.uniform(0.5, 2, n)
        w[f"gamma{i}"], w[f"beta{i}"] = rng.normal(size=n), rng.normal(size=n)
    return w


def test_tower_matches_numpy_and_is_unit_length(spark):
    # Made-up inputs and weights for the test.
    x = np.random.default_rng(1).normal(size=(6, 5))
    w = _weights(5)
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, x array<double>")
    got = {r.id: np.array(r.vector) for r in towers.embed_entities(df, "id", w).collect()}
    h = x
    for layer in (1, 2):
        h = h @ w[f"w{layer}"] + w[f"b{layer}"]
        h = np.maximum((h - w[f"mean{layer}"]) / np.sqrt(w[f"var{layer}"] + 1e-5) * w[f"gamma{layer}"]
                       + w[f"beta{layer}"], 0)
    out = h @ w["w3"] + w["b3"]
    out /= np.linalg.norm(out, axis=1, keepdims=True)
    for i in range(6):
        assert got[i] == pytest.approx(out[i], abs=1e-5)
        assert np.linalg.norm(got[i]) == pytest.approx(1.0, abs=1e-5)


def test_generate_keeps_request_ids(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "conv_id long, prompt string")

    def factory():
        return lambda ps: [p.upper() for p in ps]

    got = {r.conv_id: r.generated for r in towers.generate_text(df, factory, batch_size=1).collect()}
    assert got == {1: "A B", 2: ""}
