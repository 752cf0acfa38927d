"""Stored networks against plain loops, and models of the caller's own, on small made-up networks and images."""

import numpy as np
import pytest

from fundusflow.operators import image_pass
from fundusflow.operators import pixels as px
from fundusflow.operators.png import encode_png


def plain_convolution(x, weight, bias, stride, padding):
    """One image (channel, row, column), value by value."""
    x = np.pad(x, ((0, 0), (padding, padding), (padding, padding)))
    rows, columns = ((n - k) // stride + 1 for n, k in zip(x.shape[1:], weight.shape[2:]))
    out = np.zeros((len(weight), rows, columns))
    for o in range(len(weight)):
        for r in range(rows):
            for c in range(columns):
                part = x[:, r * stride : r * stride + weight.shape[2], c * stride : c * stride + weight.shape[3]]
                out[o, r, c] = (part * weight[o]).sum() + bias[o]
    return out


def plain_pool(x, size, stride, padding):
    x = np.pad(x, ((0, 0), (padding, padding), (padding, padding)), constant_values=-np.inf)
    rows, columns = ((n - size) // stride + 1 for n in x.shape[1:])
    return np.array([[[part[r * stride : r * stride + size, c * stride : c * stride + size].max() for c in range(columns)]
                      for r in range(rows)] for part in x])


def test_models_may_be_the_callers(spark):
    rng = np.random.default_rng(2)
    images = [rng.integers(0, 256, (4 + i % 3, 5, 3), dtype=np.uint8) for i in range(20)]
    files = [(str(i), bytearray(encode_png(*img.shape, img.tobytes())), i) for i, img in enumerate(images)]
    files.append(("broken", bytearray(b"no image"), 0))
    df = spark.createDataFrame(files, "id string, content binary, shift int")

    def load_model():
        seen = []  # lives as long as the worker's model

        def brightness(tensors):
            seen.append(len(tensors))
            return np.stack([tensors.mean(axis=(1, 2, 3)), np.full(len(tensors), len(seen))], axis=1)

        return brightness

    rolled = image_pass.FromRow(lambda img, shift: np.roll(img, shift, axis=0) + np.uint8(shift), ["shift"])
    found = {r["id"]: r["out"] for r in image_pass.scores(df.coalesce(1), [rolled, px.to_tensor], load_model, ["id"], "out").collect()}
    assert set(found) == {str(i) for i in range(20)}
    for i, img in enumerate(images):
        assert found[str(i)][0] == pytest.approx(px.to_tensor(img + np.uint8(i)).mean(), abs=1e-5)
    assert max(calls for _, calls in found.values()) == 20  # neighbours differ in shape; one model saw them all
    with pytest.raises(Exception, match="returned 9 rows"):
        image_pass.scores(df, [px.to_rgb], lambda: lambda x: np.zeros((9, 5)), ["id"]).collect()
