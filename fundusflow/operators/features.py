"""Inputs and scores of the linear image heads, computed in one Python pass per image.

decode -> RGB -> optional seeded affine -> antialiased resize -> normalised channel-first vector.
Random parameters arrive as Spark columns (seeded hashes), so a recomputed partition gives the
same features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundusflow.operators import image_pass
from fundusflow.operators import pixels as px
from fundusflow.operators.heads import dense_logits
from fundusflow.operators.images import affine_parameters, resize_to


def image_features(images: DataFrame, keep: list[str], size: int = 16, augment_key: str | None = None,
                   seed: int = 42, epoch: int = 0, p: float = 0.5) -> DataFrame:
    """keep columns + x (3*size*size doubles, index c*size*size + y*size + x)."""
    steps = [px.to_rgb, resize_to(size, size), px.to_tensor]
    if augment_key is not None:
        images = images.select("*", *affine_parameters(F.col(augment_key), seed, epoch, p))
        steps.insert(1, image_pass.TURN)
    return image_pass.scores(images, steps, lambda: lambda tensors: tensors, keep, "x")


def score_images(images: DataFrame, keep: list[str], weight: np.ndarray, bias: np.ndarray, size: int = 16) -> DataFrame:
    """keep columns + logits of a linear head over the image features, fused in one pass."""
    params = images.sparkSession.sparkContext.broadcast((weight, bias))

    def load_head():
        return lambda tensors: dense_logits(tensors.reshape(len(tensors), -1).astype(np.float64), *params.value)

    return image_pass.scores(images, [px.to_rgb, resize_to(size, size), px.to_tensor], load_head, keep, "logits")
