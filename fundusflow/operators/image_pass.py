"""One Python pass over images: decode each file, run all steps on it, and return tensors or a model's numbers.

Nothing between the file's bytes and the result leaves the task, so that no pixels are copied between stages.
Models see several images at once, as many as a bound on their bytes allows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundusflow.operators import pixels as px
from fundusflow.operators.arrow_rows import list_column
from fundusflow.operators.png import decode_png

PIXELS = ("height", "width", "channels", "data")
#: Bytes of prepared images that are held at a time, unless one image is larger.
BATCH_BYTES = 16 << 20

MOST_TASKS = 20_000

#: Takes images (n, ...) and returns as many rows of numbers.
Model = Callable[[np.ndarray], np.ndarray]
_models: dict[str, Model] = {}


class FromRow(NamedTuple):
    """A step that also takes values of the image's row, such as the angle to turn it by."""

    step: Callable
    columns: Sequence[str]


def maybe_turned(image: np.ndarray, applied: bool, angle: float | None, shear: float | None) -> np.ndarray:
    return px.affine(image, angle, shear) if applied else image


#: Turns images by the columns of ``images.affine_parameters``.
TURN = FromRow(maybe_turned, ("applied", "angle", "shear"))


def spread(files: DataFrame, count: int, per_task: int = 64) -> DataFrame:
    """``count`` compressed files in tasks of about ``per_task``, for steps or models that take long."""
    return files.repartition(min(-(-count // per_task), MOST_TASKS) or 1, "path")


def _source(images: DataFrame) -> list[str]:
    return ["content"] if "content" in images.columns else list(PIXELS)


def _images(batch: pa.RecordBatch, source: list[str]) -> Iterator[np.ndarray | None]:
    for values in zip(*(batch.column(name) for name in source)):
        found = [value.as_py() for value in values]
        if source == ["content"]:
            found = decode_png(found[0])
        yield found and px.as_array(*found)


def _prepared(
    batches: Iterable[pa.RecordBatch], source: list[str], steps: Sequence[Callable | FromRow], keep: list[str]
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Kept columns and prepared images of equal shape, up to ``BATCH_BYTES`` at a time."""
    rows, held = [], []
    for batch in batches:
        kept = batch.select(keep)
        for at, image in enumerate(_images(batch, source)):
            if image is None:
                continue
            for step in steps:
                if isinstance(step, FromRow):
                    image = step.step(image, *(batch.column(name)[at].as_py() for name in step.columns))
                else:
                    image = step(image)
            if held and (image.shape != held[0].shape or (len(held) + 1) * image.nbytes > BATCH_BYTES):
                yield pa.concat_batches(rows), held
                rows, held = [], []
            rows.append(kept.slice(at, 1))
            held.append(image)
    if held:
        yield pa.concat_batches(rows), held


def _mapped(
    images: DataFrame, steps: Sequence[Callable | FromRow], keep: Sequence[str], added: str,
    finish: Callable[[list[np.ndarray]], list[pa.Array]],
) -> DataFrame:
    source, keep = _source(images), list(keep)
    read = [name for step in steps if isinstance(step, FromRow) for name in step.columns]
    names = keep + [field.split()[0] for field in added.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, held in _prepared(batches, source, steps, keep):
            yield pa.RecordBatch.from_arrays([*rows.columns, *finish(held)], names)

    types = [f"`{name}` {images.schema[name].dataType.simpleString()}" for name in keep]
    return images.select(*dict.fromkeys([*keep, *read, *source])).mapInArrow(run, ", ".join([*types, added]))


def tensors(images: DataFrame, steps: Sequence[Callable | FromRow], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns with the ``shape`` and ``tensor`` that the steps make of each image.

    A row holds a file (``content``) or pixels (height, width, channels, data). Steps take and return numpy arrays: images
    (height, width, channels) of bytes or, from ``pixels.to_tensor`` on, channel-first floats. Images that
    no step turns into a tensor are returned as bytes / 255. Files that don't decode are left out.
    """

    def finish(held: list[np.ndarray]) -> list[pa.Array]:
        if held[0].dtype == np.uint8:
            held = [image.transpose(2, 0, 1) / np.float32(255) for image in held]
        return [pa.array([list(image.shape) for image in held], pa.list_(pa.int32())), list_column(held, np.float32)]

    return _mapped(images, steps, keep, "shape array<int>, tensor array<float>", finish)


def scores(
    images: DataFrame, steps: Sequence[Callable | FromRow], load_model: Callable[[], Model], keep: Sequence[str],
    name: str = "scores",
) -> DataFrame:
    """``keep`` columns with the numbers that a model gives each prepared image.

    ``load_model`` is called once in each Python worker and returns the model. That takes an array of images, all of one
    shape, and returns one row of numbers for each. How images are grouped depends on their bytes alone.
    """
    key = uuid.uuid4().hex

    def finish(held: list[np.ndarray]) -> list[pa.Array]:
        if key not in _models:
            _models.clear()
            _models[key] = load_model()
        found = np.asarray(_models[key](np.stack(held)), dtype=np.float64)
        if found.shape[0] != len(held):
            raise ValueError(f"the model returned {found.shape[0]} rows for {len(held)} images")
        return [list_column(found.reshape(len(held), -1), np.float64)]

    return _mapped(images, steps, keep, f"{name} array<double>", finish)
