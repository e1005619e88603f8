"""Resampling of greyscale images stored as struct<height, width, pixels>."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.arrow import from_matrix, to_matrix
from viewmill.functions.columns import ColumnOrName, as_column, is_true

_IMAGES_PER_SLICE = 128


def is_valid_image(image: ColumnOrName) -> Column:
    """Return true if the image has positive dimensions and exactly one non-null value per pixel."""
    height, width, pixels = (
        as_column(image)[name] for name in ("height", "width", "pixels")
    )
    return is_true(
        (height > 0)
        & (width > 0)
        & (F.size(pixels) == height.cast("bigint") * width)
        & F.forall(pixels, lambda pixel: pixel.isNotNull())
    )


def preprocess_image(
    image: ColumnOrName,
    size: int,
    *,
    mirrored: Column | bool = False,
    degrees: Column | float = 0.0,
    shift_x: Column | float = 0.0,
    shift_y: Column | float = 0.0,
) -> Column:
    """Resize the image to `size` by `size` and return its pixels in row-major order, normalised to [-1, 1].

    Optionally applies a horizontal flip, a clockwise rotation about the centre and a translation by a fraction of the
    image size, in that order. Out-of-bounds pixels are filled with black. All transforms are applied in a single
    bilinear resampling pass to avoid accumulating blur.
    """

    @F.arrow_udf("array<double>")
    def resample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return _resample_batches(batches, size)

    return resample(
        image,
        F.array(
            *[
                F.lit(value).cast("double")
                for value in (mirrored, degrees, shift_x, shift_y)
            ]
        ),
    )


def extract_texture_features(
    pixels: ColumnOrName, size: int, max_frequency: int = 5
) -> Column:
    """Return the 2D FFT magnitudes up to `max_frequency` cycles per axis for a square image from `preprocess_image`.

    The features capture the orientation and width of stripes and are approximately translation-invariant.
    """

    @F.arrow_udf("array<double>")
    def compute_magnitudes(images: pa.Array) -> pa.Array:
        spectrum = np.fft.rfft2(
            to_matrix(images, size * size).reshape(-1, size, size), norm="forward"
        )
        magnitudes = np.abs(
            spectrum[
                :, np.arange(-max_frequency, max_frequency + 1), : max_frequency + 1
            ]
        )
        return from_matrix(
            magnitudes.reshape(
                len(images), (2 * max_frequency + 1) * (max_frequency + 1)
            )
        )

    return compute_magnitudes(pixels)


def _resample_batches(
    batches: Iterable[tuple[pa.Array, pa.Array]], size: int
) -> Iterator[pa.Array]:
    """Yield resampled images in slices, since the output for a full batch can be many times larger than the input."""
    for images, transforms in batches:
        for start in range(0, len(images), _IMAGES_PER_SLICE):
            rows = slice(start, start + _IMAGES_PER_SLICE)
            pixels = _sample_bilinear(
                images[rows],
                *_compute_source_coordinates(
                    size, *to_matrix(transforms[rows], 4).T[:, :, None]
                ),
            )
            yield from_matrix(((pixels / 255 - 0.5) / 0.5).round(9))


def _compute_source_coordinates(
    size: int,
    mirrored: np.ndarray,
    degrees: np.ndarray,
    shift_x: np.ndarray,
    shift_y: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Map each output pixel centre to normalised (y, x) source coordinates, where the source image spans [0, 1]."""
    grid_y, grid_x = (np.indices((size, size)).reshape(2, -1) + 0.5) / size - 0.5
    y = grid_y - shift_y
    x = grid_x - shift_x
    sine = np.sin(np.radians(degrees))
    cosine = np.cos(np.radians(degrees))
    return (
        y * cosine - x * sine + 0.5,
        (x * cosine + y * sine) * (1 - 2 * mirrored) + 0.5,
    )


def _sample_bilinear(
    images: pa.StructArray, y: np.ndarray, x: np.ndarray
) -> np.ndarray:
    height, width = (
        np.asarray(images.field(name), dtype=np.int64)[:, None]
        for name in ("height", "width")
    )
    pixels = np.asarray(pc.list_flatten(images.field("pixels")), dtype=float)
    offsets = np.cumsum(height * width, axis=0) - height * width

    def find_neighbours(
        position: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        coordinate = np.clip(position * size - 0.5, 0, size - 1)
        lower_index = coordinate.astype(np.int64)
        return (
            lower_index,
            np.minimum(lower_index + 1, size - 1),
            coordinate - lower_index,
        )

    def interpolate(
        start: np.ndarray, end: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        return start + (end - start) * weight

    top, bottom, weight_y = find_neighbours(y, height)
    left, right, weight_x = find_neighbours(x, width)
    top_values, bottom_values = (
        interpolate(
            pixels[offsets + row * width + left],
            pixels[offsets + row * width + right],
            weight_x,
        )
        for row in (top, bottom)
    )
    return np.where(
        (np.abs(y - 0.5) <= 0.5) & (np.abs(x - 0.5) <= 0.5),
        interpolate(top_values, bottom_values, weight_y),
        0.0,
    )
