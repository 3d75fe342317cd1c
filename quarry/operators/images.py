"""Per-image descriptors of fixed-size grey images stored as pixel arrays.

Images are rows with a flat row-major ``array<int>`` of ``height * width``
values. Every descriptor is computed by a vectorised kernel over an Arrow
batch of images (a scalar pandas UDF): the batch becomes one NumPy array of
shape ``(n, height, width)`` and each statistic is a handful of array
operations for the whole batch. There is no shuffle; the work is spread
over the scan's partitions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

SIDE = 28
WHITE = 255.0

# Sobel kernel for the horizontal gradient (the vertical one is its transpose).
SOBEL_X = np.array([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]], dtype=float)

# Each pixel against its eight neighbours.
CORNER = np.array([[-1, -1, -1], [-1, 8, -1], [-1, -1, -1]], dtype=float)
CORNER_SHARE = 95
RADIAL_DEGREE = 3
# Images whose descriptors are computed at once; several arrays of this many images are held in memory.
IMAGES_AT_ONCE = 256

BASIC_COLUMNS = ["edge_strength", "m1", "m2", "m3", "m4"]
HU_COLUMNS = [f"hu{i}" for i in range(1, 8)]
BASIC_SCHEMA = StructType([StructField(c, DoubleType()) for c in BASIC_COLUMNS])
RADIAL_COLUMNS = [f"radial{i}" for i in range(1, (RADIAL_DEGREE + 1) * (RADIAL_DEGREE + 2) // 2 + 1)]
DESCRIPTOR_COLUMNS = [*BASIC_COLUMNS, *HU_COLUMNS, "corner_density", "fourier_mean", "fourier_sd", *RADIAL_COLUMNS]
DESCRIPTOR_SCHEMA = StructType([StructField(c, DoubleType()) for c in DESCRIPTOR_COLUMNS])
HU_SCHEMA = StructType([StructField(c, DoubleType()) for c in HU_COLUMNS])


def image_stack(pixels: pd.Series, height: int = SIDE, width: int = SIDE) -> np.ndarray:
    """A batch of flat pixel arrays as a float array of shape (n, height, width)."""
    if len(pixels) == 0:
        return np.zeros((0, height, width))
    flat = np.stack([np.asarray(p, dtype=float) for p in pixels])
    return flat.reshape(len(pixels), height, width)


def wrapped_filter(images: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """3x3 correlation of each image with ``kernel``; borders wrap around."""
    out = np.zeros_like(images)
    for di in (-1, 0, 1):
        for dj in (-1, 0, 1):
            w = kernel[di + 1, dj + 1]
            if w:
                out += w * np.roll(images, shift=(-di, -dj), axis=(1, 2))
    return out


def basic_features(images: np.ndarray) -> pd.DataFrame:
    """Mean Sobel gradient magnitude of the pixels scaled to 0-1, and raw moments mean(p^k), k = 1..4."""
    gx = wrapped_filter(images / WHITE, SOBEL_X)
    gy = wrapped_filter(images / WHITE, SOBEL_X.T)
    shape = len(images), images.shape[1] * images.shape[2]
    flat = images.reshape(shape)
    return pd.DataFrame({
        "edge_strength": np.sqrt(gx ** 2 + gy ** 2).reshape(shape).mean(axis=1),
        "m1": flat.mean(axis=1), "m2": (flat ** 2).mean(axis=1),
        "m3": (flat ** 3).mean(axis=1), "m4": (flat ** 4).mean(axis=1)})


def hu_invariants(images: np.ndarray) -> pd.DataFrame:
    """The seven Hu invariants, with intensities as weights and 0-based (row, column).

    Rows with total intensity 0 give nulls.
    """
    n, h, w = images.shape
    rows = np.arange(h, dtype=float)[None, :, None]
    cols = np.arange(w, dtype=float)[None, None, :]
    m00 = images.sum(axis=(1, 2))
    safe = np.where(m00 > 0, m00, 1.0)
    rbar = (images * rows).sum(axis=(1, 2)) / safe
    cbar = (images * cols).sum(axis=(1, 2)) / safe
    dr = rows - rbar[:, None, None]
    dc = cols - cbar[:, None, None]

    def eta(p: int, q: int) -> np.ndarray:
        mu = (dr ** p * dc ** q * images).sum(axis=(1, 2))
        return mu / safe ** ((p + q) / 2 + 1)

    n20, n02, n11 = eta(2, 0), eta(0, 2), eta(1, 1)
    n30, n03, n21, n12 = eta(3, 0), eta(0, 3), eta(2, 1), eta(1, 2)
    a, b = n30 + n12, n21 + n03
    hu = np.column_stack([
        n20 + n02,
        (n20 - n02) ** 2 + 4 * n11 ** 2,
        (n30 - 3 * n12) ** 2 + (3 * n21 - n03) ** 2,
        a ** 2 + b ** 2,
        (n30 - 3 * n12) * a * (a ** 2 - 3 * b ** 2) + (3 * n21 - n03) * b * (3 * a ** 2 - b ** 2),
        (n20 - n02) * (a ** 2 - b ** 2) + 4 * n11 * a * b,
        (3 * n21 - n03) * a * (a ** 2 - 3 * b ** 2) - (n30 - 3 * n12) * b * (3 * a ** 2 - b ** 2),
    ])
    hu[m00 <= 0] = np.nan
    out = pd.DataFrame(hu, columns=[f"hu{i}" for i in range(1, 8)])
    return out.astype(object).where(pd.notna(out), None)


def corner_density(images: np.ndarray) -> np.ndarray:
    """Share of pixels whose corner response exceeds the image's 95th percentile; blank images give NaN."""
    response = wrapped_filter(images, CORNER).reshape(len(images), -1)
    share = (response > np.percentile(response, CORNER_SHARE, axis=1)[:, None]).mean(axis=1)
    return np.where(images.any(axis=(1, 2)), share, np.nan)


def radial_basis(height: int = SIDE, width: int = SIDE) -> np.ndarray:
    """Weights of every pixel in each radial moment, one column per moment.

    For n = 0..3 and m = -n, -n + 2, .., n the weight is r^n cos(m t) on the
    disc r <= 1 around the middle pixel, divided by the disc's pixels.
    """
    row, col = np.indices((height, width)) - np.array([height // 2 - 1, width // 2 - 1])[:, None, None]
    distance = np.hypot(row, col)
    r, t = distance / (height // 2), np.arccos(row / np.where(distance > 0, distance, 1.0))
    inside = r <= 1
    moments = [inside * r ** n * np.cos(m * t) for n in range(RADIAL_DEGREE + 1) for m in range(-n, n + 1, 2)]
    return np.stack(moments, axis=-1).reshape(height * width, -1) / inside.sum()


def descriptors(images: np.ndarray) -> pd.DataFrame:
    """All 25 descriptors; Hu invariants, Fourier magnitudes and radial moments use pixels scaled to 0-1."""
    scaled = images / WHITE
    spectrum = np.abs(np.fft.fft2(scaled)).reshape(len(images), -1)
    out = pd.concat([basic_features(images), hu_invariants(scaled)], axis=1)
    out["corner_density"] = pd.Series(corner_density(images)).astype(object).where(images.any(axis=(1, 2)), None)
    out["fourier_mean"], out["fourier_sd"] = spectrum.mean(axis=1), spectrum.std(axis=1, ddof=1)
    out[RADIAL_COLUMNS] = scaled.reshape(len(images), -1) @ radial_basis()
    return out


def in_parts(pixels: pd.Series, describe: Callable[[np.ndarray], pd.DataFrame]) -> pd.DataFrame:
    """``describe`` applied to a few images at a time, whatever the size of the batch."""
    parts = [describe(image_stack(pixels.iloc[i:i + IMAGES_AT_ONCE])) for i in range(0, len(pixels), IMAGES_AT_ONCE)]
    return pd.concat(parts, ignore_index=True) if parts else describe(image_stack(pixels))


@pandas_udf(DESCRIPTOR_SCHEMA)
def _descriptor_udf(pixels: pd.Series) -> pd.DataFrame:
    return in_parts(pixels, descriptors) if len(pixels) else pd.DataFrame(columns=DESCRIPTOR_COLUMNS, dtype=float)


@pandas_udf(BASIC_SCHEMA)
def _basic_udf(pixels: pd.Series) -> pd.DataFrame:
    return in_parts(pixels, basic_features)


@pandas_udf(HU_SCHEMA)
def _hu_udf(pixels: pd.Series) -> pd.DataFrame:
    return in_parts(pixels, hu_invariants)


def basic_feature_struct(pixels: Column | str) -> Column:
    """Struct of edge strength and four raw moments of a 28 x 28 image."""
    return _basic_udf(F.col(pixels) if isinstance(pixels, str) else pixels)


def hu_struct(pixels: Column | str) -> Column:
    """Struct of the seven Hu invariants of a 28 x 28 image."""
    return _hu_udf(F.col(pixels) if isinstance(pixels, str) else pixels)


def descriptor_struct(pixels: Column | str) -> Column:
    """Struct of all 25 descriptors of a 28 x 28 image."""
    return _descriptor_udf(F.col(pixels) if isinstance(pixels, str) else pixels)


def nearest_centroid_udf(centroids: np.ndarray, labels: list[int]):
    """A pandas UDF giving the label of the nearest centroid (ties to the smaller label).

    ``centroids`` has one row per label; it travels with the function, so it
    must stay model-sized (labels x pixels).
    """
    order = np.argsort(labels, kind="stable")
    cents = np.asarray(centroids, dtype=float)[order]
    labs = np.asarray(labels)[order]

    @pandas_udf(IntegerType())
    def nearest(pixels: pd.Series) -> pd.Series:
        if len(pixels) == 0:
            return pd.Series([], dtype="int32")
        x = np.stack([np.asarray(p, dtype=float) for p in pixels])
        d2 = (x * x).sum(1)[:, None] + (cents * cents).sum(1)[None, :] - 2 * x @ cents.T
        return pd.Series(labs[np.argmin(d2, axis=1)].astype("int32"))

    return nearest
