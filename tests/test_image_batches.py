"""Image descriptors of large batches."""

import tracemalloc

import numpy as np
import pandas as pd

from quarry.operators.images import basic_features, descriptors, image_stack, in_parts


def test_memory_for_descriptors_does_not_grow_with_the_batch():
    rng = np.random.default_rng(1)
    pixels = pd.Series([rng.integers(0, 256, 784).astype("int32") for _ in range(1500)])
    pixels[3] = np.zeros(784, "int32")
    tracemalloc.start()
    found = in_parts(pixels, descriptors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
    pd.testing.assert_frame_equal(found.astype(float), descriptors(image_stack(pixels)).astype(float))
    assert len(in_parts(pixels[:0], basic_features)) == 0
