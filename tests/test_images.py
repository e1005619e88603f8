"""Tests that resampling keeps only a few output images in memory at a time."""

import tracemalloc

import pyarrow as pa

from viewmill.functions import images


def measure_peak_memory_mb(num_images, transform):
    batch = pa.array(
        [{"height": 2, "width": 2, "pixels": [0, 50, 100, 255]}] * num_images
    ), pa.array([transform] * num_images)
    tracemalloc.start()
    try:
        assert sum(map(len, images._resample_batches([batch], 32))) == num_images
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_resize_peak_memory_does_not_grow_with_batch_size():
    assert measure_peak_memory_mb(
        5000, [1.0, 0.0, 0.0, 0.0]
    ) < 1.5 * measure_peak_memory_mb(500, [1.0, 0.0, 0.0, 0.0])


def test_affine_transform_peak_memory_stays_below_output_size():
    assert (
        measure_peak_memory_mb(5000, [1.0, 15.0, 0.12, -0.12])
        < 5000 * 32 * 32 * 8 / 1e6
    )
