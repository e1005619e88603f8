"""Tests that chunking keeps only a few texts in memory at a time."""

import pyarrow as pa

from viewmill.functions import chunking


def test_large_batch_yields_small_slices_at_text_boundaries():
    texts = [None, *["x" * 50_000 + "| y "] * 200, "z" * 600_000, ""]
    slices = list(
        chunking._iter_chunk_slices(pa.array(texts), lambda text: iter(text.split("|")))
    )
    assert pa.concat_arrays(slices).to_pylist() == [
        [],
        *[["x" * 50_000, "y"]] * 200,
        ["z" * 600_000],
        [],
    ]
    assert max(batch_slice.nbytes for batch_slice in slices) < 1_200_000
