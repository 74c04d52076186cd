"""MinHash signatures by one-permutation hashing with optimal densification.

See Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", ICML 2017.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillstream.llm.shingles import compute_shingle_sets
from tillstream.llm.vectors import (
    to_list_array,
    to_struct_array,
    mix64,
    parent_indices,
    run_start_mask,
    compute_set_digests,
    make_text_udf,
)

_PROBES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``words``), Jaccard similarity threshold (``percent``) and LSH banding.

    Two sets of Jaccard similarity s share no bucket with probability (1 - s^band_bins)^bands.
    With the defaults, this false negative rate is one in 200,000 at the threshold and falls quickly
    above it. A lower threshold needs fewer ``band_bins``.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    band_bins: int = 6

    def __post_init__(self):
        if (
            min(self.words, self.percent, self.bands, self.band_bins) < 1
            or self.percent > 100
        ):
            raise ValueError(f"not a usable similarity: {self}")


def sketch(text: Column, similarity: SimilarityConfig) -> Column:
    """Return the ``size``, ``digest`` and LSH ``buckets`` (one per band) of a text's shingle set."""
    return_type = "size long, digest binary, buckets array<long>"
    return make_text_udf(
        partial(_compute_sketches, similarity=similarity), return_type
    )(text)


def compute_signatures(hashes: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """Return one signature per sorted set: its minimum hash in each of ``bins`` equal ranges.

    Densification fills each empty bin from the first non-empty bin in its own pseudo-random probe
    sequence. Two sets then match in any given bin with probability equal to their Jaccard similarity.
    """
    cells = parent_indices(sizes) * bins + ((hashes >> 32) * bins >> 32).view(np.int64)
    is_min = run_start_mask(cells)
    values = np.zeros(len(sizes) * bins, np.uint64)
    occupied = np.zeros(len(sizes) * bins, bool)
    values[cells[is_min]], occupied[cells[is_min]] = hashes[is_min], True

    empty_cells = np.flatnonzero(~occupied & np.repeat(sizes > 0, bins))
    probe_offset = 0
    while len(empty_cells):
        num_probes = max(1, min(probe_offset, _PROBES_PER_BLOCK // len(empty_cells)))
        seeds = np.add.outer(
            np.arange(bins) << 32, np.arange(probe_offset, probe_offset + num_probes)
        )
        probes = (mix64(seeds.view(np.uint64)) % bins).view(np.int64)
        bin_indices = empty_cells % bins
        candidates = (empty_cells - bin_indices)[:, None] + probes[bin_indices]
        source_cells = candidates[
            np.arange(len(empty_cells)), occupied[candidates].argmax(axis=1)
        ]
        values[empty_cells] = values[source_cells]
        empty_cells = empty_cells[~occupied[source_cells]]
        probe_offset = probe_offset + num_probes
    return values.reshape(len(sizes), bins)


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    hashes, sizes = compute_shingle_sets(texts, similarity.words)
    bands = similarity.bands
    band_bins = similarity.band_bins
    banded = compute_signatures(hashes, sizes, bands * band_bins).reshape(
        len(sizes), band_bins, bands
    )
    buckets = np.arange(bands, dtype=np.uint64)
    for bin_index in range(band_bins):
        buckets = mix64(buckets ^ banded[:, bin_index])
    return to_struct_array(
        size=sizes,
        digest=compute_set_digests(hashes, sizes),
        buckets=to_list_array(
            buckets[sizes > 0].ravel().view(np.int64), (sizes > 0) * bands
        ),
    )
