"""Properties of the per-frame helpers, over generated frames."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from framestream.functions import pixels

KERNEL = pixels.gaussian_kernel(2)
FACTORS = pixels.separable_factors(KERNEL)

frames = st.tuples(st.integers(12, 20), st.integers(12, 24)).flatmap(
    lambda hw: arrays(np.uint8, (hw[0], hw[1], 3))
)


@settings(max_examples=25, deadline=None)
@given(frames, st.integers(0, 40), st.integers(0, 40))
def test_blur_commutes_with_circular_shifts(im, dy, dx):
    shifted = np.roll(im, (dy, dx), axis=(0, 1))
    a = np.roll(pixels.convolve(im, KERNEL, FACTORS), (dy, dx), axis=(0, 1))
    b = pixels.convolve(shifted, KERNEL, FACTORS)
    assert (a == b).all()


@settings(max_examples=25, deadline=None)
@given(st.integers(12, 30), st.integers(12, 30), st.integers(0, 255))
def test_flat_frames_stay_flat(h, w, value):
    im = np.full((h, w, 3), value, dtype=np.uint8)
    assert (pixels.convolve(im, KERNEL, FACTORS) == value).all()
    assert (pixels.area_resize(im, max(1, h // 4), max(1, w // 4)) == value).all()


@settings(max_examples=25, deadline=None)
@given(frames)
def test_area_mean_stays_within_the_source_range(im):
    out = pixels.area_resize(im, im.shape[0] // 4, im.shape[1] // 4)
    assert out.min() >= im.min() and out.max() <= im.max()


boxes = st.lists(
    st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(20, 40), st.integers(20, 40)), max_size=30
)
