"""Per-frame pixel and grouping helpers against fixed cases and brute force."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from framestream.functions import pixels


def img(h, w, value=0):
    return np.full((h, w, 3), value, dtype=np.uint8)


def test_gray_of_pure_colours():
    cases = {(255, 0, 0): 29, (0, 255, 0): 150, (0, 0, 255): 76, (255, 255, 255): 255}
    for bgr, expected in cases.items():
        im = np.array([[bgr]], dtype=np.uint8)
        assert pixels.to_gray(im)[0, 0] == expected


def test_kernel_shape_sum_and_peak():
    k = pixels.gaussian_kernel(2)
    assert k.shape == (12, 12)
    assert abs(k.sum() - 1) < 1e-12
    assert np.unravel_index(k.argmax(), k.shape) == (6, 6)
    assert round(k.max(), 6) == 0.040048


@pytest.mark.parametrize("src,peak", [((0, 0), (6, 6)), ((15, 23), (5, 5))])
def test_blur_moves_down_right_and_wraps(src, peak):
    im = img(16, 24)
    im[src] = 255
    out = pixels.convolve(im, pixels.gaussian_kernel(2), pixels.separable_factors(pixels.gaussian_kernel(2)))
    assert out[peak][0] == 10
    assert np.unravel_index(out[..., 0].argmax(), out.shape[:2]) == peak


def test_blur_keeps_flat_frames_and_crops_small_ones():
    k = pixels.gaussian_kernel(2)
    f = pixels.separable_factors(k)
    assert (pixels.convolve(img(16, 24, 200), k, f) == 200).all()
    assert (pixels.convolve(img(8, 8, 200), k, f) == 120).all()
    assert (pixels.convolve(img(8, 8, 200), k, None) == 120).all()


def brute_convolve(im, k):
    """The definition, summed term by term."""
    h, w = im.shape[:2]
    kh, kw = min(k.shape[0], h), min(k.shape[1], w)
    out = np.zeros(im.shape, dtype=np.float64)
    for y in range(h):
        for x in range(w):
            s = np.zeros(3)
            for i in range(kh):
                for j in range(kw):
                    s += k[i, j] * im[(y - i) % h, (x - j) % w]
            out[y, x] = s
    return np.clip(np.floor(out + 1e-6), 0, 255).astype(np.uint8)


def test_convolve_matches_definition_for_general_kernels():
    rng = np.random.default_rng(7)
    im = rng.integers(0, 256, size=(9, 13, 3), dtype=np.uint8)
    k = rng.random((4, 5))
    k /= k.sum()
    assert (pixels.convolve(im, k) == brute_convolve(im, k)).all()
    big = rng.random((11, 15))  # larger than the frame: cropped, not wrapped
    assert (pixels.convolve(im, big) == brute_convolve(im, big)).all()


def test_separable_path_agrees_with_direct_sum():
    rng = np.random.default_rng(3)
    im = rng.integers(0, 256, size=(20, 31, 3), dtype=np.uint8)
    k = pixels.gaussian_kernel(2)
    assert (pixels.convolve(im, k, pixels.separable_factors(k)) == pixels.convolve(im, k, None)).all()


def brute_resize(im, oh, ow):
    """Exact area means with fractions, rounded half up."""
    h, w = im.shape[:2]
    sy, sx = Fraction(h, oh), Fraction(w, ow)
    out = np.zeros((oh, ow, 3), dtype=np.uint8)
    for Y in range(oh):
        for X in range(ow):
            acc = [Fraction(0)] * 3
            for r in range(h):
                cy = max(Fraction(0), min(Fraction(r + 1), (Y + 1) * sy) - max(Fraction(r), Y * sy))
                if cy == 0:
                    continue
                for c in range(w):
                    cx = max(Fraction(0), min(Fraction(c + 1), (X + 1) * sx) - max(Fraction(c), X * sx))
                    if cx:
                        for ch in range(3):
                            acc[ch] += cy * cx * int(im[r, c, ch])
            for ch in range(3):
                mean = acc[ch] / (sy * sx)
                out[Y, X, ch] = int(mean + Fraction(1, 2)) if mean >= 0 else 0
    return out


def test_area_resize_matches_exact_fractions():
    rng = np.random.default_rng(11)
    im = rng.integers(0, 256, size=(18, 25, 3), dtype=np.uint8)
    assert (pixels.area_resize(im, 4, 6) == brute_resize(im, 4, 6)).all()
    assert (pixels.area_resize(img(18, 25, 77), 4, 6) == 77).all()


def test_outline_follows_two_pixel_rule_and_clips():
    h, w = 20, 30
    boxes = [(5, 4, 8, 6), (-2, 15, 6, 10)]
    mask = pixels.outline_mask(h, w, boxes, 2)
    expected = np.zeros((h, w), dtype=bool)
    for x, y, bw, bh in boxes:
        for r in range(h):
            for c in range(w):
                outer = x - 1 <= c <= x + bw and y - 1 <= r <= y + bh
                inner = x + 1 <= c <= x + bw - 2 and y + 1 <= r <= y + bh - 2
                expected[r, c] |= outer and not inner
    assert (mask == expected).all()
    drawn = pixels.draw_outlines(img(h, w, 9), boxes)
    assert (drawn[mask] == [0, 255, 0]).all()
    assert (drawn[~mask] == 9).all()


def planted_frame(spots):
    g = np.full((120, 160), 128, dtype=np.uint8)
    for y, x in spots:
        g[y : y + 20, x : x + 40] = 30
        g[y + 20 : y + 40, x : x + 40] = 230
    return g
