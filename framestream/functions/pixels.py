"""Per-frame pixel arithmetic in NumPy, called from Arrow-batched UDFs.

Images are ``uint8`` arrays of shape (height, width, 3) in B, G, R order,
stored row-major in a ``payload`` column.  Each helper works on one frame;
Spark supplies the parallelism across frames.
"""

from __future__ import annotations

import math

import numpy as np

# Luma weights per thousand, applied to B, G, R (ITU-R BT.601: 0.114, 0.587, 0.299).
LUMA_PER_MILLE_BGR = (114, 587, 299)


def as_image(buf: bytes, height: int, width: int, channels: int = 3) -> np.ndarray:
    """View raw bytes as an (height, width, channels) uint8 array."""
    return np.frombuffer(buf, dtype=np.uint8, count=height * width * channels).reshape(height, width, channels)


def to_gray(img: np.ndarray) -> np.ndarray:
    """One luma channel: (114 B + 587 G + 299 R + 500) div 1000."""
    b, g, r = LUMA_PER_MILLE_BGR
    acc = img[..., 0].astype(np.int32) * b + img[..., 1].astype(np.int32) * g + img[..., 2].astype(np.int32) * r
    return ((acc + 500) // 1000).astype(np.uint8)


def _coverage(n_in: int, n_out: int) -> np.ndarray:
    """Integer overlap of input cell i with output cell o, in units of 1/n_out
    input cells: output o spans [o*n_in, (o+1)*n_in) and input i spans
    [i*n_out, (i+1)*n_out) on a common grid.  Shape (n_out, n_in)."""
    o = np.arange(n_out, dtype=np.int64)[:, None]
    i = np.arange(n_in, dtype=np.int64)[None, :]
    lo = np.maximum(o * n_in, i * n_out)
    hi = np.minimum((o + 1) * n_in, (i + 1) * n_out)
    return np.clip(hi - lo, 0, None)


def area_resize(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Shrink by exact area averaging, each channel rounded half up.

    Output pixel (Y, X) covers input rows [Y h, (Y+1) h) and columns
    [X w, (X+1) w) with h = H / out_h, w = W / out_w.  Weights are integers
    on a grid refined by out_h x out_w, so the mean is an exact fraction with
    denominator H x W and rounding is exact.
    """
    h, w = img.shape[:2]
    wy = _coverage(h, out_h).astype(np.float64)
    wx = _coverage(w, out_w).astype(np.float64)
    # Float64 sums of integers below 2**53 are exact.
    num = np.einsum("yi,ixc,Xx->yXc", wy, img.astype(np.float64), wx, optimize=True)
    num = np.rint(num).astype(np.int64)
    den = np.int64(h) * np.int64(w)
    return ((2 * num + den) // (2 * den)).astype(np.uint8)


def gaussian_weights(sigma: float) -> np.ndarray:
    """1-D weights over offsets -3 sigma .. 3 sigma - 1, normalised to sum 1.

    The range is half-open, so the kernel has an even size (12 for sigma 2)
    and its peak sits at index 3 sigma, not in the middle.
    """
    offsets = np.arange(-3 * sigma, 3 * sigma)
    w = np.exp(-(offsets**2) / (2.0 * sigma * sigma))
    return w / w.sum()


def gaussian_kernel(sigma: float) -> np.ndarray:
    """2-D kernel K[i, j] = w[i] w[j]; it sums to 1."""
    w = gaussian_weights(sigma)
    return np.outer(w, w)


def separable_factors(kernel: np.ndarray, tol: float = 1e-12):
    """(column, row) vectors with kernel == outer(column, row), or None."""
    k = np.asarray(kernel, dtype=np.float64)
    u, s, vt = np.linalg.svd(k)
    if len(s) > 1 and s[1] > tol * max(s[0], 1e-300):
        return None
    col = u[:, 0] * math.sqrt(s[0])
    row = vt[0, :] * math.sqrt(s[0])
    if not np.allclose(np.outer(col, row), k, rtol=0, atol=1e-15):
        return None
    return col, row


def _finish(acc: np.ndarray) -> np.ndarray:
    """floor(S + 1e-6) clipped to 0..255, so round-off in S cannot drop a level."""
    return np.clip(np.floor(acc + 1e-6), 0, 255).astype(np.uint8)


def convolve(img: np.ndarray, kernel: np.ndarray, factors=None) -> np.ndarray:
    """Circular convolution of every channel with a kernel that is not centred.

    out(y, x) = sum over i < min(kh, H), j < min(kw, W) of
    K(i, j) * in((y - i) mod H, (x - j) mod W), then ``floor(S + 1e-6)``
    clipped to 0..255.  Content moves down and right by the kernel's peak
    offset and wraps around; kernel rows or columns beyond the frame are cut
    off without renormalising.  A separable kernel runs as two 1-D passes.
    """
    h, w = img.shape[:2]
    src = img.astype(np.float64)
    kh, kw = kernel.shape
    ch, cw = min(kh, h), min(kw, w)
    if factors is not None:
        col, row = factors
        tmp = np.zeros_like(src)
        for j in range(cw):
            tmp += row[j] * np.roll(src, j, axis=1)
        acc = np.zeros_like(src)
        for i in range(ch):
            acc += col[i] * np.roll(tmp, i, axis=0)
        return _finish(acc)
    acc = np.zeros_like(src)
    for i in range(ch):
        shifted = np.roll(src, i, axis=0)
        for j in range(cw):
            if kernel[i, j] != 0.0:
                acc += kernel[i, j] * np.roll(shifted, j, axis=1)
    return _finish(acc)


def outline_mask(height: int, width: int, boxes, thickness: int = 2) -> np.ndarray:
    """Pixels covered by the outlines of ``boxes`` ((x, y, w, h) tuples).

    With thickness 2 a box covers columns x-1 .. x+w and rows y-1 .. y+h,
    minus the interior x+1 .. x+w-2 by y+1 .. y+h-2; pixels outside the frame
    are skipped."""
    mask = np.zeros((height, width), dtype=bool)
    lo = thickness // 2
    hi = thickness - lo
    for x, y, w, h in boxes:
        ox0, ox1 = x - lo, x + w + hi - 1
        oy0, oy1 = y - lo, y + h + hi - 1
        ix0, ix1 = x + hi, x + w - 1 - hi
        iy0, iy1 = y + hi, y + h - 1 - hi
        ring = np.zeros((height, width), dtype=bool)
        ys, ye = max(oy0, 0), min(oy1, height - 1)
        xs, xe = max(ox0, 0), min(ox1, width - 1)
        if ys > ye or xs > xe:
            continue
        ring[ys : ye + 1, xs : xe + 1] = True
        ys, ye = max(iy0, 0), min(iy1, height - 1)
        xs, xe = max(ix0, 0), min(ix1, width - 1)
        if ys <= ye and xs <= xe:
            ring[ys : ye + 1, xs : xe + 1] = False
        mask |= ring
    return mask


def draw_outlines(img: np.ndarray, boxes, color=(0, 255, 0), thickness: int = 2) -> np.ndarray:
    """Copy of ``img`` with each box outlined in ``color`` (B, G, R)."""
    out = img.copy()
    if boxes:
        mask = outline_mask(img.shape[0], img.shape[1], boxes, thickness)
        out[mask] = np.asarray(color, dtype=np.uint8)
    return out
