"""Quartile bucket digests: short fingerprints that stay close under edits.

A text's UTF-8 bytes are read through a sliding window of four; three byte
triplets of each window are hashed into 256 buckets and counted. The digest
keeps, for each bucket, only the quartile that its count falls in (two bits),
beside the length on a log scale and the shape of the quartiles. Two digests
are compared by a difference that cannot exceed a fixed maximum, so likeness
runs from 0 to 1.

A null text counts as empty. Texts under four bytes have empty buckets; their
digests differ by length alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 256
DIGEST_BYTES = 2 + BUCKETS // 4
# Difference of two quartile codes; a jump from the lowest to the highest
# quartile weighs double.
STEP_COST = np.array([0, 1, 2, 6], dtype=np.int64)
LENGTH_COST = 4
SHAPE_COST = 4
# Mean difference between texts with nothing in common is near 1.4 a bucket;
# a sum of twice a bucket's step counts as no likeness at all.
NO_LIKENESS = 2 * BUCKETS


def bucket_counts(data: bytes) -> np.ndarray:
    """Counts of hashed byte triplets in 256 buckets."""
    b = np.frombuffer(data, np.uint8)
    if len(b) < 4:
        return np.zeros(BUCKETS, np.int64)
    wide = b.astype(np.uint32)
    a, c, d, e = wide[:-3], wide[1:-2] << 8, wide[2:-1] << 16, wide[3:] << 16
    counts = np.zeros(BUCKETS, np.int64)
    for salt, triplet in ((0, a | c | d), (1 << 24, a | c | e), (2 << 24, a | (wide[2:-1] << 8) | e)):
        mixed = (triplet | np.uint32(salt)) * np.uint32(2654435761)
        counts += np.bincount((mixed ^ (mixed >> 15)) >> 8 & (BUCKETS - 1), minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """The fingerprint of one text, as lowercase hex."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = bucket_counts(data)
    low, mid, high = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    codes = (counts > low).astype(np.uint8) + (counts > mid) + (counts > high)
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    length = min(255, round(8 * np.log2(1 + len(data))))
    shape = int(15 * low / high) << 4 | int(15 * mid / high) if high else 0
    return (bytes([length, shape]) + packed.astype(np.uint8).tobytes()).hex()


def _codes(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, DIGEST_BYTES)
    packed = raw[:, 2:]
    head = np.stack([raw[:, 0], raw[:, 1] >> 4, raw[:, 1] & 15], axis=1).astype(np.int64)
    return head, np.stack([packed >> s & 3 for s in (0, 2, 4, 6)], axis=2).reshape(len(raw), -1).astype(np.int64)


def likeness_of(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness of paired digests: 1 for equal ones, 0 from the bound on."""
    if not left:
        return np.zeros(0)
    (head, codes), (other_head, other_codes) = _codes(left), _codes(right)
    difference = STEP_COST[np.abs(codes - other_codes)].sum(axis=1)
    apart = np.abs(head - other_head)
    difference += LENGTH_COST * np.maximum(apart[:, 0] - 4, 0) + SHAPE_COST * apart[:, 1:].sum(axis=1)
    # Digests that differ in the length's last steps alone are not equal texts.
    difference += (apart[:, 0] > 0).astype(np.int64)
    return 1.0 - np.minimum(difference, NO_LIKENESS) / NO_LIKENESS


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column of fingerprints for a column of texts."""
    return text.map(digest, na_action=None)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness (0 to 1) of two columns of fingerprints; null beside a null."""
    both = (left.notna() & right.notna()).to_numpy()
    out = np.full(len(left), np.nan)
    out[both] = likeness_of(left[both].tolist(), right[both].tolist())
    return pd.Series(out).astype(object).where(both, None)
