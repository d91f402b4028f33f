"""Task-local helpers for suffix-array deduplication: sampling suffixes and scanning a sorted range of them."""

from collections.abc import Iterator, Sequence

import numpy as np

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MIN_ANCHOR_BYTES = 8
MAX_WINDOW_BYTES = 1 << 20


def _substring_hashes(text: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash of every `length`-byte substring. Each step combines the hashes of two shorter ones."""
    hashes = np.ndarray(len(text) - 7, "<u8", text, strides=1) * _MULTIPLIER
    hashed_length = 8
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        prefix_hashes = hashes[:-step]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> np.uint64(29))) * _MULTIPLIER
        ) + hashes[step:]
        hashed_length += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def anchored_runs(
    text: bytes, window_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Group a text's sliding windows into runs that share an anchor, yielding the runs in bounded batches.

    A window's anchor (minimizer) is its `anchor_bytes`-byte substring with the lowest hash, so equal
    windows have equal anchors at the same offset (Roberts et al., "Reducing storage requirements for
    biological sequence comparison", 2004). Each row of a yielded array is one run:
    (anchor hash, run start offset, anchor start offset, run end offset).
    """
    for base in range(0, len(text) - window_bytes + 1, _WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            text[base : base + _WINDOW_BATCH_SIZE + window_bytes - 1], anchor_bytes
        )
        indexed_hashes = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(indexed_hashes, window_bytes - anchor_bytes + 1)
        boundaries = np.concatenate(
            (
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            )
        )
        anchor_positions = (minimizers[boundaries[:-1]] & _POSITION_MASK).view(np.int64)
        offsets = (
            boundaries[:-1] + base,
            anchor_positions + base,
            boundaries[1:] + (base + window_bytes - 1),
        )
        yield np.array((hashes[anchor_positions].view(np.int64), *offsets)).T


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8


def prefix_intervals(
    strings: Sequence[bytes], counts: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree of sorted strings bottom-up, yielding (prefix length, start, exclusive end).

    Uses the stack-based scan of Abouelhoda, Kurtz and Ohlebusch ("Replacing suffix trees with enhanced
    suffix arrays", 2004). `strings[i]` is treated as `counts[i]` adjacent duplicates.
    """
    lcp_array = [*map(common_prefix, strings, strings[1:]), -1]
    stack = [(-1, 0)]
    for i, lcp in enumerate(lcp_array):
        start = i
        if counts[i] > 1 and len(strings[i]) > stack[-1][0]:
            stack.append((len(strings[i]), i))
        while lcp < stack[-1][0]:
            length, start = stack.pop()
            yield length, start, i + 1
        if lcp > stack[-1][0]:
            stack.append((lcp, start))


def maximal_repeat_groups(
    suffixes: Sequence[bytes],
    left_contexts: Sequence[bytes],
    counts: Sequence[int],
    min_length: int,
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield each maximal repeat among sorted suffixes as (bytes before the suffix, bytes into it, member indices).

    `left_contexts` holds the bytes preceding each suffix, reversed. An LCP interval's prefix is already
    right-maximal. Extending it left until its members' contexts differ gives a maximal repeat, and
    each subset that still matches extends further into a longer one.
    """
    for right_length, start, end in prefix_intervals(suffixes, counts):
        min_left_length = min_length - right_length
        members = sorted(
            (i for i in range(start, end) if len(left_contexts[i]) >= min_left_length),
            key=left_contexts.__getitem__,
        )
        if not members:
            continue
        for left_length, low, high in prefix_intervals(
            [left_contexts[i] for i in members], [counts[i] for i in members]
        ):
            if left_length >= min_left_length:
                group = members[low:high]
                # A subset that also matches further to the right is reported by a deeper interval.
                if (
                    common_prefix(suffixes[min(group)], suffixes[max(group)])
                    == right_length
                ):
                    yield left_length, right_length, group
