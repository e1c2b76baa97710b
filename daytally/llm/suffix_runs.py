"""Sorted string runs, front-coded for the shuffle and merged with an LCP-aware loser tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import TypeVar

from daytally.llm.radix_trie import common_prefix

Payload = TypeVar("Payload")

# (length of the longest common prefix (LCP) with the previous string, string, payload)
Item = tuple[int, bytes, Payload]

_EXHAUSTED = (-1, b"", None)


def front_encode(sorted_strings: Sequence[bytes]) -> tuple[list[int], list[int], bytes]:
    """Front-code sorted strings into LCP lengths, tail lengths and the concatenated tails."""
    lcps = [
        common_prefix(previous, string)
        for previous, string in pairwise([b"", *sorted_strings])
    ]
    tails = [string[lcp:] for string, lcp in zip(sorted_strings, lcps)]
    return lcps, [len(tail) for tail in tails], b"".join(tails)


def front_decode(
    lcps: Iterable[int], sizes: Iterable[int], rests: bytes
) -> Iterator[bytes]:
    """Lazily decode the strings of a front-coded run."""
    string = b""
    for lcp, tail in zip(lcps, split_by_sizes(rests, sizes)):
        string = string[:lcp] + tail
        yield string


def split_by_sizes(data: bytes, sizes: Iterable[int]) -> Iterator[bytes]:
    """Split concatenated bytes into strings of the given sizes."""
    return (data[start:end] for start, end in pairwise(accumulate(sizes, initial=0)))


def merge_runs(runs: Sequence[Iterator[Item]]) -> Iterator[Item]:
    """K-way merge sorted runs, yielding each string with its LCP with the previous output.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner.
    On the path from the run that produced the last output to the root, all LCPs are relative to
    that output. The longer LCP therefore wins without a string comparison, and ties only compare
    the bytes after the common prefix (Bingmann, Eberle and Sanders, 2017).
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, _EXHAUSTED) for run in runs] + [_EXHAUSTED] * (
        num_leaves - len(runs)
    )
    losers: list[int | None] = [None] * num_leaves
    loser_lcps = [0] * num_leaves

    def sift_up(winner: int) -> tuple[int, int]:
        lcp = heads[winner][0]
        node = (num_leaves + winner) >> 1
        while node:
            other, other_lcp = losers[node], loser_lcps[node]
            if other is None:
                losers[node], loser_lcps[node] = winner, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], winner, lcp = (
                    winner,
                    lcp,
                    other,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                winner_key = heads[winner][1]
                other_key = heads[other][1]
                loser_lcps[node] = offset = common_prefix(winner_key, other_key, lcp)
                if other_key[offset : offset + 1] < winner_key[offset : offset + 1]:
                    losers[node], winner = winner, other
            node >>= 1
        return winner, lcp

    # Build the tree: each insertion stops at the first empty node; only the last passes the root.
    for leaf in range(num_leaves):
        winner, lcp = sift_up(leaf)
    while lcp >= 0:
        _, string, payload = heads[winner]
        yield lcp, string, payload
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)
