"""Vectorized byte pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
the same two tokens (Berglund and van der Merwe, 2023). Words are therefore tokenized by greedy
longest match first, and only those with an incompatible pair fall back to iterative merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from aislewise.llm.batches import (
    unpack_binary_array,
    iter_block_slices,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

# Sentinel rank for a pair with no merge rule.
_NEVER = 1 << 30
# The vectorized path takes one iteration per token, so longer words are handled separately.
_SHORT_WORD = 128
# Chunk size in bytes for merging long words.
_STRETCH = 1 << 14


class MergeTable:
    """A byte-string vocabulary and its ``merges``: (left, right, merged) ids ordered by rank."""

    def __init__(self, tokens: Sequence[bytes], merges: np.ndarray):
        left, right, self._joined = merges.T
        ranks = np.arange(len(merges))
        self._pairs = pd.Index(left << 32 | right)
        self._rank_of = np.full(len(tokens), -1)
        self._rank_of[self._joined] = ranks
        self._halves = np.zeros((len(tokens), 2), np.int64)
        self._halves[self._joined] = merges[:, :2]
        if (self._rank_of[merges] >= ranks[:, None] + [0, 0, 1]).any():
            raise ValueError("each token must come from one merge of earlier tokens")
        ids = {token: token_id for token_id, token in enumerate(tokens)}
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])

        # Exclude tokens that BPE can never produce, so greedy matching cannot propose them.
        reachable = (self._rank_of < 0) & np.isin(
            np.arange(len(tokens)), self._byte_ids
        )
        for left_id, right_id, token in merges[
            self.compatible(left, right, ranks)
        ].tolist():
            reachable[token] = reachable[left_id] and reachable[right_id]
        self._build_trie(
            {token: token_id for token, token_id in ids.items() if reachable[token_id]}
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. ``words`` must hold non-empty byte strings."""
        data, offsets = unpack_binary_array(words)
        tokens_at = self.propose(data, offsets)
        failed = self.failing_words(tokens_at, offsets)
        starts = offsets[failed]
        lengths = np.diff(offsets)[failed]
        is_short = lengths <= _SHORT_WORD
        self._merge_short_words(data, starts[is_short], lengths[is_short], tokens_at)
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            self._merge_long_word(
                data[start : start + length], tokens_at[start : start + length]
            )
        positions = np.flatnonzero(tokens_at >= 0)
        return to_list_array(
            tokens_at[positions].astype(np.int32), np.searchsorted(positions, offsets)
        )

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the greedy longest-match token starting at each byte, or -1 inside a token."""
        tokens_at = np.full(len(data), -1)
        n_chunks = -(-np.diff(offsets) // _SHORT_WORD)
        starts = (
            np.repeat(offsets[:-1], n_chunks) + concat_ranges(0, n_chunks) * _SHORT_WORD
        )
        ends = np.minimum(starts + _SHORT_WORD, np.repeat(offsets[1:], n_chunks))
        while len(starts):
            tokens_at[starts], match_ends = self._longest_matches(data, starts, ends)
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return tokens_at

    def failing_words(self, tokens_at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposed tokens have an incompatible adjacent pair."""
        positions = np.flatnonzero(tokens_at >= 0)
        word_ids = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
        )
        failed = np.zeros(len(offsets) - 1, bool)
        for block in iter_block_slices(len(positions) - 1):
            pair_idx = block.start + np.flatnonzero(
                word_ids[block] == word_ids[1:][block]
            )
            left = tokens_at[positions[pair_idx]]
            right = tokens_at[positions[pair_idx + 1]]
            failed[
                word_ids[
                    pair_idx[
                        ~self.compatible(left, right, np.full(len(pair_idx), _NEVER))
                    ]
                ]
            ] = True
        return np.flatnonzero(failed)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each pair, that no merge ranked below ``rank_limit`` crosses its boundary.

        The merges that built the two tokens are undone in reverse order. At each step, the two
        subtokens at the boundary must not have a merge that takes priority over the one undone.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crossed = self._ranks(left, right) < rank_limit
            is_compatible[pending[crossed]] = False
            left_rank = self._rank_of[left]
            right_rank = self._rank_of[right]
            undo_left = left_rank > right_rank
            # Equal ranks merge left to right, so the boundary merge wins ties with the right token.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._halves[left, 1], left)
            right = np.where(undo_left, right, self._halves[right, 0])
            active = np.flatnonzero(~crossed & (np.maximum(left_rank, right_rank) >= 0))
            pending, left, right, rank_limit = (
                x[active] for x in (pending, left, right, rank_limit)
            )
        return is_compatible

    def _build_trie(self, ids: dict[bytes, int]) -> None:
        """Build a trie with one node per token prefix, indexed by parent node and last byte."""
        prefixes = sorted({token[: i + 1] for token in ids for i in range(len(token))})
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._token_of_node = np.array(
            [ids.get(prefix, -1) for prefix in prefixes] + [-1]
        )

    def _longest_matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token that prefixes each ``[start, end)`` span, and its end offset."""
        tokens = np.empty_like(starts)
        match_ends = np.empty_like(starts)
        pending = np.arange(len(starts))
        nodes = np.full(len(starts), -1)
        positions = starts
        while len(pending):
            nodes = self._edges.get_indexer(nodes * 256 + data[positions])
            positions = positions + 1
            node_tokens = self._token_of_node[nodes]
            hits = np.flatnonzero(node_tokens >= 0)
            tokens[pending[hits]], match_ends[pending[hits]] = (
                node_tokens[hits],
                positions[hits],
            )
            active = np.flatnonzero((nodes >= 0) & (positions < ends[pending]))
            pending = pending[active]
            nodes = nodes[active]
            positions = positions[active]
        return tokens, match_ends

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NEVER, ranks)

    def _merge_short_words(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens_at: np.ndarray,
    ) -> None:
        """Encode words into ``tokens_at``, applying each word's lowest-rank merge per iteration."""
        positions = concat_ranges(starts, lengths)
        tokens, tokens_at[positions] = self._byte_ids[data[positions]], -1
        while len(tokens):
            offsets = lengths_to_offsets(lengths)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[offsets[1:] - 1] = _NEVER
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < _NEVER
            merge_idx = best[has_merge] & 0xFFFFFFFF
            active = np.repeat(has_merge, lengths)
            tokens_at[positions[~active]] = tokens[~active]
            tokens[merge_idx] = self._joined[ranks[merge_idx]]
            active[merge_idx + 1] = False
            tokens = tokens[active]
            positions = positions[active]
            lengths = lengths[has_merge] - 1

    def _merge_long_word(self, data: np.ndarray, tokens_at: np.ndarray) -> None:
        """Encode one long word into ``tokens_at``, one chunk at a time.

        Each chunk overlaps the last tokens of the previous one. If the pair at the boundary is
        incompatible, the chunk is merged again with a larger overlap.
        """

        def find_token_start(pos: int) -> int:
            while pos > 0 and tokens_at[pos] < 0:
                pos -= 1
            return max(pos, 0)

        def is_valid_boundary(pos: int) -> bool:
            left = tokens_at[[find_token_start(pos - 1)]]
            right = tokens_at[[pos]]
            return pos == 0 or self.compatible(left, right, np.array([_NEVER]))[0]

        for start in range(0, len(data), _STRETCH):
            end = start + _STRETCH
            overlap = max(1, _STRETCH // 64)
            while True:
                start = find_token_start(start - overlap)
                tokens_at[start:end] = self._merge_by_queue(data[start:end])
                if is_valid_boundary(start):
                    break
                overlap *= 2

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_by_queue(self, data: np.ndarray) -> list[int]:
        """Run BPE with a priority queue and return the token starting at each byte, or -1."""
        byte_tokens = self._byte_ids[data]
        ranks = self._ranks(byte_tokens[:-1], byte_tokens[1:])
        queue = np.sort((ranks << 32 | np.arange(len(ranks)))[ranks < _NEVER]).tolist()
        # The trailing -1 is the sentinel for both ends of the linked list.
        tokens = [*byte_tokens.tolist(), -1]
        prev_pos = list(range(-1, len(data)))
        next_pos = list(range(1, len(data) + 2))

        def rank_at(pos: int) -> int:
            pair = tokens[pos] << 32 | tokens[next_pos[pos]] if tokens[pos] >= 0 else -1
            return self._rank_by_pair.get(pair, _NEVER)

        while queue:
            rank, pos = divmod(heapq.heappop(queue), 1 << 32)
            if rank_at(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._joined[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := rank_at(changed_pos)) < _NEVER:
                    heapq.heappush(queue, rank << 32 | changed_pos)
        return tokens[:-1]
