"""Byte-pair merging as a streaming transducer.

Merging the start of a word requires only bounded lookahead, and the bound can be computed from
the merge list (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A word of any
length can therefore be encoded with a fixed-size sliding window.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

Merge = tuple[int, int, int]


class MergeTransducer:
    """Applies ``merges``, given as ``(left, right, merged)`` token ids in priority order.

    Any id that is not produced by a merge is an input symbol.
    """

    def __init__(self, merges: Sequence[Merge]):
        self._ranks: dict[int, dict[int, int]] = defaultdict(dict)
        self._products = [merged for _, _, merged in merges]
        self._widths: dict[int, int] = {}
        for rank, (left, right, merged) in enumerate(merges):
            self._ranks[left][right] = rank
            width = self._widths.setdefault(left, 1) + self._widths.setdefault(right, 1)
            if merged in self._widths:
                raise ValueError(
                    f"token {merged} must be produced once, and before it is used"
                )
            self._widths[merged] = width
        self.lookahead = self._sufficient_lookahead(merges)
        self.capacity = 2 * self.lookahead + max(self._widths.values(), default=1)

    def _sufficient_lookahead(self, merges: Sequence[Merge]) -> int:
        """Return how many trailing symbols could be tokenized differently given more input.

        A change propagates left only when a merge joins an unstable token to the one before it.
        The next unstable token is that merge's left operand, or a token built from it, and only a
        later merge can propagate the change further. The lookahead is the longest such chain.
        """
        left_operands = {merged: left for left, _, merged in merges}
        lookahead_by_token: dict[int, int] = {}
        for left, right, _ in reversed(merges):
            lookahead = self._widths[left] + lookahead_by_token.get(left, 0)
            token = right
            while token is not None:
                lookahead_by_token[token] = max(
                    lookahead, lookahead_by_token.get(token, 0)
                )
                token = left_operands.get(token)
        return max(lookahead_by_token.values(), default=0)

    def transduce(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield each token of a word once ``lookahead`` symbols follow it or the input ends."""
        symbols = iter(symbols)
        window = []
        capacity = self.capacity
        while True:
            window += islice(symbols, capacity - len(window))
            tokens = self._merge(window)
            if len(window) < capacity:
                yield from tokens
                return
            consumed = 0
            for token in tokens:
                width = self._widths.get(token, 1)
                if consumed + width > capacity - self.lookahead:
                    break
                consumed += width
                yield token
            del window[:consumed]

    def _merge(self, window: list[int]) -> list[int]:
        """Repeatedly apply the highest-priority merge, leftmost first, until none applies."""
        pair_ranks = self._ranks
        merged_ids = self._products
        no_merge = len(self._products)
        tokens = window.copy()
        ranks = [
            pair_ranks[left].get(right, no_merge) for left, right in pairwise(tokens)
        ] + [no_merge]
        while (best_rank := min(ranks)) < no_merge:
            pos = ranks.index(best_rank)
            tokens[pos] = merged = merged_ids[best_rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = pair_ranks[tokens[pos - 1]].get(merged, no_merge)
            if pos + 1 < len(tokens):
                ranks[pos] = pair_ranks[merged].get(tokens[pos + 1], no_merge)
        return tokens
