"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Iterable[Iterable[Item]]) -> Iterator[Item]:
    """Merge ascending runs into one ascending sequence. The merge is stable: ties go to the earlier run.

    Each internal node stores the run that lost its comparison, so the winner's next item is compared only with the
    losers on its path to the root. This takes one comparison per level and buffers one item per run.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(run: int, other_run: int) -> bool:
        head, other_head = heads[run], heads[other_run]
        if head is None or other_head is None:
            return other_head is None
        return not other_head < head if run < other_run else head < other_head

    # Node n has children 2n and 2n + 1, and the leaf for run r is at index num_runs + r.
    losers = [0] * num_runs
    winners = [*[0] * num_runs, *range(num_runs)]
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
