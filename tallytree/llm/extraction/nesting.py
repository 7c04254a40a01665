"""Validates the ordering and nesting of token equivalence classes on a single page."""

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Placement:
    """A class's tokens in document order, with the parent class and slot of its first occurrence."""

    tokens: list[int]
    parent: int | None
    slot: int | None


def place_classes(
    tokens: Sequence[int],
    class_by_token: Mapping[int, int],
    priorities: Mapping[int, tuple],
    regular_tokens: Container[int] = (),
) -> dict[int, Placement]:
    """Return the placement of each valid equivalence class on a page, keyed by class id.

    A class is ordered if its tokens always repeat as the same complete sequence. Each occurrence
    of a token in `regular_tokens` counts as a distinct token. Two classes nest if each occurrence
    of one lies outside, or within a single slot of, each occurrence of the other. If two classes
    overlap without nesting, the one with the lower priority is dropped.
    """
    sequences: dict[int, list[int]] = {}
    for token in tokens:
        if token in class_by_token:
            sequences.setdefault(class_by_token[token], []).append(token)
    orderings = {}
    for class_id, sequence in sequences.items():
        ordering = (
            sequence if sequence[0] in regular_tokens else list(dict.fromkeys(sequence))
        )
        if sequence == ordering * (len(sequence) // len(ordering)):
            orderings[class_id] = ordering
    while True:
        placements, conflict = _resolve_nesting(
            [class_by_token.get(token) for token in tokens], orderings
        )
        if not conflict:
            return placements
        del orderings[min(conflict, key=priorities.get)]


def _resolve_nesting(
    class_ids: list[int | None], orderings: Mapping[int, list[int]]
) -> tuple[dict[int, Placement], tuple[int, ...]]:
    """Scan the page with a stack of open classes, stopping at the first improperly nested pair."""
    placements = {}
    stack = []
    offsets = dict.fromkeys(orderings, 0)
    for class_id in filter(orderings.__contains__, class_ids):
        parent = stack[-1] if stack else None
        if not offsets[class_id]:
            placements.setdefault(
                class_id, Placement(orderings[class_id], parent, offsets.get(parent))
            )
            stack.append(class_id)
        elif parent != class_id:
            return placements, (parent, class_id)
        offsets[class_id] += 1
        if offsets[class_id] == len(orderings[class_id]):
            offsets[stack.pop()] = 0
    return placements, ()
