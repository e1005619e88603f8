"""Brute-force reference for spelling groups that enumerates every single-character edit of every word."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def find_edit_neighbours(words: Iterable[str]) -> dict[str, set[str]]:
    vocabulary = set(words)
    alphabet = set("".join(vocabulary))

    def generate_edits(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }

    return {word: (generate_edits(word) & vocabulary) - {word} for word in vocabulary}


def reference_spelling_groups(counts: Mapping[str, int]) -> list[tuple]:
    neighbours = find_edit_neighbours(counts)
    parents = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    ]
