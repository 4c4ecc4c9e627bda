"""A generalised suffix automaton for matching any contiguous word sequence in a set of items.

It is built online, following Blumer et al., "The Smallest Automaton Recognizing the Subwords of a
Text" (1985), and has at most two states per word.
"""

from collections.abc import Hashable, Iterator, Sequence

Words = Sequence[bytes]


class SuffixAutomaton:
    """Finds windows (word n-grams) of benchmark items in a single pass over a word sequence.

    A window is `window` consecutive words of an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Words]], window: int):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._shortest = min([window, *(len(words) for _, words in items if words)])
        self._windows = self._mark_windows(items, window)

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, set]]:
        """Yield `(start, end, item_ids)` for every occurrence of a window in `words`."""
        for end, state, match_length in self._matches(words):
            for length, item_ids in self._windows[state]:
                if length <= match_length:
                    yield end - length, end, item_ids

    def _matches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield `(end, state, length)` for each longest match long enough to contain a window."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        min_window = self._shortest
        vocabulary = transitions[0]
        state = match_length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state][word]
            match_length += 1
            if match_length >= min_window:
                yield end, state, match_length

    def _extend(self, last_state: int, word: bytes) -> int:
        """Return the state for the current prefix extended by `word`, creating it if needed."""
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Follow the `word` transition, cloning the target if it also represents longer strings."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _mark_windows(
        self, items: Sequence[tuple[Hashable, Words]], window: int
    ) -> list[tuple]:
        """For each state, collect `(length, item_ids)` of every window its strings can end with."""
        direct_windows: dict[int, dict[int, set]] = {}
        for item_id, words in items:
            length, state = min(window, len(words)), 0
            for end, word in enumerate(words, 1):
                state = self._moves[state][word]
                if self._longest[self._link[state]] >= length:
                    state = self._link[state]
                if end >= length:
                    direct_windows.setdefault(state, {}).setdefault(length, set()).add(
                        item_id
                    )
        windows: list[tuple] = [()] * len(self._moves)
        for state in sorted(range(1, len(windows)), key=self._longest.__getitem__):
            windows[state] = (
                tuple(direct_windows.get(state, {}).items())
                + windows[self._link[state]]
            )
        return windows
