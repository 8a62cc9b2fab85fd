"""Model backends.

``DryRunBackend`` answers without any network: its replies follow fixed
rules on the prompt's length, so the whole chain of jobs can run, be tested and be
timed offline.  Its scores say nothing about the text.  A production
backend wraps a hosted model client in the same ``generate`` method and is
passed to the jobs instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

from callscore.operators.inference import PromptBlocked


class DryRunBackend:
    """Deterministic replies per task, with occasional blocked and unparsable answers.

    translate: the prompt is blocked when its length is a multiple of 23,
    otherwise the reply is '[no] ' followed by the prompt.
    stability: 'no score' when the length is a multiple of 19, otherwise
    'Score: k' with k = length mod 5 - 2.
    drivers: length mod 11 comma-separated values (n // i) mod 5 - 2, so
    replies are empty, short, exactly seven or long.
    """

    def __init__(self, task: str):
        self.task = task

    def generate(self, prompt: str) -> str:
        return "".join(self.generate_parts([prompt]))

    def generate_parts(self, parts: Iterable[str]) -> Iterable[str]:
        n = sum(map(len, parts))
        if self.task == "translate":
            if n % 23 == 0:
                raise PromptBlocked("blocked by the dry-run rules")
            return chain(["[no] "], parts)
        if self.task == "stability":
            return ["no score" if n % 19 == 0 else f"Score: {n % 5 - 2}"]
        if self.task == "drivers":
            return [", ".join(str((n // i) % 5 - 2) for i in range(1, n % 11 + 1))]
        raise ValueError(f"unknown task {self.task!r}")


class DryRunFactory:
    """Picklable factory of ``DryRunBackend`` for one task."""

    def __init__(self, task: str):
        self.task = task

    def __call__(self) -> DryRunBackend:
        return DryRunBackend(self.task)
