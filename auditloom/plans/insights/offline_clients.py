"""Stub LLM clients for running jobs offline."""

from __future__ import annotations

import hashlib
import re

from auditloom.session import register_modules_by_value

register_modules_by_value(__name__)


class DryRunClient:
    """Stub client that simulates a large run, including failed calls, with no API cost.

    Returns a hash of the prompt so that each response can be traced to its request, and raises an
    error when the prompt length is a multiple of seven.
    """

    def __call__(self, messages: list[dict[str, str]], **settings: object) -> list[str]:
        prompt = messages[-1]["content"]
        if len(prompt) % 7 == 0:
            raise RuntimeError("refused")
        return [hashlib.sha256(prompt.encode()).hexdigest(), "unused"]


class LargestErrorsClient:
    """Stub client that reports the total failure count and the top three errors with their percentages."""

    _LINE = re.compile(r"^(?:Analyze the data in )?(.+): ([0-9]+)", re.MULTILINE)

    def __call__(self, messages: list[dict[str, str]], **settings: object) -> list[str]:
        counts = {
            error: int(count)
            for error, count in self._LINE.findall(messages[-1]["content"])
        }
        total = sum(counts.values())
        top_errors = sorted(counts, key=counts.get, reverse=True)[:3]
        lines = [
            f"- {error} ({counts[error]}, {counts[error] / total:.0%})"
            for error in top_errors
        ]
        return ["\n".join([f"Failures in all: {total}. Look first at:", *lines])]
