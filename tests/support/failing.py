"""Fault injection for interrupting a job at a chosen point."""

from itertools import count

import pytest


def fail_once(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, on_call: int = 1
) -> None:
    """Patch a function or method to raise only on call number `on_call` (1-based)."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == on_call:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
