"""Fault injection helpers that fail a job at a chosen step to simulate node loss."""

from __future__ import annotations

import itertools
from contextlib import AbstractContextManager
from unittest import mock


class InjectedFailure(Exception):
    """Raised to simulate the failure of a job step."""


def inject_failure(
    target: object, attribute: str, call: int = 1
) -> AbstractContextManager:
    """Patch a function or method within the context to raise ``InjectedFailure`` from invocation ``call`` onward."""
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) >= call:
            raise InjectedFailure(attribute)
        return original(*args, **kwargs)

    return mock.patch.object(target, attribute, wrapper)
