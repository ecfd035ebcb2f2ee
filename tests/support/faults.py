"""Fault injection helpers that simulate a job crash at a chosen point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Stop(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_call(target, method_name: str, call_number: int):
    """Patch a method to raise ``Stop`` instead of running on call ``call_number`` (1-based)."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stop
        return original(*args, **kwargs)

    with patch.object(target, method_name, inject_fault):
        yield


@contextmanager
def stop_after_call(target, method_name: str):
    """Patch a method to run to completion, then raise ``Stop`` instead of returning."""
    original = getattr(target, method_name)

    def inject_fault(*args, **kwargs):
        original(*args, **kwargs)
        raise Stop

    with patch.object(target, method_name, inject_fault):
        yield
