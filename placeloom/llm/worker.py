"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable


def _kept() -> dict:
    return sys.modules.setdefault("placeloom_worker", types.ModuleType("placeloom_worker")).__dict__


def forget(make: Callable) -> None:
    """Free what ``once`` has kept of ``make`` in this process, when a later step no longer needs it."""
    kept = _kept()
    for key in [k for k in kept if isinstance(k, tuple) and k[0] == make.__qualname__]:
        del kept[key]


def once(make: Callable, *args):
    """``make(*args)``, made once in each worker process.

    Functions of this package reach the workers by value, each time with module
    globals of their own.  Results that are to outlive a task are therefore held
    by a module of a fixed name.
    """
    kept = _kept()
    key = (make.__qualname__, *args)
    if key not in kept:
        kept[key] = make(*args)
    return kept[key]
