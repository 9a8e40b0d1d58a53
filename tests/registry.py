"""Every query of the library by name, for tests that sweep all of them."""

from __future__ import annotations

from topuplens.plans import documents, jobs, offsets, reports, streams

MODULES = (reports, offsets, documents, jobs, streams)


def query(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
