"""Lookup of jobs by name across the job modules (test helper)."""

from rebuy.plans import campaigns, ingest, lines, modeling, profiles, scores, streams

MODULES = (campaigns, ingest, lines, modeling, profiles, scores, streams)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None
