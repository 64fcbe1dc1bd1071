"""Column names that operators need for themselves."""

from __future__ import annotations

import re
from functools import wraps
from uuid import uuid4


def own_names(pattern: str):
    """Keeps an operator's own columns apart from the input's: input columns whose names match
    the pattern are renamed on the way in and get their names back on the way out."""

    def decorate(operator):
        @wraps(operator)
        def run(docs, *args, **options):
            apart = {c: f"{c}_{uuid4().hex}" for c in docs.columns if re.fullmatch(pattern, c, re.IGNORECASE)}
            if not apart:
                return operator(docs, *args, **options)
            named = lambda x: apart.get(x, x) if isinstance(x, str) else x
            found = operator(docs.withColumnsRenamed(apart), *map(named, args), **{k: named(v) for k, v in options.items()})
            return found.withColumnsRenamed({new: old for old, new in apart.items()})

        return run

    return decorate
