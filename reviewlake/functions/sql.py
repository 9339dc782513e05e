"""Assembling expected-result SQL from named common table expressions."""

from __future__ import annotations


def with_ctes(*groups: list[tuple[str, str]], select: str) -> str:
    """``WITH name AS (...), ... select`` from lists of (name, sql) pairs.

    A name given twice must carry the same SQL; it is emitted once, in first
    appearance order.
    """
    seen: dict[str, str] = {}
    for group in groups:
        for name, sql in group:
            if name in seen and seen[name] != sql:
                raise ValueError(f"two definitions for {name}")
            seen.setdefault(name, sql)
    body = ",\n".join(f"{name} AS ({sql})" for name, sql in seen.items())
    return f"WITH {body}\n{select}"
