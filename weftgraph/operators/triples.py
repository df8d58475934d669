"""Conjunctive triple-pattern queries over ``s, p, o`` statements.

A pattern is a 3-tuple of terms; a term starting with ``?`` is a variable.
Constants become filters pushed into the scan, and each further pattern is
joined on the variables it shares with those already bound.  Matching is
exact text (case-sensitive, untrimmed) and results are bags: repeated
statements give repeated answers.  Patterns that share no variable with the
rest are refused rather than answered with a cross product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Pattern = tuple[str, str, str]
POSITIONS = ("s", "p", "o")


def is_variable(term: str) -> bool:
    return term.startswith("?")


def _bindings(triples: DataFrame, pattern: Pattern) -> DataFrame:
    """Rows matching one pattern, projected to its variables by name."""
    df = triples
    first_pos: dict[str, str] = {}
    for pos, term in zip(POSITIONS, pattern):
        if is_variable(term):
            name = term[1:]
            if name in first_pos:
                df = df.where(F.col(pos) == F.col(first_pos[name]))
            else:
                first_pos[name] = pos
        else:
            df = df.where(F.col(pos) == F.lit(term))
    return df.select(*[F.col(pos).alias(name) for name, pos in first_pos.items()])


def match(
    triples: DataFrame, patterns: Sequence[Pattern], select: Sequence[str] | None = None
) -> DataFrame:
    """Answers of the conjunction of ``patterns``: one row per combination
    of matching statements with consistent bindings.

    ``select`` names the variables to return (without ``?``), in order; by
    default all, in order of first appearance.  Statements with a null term
    match nothing.
    """
    if not patterns:
        raise ValueError("at least one pattern is needed")
    clean = triples.where(F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull())
    pending = list(patterns)
    result = _bindings(clean, pending.pop(0))
    bound = list(result.columns)
    while pending:
        # Join next a pattern that shares a variable with what is bound.
        for i, pat in enumerate(pending):
            names = [t[1:] for t in pat if is_variable(t)]
            shared = [n for n in dict.fromkeys(names) if n in bound]
            if shared:
                break
        else:
            raise ValueError("patterns must be connected by shared variables")
        right = _bindings(clean, pending.pop(i))
        result = result.join(right, shared)
        bound += [c for c in right.columns if c not in bound]
    return result.select(*(select or bound))


def relevant(patterns: Sequence[Pattern]) -> Column:
    """A predicate true for statements that can match at least one pattern.

    Filtering on it before persisting statements shared by several queries
    keeps only the rows any of them can use.
    """
    any_match = None
    for pattern in patterns:
        cond = F.lit(True)
        for pos, term in zip(POSITIONS, pattern):
            if not is_variable(term):
                cond = cond & (F.col(pos) == F.lit(term))
        any_match = cond if any_match is None else any_match | cond
    return F.coalesce(any_match, F.lit(False)) if any_match is not None else F.lit(True)
