"""Wrapper induction: union-free regular expressions for a host's pages (Crescenzi et al., 2001).

A wrapper is initialised from one page and generalised by aligning it with each subsequent page.
Text mismatches become data slots. On a tag mismatch, a repeating sequence becomes a repeated
group, and any other becomes optional. Two wrappers align in the same way, so tasks can learn from
their own pages and then merge their partial results. Terms are never pruned, because one that is
rare in one task may recur in others.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import chain, groupby
from operator import attrgetter

from linkgauge.llm.markup import GROUP, TEXT, Term

# Maximum number of distinct siblings in a repeated group.
MAX_GROUP_TERMS = 4

_SERIALISED_FIELDS = (
    "tag key role optional repeated occurrences pages chars link_chars fixed".split()
)

Run = list[Term]


def merge_wrapper(wrapper: Term, other: Term, same_pages: bool = False) -> None:
    """Generalise ``wrapper`` in place to also match ``other``, which must not be reused afterwards."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.occurrences += other.occurrences
    wrapper.pages = (
        max(wrapper.pages, other.pages) if same_pages else wrapper.pages + other.pages
    )
    if wrapper.tag == TEXT:
        wrapper.chars += other.chars
        wrapper.link_chars += other.link_chars
        if same_pages:
            wrapper.fixed += other.fixed
        elif wrapper.fixed:
            wrapper.fixed = sorted(set(wrapper.fixed).intersection(other.fixed))
    elif _get_keys(wrapper.body) == _get_keys(other.body):
        for child, other_child in zip(wrapper.body, other.body, strict=True):
            merge_wrapper(child, other_child, same_pages)
    else:
        wrapper.body = _resolve_mismatches(wrapper.body, other.body, same_pages)


def match(wrapper: Term, page: Term) -> Iterator[tuple[Term, Term]]:
    """Yield a (page term, wrapper term) pair for each term of ``page`` that the wrapper matches."""
    stack = [(wrapper, page)]
    while stack:
        wrapper_term, page_term = stack.pop()
        yield page_term, wrapper_term
        if _get_keys(wrapper_term.body) == _get_keys(page_term.body):
            stack += zip(wrapper_term.body, page_term.body, strict=True)
            continue
        page_term.body = _form_groups(
            page_term.body, _get_known_groups(wrapper_term.body)
        )
        for wrapper_run, page_run in _align(wrapper_term.body, page_term.body):
            if len(wrapper_run) == len(page_run):
                stack += zip(wrapper_run, page_run, strict=True)
            elif len(wrapper_run) == 1:
                stack += ((wrapper_run[0], term) for term in page_run)


def walk(term: Term) -> Iterator[Term]:
    """Yield a term and all its descendants in document order."""
    stack = [term]
    while stack:
        yield (term := stack.pop())
        stack += reversed(term.body)


def expression(term: Term) -> str:
    """Render the wrapper as text, such as ``<ul>(<li>#text</li>)+</ul>``."""
    if term.tag == TEXT:
        rendered = "#fixed" if term.fixed and term.occurrences == term.pages else TEXT
    else:
        rendered = "".join(map(expression, term.body))
        if term.tag != GROUP:
            rendered = f"<{term.key.partition(':')[0]}>{rendered}</{term.tag}>"
    quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
    return f"({rendered}){quantifier}" if quantifier else rendered


def dumps(wrapper: Term) -> str:
    def encode_term(term: Term) -> list:
        return [*attrgetter(*_SERIALISED_FIELDS)(term), term.body]

    return json.dumps(wrapper, default=encode_term, separators=(",", ":"))


def loads(serialised: str) -> Term:
    def decode_term(values: list) -> Term:
        *fields, body = values
        return Term(
            **dict(zip(_SERIALISED_FIELDS, fields, strict=True)),
            body=list(map(decode_term, body)),
        )

    return decode_term(json.loads(serialised))


def _get_keys(terms: list[Term]) -> list[str]:
    return [term.key for term in terms]


def _group_runs(terms: list[Term]) -> tuple[list[Run], tuple[str, ...]]:
    """Group consecutive siblings by key and return the runs and their keys."""
    runs = [list(run) for _, run in groupby(terms, attrgetter("key"))]
    return runs, tuple(run[0].key for run in runs)


def _align(left: list[Term], right: list[Term]) -> Iterator[tuple[Run, Run]]:
    """Yield aligned pairs of runs in order. An unmatched run is paired with an empty list."""
    (left_runs, left_keys), (right_runs, right_keys) = _group_runs(left), _group_runs(
        right
    )
    if left_keys == right_keys:
        yield from zip(left_runs, right_runs, strict=True)
        return
    for opcode, *bounds in SequenceMatcher(None, left_keys, right_keys).get_opcodes():
        left_block, right_block = (
            left_runs[slice(*bounds[:2])],
            right_runs[slice(*bounds[2:])],
        )
        if opcode == "equal":
            yield from zip(left_block, right_block, strict=True)
        else:
            yield from ((run, []) for run in left_block)
            yield from (([], run) for run in right_block)


def _resolve_mismatches(
    left: list[Term], right: list[Term], same_pages: bool
) -> list[Term]:
    groups = _get_known_groups(left + right)
    if groups or _group_runs(left)[1] != _group_runs(right)[1]:
        left = _form_groups(left, groups)
        right = _form_groups(right, groups)
        repeats = _find_tandem_repeats(left) | _find_tandem_repeats(right)
        left = _form_groups(left, repeats)
        right = _form_groups(right, repeats)
    resolved = []
    for left_run, right_run in _align(left, right):
        if left_run and right_run:
            if len(left_run) != len(right_run):
                left_run = [_collapse_run(left_run)]
                right_run = [_collapse_run(right_run)]
            for left_term, right_term in zip(left_run, right_run, strict=True):
                merge_wrapper(left_term, right_term, same_pages)
        else:
            for term in left_run or right_run:
                term.optional = True
        resolved += left_run or right_run
    return resolved


def _collapse_run(run: Run) -> Term:
    first, *others = run
    for other in others:
        merge_wrapper(first, other, same_pages=True)
    first.repeated = True
    return first


def _get_known_groups(terms: list[Term]) -> set[tuple[str, ...]]:
    return {tuple(term.key.split()) for term in terms if term.tag == GROUP}


def _find_tandem_repeats(terms: list[Term]) -> set[tuple[str, ...]]:
    """Return the sequences of distinct element keys that occur twice in a row."""
    _, keys = _group_runs(terms)
    return {
        sequence
        for size in range(2, MAX_GROUP_TERMS + 1)
        for start in range(len(keys) - 2 * size + 1)
        if (sequence := keys[start : start + size])
        == keys[start + size : start + 2 * size]
        and len(set(sequence)) == size
        and " " not in "".join(sequence)
    }


def _form_groups(terms: list[Term], groups: set[tuple[str, ...]]) -> list[Term]:
    """Wrap each occurrence of a key sequence from ``groups`` in a ``GROUP`` term."""
    if not groups:
        return terms
    (runs, keys), grouped_terms, start = _group_runs(terms), [], 0
    while start < len(runs):
        candidates = (
            keys[start : start + size] for size in range(MAX_GROUP_TERMS, 1, -1)
        )
        if group := next(
            (sequence for sequence in candidates if sequence in groups), None
        ):
            members = list(chain(*runs[start : start + len(group)]))
            grouped_terms.append(Term(GROUP, " ".join(group), members))
            start += len(group)
        else:
            grouped_terms += runs[start]
            start += 1
    return grouped_terms
