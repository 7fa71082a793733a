"""Regex rules that match definite secrets, and candidate spans for a model to classify."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickflow.llm.arrays import decode_strings
from clickflow.llm.char_cnn import CONTEXT_CHARS, Snippet


class Rule(NamedTuple):
    """A regex whose last group captures the value, and the minimum length of that value."""

    pattern: re.Pattern
    least_chars: int


def _compile_rule(pattern: str, min_chars: int) -> Rule:
    return Rule(re.compile(pattern, re.ASCII), min_chars)


# Rules whose full match is always reported: a credential assigned to a sensitive key name, a cloud
# access key id, and a long hexadecimal string.
BASE_RULES = {
    "assign": _compile_rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": _compile_rule(r"(AKIA[A-Z0-9]+)", 20),
    "hex": _compile_rule(r"([0-9a-f]{24,})", 24),
}

# Rules whose value is reported only if the model classifies it as a secret: any assigned value, a
# password in a URL, and any long token other than a plain word or number.
CANDIDATE_RULES = {
    "value": _compile_rule(r"""[:=] *["']?([^\s"',;]{6,})""", 6),
    "userinfo": _compile_rule(r"://[^\s:/@]+:([^\s/@]+)@", 4),
    "string": _compile_rule(r"([A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-]={0,2})", 16),
}
RULES = BASE_RULES | CANDIDATE_RULES

WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


class Candidate(NamedTuple):
    """A span in code points (end exclusive), with the rule that matched it and its context."""

    kind: str
    start: int
    end: int
    snippet: Snippet


def find_candidates(text: str, kind: str) -> Iterator[Candidate]:
    """Yield one rule's leftmost non-overlapping matches, skipping values that are too short."""
    pattern, min_chars = RULES[kind]
    for match in pattern.finditer(text):
        start, end = match.span(pattern.groups)
        if (
            end - start < min_chars
            or kind == "string"
            and WORD_OR_NUMBER.fullmatch(match[0])
        ):
            continue
        before = text[max(0, start - CONTEXT_CHARS) : start]
        snippet = Snippet(before, text[start:end], text[end : end + CONTEXT_CHARS])
        yield Candidate(
            kind, match.start() if kind in BASE_RULES else start, end, snippet
        )


def find_all_candidates(texts: pa.Array) -> list[tuple[int, Candidate]]:
    """Return (text index, candidate) pairs for the matches of all rules, ordered by rule.

    Arrow's linear-time regex engine prefilters the texts to those that a rule matches.
    """
    binary_texts = texts.cast(pa.large_binary())
    candidates = []
    for kind, rule in RULES.items():
        matched_idx = np.flatnonzero(
            pc.match_substring_regex(binary_texts, rule.pattern.pattern)
        )
        for text_idx, text in zip(
            matched_idx.tolist(), decode_strings(binary_texts.take(matched_idx))
        ):
            candidates += [
                (text_idx, candidate) for candidate in find_candidates(text, kind)
            ]
    return candidates
