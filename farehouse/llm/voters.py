"""Cheap, noisy labelling functions (LFs) for toxicity: lexicons and regex patterns that either fire or abstain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.terms import find_term_occurrences

# Learned terms are split into tiers starting at these ranks. Each tier is distributed round-robin across lexicons.
TIER_STARTS = (0, 48, 192)
LEXICONS_PER_TIER = 3


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that fires when a text contains one of its ``terms`` or matches its RE2 ``pattern``."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None


# Common abusive English, by category. The learned lexicons cover other languages and corpus-specific usage.
SEED_LABELLING_FUNCTIONS = (
    LabellingFunction(
        "insults",
        (
            "idiot",
            "idiot*",
            "moron",
            "moron*",
            "imbecile",
            "stupid",
            "dumbass",
            "loser",
            "jerk",
        ),
    ),
    LabellingFunction(
        "contempt",
        (
            "scum",
            "vermin",
            "filth",
            "trash",
            "worthless",
            "pathetic",
            "disgusting",
            "subhuman",
        ),
    ),
    LabellingFunction(
        "profanity",
        ("fuck", "fuck*", "shit", "bullshit", "asshole", "bastard", "bitch", "bitch*"),
    ),
    LabellingFunction(
        "name_calling",
        pattern=r"(?i)you(?:'re| are) (?:such |so |just )?(?:an? )?(?:idiot|fool|dumb|useless)",
    ),
    LabellingFunction(
        "threats",
        pattern=r"(?i)(?:will|'ll|gonna|going to) (?:kill|hurt|destroy) you|hope you die|kill yourself",
    ),
    LabellingFunction(
        "dismissal",
        pattern=r"(?i)shut up|go to hell|screw you|nobody (?:likes|wants) you",
    ),
    LabellingFunction(
        "masked_profanity",
        pattern=r"(?i)f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole",
    ),
)


def build_tiered_lexicons(ranked_terms: Sequence[str]) -> tuple[LabellingFunction, ...]:
    """Build lexicons from terms ranked best first. Tiers differ in accuracy; several lexicons in a tier can agree."""
    lexicons = (
        LabellingFunction(
            f"learned_{tier}_{idx}",
            tuple(ranked_terms[start + idx : end : LEXICONS_PER_TIER]),
        )
        for tier, (start, end) in enumerate(pairwise((*TIER_STARTS, None)))
        for idx in range(LEXICONS_PER_TIER)
    )
    return tuple(lexicon for lexicon in lexicons if lexicon.terms)


def apply_labelling_functions(
    lfs: Sequence[LabellingFunction], texts: pa.Array
) -> np.ndarray:
    """Return a bitmask for each text, with bit i set if the i-th labelling function fires."""
    term_masks: dict[str, int] = {}
    votes = np.zeros(len(texts), np.int64)
    for bit, lf in enumerate(lfs):
        for term in lf.terms:
            term_masks[term] = term_masks.get(term, 0) | 1 << bit
        if lf.pattern:
            votes[
                pc.match_substring_regex(texts, lf.pattern).to_numpy(
                    zero_copy_only=False
                )
            ] |= (1 << bit)
    _, text_idx, term = find_term_occurrences(texts, list(term_masks))
    np.bitwise_or.at(
        votes, text_idx, np.array(list(term_masks.values()), np.int64)[term]
    )
    return votes


def unpack_votes(votes: np.ndarray, n_lfs: int) -> np.ndarray:
    """Unpack the bitmasks from :func:`apply_labelling_functions` into a binary matrix with one row per bitmask."""
    return (votes[:, None] >> np.arange(n_lfs) & 1).astype(np.int8)
