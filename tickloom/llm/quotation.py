"""Score whether a word is quoted rather than used directly, and whether it targets the reader."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import TokenizedTexts
from tickloom.llm.lexicon import normalize_words

# Cue words for reported speech and for second-person address, in four languages.
REPORTING_WORDS = (
    *("called", "quoted", "said", "slur", "term", "word", "wrote"),
    *("nannte", "sagte", "wort", "dit", "mot", "traité", "dijo", "llamó", "palabra"),
)
SECOND_PERSON_WORDS = (
    "you",
    "you're",
    "your",
    "bist",
    "dich",
    "toi",
    "vous",
    "eres",
    "tú",
)
CONTEXT_WORDS, CUE_DECAY = 4, 0.9
SENTENCE_END_PATTERN = r"[.!?]\pP*$"
# The (opening, closing) word patterns for each style of quotation mark.
QUOTATION_MARK_PATTERNS = (
    (r'^\pP*["“„]', r'["”“]\pP*$'),
    (r"^\pP*['‘‚]", r"['’‘]\pP*$"),
    (r"^\pP*«\pP*$|^\pP*[«»]\PP", r"^\pP*»\pP*$|\PP\pP*[«»]\pP*$"),
)
ANY_QUOTE_PATTERN = "[\"“”„'‘’‚«»]"
# Words whose leading apostrophe marks an elision rather than an opening quote.
ELISION_PATTERN = r"(?i)^['‘](tis|twas|em|cause|til|n|\d\ds?)\pP*$"


def compute_context_scores(
    words: TokenizedTexts, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return quotation and second-person scores, from 0 to 1, for the word indices in ``hits``.

    Cue words in a window around each hit are weighted by distance, and count only if they are in
    the same sentence and outside quotations. A hit between paired quotation marks has a quotation
    score of 1 minus its second-person score. A preceding reporting word also marks it as quoted,
    unless a second-person word is at least as close.
    """
    offsets = np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    text_idx = _text_indices(words, hits)
    positions = hits[:, None] + offsets
    in_bounds = (positions >= words.offsets[text_idx, None]) & (
        positions < words.offsets[text_idx + 1, None]
    )
    positions = np.where(in_bounds, positions, hits[:, None])
    context = words.vocabulary.take(words.codes[positions.ravel()])
    is_quoted = _quoted_word_mask(words)

    is_sentence_end = _regex_mask(context, SENTENCE_END_PATTERN).reshape(
        positions.shape
    )
    sentence_idx = np.cumsum(is_sentence_end, axis=1) - is_sentence_end
    is_eligible = (
        in_bounds
        & ~is_quoted[positions]
        & (sentence_idx == sentence_idx[:, offsets == 0])
    )
    weights = is_eligible * CUE_DECAY ** np.maximum(np.abs(offsets) - 1, 0)
    normalized = normalize_words(context)

    def score_cues(cue_words: Sequence[str]) -> np.ndarray:
        is_cue = np.asarray(pc.is_in(normalized, pa.array(cue_words, normalized.type)))
        return is_cue.reshape(positions.shape) * weights

    second_person = score_cues(SECOND_PERSON_WORDS).max(axis=1)
    reporting = score_cues(REPORTING_WORDS)[:, offsets < 0].max(axis=1)
    return (
        np.maximum(
            is_quoted[hits] * (1 - second_person),
            reporting * (reporting > second_person),
        ),
        second_person,
    )


def _text_indices(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, positions, "right") - 1


def _regex_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(strings, pattern))


def _quoted_word_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words between paired quotation marks, however far apart the marks are.

    An opening mark pairs with the next mark of the same style in the text, if that is a closing
    mark. Pairs that enclose an entire text are ignored, since no words remain to attribute the quote.
    """
    candidate_positions = np.flatnonzero(
        _regex_mask(words.vocabulary, ANY_QUOTE_PATTERN)[words.codes]
    )
    candidates = words.vocabulary.take(words.codes[candidate_positions])
    depth_deltas = np.zeros(len(words.codes) + 1, np.int8)
    for open_pattern, close_pattern in QUOTATION_MARK_PATTERNS:
        is_opening = _regex_mask(candidates, open_pattern) & ~_regex_mask(
            candidates, ELISION_PATTERN
        )
        candidate_idx, is_closing = np.nonzero(
            np.stack([is_opening, _regex_mask(candidates, close_pattern)], axis=1)
        )
        positions = candidate_positions[candidate_idx]
        text_idx = _text_indices(words, positions)
        pairs = np.flatnonzero((np.diff(is_closing) == 1) & (np.diff(text_idx) == 0))
        starts = positions[pairs]
        ends = positions[pairs + 1] + 1
        is_partial_span = ends - starts < words.counts[text_idx[pairs]]
        depth_deltas[starts[is_partial_span]] += 1
        depth_deltas[ends[is_partial_span]] -= 1
    return np.cumsum(depth_deltas[:-1], dtype=depth_deltas.dtype) > 0
