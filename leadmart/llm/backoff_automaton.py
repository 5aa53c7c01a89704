"""A smoothed n-gram model as a weighted automaton with failure arcs.

See Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language
models" (2003).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from leadmart.llm import batches

# End-of-text token, which also serves as the context for the next text's first word.
END = 0

ROOT = 0

# A context with count c gives its backoff distribution a pseudocount of
# PRIOR_WEIGHT * c ** PRIOR_GROWTH. This approximates Witten-Bell's number of distinct
# continuations, which follows such a power law, and requires only the n-gram counts.
PRIOR_WEIGHT, PRIOR_GROWTH = 16.0, 0.75

_LANE_TOKENS = 128


class NGrams(NamedTuple):
    """The distinct n-grams of a single order.

    `context` and `suffix` index the (n-1)-grams obtained by dropping the last and first token,
    respectively. Both are zero for unigrams.
    """

    token: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    count: np.ndarray


class BackoffAutomaton:
    """An automaton with contexts as states and training n-grams as arcs, using log10 weights.

    With prior(h) as above, P(w | h) = (c(hw) + prior(h) * P(w | h')) / (c(h) + prior(h)), where h'
    is h without its first token. A state's failure arc leads to h' and is taken when the state has
    no arc for w. The root has an arc for every token.
    """

    def __init__(self, levels: Sequence[NGrams], unigram_probabilities: np.ndarray):
        self._order = len(levels)
        self._n_tokens = len(levels[0].token)
        state_offsets = batches.lengths_to_offsets(
            np.array([1, *(len(level.token) for level in levels)])
        )
        start_state = (
            state_offsets[1] + np.argmax(levels[0].token == END)
            if self._order > 1
            else ROOT
        )
        arcs, failure_arcs = [], [([ROOT], [0.0])]

        probabilities = unigram_probabilities
        for n, ngrams in enumerate(levels, 1):
            if n > 1:
                context_counts = levels[n - 2].count[ngrams.context]
                prior = _compute_prior(context_counts)
                probabilities = (
                    ngrams.count + prior * probabilities[ngrams.suffix]
                ) / (context_counts + prior)
            target = suffix_state = state_offsets[n - 1] + ngrams.suffix
            if n < self._order:
                ngram_state = state_offsets[n] + np.arange(len(ngrams.token))
                target = np.where(ngrams.count > 0, ngram_state, ROOT)
                failure_arcs.append(
                    (
                        suffix_state,
                        -np.log10(1 + ngrams.count / _compute_prior(ngrams.count)),
                    )
                )
            label = (
                state_offsets[n - 1] + ngrams.context
            ) * self._n_tokens + ngrams.token
            target = np.where(ngrams.token == END, start_state, target)
            has_arc = (ngrams.count > 0) | (n == 1)
            arcs.append(
                (label[has_arc], target[has_arc], np.log10(probabilities[has_arc]))
            )

        labels, targets, weights = map(np.concatenate, zip(*arcs, strict=True))
        sort_idx = np.argsort(labels)
        self._labels = labels[sort_idx]
        self._targets = targets[sort_idx]
        self._weights = weights[sort_idx]
        self._fallbacks, self._penalties = map(
            np.concatenate, zip(*failure_arcs, strict=True)
        )

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's conditional log10 probability in a stream of `END`-terminated texts.

        The stream is split into lanes that are processed in vectorized steps. A state depends only
        on the previous `order - 1` tokens, so each lane reads those first to initialize its state.
        """
        context_len = self._order - 1
        padded = np.pad(
            tokens, (context_len, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        log_probs = np.zeros((context_len + _LANE_TOKENS, len(lane_starts)))
        for step, step_log_probs in enumerate(log_probs):
            step_tokens = padded[lane_starts + step]
            pending = np.arange(len(states))
            while len(pending):
                labels = states[pending] * self._n_tokens + step_tokens[pending]
                has_arc, arc_idx = batches.search_sorted_keys(self._labels, labels)
                matched = pending[has_arc]
                pending = pending[~has_arc]
                step_log_probs[matched] += self._weights[arc_idx]
                states[matched] = self._targets[arc_idx]
                step_log_probs[pending] += self._penalties[states[pending]]
                states[pending] = self._fallbacks[states[pending]]
        return log_probs[context_len:].T.ravel()[: len(tokens)]


def _compute_prior(counts: np.ndarray) -> np.ndarray:
    return PRIOR_WEIGHT * np.maximum(counts, 1) ** PRIOR_GROWTH
