"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

A state is a context of up to n - 1 tokens, and each n-gram seen in training is an arc weighted by
its log-probability. If a state has no arc for a token, a failure arc backs off to the next shorter
context, weighted by the probability mass that the state reserves for unseen tokens. The root state
(the empty context) has an arc for every token.

Tokens are integer ids. `END_TOKEN` terminates each text and serves as the initial context of the
next, so any number of texts can be concatenated into one stream with a leading `END_TOKEN`.
"""

from dataclasses import dataclass

import numpy as np

END_TOKEN = 0

_ROOT_STATE = 0
_NONE = -1
_STEPS_PER_LANE = 64


@dataclass(frozen=True)
class Smoothing:
    """Parameters for hierarchical Dirichlet smoothing of a context's counts.

        P(w | h) = (c(h w) + m * P(w | h without its first token)) / (c(h) + m)

    The prior mass `m = prior_weight * c(h) ** prior_growth` models the growth in the number of
    distinct tokens that follow a context. Unigrams use add-one smoothing.
    """

    prior_weight: float = 16.0
    prior_growth: float = 0.75


@dataclass(frozen=True)
class Ngrams:
    """The distinct n-grams of one length in a stream, sorted by `prefix` and then by `token`.

    `prefix` and `suffix` are the ids of the (n - 1)-grams obtained by dropping the last and the
    first token, respectively. `count` is the number of occurrences ending at a training position.
    """

    prefix: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    count: np.ndarray


def extract_ngrams(
    stream: np.ndarray, train_mask: np.ndarray, order: int
) -> list[Ngrams]:
    """Return the n-grams of each length up to `order`, without crossing text boundaries."""
    vocab_size = int(stream.max()) + 1
    zeros = np.zeros(vocab_size, np.int32)
    levels = [
        Ngrams(
            zeros,
            np.arange(vocab_size),
            zeros,
            np.bincount(stream[train_mask], minlength=vocab_size),
        )
    ]
    ngram_id_at = stream
    for length in range(2, order + 1):
        can_extend = (ngram_id_at[:-1] != _NONE) & (
            (stream[:-1] != END_TOKEN) | (length == 2)
        )
        end_positions = 1 + np.flatnonzero(can_extend)
        keys, ngram_ids = np.unique(
            ngram_id_at[end_positions - 1].astype(np.int64) * vocab_size
            + stream[end_positions],
            return_inverse=True,
        )
        prefix, token = (part.astype(np.int32) for part in np.divmod(keys, vocab_size))
        suffix = np.empty(len(keys), np.int32)
        suffix[ngram_ids] = ngram_id_at[end_positions]
        count = np.bincount(ngram_ids[train_mask[end_positions]], minlength=len(keys))
        levels.append(Ngrams(prefix, token, suffix, count))
        ngram_id_at = np.full(len(stream), _NONE, np.int32)
        ngram_id_at[end_positions] = ngram_ids
    return levels


class BackoffAutomaton:
    """The model's states and arcs that are reachable from a stream with the given n-grams.

    `counts` holds the n-gram counts over the full training corpus, one array per level.
    `unigram_probs` holds the smoothed probability of each token.
    """

    def __init__(
        self,
        levels: list[Ngrams],
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> None:
        self._order = len(levels)
        self._size = len(unigram_probs)
        # An n-gram's state id is its id within the level plus that level's offset.
        offsets = np.cumsum([_ROOT_STATE, 1, *map(len, counts)])
        start_state = offsets[1] + END_TOKEN if self._order > 1 else _ROOT_STATE
        arcs, failure_arcs = [], [([_ROOT_STATE], [0.0])]
        probabilities = unigram_probs
        for depth, (level, count) in enumerate(zip(levels, counts)):
            if depth:
                context_counts = counts[depth - 1]
                prior_mass = (
                    smoothing.prior_weight
                    * np.maximum(context_counts, 1) ** smoothing.prior_growth
                )
                total_mass = context_counts + prior_mass
                failure_arcs.append(
                    (
                        offsets[depth - 1] + levels[depth - 1].suffix,
                        np.log10(prior_mass / total_mass),
                    )
                )
                probabilities = (
                    count + prior_mass[level.prefix] * probabilities[level.suffix]
                )
                probabilities /= total_mass[level.prefix]
            seen = np.flatnonzero(count) if depth else np.arange(len(count))
            is_max_order = depth + 1 == self._order
            target = (
                offsets[depth] + level.suffix[seen]
                if is_max_order
                else offsets[depth + 1] + seen
            )
            source = offsets[depth] + level.prefix[seen]
            token = level.token[seen]
            target = np.where(token == END_TOKEN, start_state, target)
            arcs.append(
                (source * self._size + token, np.log10(probabilities[seen]), target)
            )
        self._arcs, self._arc_weights, self._arc_targets = map(
            np.concatenate, zip(*arcs)
        )
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last n - 1 tokens, so the stream is split into vectorized lanes
        that advance in lockstep. Each lane recovers its initial state by replaying those tokens.
        """
        lane_starts = np.arange(0, len(stream), _STEPS_PER_LANE)
        states = np.full(len(lane_starts), _ROOT_STATE, np.int64)
        weights = np.empty((len(lane_starts), _STEPS_PER_LANE))
        for step in range(1 - self._order, _STEPS_PER_LANE):
            weights[:, max(step, 0)] = self._read(
                states, stream.take(lane_starts + step, mode="clip")
            )
        return weights.ravel()[: len(stream)]

    def _read(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token, backing off as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_keys = states[pending] * self._size + tokens[pending]
            sort_order = np.argsort(arc_keys)
            pending = pending[sort_order]
            arc_keys = arc_keys[sort_order]
            arc_indices = np.minimum(
                np.searchsorted(self._arcs, arc_keys), len(self._arcs) - 1
            )
            found = self._arcs[arc_indices] == arc_keys
            matched = pending[found]
            arc_indices = arc_indices[found]
            pending = pending[~found]
            weights[matched] += self._arc_weights[arc_indices]
            states[matched] = self._arc_targets[arc_indices]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights
