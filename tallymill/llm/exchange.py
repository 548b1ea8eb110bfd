"""Exchange clustering of words (Kneser and Ney, 1993).

Up to a constant, the log-likelihood of a class bigram model is ``sum f(N(c, d)) - 2 sum f(N(c))`` with
``f(n) = n log n``. Each word is greedily reassigned to the class that increases the log-likelihood most.
"""

import numpy as np

# The end-of-document token has its own class. Rare words start in the next class, which also covers unseen words.
END_CLASS, RARE_CLASS = 0, 1
FIXED_CLASSES = 2

MAX_SWEEPS = 12


def exchange_classes(bigrams: np.ndarray, class_count: int) -> np.ndarray:
    """Assign a class to each row of a square matrix of bigram counts.

    The first two rows represent the end-of-document token and all rare words, and their classes are fixed. The other
    rows are words in descending frequency order. They are initialised round-robin and then reassigned until
    convergence, for at most ``MAX_SWEEPS`` passes.
    """
    classes = np.arange(len(bigrams))
    classes[FIXED_CLASSES:] = FIXED_CLASSES + np.arange(
        len(bigrams) - FIXED_CLASSES
    ) % (class_count - FIXED_CLASSES)
    pair_counts = class_bigrams(bigrams, classes, class_count)
    for _ in range(MAX_SWEEPS):
        previous_classes = classes.copy()
        for word in range(FIXED_CLASSES, len(bigrams)):
            classes[word] = _reassign_word(word, bigrams, classes, pair_counts)
        if (classes == previous_classes).all():
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    one_hot = np.eye(class_count)[classes]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Compute the class-dependent part of the log-likelihood from class bigram counts."""
    return float(
        _n_log_n(pair_counts).sum() - 2 * _n_log_n(pair_counts.sum(axis=1)).sum()
    )


def context_gains(pair_counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain per neighbour of assigning a word to each class.

    Columns are candidate classes. Rows are the preceding word's classes, followed by the next word's classes.
    This is a first-order approximation of the exchange criterion, sufficient for words too rare to affect class counts.
    """
    smoothed = pair_counts + 0.5
    affinity = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True) / smoothed.sum(axis=0)
    )
    return np.vstack([affinity, affinity.T])


def _reassign_word(
    word: int, bigrams: np.ndarray, classes: np.ndarray, pair_counts: np.ndarray
) -> int:
    """Move the word's counts to its best class, updating ``pair_counts`` in place, and return that class."""
    old_class = classes[word]
    self_count = bigrams[word, word]
    outgoing, incoming = (
        np.bincount(classes, counts, len(pair_counts))
        for counts in (bigrams[word], bigrams[:, word])
    )
    word_count = outgoing.sum()
    outgoing[old_class] -= self_count
    incoming[old_class] -= self_count
    _add_word_counts(pair_counts, old_class, -incoming, -outgoing, -self_count)

    base = _n_log_n(pair_counts)
    diag = pair_counts.diagonal()
    totals = pair_counts.sum(axis=1) + incoming
    deltas = (
        _n_log_n(pair_counts + outgoing)
        - base
        + (_n_log_n(pair_counts + incoming[:, None]) - base).T
    )
    gains = (
        deltas.sum(axis=1)
        - deltas.diagonal()
        + _n_log_n(diag + incoming + outgoing + self_count)
        - base.diagonal()
    )
    gains -= 2 * (_n_log_n(totals + word_count) - _n_log_n(totals))
    best_class = FIXED_CLASSES + int(gains[FIXED_CLASSES:].argmax())
    new_class = (
        best_class
        if gains[best_class] > gains[old_class] + 1e-9 * word_count
        else old_class
    )
    _add_word_counts(pair_counts, new_class, incoming, outgoing, self_count)
    return new_class


def _add_word_counts(
    pair_counts: np.ndarray,
    class_id: int,
    incoming: np.ndarray,
    outgoing: np.ndarray,
    self_count: float,
) -> None:
    pair_counts[class_id] += outgoing
    pair_counts[:, class_id] += incoming
    pair_counts[class_id, class_id] += self_count


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
