"""Brute-force reference implementations, written directly from the definitions."""

import math
import string
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import groupby

import numpy as np

from textscreen.functions.stemming import stem


def _split_word_runs(text):
    def is_word_char(character):
        return character == "_" or unicodedata.category(character)[0] in "LN"

    return [(is_word, "".join(run)) for is_word, run in groupby(text, is_word_char)]


def normalize(text):
    text = "".join(
        " " if run.isdecimal() else run
        for _, run in _split_word_runs((text or "").lower())
    )
    normalized = ""
    for character in text:
        if character in string.punctuation:
            normalized += " "
        elif "\u00c0" <= character <= "\u024f" or "\u1e00" <= character <= "\u1eff":
            normalized += unicodedata.normalize("NFD", character)
        else:
            normalized += character
    normalized = "".join(
        character for character in normalized if not "\u0300" <= character <= "\u036f"
    )
    for letter, replacement in zip("ßæœøđł", "ss ae oe o d l".split()):
        normalized = normalized.replace(letter, replacement)
    return " ".join(normalized.split())


def fill_missing(text):
    return "missing" if text is None else text


def clean_text(text, stop_words):
    words = normalize(fill_missing(text)).split()
    return " ".join(stem(word) for word in words if word not in stop_words)


def text_statistics(text):
    words = text.split()
    punctuation_counts = [
        sum(character in charset for character in text)
        for charset in ("!", "?", ".,;:", "*&$%")
    ]
    distinct_ratio = len(set(words)) / len(words) if words else None
    density = len(words) / len(text) if text else None
    return (
        len(text),
        *punctuation_counts,
        len(words),
        len(set(words)),
        distinct_ratio,
        density,
    )


def model_statistics(text):
    return len(text), len(text.split()), len(set(text.split()))


def terms(text):
    return [run for is_word, run in _split_word_runs(text) if is_word and len(run) > 1]


def build_vocabulary(texts, pruned=True):
    """Map each retained term to its document frequency and IDF, in code point order."""
    n_docs = len(texts)
    doc_freq = Counter(term for text in texts for term in set(terms(text)))
    return {
        term: (doc_freq[term], math.log((1 + n_docs) / (1 + doc_freq[term])) + 1)
        for term in sorted(doc_freq)
        if not pruned
        or (1000 * doc_freq[term] >= n_docs and 100 * doc_freq[term] <= 99 * n_docs)
    }


def term_matrix(texts, vocabulary, weighting):
    columns = {term: index for index, term in enumerate(vocabulary)}
    matrix = np.zeros((len(texts), len(vocabulary)))
    for row, text in zip(matrix, texts):
        for term in terms(text):
            if term in vocabulary:
                row[columns[term]] += vocabulary[term][1] if weighting == "tfidf" else 1
        if weighting == "tfidf" and row.any():
            row /= np.linalg.norm(row)
    return matrix


def token_ids(title, abstract, vocabulary):
    text = unicodedata.normalize("NFD", f"{title or ''} {abstract or ''}".lower())
    words = [""]
    for character in text:
        category = unicodedata.category(character)
        if character in string.punctuation or category[0] == "P":
            words += [character, ""]
        elif category[0] == "Z" or character in "\t\n\v\f\r\x85":
            words.append("")
        elif category != "Mn":
            words[-1] += character
    pieces = [piece for word in words for piece in _spell(word, vocabulary)]
    return [vocabulary[piece] for piece in ["[CLS]", *pieces, "[SEP]"]]


def _spell(word, vocabulary):
    pieces, start = [], 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in vocabulary
        ]
        if not ends or len(word) > 100:
            return ["[UNK]"]
        pieces.append(prefix + word[start : ends[-1]])
        start = ends[-1]
    return pieces


def embedding(tokens, weights):
    vectors = np.array([weights[token] for token in tokens], dtype=np.float64)
    attention = np.exp(vectors @ vectors[0] / math.sqrt(vectors.shape[1]))
    return attention @ vectors / attention.sum()


def confusion_counts(pairs, threshold):
    """Return ``(tp, fp, fn, tn)`` for ``(label, score)`` pairs at the given threshold."""
    counts = Counter((label, score >= threshold) for label, score in pairs)
    return counts[1, True], counts[0, True], counts[1, False], counts[0, False]


def f7_score(pairs, threshold):
    tp, fp, fn, _ = confusion_counts(pairs, threshold)
    return Fraction(50 * tp, 50 * tp + 49 * fn + fp) if tp else Fraction(0)


def best_threshold(pairs):
    return max(
        {score for _, score in pairs}, key=lambda score: (f7_score(pairs, score), score)
    )


def auc(pairs):
    positives, negatives = (
        np.array([score for label, score in pairs if label == target])
        for target in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def leaf_value(nodes, row):
    node = nodes[0]
    while node["feature"] is not None:
        value = row[node["feature"]]
        is_missing = value is None or math.isnan(value)
        goes_left = node["missing_left"] if is_missing else value <= node["threshold"]
        node = nodes[node["left_node"] if goes_left else node["right_node"]]
    return node["leaf_value"]


def predict_probability(trees, row):
    return 1 / (1 + math.exp(-sum(leaf_value(nodes, row) for nodes in trees)))


def assert_matches_svd_projection(coordinates, matrix):
    """Assert that ``coordinates`` are ``matrix``'s rows projected onto its top singular vectors."""
    coordinates = np.array(coordinates)
    expected_norms = np.zeros(coordinates.shape[1])
    singular_values = np.linalg.svd(matrix, compute_uv=False)[: len(expected_norms)]
    expected_norms[: len(singular_values)] = singular_values
    norms = np.linalg.norm(coordinates, axis=0)
    np.testing.assert_allclose(norms, expected_norms, rtol=0.05, atol=1e-7)
    assert norms @ norms >= 0.98 * expected_norms @ expected_norms - 1e-12
    unit_vectors = coordinates[:, norms > 1e-7] / norms[norms > 1e-7]
    np.testing.assert_allclose(
        unit_vectors.T @ unit_vectors, np.eye(unit_vectors.shape[1]), atol=0.02
    )
    assert np.all(
        np.linalg.norm(coordinates, axis=1) <= np.linalg.norm(matrix, axis=1) + 1e-9
    )
    first_seen = {}
    for row, vector in zip(matrix, coordinates):
        np.testing.assert_allclose(
            first_seen.setdefault(row.tobytes(), vector), vector, atol=1e-12
        )
