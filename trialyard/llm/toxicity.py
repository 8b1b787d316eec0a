"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A clause's score is the sum, over its matches, of the grammar weight times the head word's severity. A document's
log odds are a baseline plus the sum of its clause scores. Both are reduced for longer texts, which contain more
chance matches. Targeted insults and threats, unless negated or in reported speech, are not discounted by length: the
highest-scoring such clause sets a lower bound on the log odds, regardless of the rest of the text.
Severities and additional insult words and stems are learned from labelled documents.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.llm.abuse_grammar import (
    TARGET_WEIGHT,
    THREAT_WEIGHT,
    WORDS,
    Symbol,
    abuse_grammar,
)
from trialyard.llm.arrays import counts_to_offsets, counts_to_segment_ids, pack, unpack
from trialyard.llm.labelled import sample_labelled_docs
from trialyard.llm.tasks import Batches, map_batches, map_texts, slice_text_batches

# A term is a word or a stem: a prefix of this length plus a hyphen, matching every word with that prefix.
STEM_LETTERS = 5

# Priors for the untrained model: the severity of the grammar's seed words and the log odds of a text with no matches.
SEED_SEVERITY, SEED_BASELINE = 3.0, -3.0

# Clauses get full weight in texts much shorter than this token count, decaying to this fraction in much longer ones.
SHORT_TEXT_TOKENS, LEAST_PROMINENCE = 100, 0.2

# Only targeted insults and threats that are neither negated nor in reported speech reach this weight.
_DIRECT_WEIGHT = min(TARGET_WEIGHT, THREAT_WEIGHT)

# The L2 penalty keeps severities near their priors; the L1 penalty keeps most learned terms at 0.
_RIDGE = 0.005
_LASSO = 0.05
_STEPS = 600
_STEP_SIZE = 0.15

_SYMBOL_OF_WORD = {
    word: symbol for symbol, words in WORDS.items() for word in words.split()
} | {"\n": Symbol.LINE_END}
_SEED_TERMS = [
    word
    for word, symbol in _SYMBOL_OF_WORD.items()
    if symbol in (Symbol.INSULT, Symbol.HARM)
]

# Unicode punctuation patterns and their ASCII replacements.
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "’": "'",
    "[…。]": ".",
    r"[‘–—¡¿\x{A0}\x{202F}]": " ",
}
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.!?;"\n'))


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term ``severities``. The base log odds for a text of n tokens are ``baseline + per_length * log(n)``."""

    severities: dict[str, float]
    baseline: float = SEED_BASELINE
    per_length: float = 0.0

    def assess(self, texts: pa.Array) -> dict[str, np.ndarray]:
        matches = _match(texts, list(self.severities))
        match_scores = (
            matches.weight
            * np.fromiter(self.severities.values(), np.float64)[matches.term]
        )
        _, first_match_idx, clause_idx = np.unique(
            matches.clause, return_index=True, return_inverse=True
        )
        clause_scores = np.bincount(clause_idx, match_scores)
        doc_idx = matches.document[first_match_idx]
        max_clause_scores = np.zeros(len(texts))
        np.maximum.at(max_clause_scores, doc_idx, clause_scores)
        bias = self.baseline + self.per_length * np.log(matches.n_tokens)
        doc_scores = _prominence(matches.n_tokens) * np.bincount(
            doc_idx, clause_scores, len(texts)
        )
        log_odds = bias + doc_scores
        direct = np.bincount(
            clause_idx, match_scores * (matches.weight >= _DIRECT_WEIGHT)
        )
        np.maximum.at(log_odds, doc_idx[direct > 0], self.baseline + direct[direct > 0])
        return {
            "score": _sigmoid(log_odds),
            "n_clauses": np.bincount(doc_idx, minlength=len(texts)),
            "worst_clause": max_clause_scores,
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Fit a toxicity model using ``labels`` (``doc_id``, ``label``), where 1 is toxic and 0 is non-toxic.

    ``max_examples`` caps the labelled sample. The ``max_terms`` terms most strongly associated with the label become
    candidate insults. Grammar matching runs on the executors; only the sums per example and term are collected.
    Falls back to the grammar's seed words unless the sample contains both classes.
    """
    examples = sample_labelled_docs(docs, labels, max_examples)
    # Longer texts contain more terms, so weight the toxic base rate by text length.
    toxic_share = examples.agg(
        F.expr("try_divide(sum(label * length(text)), sum(length(text)))")
    ).first()[0]
    if toxic_share is None or not 0 < toxic_share < 1:
        return ToxicityModel(dict.fromkeys(_SEED_TERMS, SEED_SEVERITY))
    terms = list(
        dict.fromkeys(
            _SEED_TERMS + _select_candidate_terms(examples, toxic_share, max_terms)
        )
    )
    schema = "label double, n_tokens long, terms array<long>, weights array<double>"
    hashed = examples.withColumn("draw", F.xxhash64("text"))
    sample = (
        map_batches(hashed, partial(_sum_matches, terms=terms), f"draw long, {schema}")
        .toArrow()
        .sort_by("draw")
    )
    return _fit_logistic_regression(sample.combine_chunks().to_batches()[0], terms)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), matched ``n_clauses`` and ``worst_clause`` score.

    The score depends only on the full text, so duplicate rows get the same score. Null or empty texts have no
    matches and get the baseline. Other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        docs, model.assess, "score double, n_clauses long, worst_clause double"
    )


class _Matches(NamedTuple):
    """Parallel arrays with one entry per (match, head word term) pair, plus ``n_tokens`` per text."""

    document: np.ndarray
    clause: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    n_tokens: np.ndarray


def _tokenise(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return lowercase word and punctuation tokens and the count per text. A newline is appended to each text."""
    normalised = pc.utf8_lower(texts.cast(pa.string()))
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        normalised = pc.replace_substring_regex(normalised, pattern, replacement)
    data, offsets = unpack(pc.binary_join_element_wise(normalised, "", "\n"))
    is_letter = _IS_LETTER[data]
    is_punctuation = _IS_PUNCTUATION[data]
    is_letter[1:-1] |= (data[1:-1] == ord("'")) & is_letter[:-2] & is_letter[2:]
    is_start = is_punctuation | (is_letter > np.concatenate([[False], is_letter[:-1]]))
    in_token = is_letter | is_punctuation
    tokens = pack(
        data[in_token], np.flatnonzero(np.append(is_start[in_token], True))
    ).view(pa.string())
    return tokens.dictionary_encode(), np.diff(
        np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def _words_and_stems(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the words and their stems. The stem is null for words shorter than ``STEM_LETTERS``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), "", "-"
    )
    return words, pc.if_else(
        pc.greater_equal(pc.utf8_length(words), STEM_LETTERS), stems, None
    )


def _index_in(values: pa.Array, vocabulary: list[str]) -> np.ndarray:
    return (
        pc.index_in(values, pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
    )


def _match(texts: pa.Array, terms: list[str]) -> _Matches:
    tokens, counts = _tokenise(texts)
    word_ids = tokens.indices.to_numpy()
    doc_idx = counts_to_segment_ids(counts)
    term_ids = np.stack(
        [_index_in(form, terms) for form in _words_and_stems(tokens.dictionary)], axis=1
    )
    roles = np.array([*_SYMBOL_OF_WORD.values(), Symbol.OTHER])[
        _index_in(tokens.dictionary, list(_SYMBOL_OF_WORD))
    ]
    roles[(roles == Symbol.OTHER) & (term_ids >= 0).any(axis=1)] = Symbol.INSULT
    # Texts without a head word are safe to skip: they cannot match, and each newline resets the grammar's state.
    has_head = (
        np.bincount(
            doc_idx[np.isin(roles, [Symbol.INSULT, Symbol.HARM])[word_ids]],
            minlength=len(texts),
        )
        > 0
    )
    word_ids = word_ids[has_head[doc_idx]]
    doc_idx = doc_idx[has_head[doc_idx]]
    symbols = roles[word_ids]
    weights = abuse_grammar().run(symbols)
    clause_idx = np.cumsum(np.isin(symbols, [Symbol.CLAUSE_END, Symbol.LINE_END]))
    matched = np.flatnonzero(weights)
    match_idx, form = np.nonzero(term_ids[word_ids[matched]] >= 0)
    pos = matched[match_idx]
    return _Matches(
        doc_idx[pos],
        clause_idx[pos],
        term_ids[word_ids[pos], form],
        weights[pos],
        counts,
    )


def _select_candidate_terms(
    examples: DataFrame, toxic_share: float, max_terms: int
) -> list[str]:
    """Return the terms most overrepresented in toxic documents, ranked by log-likelihood ratio."""
    counts = map_batches(
        examples, _count_terms, "term string, toxic double, total long"
    )
    totals = counts.groupBy("term").agg(
        F.expr("sum(toxic) AS toxic"), F.expr("sum(total) AS total")
    )
    log_likelihood_ratio = F.expr(
        f"toxic * ln(toxic / total / {toxic_share!r}d)"
        f" + coalesce((total - toxic) * ln((1 - toxic / total) / {1 - toxic_share!r}d), 0)"
    )
    candidates = totals.filter(
        f"toxic >= 2 AND toxic / total > {(1 + 2 * toxic_share) / 3!r}d"
    )
    return [
        row.term
        for row in candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's toxic and total document frequency per batch."""
    for batch in slice_text_batches(batches):
        tokens, counts = _tokenise(batch["text"])
        for form in _words_and_stems(tokens.dictionary):
            terms = form.dictionary_encode(null_encoding="encode")
            size = len(terms.dictionary)
            pairs = np.sort(
                counts_to_segment_ids(counts) * size
                + terms.indices.to_numpy()[tokens.indices.to_numpy()]
            )
            doc_idx, term_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], size)
            toxic = np.bincount(term_ids, batch["label"].to_numpy()[doc_idx])
            total = np.bincount(term_ids)
            yield pa.record_batch(
                {"term": terms.dictionary, "toxic": toxic, "total": total}
            ).drop_null()


def _sum_matches(batches: Batches, terms: list[str]) -> Batches:
    for batch in slice_text_batches(batches):
        matches = _match(batch["text"], terms)
        pairs, inverse = np.unique(
            matches.document * len(terms) + matches.term, return_inverse=True
        )
        offsets = counts_to_offsets(
            np.bincount(pairs // len(terms), minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "n_tokens": matches.n_tokens,
                "terms": pa.ListArray.from_arrays(offsets, pairs % len(terms)),
                "weights": pa.ListArray.from_arrays(
                    offsets, np.bincount(inverse, matches.weight).astype(np.float64)
                ),
            }
        )


def _fit_logistic_regression(sample: pa.RecordBatch, terms: list[str]) -> ToxicityModel:
    """Fit non-negative severities by logistic regression with Adam. Terms that only co-occur with insults go to 0."""
    labels = sample["label"].to_numpy()
    log_length = np.log(sample["n_tokens"].to_numpy())
    example_idx = pc.list_parent_indices(sample["terms"]).to_numpy()
    term_ids = sample["terms"].flatten().to_numpy()
    weights = (
        sample["weights"].flatten().to_numpy()
        * _prominence(sample["n_tokens"].to_numpy())[example_idx]
    )
    prior = np.array(
        [SEED_BASELINE, 0.0, *(SEED_SEVERITY * (name in _SEED_TERMS) for name in terms)]
    )
    params, moment1, moment2 = prior.copy(), np.zeros_like(prior), np.zeros_like(prior)
    for step in range(1, _STEPS + 1):
        doc_scores = np.bincount(
            example_idx, weights * params[2:][term_ids], len(labels)
        )
        error = _sigmoid(params[0] + params[1] * log_length + doc_scores) - labels
        term_gradient = np.bincount(
            term_ids, weights * error[example_idx], len(terms)
        ) + _LASSO * (prior[2:] == 0)
        gradient = np.concatenate(
            [[error.sum(), error @ log_length], term_gradient]
        ) + _RIDGE * (params - prior)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        params -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * moment1
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        params[1], params[2:] = min(params[1], 0), params[2:].clip(0)
    severities = {
        name: severity
        for name, severity in zip(terms, params[2:].tolist())
        if severity > 0
    }
    return ToxicityModel(severities, *params[:2].tolist())


def _prominence(n_tokens: np.ndarray) -> np.ndarray:
    return LEAST_PROMINENCE + (1 - LEAST_PROMINENCE) * SHORT_TEXT_TOKENS / (
        SHORT_TEXT_TOKENS + n_tokens
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
