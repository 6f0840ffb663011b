"""Toxicity scoring trained on confirmed toxic documents and unlabelled text.

No document is treated as a negative example, and there is no built-in word list. The *terms* of a
text are its hashed words and their stems. Terms far more frequent in confirmed documents than in
the whole corpus become the features of a non-negative positive-unlabelled (PU) classifier.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.llm.arrays import (
    to_list_array,
    to_struct_array,
    mix,
    find_run_offsets,
    iter_text_slices,
)
from sessionworth.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from sessionworth.llm.tasks import configure_executors
from sessionworth.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from sessionworth.sources.scratch import materialize

_TERM_BITS = 23
_STEM_BYTES = (4, 5, 6, 7, 8)
_MAX_CANDIDATES = 1 << 18
_MAX_FEATURES = 1 << 14
# Log-likelihood ratio at which a term's confidence weight is 0.5.
_HALF_EVIDENCE = 10.0
_L2_PENALTY = 3e-5


@dataclass(frozen=True)
class _Vocabulary:
    """Maps each term to a feature column and a per-occurrence value."""

    terms: np.ndarray
    values: np.ndarray

    def uses(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and feature column of each occurrence of a vocabulary term."""
        word_indices, terms = _extract_terms(words)
        columns = self._columns[terms]
        in_vocabulary = np.flatnonzero(columns >= 0)
        return word_indices[in_vocabulary], columns[in_vocabulary]

    def features(self, texts: pa.Array) -> SparseRows:
        """Return weighted term counts per text, normalized by ``sqrt(1 + word_count / 100)``."""
        words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
        word_indices, columns = self.uses(words)
        rows, columns, counts = _count_pairs(words.text_of(word_indices), columns)
        normalized = (
            counts * self.values[columns] / np.sqrt(1 + words.counts[rows] / 100)
        )
        return SparseRows(len(texts), rows, columns, normalized)

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.full(1 << _TERM_BITS, -1, np.min_scalar_type(-1 - len(self.terms)))
        columns[self.terms] = np.arange(len(self.terms))
        return columns


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted linear classifier with a bounded vocabulary, one weight per term and a bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        prior: float | None = None,
        max_positives: int = 20_000,
        max_unlabelled: int = 60_000,
    ) -> "ToxicityModel":
        """Fit on the positives in ``labels (doc_id, toxic)``, using the corpus as unlabelled data.

        ``prior`` is the fraction of toxic documents in the corpus. By default it is estimated from
        the non-null labels, so pass it if only toxic documents were labelled. Terms are counted
        over all documents; weights are fitted on samples of at most ``max_positives`` positives
        and about ``max_unlabelled`` corpus documents.

        An id is positive if any of its labels is 1. Rows with a null id are unlabelled, and rows
        are not deduplicated. If no term is discriminative, every score is the prior, capped at 0.5.
        """
        if prior is not None and not 0 < prior < 1:
            raise ValueError("the prior must lie strictly between 0 and 1")
        configure_executors(documents.sparkSession)
        if prior is None:
            toxic_count, labelled_count = labels.selectExpr(
                "count_if(toxic = 1)", "count(toxic)"
            ).first()
            prior = (toxic_count + 1) / (labelled_count + 2)
        sample_df = materialize(
            _sample_training_documents(documents, labels, max_positives, max_unlabelled)
        )
        terms, llr = _select_discriminative_terms(
            documents, sample_df.filter("is_positive"), prior
        )
        if not len(terms):
            return cls(terms, llr, min(0.0, float(np.log(prior / (1 - prior)))))

        confidence = llr / (llr + _HALF_EVIDENCE)
        examples = _build_training_examples(sample_df, _Vocabulary(terms, confidence))
        weights, bias = fit_non_negative_pu(*examples, prior, _L2_PENALTY / llr)
        return cls(terms, weights * confidence, bias)

    def score(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add a document-level ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

        Existing columns with those names are replaced; others are preserved. A null or empty text
        gets the lowest possible score.
        """
        configure_executors(documents.sparkSession)
        vocabulary = _Vocabulary(self.terms, self.weights)
        bias = self.bias

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            unit_weights = np.ones(len(vocabulary.terms))
            margins = [
                vocabulary.features(text_slice).times(unit_weights)
                for text_slice in iter_text_slices(texts)
            ]
            return pa.array(sigmoid(np.concatenate(margins) + bias))

        # Mark the UDF nondeterministic so filter pushdown on the score does not evaluate it twice.
        scored_df = documents.withColumn("score", score.asNondeterministic()("text"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every term (whole words and prefix stems)."""
    word_indices = [np.arange(len(words.starts))]
    hashes = [words.hashes]
    lengths = words.ends - words.starts
    prefixes = words.heads
    for stem_length in _STEM_BYTES:
        word_indices.append(np.flatnonzero(lengths > stem_length))
        hashes.append(mix(prefixes[word_indices[-1]] << (64 - 8 * stem_length)))
    return np.concatenate(word_indices), (
        np.concatenate(hashes) >> (64 - _TERM_BITS)
    ).view(np.int64)


def _count_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs = np.sort(major << 32 | minor)
    run_offsets = find_run_offsets(pairs)
    return *np.divmod(pairs[run_offsets[:-1]], 1 << 32), np.diff(run_offsets)


def _sample_training_documents(
    documents: DataFrame, labels: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    positive_ids_df = (
        labels.filter("toxic = 1")
        .select("doc_id", F.lit(True).alias("is_confirmed"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_positives)
    )
    sample_bucket = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(max(documents.count(), 1))
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(positive_ids_df), "doc_id", "left")
        .select(
            "text",
            F.isnotnull("is_confirmed").alias("is_positive"),
            (sample_bucket < max_unlabelled).alias("is_unlabelled"),
        )
        .filter("is_positive OR is_unlabelled")
    )


def _select_discriminative_terms(
    documents: DataFrame, positives: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that occur mostly in toxic documents and their log-likelihood ratios."""
    candidates = (
        positives.select("text")
        .mapInArrow(_count_terms, "term long, holders long, uses long")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"), F.sum("uses").alias("uses"))
        .filter("holders > 1")
        .orderBy(F.desc("holders"), "term")
        .limit(_MAX_CANDIDATES)
        .toArrow()
    )
    terms, doc_frequencies, toxic_term_counts = (
        column.to_numpy() for column in candidates.columns
    )
    if not len(terms):
        return terms, np.zeros(0)
    lift = (toxic_term_counts / positives.count()) / (
        _count_corpus_frequencies(documents, terms) / documents.count()
    )
    lift = np.minimum(lift, 1 / prior)
    llr = doc_frequencies * (np.log(lift) - 1 + 1 / lift)
    discriminative = np.flatnonzero(lift * prior >= (1 + prior) / 2)
    top_indices = discriminative[
        np.argsort(-llr[discriminative], kind="stable")[:_MAX_FEATURES]
    ]
    return terms[top_indices], llr[top_indices]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
            word_indices, terms = _extract_terms(words)
            terms, _, term_counts = _count_pairs(terms, words.text_of(word_indices))
            run_offsets = find_run_offsets(terms)
            terms = terms[run_offsets[:-1]]
            term_counts = np.add.reduceat(term_counts, run_offsets[:-1])
            yield pa.record_batch(
                {"term": terms, "holders": np.diff(run_offsets), "uses": term_counts}
            )


def _count_corpus_frequencies(documents: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Count the occurrences of each term across the whole corpus."""
    vocabulary = _Vocabulary(terms, np.ones(len(terms), bool))

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_counts = np.zeros(len(vocabulary.terms), np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                _, columns = vocabulary.uses(Words.of(texts, ALPHANUMERIC_LOWER_TABLE))
                term_counts += np.bincount(columns, minlength=len(term_counts))
        yield pa.record_batch(
            {
                "column": np.flatnonzero(term_counts),
                "uses": term_counts[term_counts > 0],
            }
        )

    partial_counts_df = documents.select("text").mapInArrow(
        count_partition_terms, "column long, uses long"
    )
    columns, term_counts = (
        partial_counts_df.groupBy("column").sum("uses").toArrow().columns
    )
    return np.bincount(columns.to_numpy(), term_counts.to_numpy(), len(terms))


def _build_training_examples(
    sample_df: DataFrame, vocabulary: _Vocabulary
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return the feature matrix and the positive and unlabelled masks, in deterministic order."""

    @F.arrow_udf("array<struct<column: long, value: double>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        arrays = []
        for features in map(vocabulary.features, iter_text_slices(texts)):
            offsets = np.searchsorted(features.rows, np.arange(features.height + 1))
            entries = to_struct_array(column=features.columns, value=features.values)
            arrays.append(to_list_array(entries, offsets))
        return pa.concat_arrays(arrays)

    sort_columns = ["text_hash", "is_positive", "is_unlabelled"]
    features_df = sample_df.withColumns(
        {"text_hash": F.xxhash64("text"), "cells": extract_features("text")}
    )
    table = (
        features_df.drop("text")
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_columns])
    )
    entries = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    features = SparseRows(
        len(table), entries.value_parent_indices().to_numpy(), columns, values
    )
    return features, table["is_positive"].to_numpy(), table["is_unlabelled"].to_numpy()
