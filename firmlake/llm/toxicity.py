"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples as evidence.

Texts are TF-IDF vectors over the words that discriminate between toxic and clean examples; with the
full vocabulary, topic words would outweigh a few insults. Neighbours are found by exact cosine
similarity and their votes are weighted by inverse distance. Platt scaling, fitted to the examples'
leave-one-out votes, converts the vote into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, log

from firmlake.llm.arrays import HashSet, Ragged
from firmlake.llm.block_max import BlockMaxIndex
from firmlake.llm.documents import (
    IDENTITY,
    IDENTITY_SCHEMA,
    identity_columns,
    size,
    select_texts,
)
from firmlake.llm.shingles import distinct, tokenize_alphanumeric
from firmlake.llm.tasks import SLICE_BYTES, share, slice_text_batches
from firmlake.storage.scratch import materialize_measured

# A word is discriminative if its G-test is significant at p < 0.00001 ...
MIN_G_STATISTIC = 19.5
# ... and it is at least this many times as common under one label as under the other.
MIN_RATE_RATIO = 20.0

# Keeps the inverse-distance weight of an identical example finite.
_MIN_DISTANCE = 0.1
# Prior weight added to each class, so that distant neighbours have little effect.
_PRIOR_VOTE = 0.5

_EVIDENCE_SCHEMA = (
    "evidence array<struct<example_id: long, toxic: double, cosine: double>>"
)


@dataclass(frozen=True)
class TfIdf:
    """Builds L2-normalized (1 + log count) * ``idf`` vectors over a vocabulary of word hashes."""

    vocabulary: HashSet
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's term indices in ascending order, and their weights."""
        words = tokenize_alphanumeric(texts)
        positions, terms = self.vocabulary.find(words.values)
        packed_keys, counts = np.unique(
            words.keep(positions).owners << 32 | terms, return_counts=True
        )
        rows, terms = np.divmod(packed_keys, 2**32)
        weights = (1 + np.log(counts)) * self.idf[terms]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        lengths = np.bincount(rows, minlength=len(texts))
        return Ragged.of(terms, lengths), Ragged.of(weights, lengths)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of examples, with their ids, labels and the Platt scaling coefficients."""

    tfidf: TfIdf
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def nearest(
        self, texts: pa.Array, own_ids: np.ndarray | None = None
    ) -> tuple[Ragged, Ragged]:
        """Return each text's nearest examples and cosines; ``own_ids`` excludes self-matches."""
        k = self.neighbours + (own_ids is not None)
        examples = [np.empty(0, np.intp)] * len(texts)
        cosines = [np.empty(0)] * len(texts)
        terms, weights = self.tfidf.vectors(texts)
        for row in np.flatnonzero(terms.lengths):
            matches, scores = self.index.search(terms[row], weights[row], k)
            if own_ids is not None:
                not_self = self.example_ids[matches] != own_ids[row]
                matches = matches[not_self]
                scores = scores[not_self]
            examples[row], cosines[row] = (
                matches[: self.neighbours],
                scores[: self.neighbours],
            )
        lengths = list(map(len, examples))
        return tuple(
            Ragged.of(np.concatenate(rows), lengths) for rows in (examples, cosines)
        )

    def votes(self, examples: Ragged, cosines: Ragged) -> np.ndarray:
        """Return the log ratio of weighted toxic votes to weighted clean votes for each text."""
        weights = cosines.values / (1 + _MIN_DISTANCE - cosines.values)
        toxic = self.toxic
        class_votes = (weights * label[examples.values] for label in (toxic, 1 - toxic))
        toxic_votes, clean_votes = (
            np.bincount(examples.owners, v, len(examples)) for v in class_votes
        )
        return np.log((toxic_votes + _PRIOR_VOTE) / (clean_votes + _PRIOR_VOTE))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_example_bytes: int = 256 * 1024 * 1024,
) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The examples are a pseudo-random sample of the distinct labelled texts, capped by
    ``max_examples`` and ``max_example_bytes``; these limits bound all collected and broadcast data.
    Document frequencies come from all of ``docs``. Null labels are ignored, and multiple labels for
    the same text are averaged. If there are no toxic examples, every score is 0.
    """
    examples, metrics = materialize_measured(
        _sample_examples(docs, labels, max_examples, max_example_bytes),
        toxic=F.sum("toxic"),
    )
    toxic_count = metrics["toxic"] or 0.0
    vocabulary = _select_discriminative_words(
        examples, toxic_count, metrics["rows"] - toxic_count
    )
    tfidf = TfIdf(vocabulary, _compute_idf(docs, vocabulary))
    model = _index_examples(examples, tfidf, neighbours)
    return (
        _calibrate_model(model, examples)
        if toxic_count
        else replace(model, intercept=-math.inf)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, evidence: int = 3
) -> DataFrame:
    """Return each document's identity, ``score`` from 0 to 1, and nearest examples as ``evidence``.

    The score depends only on the full text. A text that shares no discriminative word with any
    example, such as a null or empty one, gets the base rate of such texts and no evidence.
    Ties between examples are broken by text hash. Every row is scored, including duplicates and
    rows without an id; other columns are ignored.
    """
    shared_model = share(docs.sparkSession, model)

    def score_partition(batches):
        for batch in slice_text_batches(batches):
            yield _score_batch(batch, shared_model.value, evidence)

    return select_texts(docs).mapInArrow(
        score_partition, f"{IDENTITY_SCHEMA}, score double, {_EVIDENCE_SCHEMA}"
    )


def _score_batch(
    batch: pa.RecordBatch, model: ToxicityModel, evidence: int
) -> pa.RecordBatch:
    examples, cosines = model.nearest(batch["text"])
    scores = _logistic(model.slope * model.votes(examples, cosines) + model.intercept)
    ranks = np.arange(len(examples.values)) - examples.offsets[examples.owners]
    nearest = np.flatnonzero(ranks < evidence)
    examples = examples.keep(nearest)
    cosines = cosines.keep(nearest)
    evidence_structs = pa.StructArray.from_arrays(
        [
            model.example_ids[examples.values],
            model.toxic[examples.values],
            cosines.values,
        ],
        names=["example_id", "toxic", "cosine"],
    )
    evidence_lists = pa.ListArray.from_arrays(
        pa.array(examples.offsets, pa.int32()), evidence_structs
    )
    return (
        batch.select(IDENTITY)
        .append_column("score", scores)
        .append_column("evidence", evidence_lists)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts, returning identity columns, ``text`` and ``toxic``."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("double") > 0).cast("int").alias("toxic")
    )
    sampled = (
        docs.select(*identity_columns(), size().alias("size"))
        .join(binary_labels.dropna(), "doc_id")
        .groupBy("text_hash", "size")
        .agg(F.min("doc_id").alias("doc_id"), avg("toxic").alias("toxic"))
        .orderBy("text_hash")
        .limit(max_rows)
        .withColumn("bytes", F.sum("size").over(Window.orderBy("text_hash")))
        .filter(col("bytes") <= max_bytes)
        .select(*IDENTITY, "toxic")
    )
    return (
        select_texts(docs).join(broadcast(sampled), IDENTITY).dropDuplicates(IDENTITY)
    )


def _select_discriminative_words(
    examples: DataFrame, toxic_count: float, clean_count: float
) -> HashSet:
    """Select words strongly associated with one label, given the example count of each label."""

    def count_words(batches):
        for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
            words = distinct(tokenize_alphanumeric(batch["text"]))
            hashes, inverse = np.unique(words.values, return_inverse=True)
            toxic_freq = np.bincount(
                inverse, batch["toxic"].to_numpy()[words.owners]
            ).astype(float)
            columns = [
                hashes.view(np.int64),
                toxic_freq,
                np.bincount(inverse) - toxic_freq,
            ]
            yield pa.record_batch(columns, names=["word", "toxic", "clean"])

    if not (toxic_count and clean_count):
        return HashSet(np.empty(0, np.uint64))
    toxic_freq = F.sum("toxic")
    clean_freq = F.sum("clean")

    def g_test_term(observed: Column, class_count: float) -> Column:
        expected = (toxic_freq + clean_freq) * class_count / (toxic_count + clean_count)
        return coalesce(2 * observed * log(observed / expected), lit(0.0))

    # Smooth both rates with one pseudo-count, split in proportion to the class sizes.
    smoothing = 1 / (toxic_count + clean_count)
    rate_ratio = (toxic_freq / toxic_count + smoothing) / (
        clean_freq / clean_count + smoothing
    )
    is_significant = (
        g_test_term(toxic_freq, toxic_count) + g_test_term(clean_freq, clean_count)
        >= MIN_G_STATISTIC
    )
    has_large_effect = F.abs(log(rate_ratio)) >= math.log(MIN_RATE_RATIO)
    counts = examples.mapInArrow(count_words, "word long, toxic double, clean double")
    words = (
        counts.groupBy("word")
        .agg((is_significant & has_large_effect).alias("telling"))
        .filter("telling")
    )
    return HashSet(words.toArrow()["word"].to_numpy().view(np.uint64))


def _compute_idf(docs: DataFrame, vocabulary: HashSet) -> np.ndarray:
    """Compute smoothed inverse document frequencies over all documents."""
    shared_tfidf = share(docs.sparkSession, TfIdf(vocabulary, np.ones(len(vocabulary))))

    def count_documents(batches) -> Iterator[pa.RecordBatch]:
        # The extra last slot holds the total document count.
        counts = np.zeros(len(shared_tfidf.value.idf) + 1, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(counts, shared_tfidf.value.vectors(batch["text"])[0].values, 1)
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_documents, "term long, documents long")
    )
    totals = partial_counts.groupBy("term").sum("documents").toArrow()
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _index_examples(
    examples: DataFrame, tfidf: TfIdf, neighbours: int
) -> ToxicityModel:
    shared_tfidf = share(examples.sparkSession, tfidf)

    def vectorize(batches):
        for batch in slice_text_batches(batches):
            terms, weights = shared_tfidf.value.vectors(batch["text"])
            vectors = batch.drop_columns("text").append_column(
                "terms", terms.to_lists()
            )
            yield vectors.append_column("weights", weights.to_lists()).filter(
                terms.lengths > 0
            )

    schema = (
        f"{IDENTITY_SCHEMA}, toxic double, terms array<long>, weights array<double>"
    )
    table = examples.mapInArrow(vectorize, schema).toArrow().sort_by("text_hash")
    terms, weights = (
        Ragged.of_lists(table[key].combine_chunks()) for key in ("terms", "weights")
    )
    index = BlockMaxIndex(terms, weights.values, len(tfidf.vocabulary))
    ids, toxic = (table[name].to_numpy() for name in ("doc_id", "toxic"))
    return ToxicityModel(tfidf, index, ids, toxic, neighbours)


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling to the examples' leave-one-out votes."""
    shared_model = share(examples.sparkSession, model)

    def compute_votes(batches):
        for batch in slice_text_batches(batches):
            nearest = shared_model.value.nearest(
                batch["text"], batch["doc_id"].to_numpy()
            )
            yield pa.record_batch(
                {"vote": shared_model.value.votes(*nearest), "toxic": batch["toxic"]}
            )

    table = examples.mapInArrow(compute_votes, "vote double, toxic double").toArrow()
    # Sort so that floating-point sums are deterministic across runs.
    sorted_table = table.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    votes, toxic = (column.to_numpy() for column in sorted_table.columns)
    targets = toxic - toxic / (toxic.sum() + 2) + (1 - toxic) / ((1 - toxic).sum() + 2)
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = _logistic(features @ coefficients)
        hessian = (features.T * scores * (1 - scores)) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features.T @ (targets - scores))
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
