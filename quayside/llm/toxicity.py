"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

A few abusive words barely affect a cosine similarity computed over hundreds of harmless ones. The
TF-IDF vectors therefore have one dimension per term associated with the toxic label, plus one for
the total word count. Neighbour votes are weighted by inverse distance and calibrated on the
examples' leave-one-out predictions. Scoring needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, create_map, explode, lit
from pyspark.sql.pandas.types import from_arrow_type

from quayside.llm.batches import values_of
from quayside.llm.block_max import BlockMaxIndex, Vector
from quayside.llm.documents import KEY, select_with_key, with_struct_fields
from quayside.llm.telling_terms import (
    ANY_WORD,
    TermCounter,
    select_discriminative_terms,
)
from quayside.llm.text import null_to_empty
from quayside.operators.joins import spread_join
from quayside.runtime.scratch import materialise, scratch_scope

# Added to every cosine distance so that an exact match cannot dominate the vote.
_MIN_DISTANCE = 0.25
_EXAMPLES_SHOWN = 3
_TERM_COUNTS = pa.struct(
    [("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]
)
_NEIGHBOUR = pa.struct(
    [("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic_share", pa.float64())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("neighbours", pa.list_(_NEIGHBOUR)),
        ("cues", pa.list_(pa.string())),
    ]
)


def tf_idf(term_ids: Sequence[int], counts: Sequence[int], idf: np.ndarray) -> Vector:
    """Build an L2-normalised TF-IDF vector from a text's term counts, using logarithmic term frequency."""
    indices = np.array(term_ids, np.intp)
    weights = (1 + np.log(counts)) * idf[indices]
    return indices, weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model holding the discriminative `terms`, the `idf` of each dimension, and the indexed examples.

    Labelled texts with identical vectors are merged into one example: `ids` holds their smallest id,
    `sizes` their count and `toxic` their toxic count. `calibration` maps a vote to log odds.
    """

    terms: list[str]
    idf: np.ndarray
    index: BlockMaxIndex | None
    ids: list[int]
    sizes: np.ndarray
    toxic: np.ndarray
    k: int
    calibration: tuple[float, float] = (0.0, 0.0)

    def neighbours(
        self, term_ids: Sequence[int], counts: Sequence[int], extra: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of a text's nearest examples."""
        if self.index is None:
            return np.empty(0, np.intp), np.empty(0)
        return self.index.nearest(tf_idf(term_ids, counts, self.idf), self.k + extra)

    def vote(
        self, similarities: np.ndarray, sizes: np.ndarray, toxic_counts: np.ndarray
    ) -> float:
        """Return the toxic fraction of the `k` nearest labelled texts, weighted by inverse distance."""
        vote_counts = np.clip(self.k - (sizes.cumsum() - sizes), 0, sizes)
        weights = vote_counts / (1 - similarities + _MIN_DISTANCE)
        return (
            float(weights @ (toxic_counts / np.maximum(sizes, 1)) / weights.sum())
            if vote_counts.any()
            else 0.0
        )

    def verdict(self, term_ids: Sequence[int], counts: Sequence[int]) -> dict:
        """Return a text's calibrated score, with its nearest examples and matched terms as an explanation."""
        indices, similarities = self.neighbours(term_ids, counts)
        sizes = self.sizes[indices]
        toxic_counts = self.toxic[indices]
        slope, intercept = self.calibration
        top_neighbours = zip(
            indices[:_EXAMPLES_SHOWN].tolist(),
            similarities.tolist(),
            (toxic_counts / sizes).tolist(),
        )
        return {
            "score": float(
                1
                / (
                    1
                    + np.exp(
                        -slope * self.vote(similarities, sizes, toxic_counts)
                        - intercept
                    )
                )
            ),
            "neighbours": [
                (self.ids[example_idx], similarity, share)
                for example_idx, similarity, share in top_neighbours
            ],
            "cues": [
                self.terms[term_id - 1] for term_id in term_ids if term_id != ANY_WORD
            ],
        }

    def vote_without_itself(
        self,
        example_idx: int,
        label: int,
        term_ids: Sequence[int],
        counts: Sequence[int],
    ) -> float:
        """Return the leave-one-out vote for one of an example's labelled texts."""
        indices, similarities = self.neighbours(term_ids, counts, extra=1)
        is_self = indices == example_idx
        return self.vote(
            similarities,
            self.sizes[indices] - is_self,
            self.toxic[indices] - is_self * label,
        )


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct labelled texts by hash and return their `KEY` and `label`."""
    valid_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .dropna()
    )
    texts = spread_join(
        select_with_key(docs, "doc_id"), valid_labels, ["doc_id"]
    ).groupBy("version")
    return (
        texts.agg(F.min("doc").alias("doc"), F.max("label").alias("label"))
        .orderBy("version")
        .limit(max_examples)
    )


def _term_counts(docs: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return each row's `KEY`, its term ids (`terms`) and their `counts`."""

    @arrow_udf(from_arrow_type(_TERM_COUNTS))
    def count_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TermCounter(terms)
        for texts in batches:
            yield pa.array(map(counter, values_of(texts)), _TERM_COUNTS)

    return select_with_key(
        docs, count_terms_udf(null_to_empty("text")).alias("vector")
    ).select(*KEY, "vector.*")


def _inverse_document_frequencies(vectors: DataFrame, n_features: int) -> np.ndarray:
    frequencies = np.zeros(n_features)
    for term_id, count in (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().collect()
    ):
        frequencies[term_id] = count
    return 1 + np.log((1 + frequencies[ANY_WORD]) / (1 + frequencies))


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to smoothed labels using damped Newton steps."""
    n_toxic = sample_weights @ labels
    n_clean = sample_weights @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        probs = 1 / (1 + np.exp(-inputs @ coefs))
        hessian = (
            inputs.T * sample_weights * probs * (1 - probs)
        ) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (sample_weights * (probs - targets)) + ridge * coefs
        )
        coefs -= step / max(1, np.abs(step).max() / 2)
    return float(coefs[0]), float(coefs[1])


def _fit_calibration(model: ToxicityModel, examples: DataFrame) -> tuple[float, float]:
    """Fit the calibration curve to a histogram of the leave-one-out votes, which has at most 2,002 rows."""

    @arrow_udf("double")
    def leave_one_out_udf(
        example_idx: pa.Array, label: pa.Array, term_ids: pa.Array, counts: pa.Array
    ) -> pa.Array:
        columns = map(values_of, (example_idx, label, term_ids, counts))
        return pa.array(map(model.vote_without_itself, *columns), pa.float64())

    label_counts = create_map(lit(0), col("size") - col("toxic"), lit(1), col("toxic"))
    example_labels = examples.select(
        "*", explode(label_counts).alias("label", "texts")
    ).where("texts > 0")
    votes = example_labels.select(
        F.round(leave_one_out_udf("example", "label", "terms", "counts"), 3).alias(
            "vote"
        ),
        "label",
        "texts",
    )
    return _fit_platt_scaling(
        *np.array(sorted(votes.groupBy("vote", "label").sum("texts").collect())).T
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 11,
    max_examples: int = 50_000,
    min_g_statistic: float = 15.0,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Duplicate texts count once, as toxic if any copy is. At most `max_examples` texts are sampled by
    hash, which bounds the model size. Terms need a G statistic of at least `min_g_statistic`, where
    near-duplicates also count once. Document frequencies are computed over all of `docs`.
    Null labels and ids are ignored. If there are no labels, every score is 0.5.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        sample = materialise(_labelled_sample(docs, labels, max_examples), "examples")
        texts = select_with_key(docs, "text").join(broadcast(sample), list(KEY))
        terms = select_discriminative_terms(sample, texts, min_g_statistic)
        vectors = materialise(_term_counts(docs, terms), "term-counts")
        idf = _inverse_document_frequencies(vectors, len(terms) + 1)
        by_vector = (
            vectors.join(broadcast(sample), list(KEY))
            .distinct()
            .groupBy("terms", "counts")
        )
        agg_exprs = (
            F.min("doc").alias("doc"),
            F.count("*").alias("size"),
            F.sum("label").alias("toxic"),
        )
        rows = sorted(by_vector.agg(*agg_exprs).collect())
    sizes, toxic_counts = (
        np.array([row[name] for row in rows], np.int64) for name in ("size", "toxic")
    )
    index = (
        BlockMaxIndex([tf_idf(row.terms, row.counts, idf) for row in rows], len(idf))
        if rows
        else None
    )
    model = ToxicityModel(
        terms, idf, index, [row.doc for row in rows], sizes, toxic_counts, k
    )
    if not rows:
        return model
    examples = pa.Table.from_pylist(
        [{"example": i, **row.asDict()} for i, row in enumerate(rows)]
    )
    return replace(
        model, calibration=_fit_calibration(model, spark.createDataFrame(examples))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's `score` from 0 to 1, its nearest examples as `neighbours`, and its matched terms as `cues`.

    The score depends only on the text, and an isolated term has less weight in a long text than in a
    short one. Null and empty texts score the same as any text without discriminative terms. Ties
    between equidistant examples are broken by the sort order of their vectors.
    """

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TermCounter(model.terms)
        predict = lru_cache(maxsize=10_000)(model.verdict)
        for texts in batches:
            yield pa.array(
                (predict(*counter(text)) for text in values_of(texts)), _PREDICTION_TYPE
            )

    return with_struct_fields(docs, predict_udf(null_to_empty("text")))
