"""Multiple-instance quality classifier that learns passage attention weights from document-level labels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.bounds import (
    broadcast_if_small,
    collect_bounded_summary,
    require_positive,
    create_local_dataframe,
)
from sampleblocks.llm.arrays import binary_column, flatten_bytes, list_column
from sampleblocks.llm.attention import AttentionNetwork
from sampleblocks.llm.columns import text_as_bytes, with_arrow_columns
from sampleblocks.llm.passages import N_FEATURES, Bags, extract_passage_features
from sampleblocks.llm.scratch import temporary_tables
from sampleblocks.sources import filesystem

_PASSAGE_BYTES = N_FEATURES * np.dtype(np.float16).itemsize


@dataclass(frozen=True)
class QualityClassifier:
    """Document quality classifier backed by a trained attention network with a few thousand weights."""

    network: AttentionNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_documents: int = 20_000,
        max_passages: int = 250_000,
        n_steps: int = 800,
        seed: int = 42,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityClassifier":
        """Train on the documents in ``docs`` whose ids have a label of 0 or 1 in ``labels``.

        Training uses a seeded sample of at most ``max_documents`` whole documents, with at most ``max_passages``
        passages in total. Only their features, a quarter of a kilobyte per passage, are collected to the driver.
        Null ids and labels are ignored, multiple labels for an id are averaged, and documents are deduplicated by id.
        If there are no training examples, every score is 0.5.
        """
        require_positive(
            max_documents=max_documents, max_passages=max_passages, n_steps=n_steps
        )
        texts = docs.select(
            F.col(id_col).cast("long").alias("id"),
            text_as_bytes(text_col).alias("text"),
        )
        sampled_labels = (
            labels.select(
                F.col(id_col).cast("long").alias("id"),
                F.col(label_col).cast("double").alias("label"),
            )
            .filter(F.col("label").isin(0, 1))
            .groupBy("id")
            .agg(F.avg("label").alias("label"))
            .join(texts.select("id").distinct(), "id", "left_semi")
            .withColumn("draw", F.xxhash64(F.lit(f"quality-{seed}"), "id"))
            .orderBy("draw", "id")
            .limit(max_documents)
        )
        labelled_df = texts.join(
            broadcast_if_small(sampled_labels, max_documents), "id"
        )
        features_df = with_arrow_columns(
            labelled_df, "passages binary", _pack_passage_features, F.col("text")
        )
        with temporary_tables(docs.sparkSession) as scratch:
            sample = scratch.keep(
                features_df.groupBy("draw", "id", "label").agg(
                    F.min("passages").alias("passages")
                )
            )
            ids = create_local_dataframe(
                docs.sparkSession,
                _ids_within_budget(sample, max_documents, max_passages),
                "id long",
            )
            examples = (
                sample.join(broadcast_if_small(ids, max_documents), "id")
                .orderBy("draw", "id")
                .toArrow()
            )
        network = AttentionNetwork(N_FEATURES, seed)
        if len(examples):
            data, offsets = flatten_bytes(examples["passages"])
            bags = Bags(
                data.view(np.float16).reshape(-1, N_FEATURES), offsets // _PASSAGE_BYTES
            )
            network.train(bags, examples["label"].to_numpy(), n_steps, seed)
        return cls(network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier as a JSON file; fails if ``path`` exists."""
        arrays = {"centre": self.network.centre, **self.network.weights}
        with filesystem.publishing(spark, path) as staging_path:
            filesystem.write_json(
                spark,
                staging_path,
                {name: values.tolist() for name, values in arrays.items()},
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by :meth:`save`."""
        network = AttentionNetwork(N_FEATURES, seed=0)
        network.weights = {
            name: np.array(values)
            for name, values in filesystem.read_json(spark, path).items()
        }
        network.centre = network.weights.pop("centre")
        return cls(network)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``attention`` (the weight of each passage, in order).

        Scores depend only on the text, so identical texts get identical scores. A null or empty text is treated as
        one empty passage.
        """
        network = self.network

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            bags = extract_passage_features(texts)
            result = network.forward(bags)
            # Round because the low-order bits of a matrix product depend on the other rows in the batch.
            return [
                pa.array(result.scores.round(10)),
                list_column(result.attention.astype(np.float32), bags.offsets),
            ]

        return with_arrow_columns(
            docs,
            "score double, attention array<float>",
            score_batch,
            text_as_bytes(text_col),
        )

    def filter(
        self, docs: DataFrame, min_score: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        nested_df = docs.select(
            F.struct("*").alias("row"), F.col(text_col).alias("text")
        )
        return self.score(nested_df).filter(F.col("score") >= min_score).select("row.*")


def _pack_passage_features(texts: pa.Array) -> list[pa.Array]:
    bags = extract_passage_features(texts)
    return [
        binary_column(
            bags.features.ravel().view(np.uint8), bags.offsets * _PASSAGE_BYTES
        )
    ]


def _ids_within_budget(
    sample: DataFrame, max_documents: int, max_passages: int
) -> Iterator[tuple[int]]:
    """Yield document ids in sampling order, skipping documents that exceed the remaining passage budget."""
    remaining_bytes = max_passages * _PASSAGE_BYTES
    for _, doc_id, n_bytes in collect_bounded_summary(
        sample.select("draw", "id", F.length("passages")), max_documents
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
            yield (doc_id,)
