"""Tests for source mixing: exact sampling rates and Poisson-distributed copy counts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.llm.mixing import mix_sources, compute_sampling_rates
from sampleblocks.llm.queries import mixed_sources, read_table
from tests.helpers import assert_same_rows, assert_uniform_distribution, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns


def test_sampling_rates_match_target_weights(spark):
    docs_df = documents(
        spark,
        [
            (1, "x" * 30, "en", "a"),
            (2, None, "en", "a"),
            (3, "x" * 10),
            (4, "x" * 60, "en", "b"),
        ],
    )

    rates_df = compute_sampling_rates(
        docs_df, {"a": 3, None: 1, "absent": 9}, epochs=2, size=F.col("n_chars")
    )

    assert_same_rows(
        rates_df,
        [("a", 30.0, 0.75, 5.0), (None, 10.0, 0.25, 5.0), ("b", 60.0, 0.0, 0.0)],
    )
    assert {
        row.rate for row in compute_sampling_rates(docs_df, temperature=1).collect()
    } == {1}
    assert {row.rate for row in compute_sampling_rates(docs_df, {}).collect()} == {0}
    with pytest.raises(ValueError):
        compute_sampling_rates(docs_df, {"a": -1})


@pytest.mark.parametrize("rate, n_docs", [(0.2, 20_000), (3.0, 20_000), (1500.0, 300)])
def test_copy_counts_follow_poisson_distribution(spark, rate, n_docs):
    docs_df = spark.range(n_docs).selectExpr(
        "id AS doc_id", "'same' AS text", "'a' AS source"
    )
    mixed_df = mix_sources(
        docs_df,
        create_local_dataframe(spark, [("a", rate)], "source string, rate double"),
    )
    copy_stats = (
        mixed_df.groupBy("doc_id")
        .agg(F.count_distinct("copy_no"), F.count("*"), F.max("copy_no"))
        .collect()
    )

    assert all(
        n_distinct == n_copies == max_copy_no + 1
        for _, n_distinct, n_copies, max_copy_no in copy_stats
    )
    observed = (
        np.bincount([row[1] for row in copy_stats] + [0] * (n_docs - len(copy_stats)))
        / n_docs
    )
    expected = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        for k in range(len(observed))
    ]
    assert np.abs(np.cumsum(observed - expected)).max() < 2 / math.sqrt(n_docs)


def test_seeded_order_is_well_shuffled_and_independent_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'same' AS text", "string(id div 2000) AS source"
    )
    rates_df = compute_sampling_rates(docs_df)
    doc_ids = [row.doc_id for row in mix_sources(docs_df, rates_df).collect()]

    assert doc_ids == [
        row.doc_id for row in mix_sources(docs_df.repartition(5), rates_df).collect()
    ]
    assert doc_ids != [
        row.doc_id for row in mix_sources(docs_df, rates_df, seed=1).collect()
    ]
    assert (
        max(
            abs(np.corrcoef(doc_ids[1:], other)[0, 1])
            for other in (doc_ids[:-1], range(len(doc_ids) - 1))
        )
        < 0.08
    )


def test_output_is_sorted_into_balanced_partitions_in_one_pass(spark):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    docs_df = spark.range(8000, numPartitions=2).selectExpr(
        "id AS doc_id", "'same' AS text", "'a' AS source"
    )
    rates_df = create_local_dataframe(spark, [("a", 1.0)], "source string, rate double")
    mixed_df = mix_sources(docs_df.mapInArrow(count_rows, docs_df.schema), rates_df)
    shuffle_keys, partition_ids = zip(
        *mixed_df.select("shuffle_key", F.spark_partition_id()).collect()
    )

    assert list(shuffle_keys) == sorted(shuffle_keys)
    assert n_rows_read.value == 8000
    assert_uniform_distribution(
        partition_ids, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_edge_case_rows_are_copied_unchanged(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (1, "long " * 200_000)]), "n_copies", "rate"
    )
    mixed_df = mix_sources(
        add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "copy_no"),
        compute_sampling_rates(docs_df, epochs=20),
    )
    copy_counts = Counter(
        collect_rows(
            mix_sources(docs_df, compute_sampling_rates(docs_df, epochs=20)).drop(
                "copy_no", "shuffle_key"
            )
        )
    )

    assert dict(mixed_df.dtypes)["copy_no"] == "bigint"
    assert set(copy_counts) == set(collect_rows(docs_df))
    assert all(
        n_copies % 2 == 0 for row, n_copies in copy_counts.items() if row[0] == 9004
    )
    assert (
        mix_sources(
            documents(spark, []), compute_sampling_rates(documents(spark, []))
        ).collect()
        == []
    )


def test_report_weights_sources_by_square_root_of_size(spark, data_dir):
    source_sizes = Counter(
        row.source for row in read_table(spark, data_dir).select("source").collect()
    )
    mixed_counts = Counter(
        row.source for row in mixed_sources(spark, data_dir).select("source").collect()
    )
    for source, size in source_sizes.items():
        expected = (
            source_sizes.total()
            * math.sqrt(size)
            / sum(map(math.sqrt, source_sizes.values()))
        )
        assert mixed_counts[source] == pytest.approx(
            expected, abs=4 * math.sqrt(expected)
        )
