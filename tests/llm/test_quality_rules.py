"""Test text statistics against a pure Python reference and robust covariance against NumPy."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.llm.quality_rules import evaluate_quality_rules
from sampleblocks.llm.queries import quality_outliers, read_table
from sampleblocks.llm.robust_covariance import (
    MinimumCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_statistics(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\n\nx\r\nx\n \n \nx",
        "#*$%&|<> -",
        "a\x85b\u2028c",
    ]
    rows = [
        *enumerate(
            texts
            + [generate_text(1, 60_000), generate_text(2, 49), generate_text(2, 50)]
        ),
        *EDGE_CASE_TEXTS,
    ]
    result_df = evaluate_quality_rules(
        add_conflicting_columns(documents(spark, rows), "n", "n_words", "kept", "x0")
    )
    assert Counter(collect_rows(result_df.select(*BASE_COLUMNS))) == Counter(
        compute_reference_statistics(*row) for row in rows
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").count() == 0
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_outliers_are_detected_per_source(spark):
    def make_tabular_text(seed):
        return generate_text(seed, 150).replace(" ", "| ")

    rows = [(i, generate_text(i, 150), "en", "news") for i in range(80)] + [
        (i, make_tabular_text(i), None, None) for i in range(80, 135)
    ]
    rows += [(i, generate_text(i, 150), "en", "more news") for i in range(200, 400)]
    outlier_rows = [
        (500 + i, make_tabular_text(i), "en", "news") for i in range(15)
    ] + [(600, generate_text(0, 150), None, None)]
    small_group_rows = [
        (700, generate_text(1, 150), "fr", "news"),
        (701, generate_text(2, 150).upper(), "fr", "news"),
    ]
    rejected_df = evaluate_quality_rules(
        documents(spark, rows + outlier_rows + small_group_rows)
    ).where("NOT kept")
    assert sorted(row.doc_id for row in rejected_df.collect()) == [
        *(row[0] for row in outlier_rows),
        701,
    ]


def test_report_keeps_high_quality_and_rejects_low_quality_documents(spark, data_dir):
    report = {row.doc_id: row for row in quality_outliers(spark, data_dir).collect()}
    for doc_id, text in read_table(spark, data_dir).select("doc_id", "text").collect():
        assert report[doc_id][: len(BASE_COLUMNS)] == compute_reference_statistics(
            doc_id, text
        )
    labels = [
        row
        for row in read_table(spark, data_dir, "labels").collect()
        if not report[row.doc_id].base_failed
    ]
    assert (
        np.mean([report[row.doc_id].kept for row in labels if row.quality == 1]) > 0.98
    )
    assert (
        np.mean([report[row.doc_id].kept for row in labels if row.quality == 0]) < 0.1
    )


def test_empty_table(spark):
    assert evaluate_quality_rules(documents(spark, [])).count() == 0


def test_estimate_matches_exact_concentration_steps(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 3)) @ np.array(
        [[1, 0.8, 0], [0, 0.6, -0.5], [0, 0, 2]]
    )
    points[:300] = rng.normal([5, -5, 0], 0.5, (300, 3))
    inliers = points[300:]
    for _ in range(50):
        centred = points - inliers.mean(axis=0)
        distances = (centred @ np.linalg.inv(np.cov(inliers.T)) * centred).sum(axis=1)
        inliers = points[np.argsort(distances)[:1125]]
    expected = (
        np.cov(inliers.T) * 0.75 / chi_square_cdf(chi_square_quantile(0.75, 3), 5)
    )

    points_df = create_local_dataframe(
        spark,
        [("g", *point) for point in points],
        "group string, x0 double, x1 double, x2 double",
    )
    [estimate] = MinimumCovariance([1e-3] * 3, tolerance=1e-3).fit(points_df).collect()
    cholesky = np.array(
        [[estimate[f"l{i}_{j}"] if j <= i else 0 for j in range(3)] for i in range(3)]
    )
    assert [estimate[f"m{i}"] for i in range(3)] == pytest.approx(
        inliers.mean(axis=0), abs=0.02
    )
    assert cholesky @ cholesky.T == pytest.approx(expected, abs=0.06)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2), abs=1e-5)
