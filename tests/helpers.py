"""Test data builders, assertion helpers and reference implementations."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from sampleblocks.bounds import create_local_dataframe

NAN, INF = math.nan, math.inf
RECORDS_SCHEMA = (
    "row_id bigint, block_no int, batch_no int, label double, features array<double>"
)


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row) for row in df.collect()]


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return 1, value


def _is_close(a, b):
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_uniform_distribution(samples, n_values):
    """Assert that all samples lie in ``range(n_values)`` and are uniformly distributed, within sampling error."""
    counts = Counter(samples)
    expected = counts.total() / n_values
    assert set(counts) <= set(range(n_values))
    assert all(
        abs(counts[value] - expected) <= 5 * math.sqrt(expected) + 3
        for value in range(n_values)
    )


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_parquet(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def lines_in(path):
    """Read the lines of a text file, or of a directory's part files in name order."""
    files = [path] if path.is_file() else sorted(path.glob("part-*"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def block_files(store):
    """Map each block number to its data files, in storage order."""
    root = Path(store.path.removeprefix("file:"))
    return {
        block: sorted(root.glob(f"arrival_no=*/block_no={block}/part-*"))
        for block in store.blocks()
    }


def read_parquet_column(files, column_name):
    """Read one column from Parquet files in file order, without Spark."""
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column_name].to_pylist()
    ]


def make_noisy_dataset(n_rows, n_features=4, seed=0):
    """Generate features with very different scales, and labels that the first two predict with about 90% accuracy."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, n_features))
    labels = (
        features[:, 0] - features[:, 1] + rng.normal(scale=0.4, size=n_rows) > 0
    ).astype(float)
    return features * 10.0 ** np.arange(n_features) + 50, labels


def make_incomplete_vectors(n_features):
    """Return one feature vector per invalid case: null, wrong length, or a null or non-finite element."""
    ones = [1.0] * (n_features - 1)
    return [
        None,
        [],
        ones,
        [*ones, 1.0, 1.0],
        *([*ones, invalid_value] for invalid_value in (None, NAN, INF, -INF)),
    ]


def make_records_df(spark, features, labels, n_blocks=1, n_batches=1):
    """Build records assigned round-robin to blocks and split into consecutive batches, then append incomplete ones."""
    n_rows, n_features = features.shape
    rows = [
        (i, i % n_blocks, i * n_batches // n_rows, labels[i], features[i])
        for i in range(n_rows)
    ]
    rows += [
        (n_rows + i, 0, 0, 1.0, vector)
        for i, vector in enumerate(make_incomplete_vectors(n_features))
    ]
    return create_local_dataframe(spark, rows, RECORDS_SCHEMA)


def fit_reference_logistic(features, labels, reg_param=0.1):
    """Fit logistic regression on standardised features by gradient descent.

    Return the intercept, the weights and a margin function.
    """
    means = features.mean(axis=0)
    stddevs = features.std(axis=0, ddof=1)
    stddevs[np.ptp(features, axis=0) == 0] = np.inf
    scaled = (features - means) / stddevs
    intercept, weights = 0.0, np.zeros(features.shape[1])
    for _ in range(3000):
        errors = 1 / (1 + np.exp(-(scaled @ weights + intercept))) - labels
        intercept -= 0.7 * errors.mean()
        weights -= 0.7 * (scaled.T @ errors / len(labels) + reg_param * weights)
    return (
        intercept,
        weights,
        lambda rows: (rows - means) / stddevs @ weights + intercept,
    )
