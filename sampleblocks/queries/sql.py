"""SQL fragments shared across queries."""

from sampleblocks.functions.draws import DEFAULT_SEED

NUMBER_PATTERN = (
    r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *"
)
CSV_NUMBER_PATTERN = f'({NUMBER_PATTERN}| *"{NUMBER_PATTERN}" *)'


def is_complete(n_features: int) -> str:
    """Build a predicate checking that a row has exactly ``n_features`` features, all finite."""
    return f"(len(features) = {n_features} AND len([x FOR x IN features IF isfinite(x)]) = {n_features})"


def feature_values(table: str, n_features: int) -> str:
    """Build a subquery that explodes each complete row into one (``feature_no``, ``value``) row per feature."""
    return f"""(
        SELECT * EXCLUDE (features), unnest(range({n_features}))::INT AS feature_no, unnest(features) AS value
        FROM {table} WHERE {is_complete(n_features)})"""


def sampled_rows(table: str, n_sampled: int) -> str:
    """Build a subquery that selects the rows of the blocks sampled with the default seed."""
    return f"""(
        SELECT * FROM {table} WHERE block_no IN (
            SELECT block_no FROM {table} GROUP BY 1 ORDER BY sha256('{DEFAULT_SEED}:' || block_no) LIMIT {n_sampled}))"""


def sampled_block_list(table: str, n_sampled: int) -> str:
    """Build a scalar subquery that lists the block numbers selected by :func:`sampled_rows`."""
    return f"(SELECT array_to_string(list_sort(list(DISTINCT block_no)), ',') FROM {sampled_rows(table, n_sampled)})"
