"""Market basket queries: candidate itemset support, frequent itemset mining and association rules."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cluster import scratch_path
from sampleblocks.functions.lines import Baskets
from sampleblocks.operators import itemsets, mining
from sampleblocks.operators.lines import parse_lines
from sampleblocks.plans.reports import report_itemset_support
from sampleblocks.queries.conversion import BASKETS_SQL
from sampleblocks.queries.tables import LINE_KEY, Tables

_BASKETS_AND_CANDIDATES_CTES = f"""
    baskets AS (SELECT * FROM ({BASKETS_SQL}) JOIN basket_lines USING (line_id)),
    valid AS (SELECT * FROM candidate_itemsets WHERE len(item_list) = list_count(item_list)),
    candidates AS (
        SELECT DISTINCT item_list, concat('{{', array_to_string(item_list, ','), '}}') AS itemset FROM valid)"""

_FREQUENT_ITEMSETS_CTES = f"""
    RECURSIVE baskets AS ({BASKETS_SQL}),
    common AS (
        SELECT * FROM (SELECT line_id, unnest(item_set) AS item FROM baskets)
        QUALIFY 100 * count(*) OVER (PARTITION BY item) >= (SELECT count(*) FROM baskets)),
    held AS (
        SELECT []::INT[] AS item_list, list(item) AS item_set FROM common GROUP BY line_id
        UNION ALL
        SELECT list_append(item_list, item), [i FOR i IN item_set IF i > item]
        FROM (SELECT *, unnest(item_set) AS item FROM held)
        QUALIFY 100 * count(*) OVER (PARTITION BY item_list, item) >= (SELECT count(*) FROM baskets)),
    frequent AS (SELECT item_list, count(*) AS support FROM held WHERE len(item_list) > 0 GROUP BY 1)"""


def _read_baskets(tables: Tables) -> DataFrame:
    return parse_lines(tables.read("basket_lines"), Baskets())


def containment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each basket to the candidate itemsets it contains."""
    tables = Tables(spark, data_dir)
    matches = itemsets.CandidateItemsets.of(tables.read("candidate_itemsets")).match(
        _read_baskets(tables)
    )
    return matches.select("line_id", "candidate_id")


CONTAINMENT_SQL = f"""
    WITH {_BASKETS_AND_CANDIDATES_CTES}
    SELECT line_id, candidate_id FROM baskets JOIN valid ON list_has_all(item_set, item_list)"""


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate itemset's support count from raw basket text files, and write the report."""
    tables = Tables(spark, data_dir)
    source = tables.text_folder("basket_lines")
    candidates = tables.read("candidate_itemsets")
    return report_itemset_support(
        spark, source, candidates, scratch_path(spark, "support")
    )


ITEMSET_SUPPORT_SQL = f"""
    WITH {_BASKETS_AND_CANDIDATES_CTES}
    SELECT itemset, count(line_id) AS support
    FROM candidates LEFT JOIN baskets ON list_has_all(item_set, item_list) GROUP BY 1"""


def itemset_support_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's support per file and as a running total across files."""
    tables = Tables(spark, data_dir)
    return itemsets.running_support(
        _read_baskets(tables), tables.read("candidate_itemsets")
    )


SUPPORT_BY_BATCH_SQL = f"""
    WITH {_BASKETS_AND_CANDIDATES_CTES},
    files AS (SELECT file_path, count(*) AS n_baskets FROM baskets GROUP BY 1),
    held AS (
        SELECT file_path, itemset, count(*) AS n
        FROM candidates JOIN baskets ON list_has_all(item_set, item_list) GROUP BY 1, 2)
    SELECT file_path, itemset, n_baskets, coalesce(n, 0) AS support,
           sum(support) OVER (PARTITION BY itemset ORDER BY file_path)::BIGINT AS running_support
    FROM (SELECT *, unnest((SELECT list(itemset) FROM candidates)) AS itemset FROM files)
    LEFT JOIN held USING (file_path, itemset)"""


def estimate_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's support from four of ten random blocks of baskets."""
    tables = Tables(spark, data_dir)
    return itemsets.estimated_support(
        _read_baskets(tables), tables.read("candidate_itemsets"), LINE_KEY
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all itemsets that occur in at least 1% of the baskets."""
    return mining.format_itemsets(
        mining.mine_frequent_itemsets(_read_baskets(Tables(spark, data_dir)))
    )


FREQUENT_ITEMSETS_SQL = f"""
    WITH {_FREQUENT_ITEMSETS_CTES}
    SELECT '{{' || array_to_string(item_list, ',') || '}}' AS itemset, len(item_list)::INT AS n_items, support
    FROM frequent"""


def block_mined_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidates from one of ten random blocks, and keep those with at least 1% support across all baskets."""
    return mining.format_itemsets(
        mining.mine_itemsets_from_block(
            _read_baskets(Tables(spark, data_dir)), LINE_KEY
        )
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules with single-item consequents, including confidence and lift."""
    return mining.generate_association_rules(
        mining.mine_frequent_itemsets(_read_baskets(Tables(spark, data_dir)))
    )


ASSOCIATION_RULES_SQL = f"""
    WITH {_FREQUENT_ITEMSETS_CTES},
    rules AS (SELECT *, unnest(item_list) AS consequent FROM frequent)
    SELECT '{{' || array_to_string(given.item_list, ',') || '}}' AS antecedent, consequent, rules.support,
           rules.support / given.support AS confidence,
           confidence / (alone.support / (SELECT count(*) FROM baskets)) AS lift
    FROM rules
    JOIN frequent AS given ON given.item_list = [i FOR i IN rules.item_list IF i <> consequent]
    JOIN frequent AS alone ON alone.item_list = [consequent]
    WHERE 2 * rules.support >= given.support"""
