"""Shared SQL fragments for the DuckDB reference queries that the tests compare job output against.

The queries use plain sorts and window functions, so they are independent of the distributed operators' algorithms.
"""

from collections.abc import Iterable

from fenceline.sources.tables import FLOWERS, PROPERTIES, TRANSACTIONS, Table


def _nan_as_null(table: Table) -> str:
    double_columns = [
        name for name, data_type in table.columns.items() if data_type == "double"
    ]
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table.name})"


PROPERTY_ROWS = _nan_as_null(PROPERTIES)
TRANSACTION_ROWS = _nan_as_null(TRANSACTIONS)
FLOWER_ROWS = _nan_as_null(FLOWERS)

COUNTY = "CASE fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END"
_CENSUS_CODE_BIGINT = "try_cast(trunc(censustractandblock) AS BIGINT)"
CENSUS_CODE = f"if({_CENSUS_CODE_BIGINT} > 0 AND length({_CENSUS_CODE_BIGINT}::VARCHAR) = 14, {_CENSUS_CODE_BIGINT}, NULL)"
TRACT = f"substr({CENSUS_CODE}::VARCHAR, 5, 6)"
SALE_DATE = """if(regexp_full_match(transactiondate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND transactiondate >= '0001',
                  try_cast(transactiondate AS DATE), NULL)"""


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def quantile(column: str, probability: float) -> str:
    return f"quantile_cont({column}::DOUBLE, {probability}::DOUBLE)"


def summary_statistics(column: str) -> str:
    """Build aggregates for a column's mean, standard deviation, minimum, quartiles and maximum."""
    x = f"{column}::DOUBLE"
    return f"""avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS minimum, {quantile(column, 0.25)} AS q1,
               {quantile(column, 0.5)} AS median, {quantile(column, 0.75)} AS q3, max({x}) AS maximum"""


def fences(column: str) -> str:
    """Build the ``lower_fence`` and ``upper_fence`` aggregates (1.5 * IQR outlier bounds) for a column."""
    q1 = quantile(column, 0.25)
    q3 = quantile(column, 0.75)
    return f"{q1} - 1.5 * ({q3} - {q1}) AS lower_fence, {q3} + 1.5 * ({q3} - {q1}) AS upper_fence"


def filter_within_fences(relation: str, column: str) -> str:
    return f"""SELECT {relation}.* FROM {relation}
               JOIN (SELECT {fences(column)} FROM {relation}) ON {column} > lower_fence AND {column} < upper_fence"""


def sequential_trim_ctes(query: str, columns: Iterable[str]) -> str:
    """Build CTEs ``left0`` (the input), ``left1`` and so on, with the rows remaining after trimming each column."""
    ctes = (
        f"left{i + 1} AS MATERIALIZED ({filter_within_fences(f'left{i}', name)})"
        for i, name in enumerate(columns)
    )
    return ", ".join([f"left0 AS MATERIALIZED ({query})", *ctes])


def three_way_split(key: str) -> str:
    row_number = f"row_number() OVER (ORDER BY md5('333:' || {key}), {key})"
    test_size = "(count(*) OVER () + 4) // 5"
    return f"""CASE WHEN {row_number} <= {test_size} THEN 'test'
                    WHEN {row_number} <= {test_size} + (count(*) OVER () - {test_size} + 3) // 4 THEN 'validate' ELSE 'train' END"""


def equal_width_bins(
    column: str, num_bins: int, prefix: str = "", over: str = ""
) -> str:
    """Build the window columns ``<prefix>lo``, ``<prefix>hi`` and ``<prefix>bin`` for equal-width binning."""
    min_value = f"min({column}::DOUBLE) OVER ({over})"
    max_value = f"max({column}::DOUBLE) OVER ({over})"
    padding = f"if({min_value} = {max_value}, 0.5, 0)"
    return f"""{min_value} - {padding} AS {prefix}lo, {max_value} + {padding} AS {prefix}hi,
               least(floor({num_bins} * ({column} - {prefix}lo) / ({prefix}hi - {prefix}lo)), {num_bins - 1})::INT AS {prefix}bin"""


def histograms(query: str) -> str:
    """Build a ten-bin histogram of the non-null ``x`` values for each ``column_name`` in ``query``."""
    return f"""
    WITH binned AS (SELECT column_name, {equal_width_bins("x", 10, over="PARTITION BY column_name")}
                    FROM ({query}) WHERE x NOT NULL),
         counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL),
         slots AS (SELECT *, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT column_name, lo, hi FROM binned))
    SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
           coalesce(n, 0) AS n
    FROM slots LEFT JOIN counts USING (column_name, bin)"""


def with_p_value(query: str, f_statistic: str, df_between: str, df_within: str) -> str:
    """Add ``p``, the upper-tail probability of the F distribution, computed as a series (NIST DLMF 8.17.8)."""
    return f"""
    WITH oriented AS (
        SELECT *, ({df_within}) / 2 AS _a, ({df_between}) / 2 AS _b, ({f_statistic}) * _b / _a AS _odds,
               _odds < (_b + 1) / (_a + 1) AS _flip, if(_flip, _odds, 1) / (1 + _odds) AS _y,
               if(_flip, _b, _a) AS _c, if(_flip, _a, _b) AS _e
        FROM ({query})
    ), summed AS (
        SELECT *, CASE WHEN _y = 0 THEN 0 WHEN _y > 0 THEN list_sum([
                   exp((_c + j) * ln(_y) + _e * ln(1 - _y) + lgamma(_c + _e + j) - lgamma(_c + 1 + j) - lgamma(_e))
                   FOR j IN range((200 + 40 / (1 - _y))::BIGINT)]) END AS _sum
        FROM oriented
    )
    SELECT COLUMNS('^[^_]'), if(_flip, 1 - _sum, _sum) AS p FROM summed"""


def _mean(column: str, window: str = "") -> str:
    """Build a mean expression that has no floating-point error when the column is constant."""
    return f"if(min({column}) {window} = max({column}) {window}, min({column}) {window}, avg({column}) {window})"


def _signal_to_noise_ratio(effect: str, noise: str) -> str:
    return f"""CASE WHEN {noise} > 0 THEN {effect} / ({noise})
                    WHEN {noise} = 0 AND {effect} != 0 THEN {effect} * 'inf'::DOUBLE END"""


def t_tests(group_stats: str, mean: str, expected_mean: str) -> str:
    """Add the one-sample t-test columns ``t`` and ``p`` to a query with ``n`` and ``std`` for each group."""
    t_query = f"SELECT *, {_signal_to_noise_ratio(f'({mean} - {expected_mean})', 'std / sqrt(n)')} AS t FROM ({group_stats})"
    return with_p_value(t_query, "t * t", "1", "n - 1")


def group_t_tests(query: str, by: str) -> str:
    """Build a t-test of each group's mean ``logerror`` against the overall mean."""
    group_stats = f"""
    SELECT {by}, count(*) AS n, {_mean("logerror")} AS mean_logerror, overall_mean, stddev_samp(logerror) AS std
    FROM (SELECT *, {_mean("logerror", "OVER ()")} AS overall_mean
          FROM ({query}) WHERE {by} NOT NULL AND logerror NOT NULL)
    GROUP BY ALL"""
    return f"SELECT * EXCLUDE (std) FROM ({t_tests(group_stats, 'mean_logerror', 'overall_mean')})"


def with_reject_null(query: str) -> str:
    return f"SELECT *, coalesce(p < 0.05, false) AS reject_null FROM ({query})"


def anova(query: str, column: str, by: str) -> str:
    f_query = f"""
    WITH observed AS (
        SELECT {by} AS level, {column} AS y, {_mean("y", f"OVER (PARTITION BY {by})")} AS level_mean,
               {_mean("y", "OVER ()")} AS grand_mean
        FROM ({query}) WHERE {by} NOT NULL AND {column} NOT NULL
    ), squares AS (
        SELECT count(*) AS n, nullif(count(DISTINCT level), 0) - 1 AS df_between, n - df_between - 1 AS df_within,
               sum((level_mean - grand_mean) ** 2) / nullif(df_between, 0) AS effect,
               sum((y - level_mean) ** 2) / nullif(df_within, 0) AS noise
        FROM observed
    )
    SELECT n, df_between, df_within, {_signal_to_noise_ratio("effect", "noise")} AS f FROM squares"""
    return with_reject_null(with_p_value(f_query, "f", "df_between", "df_within"))


def rank_correlation(query: str, x: str, y: str, by: str | None = None) -> str:
    def average_rank(column: str) -> str:
        partition_key = by or "0"
        tie_count = f"count(*) OVER (PARTITION BY {partition_key}, {column})"
        return f"rank() OVER (PARTITION BY {partition_key} ORDER BY {column}) + ({tie_count} - 1) / 2"

    return f"""
    SELECT {f"{by}," if by else ""} count(*) AS n,
           if(n >= 3 AND min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS rho
    FROM (SELECT *, {average_rank(x)} AS a, {average_rank(y)} AS b FROM ({query}) WHERE {x} NOT NULL AND {y} NOT NULL)
    GROUP BY ALL"""


def spearman(query: str, x: str, y: str, by: str | None = None) -> str:
    t_squared = (
        "if(abs(rho) >= 1, 'inf'::DOUBLE, rho * rho * (n - 2) / (1 - rho * rho))"
    )
    return with_reject_null(
        with_p_value(rank_correlation(query, x, y, by), t_squared, "1", "n - 2")
    )


def correlations(query: str, pairs: Iterable[tuple[str, str]]) -> str:
    def build_pair_struct(a: str, b: str) -> str:
        has_variance = " AND ".join(
            f"min({x} + 0 * {y}) < max({x} + 0 * {y})" for x, y in ((a, b), (b, a))
        )
        return f"{{column_a: '{a}', column_b: '{b}', n: count({a} + {b}), r: if({has_variance}, corr({a}, {b}), NULL)}}"

    return f"SELECT unnest([{', '.join(build_pair_struct(*pair) for pair in pairs)}], recursive := true) FROM ({query})"
