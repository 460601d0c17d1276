"""DuckDB reference query for :mod:`fenceline.plans.trimming`."""

from fenceline.plans import shared_sql as sql


def _trim_outcomes_sql(table_name: str, key: str, *columns: str) -> str:
    removed_row_queries = (
        f"""SELECT {key} AS row_id, false AS kept, '{name}' AS removed_by,
                   CASE WHEN {name} IS NULL THEN 'missing' WHEN {name} <= lower_fence THEN 'lower' ELSE 'upper' END
                       AS reason
            FROM left{step} ANTI JOIN left{step + 1} USING ({key}), (SELECT {sql.fences(name)} FROM left{step})"""
        for step, name in enumerate(columns)
    )
    select_list = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns
    )
    return f"""WITH {sql.sequential_trim_ctes(f"SELECT {key}, {select_list} FROM {table_name}", columns)}
               SELECT '{table_name}' AS table_name, *
               FROM ({sql.union_all([*removed_row_queries, f"SELECT {key} AS row_id, true AS kept FROM left{len(columns)}"])})"""


TRIM_ALL_NUMERIC_COLUMNS = sql.union_all(
    [
        _trim_outcomes_sql(
            "mall_customers", "customer_id", "age", "annual_income", "spending_score"
        ),
        _trim_outcomes_sql(
            "iris_flowers",
            "flower_id",
            "sepal_length",
            "sepal_width",
            "petal_length",
            "petal_width",
        ),
    ]
)
