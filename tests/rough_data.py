"""Dirty and empty variants of the sample tables. All injected data quality issues are synthetic."""

from pathlib import Path

from tests.comparing import connect_duckdb

HOT_ORDER_ID = "ORD_AAAAAAAAAAAA"

# Columns to skew in each table, mapped to the hot key assigned to about a third of the rows.
HOT_COLUMNS = {
    "shop_users": {"user_id": "'guest'"},
    "shop_products": {"product_id": "'PROD_AAAAAAAA'"},
    "shop_orders": {"user_id": "'guest'", "order_id": f"'{HOT_ORDER_ID}'"},
    "shop_events": {"user_id": "'guest'", "session_id": "'stuck'"},
    "dds_dim_users": {"user_id": "'guest'"},
    "dds_fact_sales": {"order_id": f"'{HOT_ORDER_ID}'"},
    "dds_fact_events": {"session_id": "'stuck'"},
}
NON_NULLABLE_COLUMNS = ("doc_seq", "arrived_at", "collection")


def write_dirty_tables(source: Path, target: Path) -> str:
    """Copy the tables, injecting hot keys, adding nulls and duplicates to documents, and dropping some dimension rows."""
    database = connect_duckdb(str(source))
    for table in _list_shop_tables(source):
        key, *_ = columns = database.table(table).columns
        exprs = {column: f'"{column}"' for column in columns}
        for column, hot_key in HOT_COLUMNS.get(table, {}).items():
            exprs[column] = (
                f"if(hash({key} || 'hot {column}') % 3 = 0, {hot_key}, {exprs[column]})"
            )
        subquery = f"FROM {table}"
        if table.startswith("shop_"):
            subquery += f" UNION ALL FROM {table} WHERE hash({key}) % 20 = 0"
            for column in set(columns) - set(NON_NULLABLE_COLUMNS):
                exprs[column] = (
                    f"if(hash({key} || 'null {column}') % 100 = 0, NULL, {exprs[column]})"
                )
        elif table.startswith("dds_dim_"):
            subquery += f" WHERE hash({key}) % 17 <> 0"
        select_list = ", ".join(
            f'{expr} AS "{column}"' for column, expr in exprs.items()
        )
        database.sql(
            f"COPY (SELECT {select_list} FROM ({subquery}) ORDER BY hash({key})) TO '{target}/{table}.parquet'"
        )
    return str(target)


def write_empty_tables(source: Path, target: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    database = connect_duckdb(str(source))
    for table in _list_shop_tables(source):
        database.sql(f"COPY (FROM {table} LIMIT 0) TO '{target}/{table}.parquet'")
    return str(target)


def _list_shop_tables(source: Path) -> list[str]:
    return [
        path.stem
        for path in source.glob("*.parquet")
        if path.name.startswith(("shop_", "dds_"))
    ]
