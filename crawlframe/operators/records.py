"""Record access on tables: find, count, page, update, delete and id assignment.

These are the document-store and SQL-table calls of a crawl system restated as
DataFrame transformations. Updates and deletes return a new DataFrame; the
caller writes it to a new location, since Parquet files are never rewritten in
place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

Predicate = tuple[str, str, Any]


def _predicate(column: str, op: str, value: Any) -> Column:
    c = F.col(column)
    if op in ("=", "=="):
        return c == F.lit(value)
    if op == "in":
        return c.isin(list(value))
    if op in ("!=", "<>"):
        # Not-equal keeps rows where the column is null, as a document store does.
        return ~c.eqNullSafe(F.lit(value))
    raise ValueError(f"unsupported predicate operator {op!r}")


def conjunction(predicates: Sequence[Predicate]) -> Column:
    """AND of ``(column, op, value)`` predicates with ops ``=``, ``in`` and ``!=``."""
    cond = F.lit(True)
    for column, op, value in predicates:
        cond = cond & _predicate(column, op, value)
    return cond


def holds(where: Column) -> Column:
    """True only where the predicate is true; null counts as false."""
    return F.coalesce(where, F.lit(False))


def find_records(df: DataFrame, predicates: Sequence[Predicate], columns: Sequence[str] | None = None) -> DataFrame:
    # A filter drops rows whose predicate is null, so the bare predicate is
    # used and can be pushed down to the scan.
    out = df.filter(conjunction(predicates))
    return out.select(*columns) if columns else out


def where_equal(df: DataFrame, condition: Mapping[str, Any] | None = None) -> DataFrame:
    """Rows whose columns equal every given value; an empty condition keeps all rows."""
    if not condition:
        return df
    return df.filter(conjunction([(k, "=", v) for k, v in condition.items()]))


def find_one(df: DataFrame, where: Column, order_by: Sequence[Column]) -> DataFrame:
    """The first matching row under ``order_by``, or no row."""
    if not order_by:
        raise ValueError("find_one needs an order")
    return df.filter(where).orderBy(*order_by).limit(1)


def count_where(df: DataFrame, where: Column | None = None) -> DataFrame:
    return (df if where is None else df.filter(where)).agg(F.count(F.lit(1)).cast("long").alias("n"))


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def require_total_order(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise unless ``keys`` identify every row (no nulls, no repeats)."""
    if not keys:
        raise ValueError("an order is required")
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    dup = (df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
           + df.filter(any_null).limit(1).count())
    if dup:
        raise ValueError(f"order {list(keys)} is not total over the rows")


def with_positions(df: DataFrame, order_by: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Number the rows ``1..n`` in ``order_by`` without a single-partition window.

    The rows are range-partitioned and sorted once and checkpointed, so both
    passes below see the same layout; a per-partition row count (one row per
    partition) gives each partition its starting offset, and a row's position
    is that offset plus its index inside the partition.
    """
    sorted_rows = df.orderBy(*_order_columns(order_by)).withColumns({
        "_pid": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_base"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    # One row per partition: a bounded table, safe to broadcast.
    joined = sorted_rows.join(F.broadcast(offsets.select("_pid", "_offset", "_base")), "_pid")
    position = (F.col("_offset") + (F.col("_mono") - F.col("_base")) + 1).cast("long")
    return joined.withColumn(name, position).drop("_pid", "_mono", "_offset", "_base")


def page_of(df: DataFrame, order_by: Sequence[str], offset: int = 0, limit: int | None = None,
            check_total: bool = True) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` under a total order, with their ``position``.

    ``limit=None`` means all remaining rows and ``0`` none. With a limit the
    plan is a top-k sort; without one every row is numbered by
    :func:`with_positions`.
    """
    if offset < 0:
        raise ValueError("offset must be >= 0")
    if check_total:
        require_total_order(df, order_by)
    order = _order_columns(order_by)
    if limit is not None:
        top = df.orderBy(*order).limit(offset + limit)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
        return numbered.filter(F.col("position") > offset)
    return with_positions(df, order_by).filter(F.col("position") > offset)


def _assignments(values: Mapping[str, Any]) -> dict[str, Column]:
    return {k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()}


def _in_struct(df: DataFrame, name: str) -> bool:
    """Whether a dotted name stands for a field of a struct column."""
    return name not in df.columns and "." in name and name.split(".")[0] in df.columns


def first_match_flag(df: DataFrame, where: Column, order_by: Sequence[str]) -> DataFrame:
    """Add ``_selected``: true on the first row matching ``where`` under a total order."""
    first = (df.filter(where).orderBy(*_order_columns(order_by)).limit(1)
             .select(*[F.col(k).alias(f"_k_{k}") for k in order_by]))
    cond = None
    for k in order_by:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    # The right side is a single row.
    joined = df.join(F.broadcast(first), cond, "left")
    return (joined.withColumn("_selected", F.col(f"_k_{order_by[0]}").isNotNull() | F.lit(False))
            .drop(*[f"_k_{k}" for k in order_by]))


def update_where(df: DataFrame, where: Column | None, values: Mapping[str, Any], mode: str = "all",
                 order_by: Sequence[str] | None = None) -> DataFrame:
    """Return every row, with ``values`` set on the selected ones.

    ``mode='all'`` selects every row where ``where`` is true; ``mode='first'``
    selects the first such row under ``order_by``. A missing condition is an
    error, as an unconditional update usually is a mistake. A dotted name such as
    ``params.headers`` sets an existing field of a struct column; a null struct
    stays null.
    """
    if where is None:
        raise ValueError("update_where needs a condition")
    if mode == "all":
        flagged = df.withColumn("_selected", holds(where))
    elif mode == "first":
        if not order_by:
            raise ValueError("mode 'first' needs an order")
        flagged = first_match_flag(df, where, order_by)
    else:
        raise ValueError(f"unknown update mode {mode!r}")
    sets = {}
    for k, v in _assignments(values).items():
        chosen = F.when(F.col("_selected"), v)
        if _in_struct(df, k):
            column, field = k.split(".", 1)
            sets[column] = sets.get(column, F.col(column)).withField(field, chosen.otherwise(F.col(k)))
        else:
            sets[k] = chosen.otherwise(F.col(k)) if k in df.columns else chosen
    return flagged.withColumns(sets).drop("_selected")


def _path_tree(values: Mapping[str, Any]) -> dict:
    """Nested dictionaries of names, with a column at the end of each dotted path."""
    tree: dict = {}
    for path, value in _assignments(values).items():
        *parents, last = path.split(".")
        node = tree
        for name in parents:
            node = node.setdefault(name, {})
            if not isinstance(node, dict):
                raise ValueError(f"{path!r} leads through a field that is set as a whole")
        if last in node:
            raise ValueError(f"{path!r} is set twice")
        node[last] = value
    return tree


def _with_fields(old: Column, dtype: DataType, new: Column | dict) -> Column:
    """``old`` with the fields of a path tree replaced; a null record or map on the way is created."""
    if not isinstance(new, dict):
        return new.cast(dtype)
    if isinstance(dtype, StructType):
        unknown = set(new) - set(dtype.names)
        if unknown:
            raise ValueError(f"no field {sorted(unknown)} in {dtype.simpleString()}")
        return F.struct(*[(_with_fields(old.getField(f.name), f.dataType, new[f.name]) if f.name in new
                           else old.getField(f.name)).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, MapType):
        entries = F.create_map(*[c for k, v in new.items() for c in (
            F.lit(k), _with_fields(F.try_element_at(old, F.lit(k)), dtype.valueType, v))])
        others = F.map_filter(F.coalesce(old, F.create_map().cast(dtype)), lambda k, _: ~k.isin(*new))
        return F.map_concat(others, entries)
    raise ValueError(f"{dtype.simpleString()} has no fields to set")


def update_nested_fields(df: DataFrame, where: Column | None, values: Mapping[str, Any]) -> DataFrame:
    """Set fields by dotted path, such as ``params.headers.accept``, on all rows where ``where`` is true.

    A path leads through records and maps. Maps gain missing keys, null records
    are created, and a field that a record lacks is an error, as is a missing condition.
    """
    if where is None:
        raise ValueError("update_nested_fields needs a condition")
    tree = _path_tree(values)
    unknown = set(tree) - set(df.columns)
    if unknown:
        raise ValueError(f"no column {sorted(unknown)}")
    chosen = holds(where)
    return df.withColumns({name: F.when(chosen, _with_fields(F.col(name), df.schema[name].dataType, new))
                           .otherwise(F.col(name)) for name, new in tree.items()})


def change_counts(df: DataFrame, where: Column, values: Mapping[str, Any]) -> DataFrame:
    """``matched`` rows and ``modified`` rows: matched rows where some set column really changes."""
    sel = holds(where)
    differs = F.lit(False)
    for k, v in _assignments(values).items():
        old = F.col(k) if k in df.columns or _in_struct(df, k) else F.lit(None)
        settable = F.col(k.split(".")[0]).isNotNull() if _in_struct(df, k) else F.lit(True)
        differs = differs | (settable & ~old.eqNullSafe(v))
    return df.agg(F.count_if(sel).cast("long").alias("matched"),
                  F.count_if(sel & differs).cast("long").alias("modified"))


def delete_where(df: DataFrame, where: Column | None) -> DataFrame:
    """Rows for which ``where`` is false or null."""
    if where is None:
        raise ValueError("delete_where needs a condition")
    return df.filter(~holds(where))


def assign_ids(new: DataFrame, existing_ids: DataFrame, order_by: Sequence[str], id_col: str = "id") -> DataFrame:
    """Ids ``base+1, base+2, ...`` for ``new`` in ``order_by``, where ``base`` is the largest existing id.

    Adds ``id`` and ``last_id`` (the largest id given). ``existing_ids`` has one
    column of ids; ``base`` is 0 when it is empty.
    """
    base = existing_ids.agg(F.coalesce(F.max(existing_ids.columns[0]), F.lit(0)).cast("long")).scalar()
    numbered = with_positions(new, order_by, "_i")
    count = numbered.agg(F.max("_i")).scalar()
    return (numbered.withColumn(id_col, base + F.col("_i"))
            .withColumn("last_id", base + count)
            .drop("_i"))


def sql_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
              args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run a SELECT with named markers (``:name``) bound to ``args``.

    ``tables`` are registered as temporary views under their names first. Values
    are bound by Spark as literals, never spliced into the text.
    """
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))


__all__ = [
    "conjunction", "holds", "find_records", "where_equal", "find_one", "count_where", "page_of",
    "with_positions", "require_total_order", "update_where", "change_counts", "delete_where",
    "assign_ids", "sql_query", "first_match_flag",
]


# DuckDB statements of the record calls as the jobs run them on the task and
# config tables.
FIND_RECORDS_SQL = """
SELECT task_id, status FROM fetch_tasks WHERE status IS DISTINCT FROM 'completed' AND need_headers = true
"""

WHERE_EQUAL_SQL = """
SELECT source_id, state, round FROM site_configs WHERE state = 0 AND round = 1
"""

FIND_ONE_SQL = """
SELECT task_id, created_at FROM fetch_tasks WHERE status = 'pending' ORDER BY created_at, task_id LIMIT 1
"""

PAGE_OF_SQL = """
SELECT task_id, created_at, position FROM (
  SELECT task_id, created_at, CAST(row_number() OVER (ORDER BY created_at, task_id) AS BIGINT) AS position
  FROM fetch_tasks)
WHERE position > 20 AND position <= 70
"""

COUNT_WHERE_SQL = """
SELECT CAST(count(*) FILTER (WHERE state IN (0, -1)) AS BIGINT) AS n FROM site_configs
"""

UPDATE_FIRST_PENDING_SQL = """
WITH first_pending AS (
  SELECT task_id FROM fetch_tasks WHERE status = 'pending' ORDER BY created_at, task_id LIMIT 1)
SELECT t.task_id, CASE WHEN f.task_id IS NOT NULL THEN 'running' ELSE t.status END AS status
FROM fetch_tasks t LEFT JOIN first_pending f ON f.task_id = t.task_id
"""

DELETE_WHERE_SQL = """
SELECT task_id, api_url FROM fetch_tasks WHERE NOT coalesce(api_url = '', false)
"""

CHANGE_COUNTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE status = 'pending' AND status IS DISTINCT FROM 'running') AS BIGINT) AS modified
FROM fetch_tasks
"""

ASSIGN_IDS_SQL = """
WITH base AS (SELECT coalesce(max(capture_id), 0) AS b FROM header_captures),
n AS (SELECT count(*) AS c FROM fetch_tasks)
SELECT t.task_id, CAST(base.b + row_number() OVER (ORDER BY t.created_at, t.task_id) AS BIGINT) AS id,
       CAST(base.b + n.c AS BIGINT) AS last_id
FROM fetch_tasks t, base, n
"""

PRIORITY_ABOVE_DUCKDB_SQL = """
SELECT source_id, priority FROM site_configs WHERE priority > 10
"""
