"""Declarative list and aggregate requests, validated on construction before any Spark query is built."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from coldaisle.functions.text import literal, contains_ignore_case, is_in
from coldaisle.operators.ordering import top_rows
from coldaisle.operators.relational import aggregate, extend, union_by_name
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.questions.entities import ENTITY_SPECS, InvalidRequest, require_allowed
from coldaisle.session import materialize
from coldaisle.sources.estate import Estate

DEFAULT_FIELD_COUNT = 8
DEFAULT_ROWS = 25
MAX_ROWS = 50

COMPARISONS = {
    "eq": operator.eq,
    "ne": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}
METRICS = {
    "count": "count(*)",
    "distinct_count": "count(DISTINCT {field})",
    "sum": "sum({field})",
    "avg": "avg(CAST({field} AS double))",
    "min": "min({field})",
    "max": "max({field})",
}

# Summing decimals before dividing is exact, so groups with equal means tie regardless of partitioning.
_EXACT_AVERAGE = "CAST(try_divide(sum({field}), count({field})) AS double)"


@dataclass(frozen=True)
class Filter:
    """A predicate on a single field. Null values never match."""

    field: str
    operator: str
    value: Any

    def __post_init__(self):
        require_allowed("operator", [self.operator], [*COMPARISONS, "in", "contains"])
        if self.operator == "in" and not self._values():
            raise InvalidRequest(f"the in-list for {self.field} is empty")

    def _values(self) -> list:
        return (
            list(self.value)
            if isinstance(self.value, (list, tuple, set, frozenset))
            else [self.value]
        )

    def condition(self) -> Column:
        if self.operator == "in":
            return F.col(self.field).isin(self._values())
        if self.operator == "contains":
            return F.expr(
                contains_ignore_case(f"CAST({self.field} AS string)", str(self.value))
            )
        return COMPARISONS[self.operator](F.col(self.field), F.lit(self.value))


@dataclass(frozen=True)
class Metric:
    name: str = "count"
    field: str | None = None

    def __post_init__(self):
        require_allowed("metric", [self.name], METRICS)
        if self.field is None and self.name != "count":
            raise InvalidRequest(f"the metric {self.name} needs a field")


@dataclass(frozen=True, kw_only=True)
class _Request:
    entity: str
    filters: Sequence[Filter] = ()
    order_by: str | None = None
    descending: bool = False
    limit: int = DEFAULT_ROWS

    def __post_init__(self):
        require_allowed("entity", [self.entity], ENTITY_SPECS)
        require_allowed(
            f"field of {self.entity}",
            self.named_fields(),
            ENTITY_SPECS[self.entity].fields,
        )
        require_allowed(
            "sort field", [self.order_by] if self.order_by else [], self.output_fields()
        )

    def input_fields(self) -> list[str]:
        raise NotImplementedError

    def output_fields(self) -> list[str]:
        raise NotImplementedError

    def named_fields(self) -> list[str]:
        return [*(predicate.field for predicate in self.filters), *self.input_fields()]

    def matching_rows(self, estate: Estate) -> DataFrame:
        df = ENTITY_SPECS[self.entity].rows(estate, self.named_fields())
        for predicate in self.filters:
            df = df.where(predicate.condition())
        return df

    def first_page(self, df: DataFrame) -> DataFrame:
        """Sort and limit the rows. Nulls sort as the largest value, and the other output fields break ties."""
        limit = min(max(self.limit, 1), MAX_ROWS)
        sort_cols = [
            F.asc_nulls_last(name)
            for name in self.output_fields()
            if name != self.order_by
        ]
        if self.order_by:
            sort_cols.insert(
                0,
                (F.desc_nulls_first if self.descending else F.asc_nulls_last)(
                    self.order_by
                ),
            )
        return top_rows(df, sort_cols, limit).selectExpr(
            "list_position",
            *self.output_fields(),
            f"count(*) OVER () = {limit} AS may_be_truncated",
        )


@dataclass(frozen=True, kw_only=True)
class ListRequest(_Request):
    """A request that selects fields from an entity, defaulting to its first eight."""

    fields: Sequence[str] = ()
    distinct: bool = False

    def input_fields(self) -> list[str]:
        return (
            list(dict.fromkeys(self.fields))
            or ENTITY_SPECS[self.entity].fields[:DEFAULT_FIELD_COUNT]
        )

    def output_fields(self) -> list[str]:
        return self.input_fields()

    def answer(self, estate: Estate) -> DataFrame:
        df = self.matching_rows(estate).selectExpr(*self.output_fields())
        return self.first_page(df.distinct() if self.distinct else df)


@dataclass(frozen=True, kw_only=True)
class AggregateRequest(_Request):
    """A request that computes metrics per group and returns each in the ``value`` column.

    All metrics are aggregated in one pass, then sorted and limited independently. If their types are incompatible,
    such as a count and a date, all values are cast to string.
    """

    group_by: Sequence[str] = ()
    metrics: Sequence[Metric] = (Metric(),)

    def __post_init__(self):
        super().__post_init__()
        if not self.metrics:
            raise InvalidRequest("an aggregate request needs a metric")

    def input_fields(self) -> list[str]:
        return [
            *self.group_by,
            *(metric.field for metric in self.metrics if metric.field),
        ]

    def output_fields(self) -> list[str]:
        return [*dict.fromkeys(self.group_by), "value"]

    def answer(self, estate: Estate) -> DataFrame:
        df = self.matching_rows(estate)
        group_keys = self.output_fields()[:-1]
        decimal_cols = {
            name for name, dtype in df.dtypes if dtype.startswith("decimal")
        }

        def build_agg_expr(metric: Metric) -> str:
            is_decimal_avg = metric.name == "avg" and metric.field in decimal_cols
            return (_EXACT_AVERAGE if is_decimal_avg else METRICS[metric.name]).format(
                field=metric.field
            )

        agg_df = aggregate(
            df,
            group_keys,
            *(
                f"{build_agg_expr(metric)} AS value_{i}"
                for i, metric in enumerate(self.metrics)
            ),
        )
        if len(self.metrics) > 1:
            agg_df = materialize(agg_df)
        metric_dfs = [
            self.first_page(
                agg_df.selectExpr(*group_keys, f"value_{i} AS value")
            ).selectExpr(
                f"{literal(metric.name)} AS metric",
                f"CAST({literal(metric.field)} AS string) AS metric_field",
                "*",
            )
            for i, metric in enumerate(self.metrics)
        ]
        value_types = {metric_df.schema["value"].dataType for metric_df in metric_dfs}
        if len(value_types) > 1 and not all(
            isinstance(dtype, NumericType) for dtype in value_types
        ):
            metric_dfs = [
                extend(metric_df, value="CAST(value AS string)")
                for metric_df in metric_dfs
            ]
        return union_by_name(*metric_dfs)


# Server models that could run a memory-intensive Fern workload, by site.
LARGE_SERVER_MODELS = ListRequest(
    entity="servers",
    fields=("site_key", "manufacturer", "model", "environment"),
    filters=(
        Filter("status", "in", ("active", "maintenance")),
        Filter("health_status", "ne", "critical"),
        Filter("operating_system", "contains", "FERN"),
        Filter("ram_bytes", "gte", 64 * 1024**3),
    ),
    distinct=True,
    order_by="manufacturer",
    descending=True,
    limit=80,
)

# Capacity of running multi-core VMs, by site and backup status.
RUNNING_VMS_BY_BACKUP_STATE = AggregateRequest(
    entity="virtual_machines",
    group_by=("site_key", "backup_status"),
    metrics=(
        Metric("count"),
        Metric("distinct_count", "owner_key"),
        Metric("sum", "vcpu_count"),
        Metric("avg", "cpu_utilization_pct"),
        Metric("min", "uptime_pct"),
        Metric("max", "memory_bytes"),
    ),
    filters=(Filter("status", "eq", "running"), Filter("vcpu_count", "gt", 1)),
    order_by="value",
    descending=True,
)


def semantic_list(
    spark: SparkSession,
    data_dir: str,
    request: ListRequest = LARGE_SERVER_MODELS,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Run a list request on an allow-listed entity, applying its filters, deduplication, sort order and limit."""
    return request.answer(load_estate_with_stores(spark, data_dir, from_stores))


def semantic_aggregate(
    spark: SparkSession,
    data_dir: str,
    request: AggregateRequest = RUNNING_VMS_BY_BACKUP_STATE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Run an aggregate request on an allow-listed entity, returning one row per metric and group.

    Numeric values are cast to double. A metric requested for several fields includes the field in its label,
    as in ``sum(ram_bytes)``.
    """
    result_df = request.answer(load_estate_with_stores(spark, data_dir, from_stores))
    repeated_metrics = [
        name
        for name, count in Counter(metric.name for metric in request.metrics).items()
        if count > 1
    ]
    label_expr = f"IF({is_in('metric', repeated_metrics)}, concat(metric, '(', coalesce(metric_field, '*'), ')'), metric)"
    value_expr = (
        "CAST(value AS double)"
        if isinstance(result_df.schema["value"].dataType, NumericType)
        else "value"
    )
    return result_df.selectExpr(
        f"{label_expr} AS metric", *request.group_by, f"{value_expr} AS value"
    )
