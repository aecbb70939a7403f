"""The semantic models over the Gold tables, and the 19 metrics defined on them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto


@dataclass(frozen=True)
class SemanticModel:
    """The entities and dimensions that a Gold table exposes to metric queries.

    Attributes:
        entity: The entity that each row represents (the table's grain).
        key: The primary key column.
        time_dimension: The date column, also exposed as `metric_time` for fact tables.
        dimensions: The other columns to group and filter by.
        foreign_entities: Foreign key columns, keyed by the entity they reference.
    """

    table: str
    entity: str
    key: str
    time_dimension: str
    dimensions: tuple[str, ...]
    foreign_entities: Mapping[str, str] = field(default_factory=dict)


class Aggregation(Enum):
    COUNT = auto()
    COUNT_DISTINCT = auto()
    SUM_UNITS = auto()
    SUM_MONEY = auto()
    AVERAGE = auto()


@dataclass(frozen=True)
class Metric:
    """An aggregate of one fact table column over the rows matching the SQL predicate `where`."""

    name: str
    description: str
    table: str
    aggregation: Aggregation
    column: str
    where: str = "true"


@dataclass(frozen=True)
class Ratio:
    """The ratio of two counts on the same fact table, computed as a fraction after aggregation."""

    name: str
    description: str
    numerator: Metric
    denominator: Metric

    @property
    def table(self) -> str:
        return self.denominator.table

    @property
    def where(self) -> str:
        return f"({self.numerator.where}) OR ({self.denominator.where})"


ORDERS = "fct_orders"
ITEMS = "fct_order_items"

SEMANTIC_MODELS = {
    model.table: model
    for model in (
        SemanticModel(
            "dim_customers",
            entity="customer",
            key="customer_id",
            time_dimension="customer_since_date",
            dimensions=("full_name", "country_name"),
        ),
        SemanticModel(
            "dim_products",
            entity="product",
            key="product_id",
            time_dimension="product_created_date",
            dimensions=("product_name", "product_category"),
        ),
        SemanticModel(
            ORDERS,
            entity="retail_order",
            key="order_id",
            time_dimension="order_date",
            dimensions=("order_status", "is_cancelled", "is_delivered"),
            foreign_entities={"customer": "customer_id"},
        ),
        SemanticModel(
            ITEMS,
            entity="order_item",
            key="order_item_id",
            time_dimension="order_date",
            dimensions=("order_status",),
            foreign_entities={
                "retail_order": "order_id",
                "customer": "customer_id",
                "product": "product_id",
            },
        ),
    )
}

# An order with a null status matches none of these predicates.
NOT_CANCELLED = "order_status != 'CANCELLED'"
_PROCESSING = "order_status = 'PROCESSING'"
_SHIPPED = "order_status = 'SHIPPED'"
_DELIVERED = "order_status = 'DELIVERED'"
_CANCELLED = "order_status = 'CANCELLED'"


def _order_count(name: str, description: str, where: str = "true") -> Metric:
    return Metric(name, description, ORDERS, Aggregation.COUNT, "order_id", where)


def _order_value(name: str, description: str, where: str = "true") -> Metric:
    return Metric(
        name, description, ORDERS, Aggregation.SUM_MONEY, "order_amount", where
    )


def _item_sales_metric(
    name: str, description: str, aggregation: Aggregation, column: str
) -> Metric:
    return Metric(name, description, ITEMS, aggregation, column, NOT_CANCELLED)


_ALL_ORDERS = _order_count("order_count", "Current orders")
_DELIVERED_ORDERS = _order_count(
    "delivered_order_count", "Orders that arrived", _DELIVERED
)
_CANCELLED_ORDERS = _order_count(
    "cancelled_order_count", "Orders called off", _CANCELLED
)

METRICS: dict[str, Metric | Ratio] = {
    metric.name: metric
    for metric in (
        _ALL_ORDERS,
        Metric(
            "distinct_customer_count",
            "Customers with an order",
            ORDERS,
            Aggregation.COUNT_DISTINCT,
            "customer_id",
        ),
        _order_value("gross_order_value", "Value of all orders, cancelled ones too"),
        _order_value(
            "non_cancelled_order_value", "Value of orders that stand", NOT_CANCELLED
        ),
        Metric(
            "average_non_cancelled_order_value",
            "Mean value of an order that stands",
            ORDERS,
            Aggregation.AVERAGE,
            "order_amount",
            NOT_CANCELLED,
        ),
        _order_count("processing_order_count", "Orders being prepared", _PROCESSING),
        _order_value(
            "processing_order_value", "Value of orders being prepared", _PROCESSING
        ),
        _order_count("shipped_order_count", "Orders on their way", _SHIPPED),
        _order_value("shipped_order_value", "Value of orders on their way", _SHIPPED),
        _DELIVERED_ORDERS,
        _CANCELLED_ORDERS,
        Ratio(
            "cancellation_rate",
            "Share of orders called off",
            _CANCELLED_ORDERS,
            _ALL_ORDERS,
        ),
        Ratio(
            "delivery_rate",
            "Share of orders that arrived",
            _DELIVERED_ORDERS,
            _ALL_ORDERS,
        ),
        Metric(
            "line_item_count",
            "Lines of all orders",
            ITEMS,
            Aggregation.COUNT,
            "order_item_id",
        ),
        _item_sales_metric(
            "non_cancelled_units", "Units sold", Aggregation.SUM_UNITS, "quantity"
        ),
        Metric(
            "delivered_units",
            "Units that arrived",
            ITEMS,
            Aggregation.SUM_UNITS,
            "quantity",
            _DELIVERED,
        ),
        _item_sales_metric(
            "product_order_value",
            "Value of lines sold",
            Aggregation.SUM_MONEY,
            "line_amount",
        ),
        _item_sales_metric(
            "product_order_count",
            "Orders with a sale",
            Aggregation.COUNT_DISTINCT,
            "order_id",
        ),
        _item_sales_metric(
            "product_customer_count",
            "Buyers",
            Aggregation.COUNT_DISTINCT,
            "customer_id",
        ),
    )
}


def list_metrics(table: str) -> list[str]:
    """Return the names of the metrics defined on a fact table."""
    return [name for name, metric in METRICS.items() if metric.table == table]
