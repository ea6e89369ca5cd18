"""Declared layout of the eight shop tables.

Each table lists its columns with Spark types and the limits the shop declares for
them: every column is required, the first column is the primary key, text has a
maximum length, population is an unsigned 32-bit number, two columns are unique
ignoring case and accents, and seven columns reference another table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    max_length: int | None = None
    min_value: int | None = None
    max_value: int | None = None
    iso_date: bool = False
    default: object | None = None


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str
    folded: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    folded_key: bool = False
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.type), True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


def spark_type(name: str) -> T.DataType:
    """The Spark type for one of the simple type names used in these specs."""
    simple = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType()}
    if name in simple:
        return simple[name]
    precision, scale = name[len("decimal(") : -1].split(",")
    return T.DecimalType(int(precision), int(scale))


UINT32_MAX = 4_294_967_295

COUNTRIES = TableSpec(
    "countries",
    (
        ColumnSpec("code", "string", max_length=2),
        ColumnSpec("name", "string", max_length=100),
        ColumnSpec("region", "string", max_length=50),
        ColumnSpec("population", "bigint", min_value=0, max_value=UINT32_MAX),
    ),
    folded_key=True,
)
CATEGORIES = TableSpec(
    "categories",
    (
        ColumnSpec("id", "bigint"),
        ColumnSpec("slug", "string", max_length=50),
        ColumnSpec("name", "string", max_length=100),
    ),
    unique=("slug",),
)
SHOP_USERS = TableSpec(
    "shop_users",
    (
        ColumnSpec("id", "bigint"),
        ColumnSpec("name", "string", max_length=150),
        ColumnSpec("email", "string", max_length=255),
        ColumnSpec("country_code", "string", max_length=2),
        ColumnSpec("created_at", "date", iso_date=True),
    ),
    unique=("email",),
    references=(Reference("country_code", "countries", "code", folded=True),),
)
PRODUCTS = TableSpec(
    "products",
    (
        ColumnSpec("id", "bigint"),
        ColumnSpec("name", "string", max_length=255),
        ColumnSpec("price", "decimal(10,2)"),
        ColumnSpec("category_id", "bigint"),
    ),
    references=(Reference("category_id", "categories", "id"),),
)
PRODUCT_DETAILS = TableSpec(
    "product_details",
    (
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("stock", "int", default=0),
        ColumnSpec("rating", "decimal(3,2)", default=0),
        ColumnSpec("weight", "decimal(8,2)", default=0),
    ),
    references=(Reference("product_id", "products", "id"),),
)
SHOP_ORDERS = TableSpec(
    "shop_orders",
    (
        ColumnSpec("id", "bigint"),
        ColumnSpec("user_id", "bigint"),
        ColumnSpec("order_date", "date"),
        ColumnSpec("total_amount", "decimal(12,2)"),
    ),
    references=(Reference("user_id", "shop_users", "id"),),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    (
        ColumnSpec("id", "bigint"),
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("quantity", "int"),
        ColumnSpec("unit_price", "decimal(10,2)"),
    ),
    references=(Reference("order_id", "shop_orders", "id"), Reference("product_id", "products", "id")),
)
SHIPPING_REGIONS = TableSpec(
    "shipping_regions",
    (
        ColumnSpec("country_code", "string", max_length=2),
        ColumnSpec("region", "string", max_length=50),
        ColumnSpec("shipping_zone", "string", max_length=10),
        ColumnSpec("estimated_days", "int"),
    ),
    references=(Reference("country_code", "countries", "code", folded=True),),
)

#: The eight tables in load order (parents before children).
SHOP_TABLES: tuple[TableSpec, ...] = (
    COUNTRIES,
    CATEGORIES,
    SHOP_USERS,
    PRODUCTS,
    PRODUCT_DETAILS,
    SHOP_ORDERS,
    ORDER_ITEMS,
    SHIPPING_REGIONS,
)
SPECS: dict[str, TableSpec] = {t.name: t for t in SHOP_TABLES}

#: The seven tables delivered as CSV exports; product_details comes from the feed.
CSV_TABLES: tuple[str, ...] = (
    "countries",
    "categories",
    "shop_users",
    "products",
    "shop_orders",
    "order_items",
    "shipping_regions",
)
