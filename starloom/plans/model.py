"""The star schema: eight dimensions and the online sales fact table.

Every column has two types. The stored type is wide enough for any source value, so a load never
truncates. The declared type is the narrower type used by the relational warehouse that BI tools connect to.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    name: str
    stored_type: str
    declared_type: str
    required: bool = True
    default: int | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. `foreign_keys` maps each foreign key column to the table it references."""

    schema: str
    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.fields if column.required]

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column.name} {column.stored_type}" for column in self.fields
        )

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    def typed(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the given columns (by default all, in table order) and cast them to their stored types."""
        selected_columns = columns or self.columns
        return df.selectExpr(
            *(
                f"cast({name} as {self[name].stored_type}) as {name}"
                for name in selected_columns
            )
        )


DIM_DATE = Table(
    "dim",
    "dim_date",
    key=("date_key",),
    fields=(
        Field("date_key", "int", "int"),
        Field("full_date", "date", "date"),
        Field("calendar_year", "smallint", "smallint"),
        Field("calendar_quarter", "smallint", "smallint"),
        Field("month_number_of_year", "smallint", "smallint"),
        Field("month_name", "string", "varchar(12)"),
        Field("week_number_of_year", "smallint", "smallint"),
        Field("day_number_of_year", "smallint", "smallint"),
        Field("day_number_of_month", "smallint", "smallint"),
        Field("day_number_of_week", "smallint", "smallint"),
        Field("day_name_of_week", "string", "varchar(12)"),
        Field("is_weekend", "boolean", "boolean"),
    ),
)

DIM_ORDER_CHANNEL = Table(
    "dim",
    "dim_order_channel",
    key=("order_channel_key",),
    fields=(
        Field("order_channel_key", "smallint", "smallint"),
        Field("channel_name", "string", "varchar(20)"),
    ),
)

DIM_SALES_TERRITORY = Table(
    "dim",
    "dim_sales_territory",
    key=("sales_territory_key",),
    fields=(
        Field("sales_territory_key", "bigint", "smallint"),
        Field("sales_territory_name", "string", "varchar(50)"),
        Field("country_key", "int", "smallint"),
        Field("country_name", "string", "varchar(50)"),
        Field("country_code", "string", "char(2)"),
    ),
)

DIM_DELIVERY_METHOD = Table(
    "dim",
    "dim_delivery_method",
    key=("delivery_method_key",),
    fields=(
        Field("delivery_method_key", "bigint", "smallint"),
        Field("delivery_method_name", "string", "varchar(20)"),
    ),
)

DIM_PAYMENT_METHOD = Table(
    "dim",
    "dim_payment_method",
    key=("payment_method_key",),
    fields=(
        Field("payment_method_key", "int", "smallint"),
        Field("payment_method_name", "string", "varchar(20)"),
    ),
)

DIM_GEOGRAPHY = Table(
    "dim",
    "dim_geography",
    key=("geography_key",),
    fields=(
        Field("geography_key", "bigint", "smallint"),
        Field("country_key", "int", "smallint"),
        Field("country_name", "string", "varchar(50)"),
        Field("country_code", "string", "char(2)"),
        Field("city_key", "bigint", "smallint"),
        Field("city_name", "string", "varchar(30)"),
        Field("sales_territory_key", "bigint", "smallint", required=False),
    ),
    foreign_keys={"sales_territory_key": DIM_SALES_TERRITORY},
)

DIM_PRODUCT = Table(
    "dim",
    "dim_product",
    key=("product_key",),
    fields=(
        Field("product_key", "bigint", "int"),
        Field("product_code", "string", "varchar(12)"),
        Field("product_name", "string", "varchar(40)"),
        Field("subcategory_key", "bigint", "smallint", required=False),
        Field("subcategory_name", "string", "varchar(40)", required=False),
        Field("category_key", "bigint", "smallint", required=False),
        Field("category_name", "string", "varchar(30)", required=False),
    ),
)

DIM_CUSTOMER = Table(
    "dim",
    "dim_customer",
    key=("customer_key",),
    fields=(
        Field("customer_key", "bigint", "bigint"),
        Field("first_name", "string", "varchar(25)", required=False),
        Field("last_name", "string", "varchar(45)", required=False),
        Field("geography_key", "bigint", "smallint", required=False),
    ),
    foreign_keys={"geography_key": DIM_GEOGRAPHY},
)

FACT_ONLINE_SALES = Table(
    "fact",
    "fact_online_sales",
    key=("order_key", "order_line_number"),
    fields=(
        Field("order_key", "string", "varchar(10)"),
        Field("order_line_number", "int", "smallint"),
        Field("customer_key", "bigint", "bigint", required=False),
        Field("product_key", "bigint", "int"),
        Field("sales_territory_key", "bigint", "smallint", required=False),
        Field("channel_key", "smallint", "smallint", default=1),
        Field("payment_method_key", "int", "smallint", required=False),
        Field("delivery_method_key", "bigint", "smallint", required=False),
        Field("order_date_key", "int", "int"),
        Field("ship_date_key", "int", "int", required=False),
        Field("quantity", "smallint", "smallint"),
        Field("catalog_price", "decimal(18,2)", "decimal(7,2)"),
        Field("discount_amount", "decimal(18,2)", "decimal(7,2)", default=0),
        Field("discount_pctg", "smallint", "smallint", default=0),
        Field("transaction_price", "decimal(18,2)", "decimal(7,2)"),
        Field("delivery_cost", "decimal(18,2)", "decimal(7,2)", required=False),
        Field("product_cost", "decimal(18,2)", "decimal(8,2)", required=False),
    ),
    foreign_keys={
        "customer_key": DIM_CUSTOMER,
        "product_key": DIM_PRODUCT,
        "sales_territory_key": DIM_SALES_TERRITORY,
        "channel_key": DIM_ORDER_CHANNEL,
        "payment_method_key": DIM_PAYMENT_METHOD,
        "delivery_method_key": DIM_DELIVERY_METHOD,
        "order_date_key": DIM_DATE,
        "ship_date_key": DIM_DATE,
    },
)

# In load order: every table comes after the tables it references.
TABLES = (
    DIM_DATE,
    DIM_ORDER_CHANNEL,
    DIM_SALES_TERRITORY,
    DIM_DELIVERY_METHOD,
    DIM_PAYMENT_METHOD,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    FACT_ONLINE_SALES,
)
DIMENSIONS = TABLES[:-1]


def get_table_by_name(name: str) -> Table:
    for table in TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"unknown table {name!r}; choose from {', '.join(table.name for table in TABLES)}"
    )
