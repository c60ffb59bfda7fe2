"""Explicit schemas for the source extracts and the star schema. No job uses schema inference.

Three companies feed the warehouse. ``AW`` and ``NW`` use typed databases; ``AC`` uses text files. Ids are only unique
within a company, so the natural key of a product, customer, employee or order is its company code plus its id.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMPANIES = ("AW", "NW", "AC")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)
MONEY_SUM = DecimalType(38, 4)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + make_schema(**columns).fields)


def id_key_columns(column: str, by_company: bool) -> list[str]:
    """Return a report's key columns: the id ``column``, plus ``source`` if ``by_company`` is set."""
    return [column, "source"] if by_company else [column]


PRODUCT = make_schema(
    product_sk=LONG,
    product_source=TEXT,
    product_productid=LONG,
    product_name=TEXT,
    product_color=TEXT,
    product_standardcost=MONEY,
    product_listprice=MONEY,
    product_category=TEXT,
    product_subcategory=TEXT,
    product_quantity=LONG,
)
CUSTOMER = make_schema(
    customer_sk=LONG,
    customer_source=TEXT,
    customer_id=TEXT,
    customer_company_name=TEXT,
    customer_address=TEXT,
    customer_city=TEXT,
    customer_zip=TEXT,
    customer_phone=TEXT,
)
EMPLOYEE = make_schema(
    employee_sk=LONG,
    employee_source=TEXT,
    employee_employeeid=LONG,
    employee_title=TEXT,
    employee_gender=TEXT,
    employee_city=TEXT,
    employee_region=TEXT,
    employee_country=TEXT,
    employee_hiredate=DATE,
    employee_birthdate=DATE,
)
DATE_TABLE = make_schema(
    date_date=DATE, date_year_nr=INT, date_month_nr=INT, date_day_nr=INT
)

# On an order line, product_quantity is the units sold and product_listprice the price charged.
# In PRODUCT the same names mean the units in stock and the catalogue price.
_ORDER_LINE_COLUMNS = {
    "source": TEXT,
    "order_id": LONG,
    "product_productid": LONG,
    "product_quantity": INT,
    "product_listprice": MONEY,
    "order_date": DATE,
    "shipping_date": DATE,
    "customer_id": TEXT,
    "employee_employeeid": LONG,
}
ORDER_LINE = make_schema(**_ORDER_LINE_COLUMNS)
ORDER_DETAILS = make_schema(
    order_details_sk=LONG,
    **_ORDER_LINE_COLUMNS,
    product_sk=LONG,
    customer_sk=LONG,
    employee_sk=LONG
)
REJECTS = make_schema(
    table_name=TEXT,
    source=TEXT,
    source_id=LONG,
    bad_column=TEXT,
    reason=TEXT,
    bad_value=TEXT,
    original=TEXT,
)

# Raw extracts. Similar source tables are unioned, with source or kind as the discriminator column.
EXTRACTS = {
    "src_lookup": make_schema(
        code=TEXT, source=TEXT, kind=TEXT, label=TEXT, parent_code=TEXT
    ),
    "src_product": make_schema(
        product_id=LONG,
        source=TEXT,
        name=TEXT,
        color=TEXT,
        standard_cost=MONEY,
        list_price=TEXT,
        stock=TEXT,
        category_code=TEXT,
        category=TEXT,
    ),
    "aw_inventory": make_schema(product_id=LONG, location_id=LONG, quantity=INT),
    "src_customer": make_schema(
        customer_id=TEXT,
        source=TEXT,
        store_id=LONG,
        person_id=LONG,
        company_name=TEXT,
        address=TEXT,
        city=TEXT,
        zip=TEXT,
        phone=TEXT,
    ),
    "aw_entity": make_schema(
        entity_id=LONG,
        kind=TEXT,
        store_name=TEXT,
        sales_person_id=LONG,
        phone=TEXT,
        address=TEXT,
        city=TEXT,
        zip=TEXT,
        state_code=TEXT,
    ),
    "src_employee": make_schema(
        employee_id=LONG,
        source=TEXT,
        title=TEXT,
        gender=TEXT,
        city=TEXT,
        region=TEXT,
        country=TEXT,
        state_code=TEXT,
        hire_date=TEXT,
        birth_date=TEXT,
    ),
    "src_order": make_schema(
        order_id=LONG,
        source=TEXT,
        customer_id=TEXT,
        employee_id=LONG,
        order_date=TIME,
        ship_date=TIME,
    ),
    "src_order_line": make_schema(
        order_id=LONG, source=TEXT, product_id=LONG, quantity=INT, unit_price=MONEY
    ),
    "ac_sales_order": make_schema(
        id=LONG, cust_id=TEXT, sales_rep=LONG, order_date=TEXT
    ),
    "ac_sales_order_item": make_schema(
        id=LONG, prod_id=LONG, quantity=TEXT, ship_date=TEXT
    ),
}
# Plain Parquet export of an existing warehouse.
WAREHOUSE_EXPORT = {
    "dw_product": PRODUCT,
    "dw_customer": CUSTOMER,
    "dw_employee": EMPLOYEE,
    "dw_date": DATE_TABLE,
    "dw_order_details": ORDER_DETAILS,
}
# All input tables that a data directory may contain.
INPUTS = EXTRACTS | WAREHOUSE_EXPORT
