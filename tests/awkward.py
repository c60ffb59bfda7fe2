"""Edge-case tables sampled from small value pools, so that nulls, duplicates, ties and id collisions are frequent.

All names, addresses, phone numbers and malformed strings here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from starloom.schemas import DATE_TABLE

SOURCE_CODES = ["AW", "AW", "NW", "AC"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "007",
    "null",
    "café",
    "café",
    "～",
    "\U0001f600",
    'say "hi", then\\',
    "two\nlines",
    "tab\tbed",
    "x" * 1500,
]
PRODUCT_NAMES = [
    None,
    "",
    "Axe",
    "axe",
    "Axe ",
    "Bell",
    "Bell|Cap",
    "Cap",
    "～",
    "\U0001f600",
    *"DEFGHIJK",
]
CATEGORIES = [
    None,
    "",
    "Clothes",
    "Clothing",
    "clothes",
    "Bikes",
    "Seafood",
    "Produce",
    "Components",
    *"PQRSTU",
]
VALID_NUMBERS = ["28", "28.0", "-1.5", "-0.9", " 7 ", "0", "007", "999999999.9999"]
INVALID_NUMBERS = [
    None,
    "",
    "  ",
    "1e3",
    "+1",
    "1.",
    ".5",
    "1,5",
    "1.23456",
    "1234567890",
    "NaN",
    "5\n",
    "\t5",
    "٣",
]
VALID_12_HOUR_DATES = [
    "05-Mar-2024 12:00:00 AM",
    "5-mar-2024 12:30:59 pm",
    " 29-FEB-2024 1:02:03 Pm ",
    "30-Dec-2011 10:00:00 AM",
    "26-Sep-2010 12:30:00 AM",
    "10-Oct-1582 11:59:59 PM",
    "01-Jan-1000 12:00:00 AM",
    "31-Dec-9999 11:59:59 PM",
]
VALID_ISO_DATES = [
    "2024-03-05",
    "2011-12-30",
    " 1969-12-31 23:59:59 ",
    "1582-10-10",
    "2024-03-05 00:00:00",
]
INVALID_DATES = [
    None,
    "",
    " ",
    "29-Feb-2023 12:00:00 AM",
    "00-Mar-2024 12:00:00 AM",
    "05-Mar-2024 00:00:00 AM",
    "05-Mar-2024 13:00:00 PM",
    "05-Mar-2024 11:60:00 AM",
    "05-Mar-2024 11:59:60 PM",
    "05-Mrt-2024 12:00:00 AM",
    "05-March-2024 12:00:00 AM",
    "05-Mar-24 12:00:00 AM",
    "05-Mar-0999 12:00:00 AM",
    "05-Mar-2024  12:00:00 AM",
    "05-Mar-2024 12:00:00 AM\n",
    "05-ſep-2024 12:00:00 AM",
    "2024-3-5",
    "2024-02-30",
    "2024-03-05 24:00:00",
    "2024-03-05T14:30:00",
]
PRICES = [
    None,
    Decimal(0),
    Decimal("0.0001"),
    Decimal("9.99"),
    Decimal("9.99"),
    Decimal("1200.5"),
]
QUANTITIES = [None, -3, 0, 1, 1, 1, 2, 2, 5]
CUSTOMER_IDS = ["7", "07", "7 ", "10", "9", "ABC", "abc", "", *map(str, range(20, 32))]


def generate_edge_case_tables(seed):
    """Generate rows for every table. Keys are unique or non-null only where the source systems guarantee it."""
    rng = random.Random(seed)

    def generate_rows(num_rows, **value_pools):
        rows = [
            {name: rng.choice(values) for name, values in value_pools.items()}
            for _ in range(num_rows)
        ]
        return rows + rng.sample(rows, num_rows // 10)

    def deduplicate(rows, *key_columns):
        return list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )

    def add_surrogate_keys(rows, key_column):
        return [
            {**row, key_column: value}
            for row, value in zip(rows, rng.sample(range(1, len(rows) + 6), len(rows)))
        ]

    ids = list(range(1, 13))
    optional_ids = [None, None, *ids, 99]
    codes = ["1", "2", "3", "x"]
    optional_codes = [None, "X", *codes]
    numbers = VALID_NUMBERS * 6 + INVALID_NUMBERS
    twelve_hour_dates = VALID_12_HOUR_DATES * 10 + VALID_ISO_DATES + INVALID_DATES
    mixed_format_dates = (VALID_12_HOUR_DATES + VALID_ISO_DATES) * 5 + INVALID_DATES
    days = [
        date(2010, 1, 1) + timedelta(days=offset) for offset in range(0, 1100, 23)
    ] + [date(2011, 12, 30)]
    timestamps = [None] * 4 + [
        datetime(day.year, day.month, day.day, 23, 30) for day in days[::4]
    ]
    customer_ids = [None, "unknown", *CUSTOMER_IDS]
    contact_columns = dict.fromkeys(
        ["address", "city", "zip", "phone"], EDGE_CASE_TEXTS
    )

    lookup = generate_rows(
        60,
        code=codes,
        source=SOURCE_CODES,
        kind=["category", "subcategory", "state"],
        label=CATEGORIES,
        parent_code=codes,
    )
    products = generate_rows(
        40,
        product_source=SOURCE_CODES,
        product_productid=ids,
        product_name=PRODUCT_NAMES,
        product_color=EDGE_CASE_TEXTS[:3],
        product_standardcost=PRICES[1:],
        product_listprice=PRICES,
        product_category=CATEGORIES,
        product_subcategory=[None],
        product_quantity=[0, 28],
    )
    facts = generate_rows(
        420,
        source=SOURCE_CODES,
        order_id=range(1, 140),
        product_productid=optional_ids,
        product_quantity=QUANTITIES,
        product_listprice=PRICES,
        order_date=days,
        shipping_date=[None] * 20 + days,
        customer_id=customer_ids,
        employee_employeeid=optional_ids,
        product_sk=[None] * 5 + [1, 2, 3] * 8 + list(range(1, 52)),
        customer_sk=optional_ids,
        employee_sk=optional_ids,
    )
    headers = generate_rows(
        70,
        order_id=range(1, 40),
        source=["AW", "NW"],
        customer_id=customer_ids,
        employee_id=optional_ids,
        order_date=timestamps,
        ship_date=timestamps,
    )
    tables = {
        "src_lookup": deduplicate(lookup, "code", "source", "kind"),
        "src_product": generate_rows(
            70,
            product_id=[*ids, 13, 14],
            source=[*SOURCE_CODES, "AC", "ZZ"],
            name=PRODUCT_NAMES,
            color=EDGE_CASE_TEXTS[:3],
            standard_cost=PRICES,
            list_price=numbers,
            stock=numbers,
            category_code=optional_codes,
            category=CATEGORIES,
        ),
        "aw_inventory": deduplicate(
            generate_rows(
                16,
                product_id=ids,
                location_id=[1, 2, 3],
                quantity=[None, -1, 5, 2**31 - 1],
            ),
            "product_id",
            "location_id",
        ),
        "src_customer": generate_rows(
            70,
            customer_id=CUSTOMER_IDS,
            source=[*SOURCE_CODES, "ZZ"],
            store_id=optional_ids,
            person_id=[None] * 10 + ids,
            company_name=EDGE_CASE_TEXTS,
            **contact_columns,
        ),
        "aw_entity": generate_rows(
            55,
            entity_id=ids,
            kind=["store", "phone", "address", "address"],
            store_name=EDGE_CASE_TEXTS[:4],
            sales_person_id=optional_ids,
            state_code=optional_codes,
            **contact_columns,
        ),
        "src_employee": generate_rows(
            90,
            employee_id=ids,
            source=[*SOURCE_CODES, "ZZ"],
            title=EDGE_CASE_TEXTS[:4],
            gender=EDGE_CASE_TEXTS[:3],
            city=EDGE_CASE_TEXTS,
            region=EDGE_CASE_TEXTS[:4],
            country=EDGE_CASE_TEXTS[:5],
            state_code=optional_codes,
            hire_date=mixed_format_dates,
            birth_date=mixed_format_dates,
        ),
        "src_order": deduplicate(headers, "source", "order_id"),
        "src_order_line": generate_rows(
            130,
            order_id=range(1, 45),
            source=["AW", "NW"],
            product_id=[*ids, 99],
            quantity=QUANTITIES,
            unit_price=PRICES,
        ),
        "ac_sales_order": generate_rows(
            40,
            id=range(1, 40),
            cust_id=customer_ids,
            sales_rep=optional_ids,
            order_date=twelve_hour_dates,
        ),
        "ac_sales_order_item": generate_rows(
            110,
            id=range(1, 45),
            prod_id=optional_ids,
            quantity=numbers,
            ship_date=twelve_hour_dates,
        ),
        "dw_product": add_surrogate_keys(products, "product_sk"),
        "dw_order_details": add_surrogate_keys(facts, "order_details_sk"),
    }
    dim_customers = generate_rows(
        9,
        customer_source=SOURCE_CODES,
        customer_id=CUSTOMER_IDS[:4],
        customer_company_name=EDGE_CASE_TEXTS[:4],
        customer_city=EDGE_CASE_TEXTS,
    )
    dim_employees = generate_rows(
        9,
        employee_source=SOURCE_CODES,
        employee_employeeid=ids[:4],
        employee_title=EDGE_CASE_TEXTS[:4],
        employee_country=EDGE_CASE_TEXTS[:5],
        employee_hiredate=days,
        employee_birthdate=days,
    )
    dim_dates = [(day, day.year, day.month, day.day) for day in days[::3]]
    return tables | {
        "dw_customer": add_surrogate_keys(dim_customers, "customer_sk"),
        "dw_employee": add_surrogate_keys(dim_employees, "employee_sk"),
        "dw_date": [dict(zip(DATE_TABLE.names, row)) for row in dim_dates],
    }
