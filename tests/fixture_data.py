"""A small hand-made marketplace: three delivered CSV files with one row per edge case.
All ids, places and amounts are made up for the tests."""

import os
import tempfile

CUSTOMERS_CSV = """customer_unique_id,customer_id,customer_zip_code_prefix,customer_city,customer_state
u1,c1,01310,sao paulo,SP
u1,c2,20040,"rio, centro",RJ
u2,c3,30110,belo horizonte,MG
u3,c4,80010,NA,PR
,c5,40020,salvador,BA
,c6,50030,recife,PE
u4,c7,60010,fortaleza,CE
"""

ORDERS_CSV = """order_id,customer_id,order_status,order_purchase_timestamp
o01,c1,canceled,2017-12-20 08:00:00
o02,c1,delivered,2018-01-31 23:59:59
o03,c2,delivered,2018-02-01 18:00:00
o04,c2,delivered,2018-02-01 00:00:01
o05,c3,delivered,2018-02-01 12:00:00
o06,c3,delivered,2018-02-01 12:00:00
o07,c3,delivered,
o08,c4,,2018-03-01 10:00:00
o09,c4,Delivered,2018-03-02 10:00:00
o10,c9,delivered,2018-03-05 10:00:00
o11,c5,delivered,2018-03-06 10:00:00
o12,c6,delivered,2018-03-09 10:00:00
o13,c4,delivered,2018-01-10 09:00:00
o14,c1,delivered,2018-11-04 00:30:00
"""

PAYMENTS_CSV = """order_id,payment_sequential,payment_type,payment_installments,payment_value
o01,1,credit_card,1,99.00
o02,1,credit_card,3,100.10
o02,2,voucher,1,5.00
o02,3,voucher,1,5.00
o03,1,boleto,1,20.00
o04,1,credit_card,2,1.005
o05,1,credit_card,1,30.00
o07,1,boleto,1,7.00
o08,1,boleto,1,8.00
o09,1,boleto,1,9.00
o10,1,credit_card,1,40.00
o11,1,voucher,1,
o13,1,credit_card,1,0.00
o14,1,credit_card,1,12.34
o99,1,boleto,1,50.00
"""

EXPECTED_DAILY_REVENUE = [
    ("2018-01-10", "0.00"), ("2018-01-31", "110.10"), ("2018-02-01", "51.01"), ("2018-03-05", "40.00"),
    ("2018-03-06", None), ("2018-11-04", "12.34"), (None, "7.00"),
]

# cohort_month, person, gap, order, seq, prev date, date
EXPECTED_RETENTION = [
    ("2018-01-01", "u1", None, "o02", 1, None, "2018-01-31"),
    ("2018-01-01", "u1", 1, "o04", 2, "2018-01-31", "2018-02-01"),
    ("2018-01-01", "u1", 0, "o03", 3, "2018-02-01", "2018-02-01"),
    ("2018-01-01", "u1", 276, "o14", 4, "2018-02-01", "2018-11-04"),
    ("2018-02-01", "u2", None, "o05", 1, None, "2018-02-01"),
    ("2018-02-01", "u2", 0, "o06", 2, "2018-02-01", "2018-02-01"),
    ("2018-02-01", "u2", None, "o07", 3, "2018-02-01", None),
    ("2018-01-01", "u3", None, "o13", 1, None, "2018-01-10"),
    ("2018-03-01", None, None, "o11", 1, None, "2018-03-06"),
    ("2018-03-01", None, 3, "o12", 2, "2018-03-06", "2018-03-09"),
]

EXPECTED_RETENTION_RATE = [
    ("2018-01-01", 0, 2, 2, 1.0), ("2018-01-01", 1, 1, 2, 0.5), ("2018-01-01", 10, 1, 2, 0.5),
    ("2018-02-01", 0, 1, 1, 1.0),
]
EXPECTED_REPEAT_DISTRIBUTION = [(1, 1), (2, 1), (4, 1)]
EXPECTED_CHURN = [("2018-01-01", 2, 1, 0.5), ("2018-02-01", 1, 1, 1.0)]


def write_files(folder: str | None = None, customers: str = CUSTOMERS_CSV, orders: str = ORDERS_CSV,
                payments: str = PAYMENTS_CSV) -> str:
    """Write the three files into a new folder (or ``folder``); None skips a file."""
    folder = folder or tempfile.mkdtemp(prefix="ordermart-fixture-")
    for name, text in (("customers.csv", customers), ("orders.csv", orders), ("payments.csv", payments)):
        path = os.path.join(folder, name)
        if text is not None:
            with open(path, "w", encoding="utf-8") as f:
                f.write(text)
    return folder
