"""Hand-made raw lines covering the dirty cases the models must handle.

The names, ids and addresses are made up for the tests.
"""

ORDERS_CSV = """order_id,customer_id,order_date,status,amount_usd,country_code
1,K1,2023-05-01,pending,7.00,NO
2,K1,2023-05-02,completed,1.00,NO
3,K1,2023-05-03, COMPLETED ,1.01,NO
4,K1,2023-04-01,cancelled,50.00,NO
5,K2,2023-05-04,completed,20.00,IE
6,K2,bad-date,completed,n/a,IE
,K3,2023-05-05,completed,30.00,ES
8,K4,2023-05-06,pending,40.00,PT
9,K5,2023-05-07,completed,,IT
10,K6,2023-05-08,completed,0.00,IT
11,K7,2023-05-09,completed,-5.00,SE
12,K8,2023-05-10,completed,10.00,SE
13,K9,2023-05-11,completed,15.00,FI
14,ZZ,2023-05-12,completed,60.00,FI
15,,2023-05-13,completed,70.00,DK
16,K2,2023-05-14,shipped,80.00,IE
16,K2,2023-05-15,refunded,90.00,IE
18,K2,2023-05-16,,25.00,IE
"""

CUSTOMERS_CSV = """customer_id,first_name,last_name,email,signup_date,tier
K0,Jo,Marsh,k0@example.com,2023-01-01,gold
K1,Noor,Ødegård,k1@example.com,2023-01-02,gold
K2,Sam,,k2@example.com,2023-01-03,silver
K3,,,k3@example.com,unknown,
K4,Ari,Vale,k4@example.com,2023-01-05,bronze
K5,Lou,Fenn,k5@example.com,2023-01-06,bronze
K6,Kit,Oram,k6@example.com,2023-01-07,silver
K7,Ren,Sato,k7@example.com,2023-01-08,gold
K8,Max,Ibe,k8@example.com,2023-01-09,silver
K8,Max,Ibe,k8@example.com,2023-01-09,silver
K9,Dee,Park,k9@example.com,2023-01-10,bronze
K9,Dee,Park,k9@example.com,2023-01-10,gold
"""

# customer_id, full_name, tier, total_orders, completed_orders, total_revenue, avg_order_value,
# first_order_date, last_order_date -- with NULL and zero amounts kept.
SUMMARY_ALL_AMOUNTS = [
    ("K1", "Noor Ødegård", "gold", 3, 2, 2.01, 1.01, "2023-05-01", "2023-05-03"),
    ("K2", "Sam", "silver", 2, 2, 20.0, 20.0, "2023-05-04", "2023-05-04"),
    ("K3", "", None, 0, 1, 30.0, 30.0, "2023-05-05", "2023-05-05"),
    ("K5", "Lou Fenn", "bronze", 1, 1, None, None, "2023-05-07", "2023-05-07"),
    ("K6", "Kit Oram", "silver", 1, 1, 0.0, 0.0, "2023-05-08", "2023-05-08"),
    ("K7", "Ren Sato", "gold", 1, 1, -5.0, -5.0, "2023-05-09", "2023-05-09"),
    ("K8", "Max Ibe", "silver", 2, 2, 20.0, 10.0, "2023-05-10", "2023-05-10"),
    ("K9", "Dee Park", "bronze", 1, 1, 15.0, 15.0, "2023-05-11", "2023-05-11"),
    ("K9", "Dee Park", "gold", 1, 1, 15.0, 15.0, "2023-05-11", "2023-05-11"),
]

# (staged, enriched, summary, then violations of the nine checks in order)
COUNTS = {
    False: (18, 14, 9, [1, 1, 1, 1, 2, 0, 1, 1, 2]),
    True: (15, 11, 7, [1, 1, 1, 1, 0, 0, 1, 0, 1]),
}
