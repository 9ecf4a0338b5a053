"""Reference SQL (DuckDB) for the customer and order queries, over tables named
``customer_rows`` and ``order_rows`` with one ``line`` column each."""

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

#: Valid customer lines, typed. DuckDB lists are 1-based, so field i is f[i + 1].
PARSED_CUSTOMERS = f"""
WITH s AS (SELECT string_split(regexp_replace(line, '\\|+$', ''), '|') AS f FROM customer_rows),
customers AS (
  SELECT f[1] AS c_custkey, f[2] AS c_name, f[3] AS c_address, f[4] AS c_nationkey,
         f[5] AS c_phone, CAST(f[6] AS DOUBLE) AS c_acctbal, f[7] AS c_mktsegment,
         f[8] AS c_comment
  FROM s WHERE len(f) >= 6 AND regexp_full_match(f[6], '{_DECIMAL}'))
"""

#: Valid order lines, typed.
PARSED_ORDERS = f"""
WITH s AS (SELECT string_split(regexp_replace(line, '\\|+$', ''), '|') AS f FROM order_rows),
orders AS (
  SELECT f[1] AS o_orderkey, f[2] AS o_custkey, f[3] AS o_orderstatus,
         CASE WHEN regexp_full_match(f[4], '{_DECIMAL}') THEN CAST(f[4] AS DOUBLE) END
           AS o_totalprice,
         CAST(try_strptime(f[5], '%Y-%m-%d') AS DATE) AS o_orderdate,
         f[6] AS o_orderpriority, f[7] AS o_clerk,
         TRY_CAST(f[8] AS INTEGER) AS o_shippriority, f[9] AS o_comment
  FROM s
  WHERE len(f) >= 8 AND regexp_full_match(f[8], '[+-]?[0-9]+')
    AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL)
"""

CUSTOMER_TABLE = PARSED_CUSTOMERS + "SELECT * FROM customers"

ORDER_TABLE = PARSED_ORDERS + "SELECT * FROM orders"

BALANCE_PER_NATION = PARSED_CUSTOMERS + """
SELECT c_nationkey, CAST(sum(CAST(c_acctbal AS DECIMAL(38, 2))) AS DOUBLE) AS total
FROM customers GROUP BY c_nationkey"""

MAX_SHIP_PRIORITY_ORDERS = PARSED_ORDERS + """
SELECT o_orderkey, o_orderpriority, o_shippriority FROM orders
QUALIFY o_shippriority = max(o_shippriority) OVER (PARTITION BY o_orderpriority)"""

RICHEST_CUSTOMER_LINES = PARSED_CUSTOMERS + """
SELECT c_nationkey, c_custkey, c_acctbal FROM customers
QUALIFY c_acctbal = max(c_acctbal) OVER (PARTITION BY c_nationkey)"""

PRICIEST_ORDER_LINES = PARSED_ORDERS + """
SELECT o_orderpriority, o_orderkey, o_totalprice FROM orders WHERE o_totalprice IS NOT NULL
QUALIFY o_totalprice = max(o_totalprice) OVER (PARTITION BY o_orderpriority)"""

ORDERS_PER_CUSTOMER = PARSED_ORDERS + """
SELECT o_custkey, count(*) AS orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(38, 2))) AS DOUBLE) AS total_price
FROM orders GROUP BY o_custkey"""

ORDERS_PER_PRIORITY = PARSED_ORDERS + """
SELECT o_orderpriority, count(*) AS orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(38, 2))) AS DOUBLE) AS total_price
FROM orders GROUP BY o_orderpriority"""

BALANCE_PER_SEGMENT = PARSED_CUSTOMERS + """
SELECT c_mktsegment, count(*) AS customers,
       CAST(sum(CAST(c_acctbal AS DECIMAL(38, 2))) AS DOUBLE) AS total
FROM customers GROUP BY c_mktsegment"""


#: Versions of each customer over a table ``customer_changes`` (change_seq, delivered_at, line).
CUSTOMER_VERSIONS = f"""
WITH s AS (SELECT DISTINCT change_seq, make_timestamp(epoch_us(delivered_at)) AS delivered,
                  string_split(regexp_replace(line, '\\|+$', ''), '|') AS f FROM customer_changes),
typed AS (SELECT change_seq, delivered, f[1] AS c_custkey, f[2] AS c_name, f[3] AS c_address, f[4] AS c_nationkey,
                 f[5] AS c_phone, CAST(f[6] AS DOUBLE) AS c_acctbal, f[7] AS c_mktsegment, f[8] AS c_comment,
                 [f[2], f[3], f[4], f[5], CAST(CAST(f[6] AS DOUBLE) AS VARCHAR), f[7], f[8]] AS state
          FROM s WHERE len(f) >= 6 AND regexp_full_match(f[6], '{_DECIMAL}')),
compared AS (SELECT *, lag(state) OVER (PARTITION BY c_custkey ORDER BY change_seq) AS previous FROM typed),
versions AS (SELECT * FROM compared WHERE state IS DISTINCT FROM previous)
SELECT c_custkey, CAST(row_number() OVER k AS INTEGER) AS version, c_name, c_address, c_nationkey, c_phone,
       c_acctbal, c_mktsegment, c_comment, delivered AS valid_from, lead(delivered) OVER k AS valid_to,
       lead(delivered) OVER k IS NULL AS is_current
FROM versions WINDOW k AS (PARTITION BY c_custkey ORDER BY change_seq)"""
