"""DuckDB SQL equivalents of the sales jobs."""

from tallyforge.plans.feeds.sql import LOADED_RECEIPTS

MEASURES = "price_incl_tax customer_total market_total unit_profit cogs profit tax_total".split()


def build_sales_sql(receipts_sql: str) -> str:
    """Build a receipts subquery with the sale date, corrected city and unrounded measures."""
    return f"""(
        SELECT * EXCLUDE (city, tax_5pct, total, cogs, gross_income, fresh_cogs),
            if(city = 'Naypyitaw', 'Naypyidaw', city) AS city,
            fresh_cogs AS cogs,
            market_total - fresh_cogs AS profit,
            weekofyear(sale_date) AS week,
            monthname(sale_date) AS month,
            year(sale_date) AS year,
            strftime(sale_date, '%Y-%m') AS sale_month
        FROM (
            SELECT *,
                CASE WHEN regexp_full_match(date_text, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                      AND date_text NOT LIKE '%/0000'
                     THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS sale_date,
                unit_price * 1.05e0 AS price_incl_tax,
                price_incl_tax * quantity AS customer_total,
                unit_price * quantity AS market_total,
                unit_price * (gross_margin_pct / 100) AS unit_profit,
                (unit_price - unit_profit) * quantity AS fresh_cogs,
                customer_total * 1.05e0 AS tax_total
            FROM {receipts_sql}))"""


def build_rounded_columns_sql(*columns: str) -> str:
    """Build SELECT expressions that round the given columns to two decimal places."""
    return ", ".join(f"round_even({name} * 100, 0) / 100 AS {name}" for name in columns)


def _build_running_sum_sql(amount_col: str) -> str:
    return f"CASE WHEN {amount_col} IS NOT NULL THEN sum({amount_col}) OVER so_far END"


def _build_running_totals_sql(
    sales_sql: str, key: str = "entry_id", partition: str = ""
) -> str:
    return f"""(
        SELECT *, row_number() OVER so_far AS row_no,
            ({_build_running_sum_sql("quantity")})::BIGINT AS cum_quantity,
            {_build_running_sum_sql("market_total")} AS cum_sales,
            {_build_running_sum_sql("profit")} AS cum_profit
        FROM {sales_sql}
        WINDOW so_far AS (
            {partition} ORDER BY sale_date NULLS LAST, {key} ROWS UNBOUNDED PRECEDING))"""


SALES = build_sales_sql("till_receipts")
DELIVERED_SALES = build_sales_sql(
    f"(SELECT * FROM ({LOADED_RECEIPTS}) WHERE status = 'ok')"
)
AMOUNT_SUMS = """
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(market_total), 0) AS market_total,
    coalesce(sum(profit), 0) AS profit"""


def build_daily_totals_sql(sales_sql: str, count_alias: str) -> str:
    """Build a query for daily sales totals and end-of-day running totals."""
    return f"""
        SELECT *, (sum(quantity) OVER so_far)::BIGINT AS cum_quantity,
            sum(market_total) OVER so_far AS cum_sales, sum(profit) OVER so_far AS cum_profit
        FROM (SELECT sale_date, count(*) AS {count_alias}, {AMOUNT_SUMS} FROM {sales_sql} GROUP BY 1)
        WINDOW so_far AS (ORDER BY sale_date NULLS LAST)"""


_NUMBERED_SALES = _build_running_totals_sql(SALES)
_REPORT_COLUMNS = f"""
    city, customer_type, gender, product_line, {build_rounded_columns_sql("unit_price")}, 5 AS tax_pct,
    {build_rounded_columns_sql("price_incl_tax", "gross_margin_pct", "unit_profit")}, quantity, cum_quantity,
    {build_rounded_columns_sql("customer_total", "market_total", "cum_sales", "tax_total", "cogs", "profit")},
    {build_rounded_columns_sql("cum_profit")}, date_text, week, month, year, sale_time, payment, {build_rounded_columns_sql("rating")}"""

REPORT = f"SELECT row_no, entry_id, {_REPORT_COLUMNS} FROM {_NUMBERED_SALES}"

REPORT_FROM_CSV = f"""
    SELECT row_no, file_id, line_no, {_REPORT_COLUMNS}
    FROM {_build_running_totals_sql(DELIVERED_SALES, "file_id, line_no")}"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in "city customer_type gender product_line date_text sale_time payment".split()
)
REPORT_AS_WRITTEN = f"""
    SELECT * EXCLUDE (row_no, entry_id) REPLACE ({_EMPTY_AS_NULL}) FROM ({REPORT})"""

MONTHLY_FOLDERS = f"""
    SELECT coalesce(sale_month, 'undated') AS period, count(*) AS lines,
        min(row_no) AS first_row_no, max(row_no) AS last_row_no, {AMOUNT_SUMS}
    FROM (SELECT sale_month, row_no, quantity, {build_rounded_columns_sql("market_total", "profit")} FROM {_NUMBERED_SALES})
    GROUP BY 1"""

CALENDAR = f"""
    SELECT date_text, sale_date, week, month, year, count(*) AS lines
    FROM {SALES} WHERE date_text IS NOT NULL GROUP BY ALL"""

BRANCH_RUNNING_TOTALS = f"""
    SELECT entry_id, row_no, branch, sale_date, cum_quantity, cum_sales, cum_profit
    FROM {_build_running_totals_sql(SALES, partition="PARTITION BY branch")}"""

REFRESHED_TOTALS = f"""
    SELECT row_no, entry_id, sale_date, cum_quantity, cum_sales, cum_profit FROM {_NUMBERED_SALES}"""

DAILY_TOTALS = build_daily_totals_sql(SALES, "lines")

WEEKLY_SUMMARY = f"""
    SELECT city, year, week, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(customer_total), 0) AS customer_total,
        coalesce(sum(market_total), 0) AS market_total,
        coalesce(sum(cogs), 0) AS cogs, coalesce(sum(profit), 0) AS profit
    FROM {SALES} WHERE sale_date IS NOT NULL GROUP BY city, year, week"""

DASHBOARD_CUBE = f"""
    SELECT grouping(sale_month, city, product_line, customer_type) AS rolled_up,
        sale_month AS period, city, product_line, customer_type, count(*) AS lines,
        {AMOUNT_SUMS}, avg(rating) AS mean_rating
    FROM {SALES} GROUP BY CUBE (sale_month, city, product_line, customer_type)
    HAVING count(*) > 0"""

DATA_QUALITY_ISSUES = f"""
    SELECT entry_id, problem, invoice_id, branch, copies
    FROM (
        SELECT *, unnest([
            if(sale_date IS NULL, 'bad_date', NULL),
            if(unit_price IS NULL, 'missing_price', NULL),
            if(quantity IS NULL, 'missing_quantity', NULL),
            if(gross_margin_pct IS NULL, 'missing_margin', NULL),
            if(gross_margin_pct < 0 OR gross_margin_pct > 100, 'margin_range', NULL),
            if(copies > 1, 'repeated', NULL)]) AS problem
        FROM (SELECT *, count(*) AS copies FROM {SALES} GROUP BY ALL))
    WHERE problem IS NOT NULL"""

STALE_TOTALS = """
    WITH fresh AS (
        SELECT *, unit_price * quantity AS m, (unit_price * 1.05e0) * quantity AS t,
            (unit_price - unit_price * (gross_margin_pct / 100)) * quantity AS c
        FROM till_receipts),
    pairs AS (
        SELECT branch, unnest(['total', 'tax_5pct', 'cogs', 'gross_income']) AS measure,
            unnest([total, tax_5pct, cogs, gross_income]) AS held,
            unnest([t, t - m, c, m - c]) AS recomputed
        FROM fresh)
    SELECT branch, measure, count(held - recomputed) AS compared,
        count(*) FILTER (abs(held - recomputed) > 0.01e0) AS mismatches,
        coalesce(sum(held) FILTER (recomputed IS NOT NULL), 0) AS stored_sum,
        coalesce(sum(recomputed) FILTER (held IS NOT NULL), 0) AS recomputed_sum,
        max(abs(held - recomputed)) AS largest_gap
    FROM pairs GROUP BY branch, measure"""

CURRENT_SALES = f"""(
    SELECT * FROM {SALES} WHERE invoice_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY invoice_id ORDER BY received_at DESC, entry_id DESC))"""

CURRENT_INVOICES = f"""
    SELECT invoice_id, entry_id, received_at, branch, city, customer_type, gender, product_line,
        unit_price, quantity, gross_margin_pct, date_text, sale_time, payment, rating
    FROM {CURRENT_SALES}"""

WITHOUT_STORED_TOTALS = (
    "SELECT * EXCLUDE (tax_5pct, total, cogs, gross_income) FROM till_receipts"
)
REPORT_INPUTS = "SELECT * EXCLUDE (invoice_id, branch, received_at) FROM till_receipts"
TAX_RATES = "SELECT entry_id, 5 AS tax_pct FROM till_receipts"
CORRECTED_CITIES = f"SELECT entry_id, city FROM {SALES}"
PRICES_INCL_TAX = f"SELECT entry_id, unit_price, price_incl_tax FROM {SALES}"
CUSTOMER_TOTALS = f"SELECT entry_id, unit_price, quantity, customer_total FROM {SALES}"
MARKET_TOTALS = f"SELECT entry_id, unit_price, quantity, market_total FROM {SALES}"
UNIT_PROFITS = (
    f"SELECT entry_id, unit_price, gross_margin_pct, unit_profit FROM {SALES}"
)
COSTS_OF_GOODS = (
    f"SELECT entry_id, unit_price, quantity, gross_margin_pct, cogs FROM {SALES}"
)
PROFITS = (
    f"SELECT entry_id, unit_price, quantity, gross_margin_pct, profit FROM {SALES}"
)
TAX_TOTALS = f"SELECT entry_id, unit_price, quantity, tax_total FROM {SALES}"
ROUNDED_MEASURES = (
    f"SELECT entry_id, {build_rounded_columns_sql(*MEASURES)} FROM {SALES}"
)
SALE_DATES = f"SELECT entry_id, date_text, sale_date FROM {SALES}"
SALE_WEEKS = f"SELECT entry_id, date_text, sale_date, week FROM {SALES}"
SALE_MONTHS = f"SELECT entry_id, date_text, sale_date, month FROM {SALES}"
SALE_YEARS = f"SELECT entry_id, date_text, sale_date, year FROM {SALES}"
DATE_ORDER = f"SELECT entry_id, date_text, sale_date, row_no FROM {_NUMBERED_SALES}"
RUNNING_SALES = f"""
    SELECT sale_date, entry_id, market_total AS amount, row_no, cum_sales FROM {_NUMBERED_SALES}"""
RUNNING_QUANTITY = f"""
    SELECT sale_date, entry_id, quantity AS amount, row_no, cum_quantity FROM {_NUMBERED_SALES}"""
RUNNING_PROFIT = f"""
    SELECT sale_date, entry_id, profit AS amount, row_no, cum_profit FROM {_NUMBERED_SALES}"""

_CURRENT_ENTRIES = """(
    SELECT * FROM till_receipts WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id ORDER BY received_at DESC, entry_id DESC) = 1)"""
_FREE_TEXT_COLUMNS = (
    "city customer_type gender product_line date_text sale_time payment".split()
)
CORRECTED_REPORT = f"""
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _FREE_TEXT_COLUMNS)})
    FROM (
        SELECT coalesce(sale_month, 'undated') AS period, row_no, entry_id, {_REPORT_COLUMNS}
        FROM {_build_running_totals_sql(build_sales_sql(_CURRENT_ENTRIES))})"""
