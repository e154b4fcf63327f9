"""Column names shared across jobs."""

SERIES_KEY = ["store", "dept"]
STORE_WEEK_KEY = ["store", "week_date"]
SALES_KEY = ["store", "dept", "week_date"]

MARKDOWNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
STORE_FACTORS = ["temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment"]
FACTOR_CHANGES = [
    "markdown_total",
    "has_markdown",
    "cpi_change",
    "unemployment_change",
    "fuel_change",
]
STORE_ATTRIBUTES = [
    "store_type",
    "store_size",
    "log_size",
    "size_bucket",
    "type_encoded",
]
LAG_FEATURES = ["sales_lag1", "sales_lag4", "sales_roll4"]
CALENDAR_FEATURES = [
    "cal_year",
    "cal_month",
    "cal_quarter",
    "iso_week",
    "day_of_week",
    "is_weekend",
]

PANEL_COLUMNS = [
    *SALES_KEY,
    "weekly_sales",
    "is_holiday",
    *STORE_ATTRIBUTES,
    *STORE_FACTORS,
    *FACTOR_CHANGES,
    *LAG_FEATURES,
    *CALENDAR_FEATURES,
]

PROFILE_METRICS = [
    "total_sales",
    "avg_weekly_sales",
    "sales_std",
    "avg_markdown",
    "markdown_freq",
    "store_size",
    "type_encoded",
    "avg_cpi",
    "avg_unemployment",
    "holiday_lift",
]
