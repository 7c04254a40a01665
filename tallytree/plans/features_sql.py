"""DuckDB reference queries for the feature engineering jobs."""

from tallytree.plans.shared_sql import (
    COVARIATE_PANEL,
    PANEL,
    SPLIT,
    TIER,
    processed,
    query,
)

_FIELDS = ("type", "locale", "locale_name", "transferred")


def _code(field: str, fit_table: str) -> str:
    categories = f"(SELECT list_sort(list_distinct(list({field}))) FROM {fit_table})"
    return f"if({field} IS NULL, NULL, coalesce(list_position({categories}, {field}), 0) - 1)"


SERIES_STATUS = query(
    PANEL,
    f"""
    series AS (
        SELECT level, {TIER} AS tier, count(*) FILTER (year(date) < 2016) AS n_train,
            count(*) FILTER (year(date) = 2016) AS n_validation,
            count(*) FILTER (year(date) > 2016) AS n_test,
            coalesce(sum(unit_sales) FILTER (year(date) > 2016), 0) AS test_sales
        FROM panel GROUP BY ALL
    )
    """,
    """
    SELECT * EXCLUDE (test_sales),
        CASE WHEN n_train = 0 THEN 'no_train' WHEN n_test = 0 THEN 'no_test'
            WHEN n_validation = 0 THEN 'fixed_rounds' ELSE 'early_stopping' END AS status,
        test_sales,
        (
            SELECT coalesce(sum(i.test_sales), 0) FROM series i
            WHERE i.tier = 'item' AND i.n_train = 0
                AND s.level IN (i.level, split_part(i.level, '-item_', 1), 'total')
        ) AS unforecast_sales
    FROM series s
    """,
)

ROW_LAGS = query(
    PANEL,
    f"""
    SELECT date, level, {SPLIT} AS split, unit_sales,
        lag(unit_sales, 1) OVER series AS unit_sales_shift1,
        lag(unit_sales, 2) OVER series AS unit_sales_shift2,
        lag(unit_sales, 7) OVER series AS unit_sales_shift7
    FROM panel WINDOW series AS (PARTITION BY level, {SPLIT} ORDER BY date)
    """,
)

CALENDAR_AND_DAY_LAGS = query(
    PANEL,
    "aged AS (SELECT *, date - min(date) OVER (PARTITION BY level) AS age FROM panel)",
    """
    SELECT p.date, p.level, p.unit_sales, isodow(p.date)::INT AS day_of_week,
        day(p.date)::INT AS day_of_month, week(p.date)::INT AS week_of_year,
        month(p.date)::INT AS month_of_year, year(p.date)::INT AS calendar_year,
        if(age >= 1, coalesce(a.unit_sales, 0), NULL) AS sales_1d,
        if(age >= 2, coalesce(b.unit_sales, 0), NULL) AS sales_2d,
        if(age >= 7, coalesce(c.unit_sales, 0), NULL) AS sales_7d
    FROM aged p
    LEFT JOIN panel a ON a.level = p.level AND a.date = p.date - 1
    LEFT JOIN panel b ON b.level = p.level AND b.date = p.date - 2
    LEFT JOIN panel c ON c.level = p.level AND c.date = p.date - 7
    """,
)

HOLIDAY_CODES = query(
    processed(),
    "trained AS (SELECT * FROM processed WHERE year(date) < 2016)",
    f"""
    SELECT date, item_nbr, {", ".join(f"{_code(f, 'trained')} AS {f}_code" for f in _FIELDS)}
    FROM processed
    """,
)

FEATURE_VECTORS = query(
    COVARIATE_PANEL,
    f"""
    SELECT date, level, {SPLIT} AS split, unit_sales AS label, [
        class::DOUBLE, onpromotion, perishable, dcoilwtico,
        {", ".join(_code(field, "panel") for field in _FIELDS)},
        lag(unit_sales, 1) OVER series, lag(unit_sales, 2) OVER series,
        lag(unit_sales, 7) OVER series
    ] AS features
    FROM panel WINDOW series AS (PARTITION BY level, {SPLIT} ORDER BY date)
    """,
)
