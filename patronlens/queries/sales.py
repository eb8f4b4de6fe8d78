"""Sales reports."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import bounded_tasks, materialize
from patronlens.operators import sales
from patronlens.operators.cleaning import clean_lines
from patronlens.queries.inputs import lines, read_raw_lines
from patronlens.sources.schemas import DIMENSIONS, REQUIRED_COLUMNS


def _read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines(spark, data_dir, "order_date", "sales")


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar month across all years and flag the peak month."""
    return sales.sales_by_month(_read_dated_sales(spark, data_dir))


def yearly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual sales with year-over-year growth."""
    return sales.yearly_sales_growth(_read_dated_sales(spark, data_dir))


def monthly_sales_trend(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return each year's monthly sales series for year-over-year comparison."""
    return sales.monthly_sales_trend(_read_dated_sales(spark, data_dir), year)


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by quarter and flag each year's top quarter."""
    return sales.sales_by_quarter(_read_dated_sales(spark, data_dir))


def seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales into one row per year and one column per calendar month."""
    return sales.seasonality_matrix(_read_dated_sales(spark, data_dir))


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories, market segments and regions by sales."""
    return sales.sales_breakdown(lines(spark, data_dir, *DIMENSIONS, "sales"))


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak month and the top category, region and market segment, with dashboard captions."""
    return sales.get_best_sellers(
        lines(spark, data_dir, "order_date", *DIMENSIONS, "sales")
    )


def order_value_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and average order value per market segment and category."""
    raw = read_raw_lines(spark, data_dir)
    with bounded_tasks(raw) as num_partitions:
        clean = clean_lines(
            raw, ("order_id", "market_segment", "category", "sales"), num_partitions
        )
        return materialize(sales.order_value_by_group(clean))


def monthly_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the KPIs as of the first day of every month in the order history."""
    return sales.monthly_kpi_backfill(lines(spark, data_dir))


def approx_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers for rollups of the sales master, whose own counts are non-additive."""
    return sales.approx_sales_rollup(
        lines(spark, data_dir, *REQUIRED_COLUMNS, *DIMENSIONS)
    )
