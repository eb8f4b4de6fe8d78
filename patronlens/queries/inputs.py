"""Data and model loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.models import Models
from patronlens.operators.cleaning import clean_lines
from patronlens.operators.customers import customer_measures
from patronlens.operators.forecasts import score_customers
from patronlens.sources.model_store import ModelStore
from patronlens.sources.schemas import REQUIRED_COLUMNS
from patronlens.sources.tables import read_table


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the given columns of the cleaned order lines, defaulting to the four required columns."""
    return clean_lines(read_raw_lines(spark, data_dir), columns or REQUIRED_COLUMNS)


def load_saved_models(spark: SparkSession, data_dir: str) -> Models:
    return ModelStore(spark, data_dir).load()


def load_saved_segment_models(spark: SparkSession, data_dir: str) -> Models:
    """Load the saved models, failing before any order lines are read if the scaler or k-means model is missing."""
    return load_saved_models(spark, data_dir).require("scaler", "kmeans")


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's measures, segment and forecasts, scored with the saved models."""
    models = load_saved_segment_models(spark, data_dir)
    return score_customers(customer_measures(lines(spark, data_dir)), models)
