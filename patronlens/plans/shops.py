"""Training and reporting for multiple shops in one run; see `groups` for the model tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import write_table
from patronlens.fitting.kmeans import SEED
from patronlens.models import LIFETIME_MODELS
from patronlens.operators.customers import customer_measures, repeat_customers
from patronlens.operators.forecasts import MASTER_COLUMNS
from patronlens.operators.shops import SHOP_KEYS, clean_shop_transactions
from patronlens.plans import groups


def build_shop_ltv_report(summary: DataFrame, lifetime_models: DataFrame) -> DataFrame:
    """Return each modelled shop's fit results and the mean predicted purchases and LTV of its repeat customers."""
    averages = (
        groups.with_group_forecasts(
            repeat_customers(summary), lifetime_models, SHOP_KEYS
        )
        .groupBy(*SHOP_KEYS)
        .agg(
            F.avg("pred_purchases_365d").alias("avg_purchases_365d"),
            F.avg("ltv_12m").alias("avg_ltv"),
        )
    )
    objective_columns = [f"{model}_objective" for model in LIFETIME_MODELS]
    fits = lifetime_models.select(
        "shop_id", "repeat_customers", "status", *objective_columns
    )
    return fits.join(averages, "shop_id", "left")


def refresh_shops(
    transactions: DataFrame, models_dir: str, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Train all models for each shop, then write and return the shop_customer_master table."""
    customers = customer_measures(clean_shop_transactions(transactions), SHOP_KEYS)
    master_df = groups.score_groups(
        customers,
        groups.train_groups(customers, SHOP_KEYS, models_dir, seed),
        SHOP_KEYS,
    )
    return write_table(
        master_df.select(*SHOP_KEYS, *MASTER_COLUMNS),
        output_dir,
        "shop_customer_master",
    )
