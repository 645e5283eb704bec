"""The churn feature job: read the feed, clean it, derive the features, write the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.functions import finite_or_null
from lapsekit.operators.panel import DEFAULT_SKEW, DEFAULT_SPEC, PanelSpec, derive_panel
from lapsekit.operators.skew import SkewSpec
from lapsekit.schemas import FEATURE_COLUMNS
from lapsekit.session import scratch_path
from lapsekit.plans.panel_queries import PANEL_SQL
from lapsekit.sources.tables import feed


def model_columns(panel: DataFrame) -> DataFrame:
    """row_id and the model's columns of a derived panel, every double finite or NULL."""
    doubles = {f.name for f in panel.schema.fields if isinstance(f.dataType, T.DoubleType)}
    return panel.select("row_id", *[finite_or_null(c).alias(c) if c in doubles else F.col(c) for c in FEATURE_COLUMNS])


def feature_table(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, skew: SkewSpec = DEFAULT_SKEW) -> DataFrame:
    """row_id plus the model's fifteen columns (fourteen predictors and the label), in model order.

    Every double is finite or NULL: undefined ratios are NULL, never NaN or infinity.
    """
    return model_columns(derive_panel(rows, spec, skew))


def write_exact_csv(table: DataFrame, output_path: str) -> DataFrame:
    """Write a table as headed CSV, replacing any earlier one, and return it read back unchanged.

    Spaces at either end, quotes, backslashes and line breaks survive, and null
    text (nothing) stays apart from empty text (two quotes).
    """
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "multiLine": True}
    table.write.mode("overwrite").options(**exact).csv(output_path)
    # Read plainly, two quotes would count as null; a marker that no text holds tells them apart.
    empty = "\x00empty\x00"
    back = table.sparkSession.read.schema(table.schema).options(**exact, emptyValue=empty).csv(output_path)
    texts = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
    return back.withColumns({c: F.when(F.col(c) == empty, "").otherwise(F.col(c)) for c in texts})


def build_feature_table(
    spark: SparkSession,
    rows: DataFrame,
    output_path: str,
    spec: PanelSpec = DEFAULT_SPEC,
    skew: SkewSpec = DEFAULT_SKEW,
    fmt: str = "parquet",
) -> DataFrame:
    """Write the feature table to ``output_path`` (replacing any earlier one) and return it read back.

    ``fmt`` is ``parquet`` (typed, the default) or ``csv`` (with a header line).
    """
    table = feature_table(rows, spec, skew)
    if fmt == "csv":
        return write_exact_csv(table, output_path)
    if fmt != "parquet":
        raise ValueError(f"unsupported feature table format {fmt!r}; use 'parquet' or 'csv'")
    table.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def churn_feature_build(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole feature job over ``data_dir``'s feed; the table goes to ``output_path`` or a fresh folder."""
    return build_feature_table(spark, feed(spark, data_dir), output_path or scratch_path(spark, "features"))


def feature_csv_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The feature table's model columns written as headed CSV files and read back."""
    table = feature_table(feed(spark, data_dir)).drop("row_id")
    return write_exact_csv(table, output_path or scratch_path(spark, "features_csv"))


# DuckDB reference SQL over the account_txns view.
CHURN_FEATURE_BUILD_SQL = f"""
SELECT row_id, customer_id, transaction_amount, transaction_gap, spending_variability, loyalty_score,
       high_churn_risk, transaction_trend_score, plan_type, is_downgraded, is_upgraded, total_transactions,
       premium_ratio, standard_ratio, basic_ratio, churn
FROM ({PANEL_SQL})"""
