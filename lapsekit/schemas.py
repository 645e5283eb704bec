"""Explicit schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

ACCOUNT_TXNS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("issuing_date", T.DateType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TXN_CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

EXPLAIN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("n_samples", T.IntegerType()),
    ]
)

PLAN_CATALOG = T.StructType(
    [
        T.StructField("plan_type", T.StringType()),
        T.StructField("tier", T.IntegerType()),
        T.StructField("monthly_fee", T.DoubleType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

# Fitted models exported as sums of one-split terms.
MODEL_TERMS = T.StructType(
    [
        T.StructField("term_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("at_or_below", T.DoubleType()),
        T.StructField("above", T.DoubleType()),
    ]
)

# Columns of the churn feature table, in the order the model consumes them:
# fourteen predictors followed by the label.
FEATURE_COLUMNS = [
    "customer_id",
    "transaction_amount",
    "transaction_gap",
    "spending_variability",
    "loyalty_score",
    "high_churn_risk",
    "transaction_trend_score",
    "plan_type",
    "is_downgraded",
    "is_upgraded",
    "total_transactions",
    "premium_ratio",
    "standard_ratio",
    "basic_ratio",
    "churn",
]
PREDICTORS = FEATURE_COLUMNS[:-1]
TEXT_PREDICTORS = ["customer_id", "plan_type"]
LABEL = "churn"

FEATURE_TABLE = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("transaction_gap", T.DoubleType()),
        T.StructField("spending_variability", T.DoubleType()),
        T.StructField("loyalty_score", T.DoubleType()),
        T.StructField("high_churn_risk", T.IntegerType()),
        T.StructField("transaction_trend_score", T.DoubleType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("is_downgraded", T.IntegerType()),
        T.StructField("is_upgraded", T.IntegerType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("premium_ratio", T.DoubleType()),
        T.StructField("standard_ratio", T.DoubleType()),
        T.StructField("basic_ratio", T.DoubleType()),
        T.StructField("churn", T.IntegerType()),
    ]
)
