"""Quality of stored churn-model scores, per model.

Scores come from ``model_scores``: one row per scoring of a record by a
model.  Rows without a label are left out of the metrics; records scored
twice count twice, as they were delivered.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.operators import metrics as M
from lapsekit.operators.preparation import ordered_index, running_totals
from lapsekit.session import scratch_path
from lapsekit.sources.tables import model_scores

GROUP = ["model_name"]


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(model_scores(spark, data_dir), GROUP)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows and share of correct predictions per model."""
    return M.accuracy_table(_counts(spark, data_dir), GROUP)


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the churn class per model: 2TP / (2TP + FP + FN), 0 when undefined."""
    return M.f1_table(_counts(spark, data_dir), GROUP)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (model, label, prediction) over the classes each model saw, zero cells included."""
    return M.confusion_matrix_table(_counts(spark, data_dir), GROUP)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages per model."""
    return M.classification_report_table(_counts(spark, data_dir), GROUP)


def metrics_documents(scores: DataFrame) -> DataFrame:
    """One metrics JSON document per model from labels and predictions."""
    counts = M.confusion_counts(scores, GROUP)
    return M.report_json(M.classification_report_table(counts, GROUP), M.f1_table(counts, GROUP), GROUP)


def write_metrics_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON file per model below ``path`` (``model_name=<name>/part-*``)."""
    docs.repartition("model_name").write.mode("overwrite").partitionBy("model_name").text(path)


def metrics_json_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Metrics documents per model, each written as one JSON file below ``output_path`` (or a fresh folder)."""
    output_path = output_path or scratch_path(spark, "metrics_json")
    docs = metrics_documents(model_scores(spark, data_dir))
    write_metrics_documents(docs.select("model_name", F.col("metrics_json").alias("value")), output_path)
    return docs


def top_churn_risk_customers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k customers each model rates most likely to churn (highest score over their records).

    The per-customer maximum is a map-side-combined aggregate; the ranking
    window is planned with a partial group limit, so each model's candidates
    are cut to k per partition before they are shuffled.
    """
    best = model_scores(spark, data_dir).groupBy("model_name", "customer_id").agg(
        F.max("churn_probability").alias("max_probability")
    )
    w = Window.partitionBy("model_name").orderBy(F.desc("max_probability"), F.asc("customer_id"))
    return (
        best.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("model_name", "customer_id", F.col("rank").cast("int"), "max_probability")
    )


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest score of each record per model (ties to the larger score id)."""
    kept = model_scores(spark, data_dir).groupBy("model_name", "row_id").agg(
        F.max_by(
            F.struct("score_id", "label", "prediction", "churn_probability"),
            F.struct("scored_at", "score_id"),
        ).alias("k")
    )
    return kept.select("model_name", "row_id", "k.score_id", "k.label", "k.prediction", "k.churn_probability")


def gain_table(scores: DataFrame, parts: int = 10) -> DataFrame:
    """Churners reached per model by contacting the highest-scored tenths first.

    ``scores`` hold one labelled row per model and record.  One sort over all models
    gives the ranks, so no task holds a whole model.
    """
    ranked = ordered_index(scores, [F.col("model_name"), F.desc("churn_probability"), F.col("row_id")])
    models = ranked.groupBy("model_name").agg(F.min("_index").alias("first"), F.count(F.lit(1)).alias("n"))
    rank = F.col("_index") - F.col("first") + 1
    tenth = F.floor((rank * parts + F.col("n") - 1) / F.col("n")).cast("int")  # rounded up
    tenths = ranked.join(F.broadcast(models), "model_name").groupBy("model_name", tenth.alias("tenth")).agg(  # one row a model
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("label") == 1, 1)).alias("churned"), F.min("churn_probability").alias("min_probability")
    )
    model = Window.partitionBy("model_name")
    reached = F.sum("churned").over(model.orderBy("tenth").rowsBetween(Window.unboundedPreceding, 0))
    return tenths.select(
        "model_name", "tenth", "rows", "churned", (F.col("churned") / F.col("rows")).alias("churn_rate"), "min_probability",
        F.try_divide(reached, F.sum("churned").over(model)).alias("gain"),
    )


def churn_gain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains of each model over its latest labelled scores."""
    return gain_table(latest_model_scores(spark, data_dir).filter(F.col("label").isNotNull()))


def best_thresholds(scores: DataFrame) -> DataFrame:
    """Per model the cut-off with the best F1 on churners, the F1 of the cut-off 0.5, and the area under the ROC curve.

    ``scores`` hold labelled rows.  Equal probabilities are counted together, and
    running counts over one sort of all models give the churners above each cut-off.
    """
    churner = F.col("label") == 1
    cuts = scores.groupBy("model_name", (-F.col("churn_probability")).alias("_down")).agg(
        F.count(F.when(churner, 1)).alias("churners"), F.count(F.when(~churner, 1)).alias("others")
    )
    ranked = running_totals(cuts, ["model_name", "_down"], {"churners": "churners_before", "others": "others_before"})
    models = ranked.groupBy("model_name").agg(
        F.min("churners_before").alias("c0"), F.min("others_before").alias("o0"), F.sum("churners").alias("all_churners"), F.sum("others").alias("all_others")
    )
    above = F.col("churners_before") - F.col("c0")
    hits, false_alarms = above + F.col("churners"), F.col("others_before") - F.col("o0") + F.col("others")
    f1 = F.coalesce(F.try_divide(2 * hits, hits + false_alarms + F.col("all_churners")), F.lit(0.0))
    cut = F.struct(f1.alias("f1"), (-F.col("_down")).alias("threshold"), (hits / (hits + false_alarms)).alias("precision"), F.try_divide(hits, F.col("all_churners")).alias("recall"))
    predicted = F.col("_down") < -0.5
    wins = F.sum(F.col("others") * (above + F.col("churners") / 2))
    return (
        ranked.join(F.broadcast(models), "model_name")  # one row a model
        .groupBy("model_name", "all_churners", "all_others")
        .agg(F.max(cut).alias("best"), F.coalesce(F.max_by(f1, F.when(predicted, F.col("_down"))), F.lit(0.0)).alias("default_f1"), wins.alias("wins"))
        .select(
            "model_name", "best.threshold", F.col("best.f1").alias("best_f1"), "best.precision", "best.recall", "default_f1",
            F.try_divide("wins", F.col("all_churners") * F.col("all_others")).alias("roc_auc"),
        )
    )


def churn_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-offs for the latest labelled scores of each model."""
    return best_thresholds(latest_model_scores(spark, data_dir).filter(F.col("label").isNotNull() & ~F.isnan("churn_probability")))


_LABELLED = "SELECT * FROM model_scores WHERE label IS NOT NULL"
_COUNTS = f"""
SELECT model_name,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) AS rows
FROM ({_LABELLED}) GROUP BY model_name"""

# DuckDB reference SQL over the model_scores view.
ACCURACY_SQL = f"SELECT model_name, rows, (tp + tn) / rows AS accuracy FROM ({_COUNTS})"
F1_SCORE_SQL = f"""SELECT model_name,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score
FROM ({_COUNTS})"""
CONFUSION_MATRIX_SQL = f"""
WITH classes AS (
  SELECT DISTINCT model_name, label AS c FROM ({_LABELLED})
  UNION SELECT DISTINCT model_name, prediction FROM ({_LABELLED})
), cells AS (
  SELECT a.model_name, a.c AS label, b.c AS prediction FROM classes a JOIN classes b USING (model_name)
)
SELECT cells.model_name, CAST(cells.label AS INTEGER) AS label, CAST(cells.prediction AS INTEGER) AS prediction,
       CAST(count(s.model_name) AS BIGINT) AS rows
FROM cells LEFT JOIN ({_LABELLED}) s
  ON s.model_name = cells.model_name AND s.label = cells.label AND s.prediction = cells.prediction
GROUP BY ALL"""
CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_COUNTS}),
cls AS (
  SELECT model_name, '0.0' AS row_label, tn AS correct, tn + fn AS predicted, tn + fp AS actual, rows
  FROM c WHERE tn + fp + fn > 0
  UNION ALL
  SELECT model_name, '1.0', tp, tp + fp, tp + fn, rows FROM c WHERE tp + fp + fn > 0
),
pr AS (
  SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
            CASE WHEN actual > 0 THEN correct / actual ELSE 0.0 END AS recall FROM cls
),
rowsx AS (
  SELECT model_name, row_label, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1_score,
         CAST(actual AS DOUBLE) AS support, rows FROM pr
)
SELECT model_name, row_label, precision, recall, f1_score, support FROM rowsx
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, (tp + tn) / rows, CAST(rows AS DOUBLE) FROM c
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1_score), CAST(max(rows) AS DOUBLE)
FROM rowsx GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1_score * support) / sum(support), CAST(max(rows) AS DOUBLE)
FROM rowsx GROUP BY model_name"""
TOP_CHURN_RISK_CUSTOMERS_SQL = """
SELECT model_name, customer_id, CAST(rank AS INTEGER) AS rank, max_probability FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY max_probability DESC, customer_id) AS rank
  FROM (SELECT model_name, customer_id, max(churn_probability) AS max_probability
        FROM model_scores GROUP BY ALL))
WHERE rank <= 100"""
LATEST_MODEL_SCORES_SQL = """
SELECT model_name, row_id, score_id, label, prediction, churn_probability FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, row_id ORDER BY scored_at DESC, score_id DESC) AS rk
  FROM model_scores)
WHERE rk = 1"""

CHURN_GAIN_TABLE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY churn_probability DESC, row_id) AS rk,
                  count(*) OVER (PARTITION BY model_name) AS n
           FROM ({LATEST_MODEL_SCORES_SQL}) WHERE label IS NOT NULL),
t AS (SELECT model_name, CAST((10 * rk + n - 1) // n AS INTEGER) AS tenth, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS churned,
             min(churn_probability) AS min_probability FROM r GROUP BY 1, 2)
SELECT model_name, tenth, rows, churned, churned / rows AS churn_rate, min_probability,
       sum(churned) OVER (PARTITION BY model_name ORDER BY tenth) / nullif(sum(churned) OVER (PARTITION BY model_name), 0) AS gain
FROM t"""
CHURN_THRESHOLD_CHOICE_SQL = f"""
WITH s AS (SELECT * FROM ({LATEST_MODEL_SCORES_SQL}) WHERE label IS NOT NULL AND NOT isnan(churn_probability)),
d AS (SELECT model_name, churn_probability AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_name) AS p, sum(neg) OVER (PARTITION BY model_name) AS n
      FROM d WINDOW w AS (PARTITION BY model_name ORDER BY t DESC)),
f AS (SELECT *, coalesce(2 * tp / nullif(tp + fp + p, 0), 0) AS f1 FROM c)
SELECT model_name, arg_max(t, (f1, t)) AS threshold, max(f1) AS best_f1, arg_max(tp / (tp + fp), (f1, t)) AS precision,
       arg_max(tp / nullif(p, 0), (f1, t)) AS recall,
       coalesce(2 * sum(pos) FILTER (WHERE t > 0.5) / nullif(sum(pos + neg) FILTER (WHERE t > 0.5) + max(p), 0), 0) AS default_f1,
       sum(neg * (tp - pos / 2)) / nullif(max(p) * max(n), 0) AS roc_auc
FROM f GROUP BY model_name"""
