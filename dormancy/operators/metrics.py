"""Evaluation of churn predictions (churn, label 1.0, is the positive class).

All figures come from one aggregation of four conditional counts.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.operators.running import running_totals

REPORT_COLUMNS = ["auc", "precision", "recall", "f1", "tp", "fn", "fp", "tn"]


def confusion_counts(
    pred: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] = ()
) -> DataFrame:
    """One row (per ``by`` group): ``tp``, ``fn``, ``fp``, ``tn``."""
    y, p = F.col(label), F.col(prediction)
    return pred.groupBy(*by).agg(
        F.count_if((y == 1.0) & (p == 1.0)).cast("bigint").alias("tp"),
        F.count_if((y == 1.0) & (p == 0.0)).cast("bigint").alias("fn"),
        F.count_if((y == 0.0) & (p == 1.0)).cast("bigint").alias("fp"),
        F.count_if((y == 0.0) & (p == 0.0)).cast("bigint").alias("tn"),
    )


def _ratio(num, den, empty):
    return F.when(den == 0, F.lit(empty)).otherwise(num.cast("double") / den.cast("double"))


def figures(counts: DataFrame) -> DataFrame:
    """Add AUC, precision, recall and F1 to a row of confusion counts.

    The AUC of hard 0/1 predictions is (TPR + TNR) / 2, null when a class
    has no rows.  Precision and recall are 0.0 when undefined, and F1 is
    0.0 when both are 0 - the conventions of Spark's multiclass metrics.
    """
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    tpr = tp.cast("double") / (tp + fn).cast("double")
    tnr = tn.cast("double") / (tn + fp).cast("double")
    auc = F.when(((tp + fn) == 0) | ((tn + fp) == 0), F.lit(None).cast("double")).otherwise(
        (tpr + tnr) / 2.0
    )
    precision = _ratio(tp, tp + fp, 0.0)
    recall = _ratio(tp, tp + fn, 0.0)
    with_pr = counts.withColumn("auc", auc).withColumn("precision", precision).withColumn(
        "recall", recall
    )
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when((p + r) == 0, F.lit(0.0)).otherwise(2.0 * p * r / (p + r))
    return with_pr.withColumn("f1", f1)


def model_report(
    pred: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] = ()
) -> DataFrame:
    """One row (per ``by`` group) with every figure and the counts; ``rows`` is their sum."""
    out = figures(confusion_counts(pred, label, prediction, by))
    rows = F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")
    return out.select(*by, *REPORT_COLUMNS, rows.cast("bigint").alias("rows"))


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (label, prediction, rows), zero-filled."""
    counts = confusion_counts(pred, label, prediction)
    return counts.select(
        F.expr("stack(4, 0.0D, 0.0D, tn, 0.0D, 1.0D, fp, 1.0D, 0.0D, fn, 1.0D, 1.0D, tp)").alias(
            "label", "prediction", "rows"
        )
    )


def hard_auc(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the AUC of hard 0/1 predictions."""
    return figures(confusion_counts(pred, label, prediction)).select("auc")


def precision_recall_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: precision, recall and F1 of the churn class."""
    return figures(confusion_counts(pred, label, prediction)).select("precision", "recall", "f1")


def probability_auc(pred: DataFrame, score: str = "churn_probability", label: str = "label") -> float | None:
    """Area under the ROC curve of a score, ties counting one half.

    Spark's binary metrics sort the distinct scores across the cluster; with
    ``numBins=0`` the curve is not down-sampled, so the area is exact.
    Returns None when the rows hold a single label.
    """
    classes = pred.agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    ).first()
    if not classes["pos"] or not classes["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(pred.select(F.col(score).cast("double"), F.col(label).cast("double"))))


def grouped_auc(pred: DataFrame, by: list[str], score: str = "churn_probability", label: str = "label") -> DataFrame:
    """Area under the ROC curve of a score for each ``by`` group (by..., auc), all in one job.

    The chance that a churned row scores higher than a retained one, ties
    counting one half; null where a group has a single label.  Exact: rows are
    counted per score, and the counts are run over the scores.
    """
    churned = F.col(label) == 1.0
    counts = pred.groupBy(*by, F.col(score).alias("_score")).agg(
        F.count_if(churned).alias("_churned"), F.count_if(~churned).alias("_retained")
    )
    run = running_totals(counts, by, ["_score"], ["_retained"])
    above = F.sum(F.col("_churned") * (F.col("_retained_before") + F.col("_retained") / 2))
    pairs = F.sum("_churned") * F.sum("_retained")
    return run.groupBy(*by).agg(F.when(pairs > 0, above / pairs).alias("auc"))


def calibration(
    pred: DataFrame, bins: int = 10, score: str = "churn_probability", label: str = "label"
) -> DataFrame:
    """Observed churn rate per equal-width bin of predicted churn probability.

    Bin ``i`` holds scores in ``[i/bins, (i+1)/bins)``, the last bin also
    1.0.  A well-calibrated model has ``churn_rate`` close to
    ``mean_probability`` in every bin.  One partial aggregation; the output
    has at most ``bins`` rows.
    """
    p = F.col(score)
    bin_index = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (
        pred.where(p.isNotNull())
        .groupBy(bin_index.alias("bin"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.avg(p).alias("mean_probability"),
            F.avg(F.col(label)).alias("churn_rate"),
        )
        .select(
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("low"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("high"),
            "rows",
            "mean_probability",
            "churn_rate",
        )
    )
