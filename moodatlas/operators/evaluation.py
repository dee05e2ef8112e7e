"""Evaluate a scorer against human labels or another scorer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.scoring import NEUTRAL_SCORE, POSITIVE

_N_SCORE_BINS = 1000


def _sum_if(condition: Column, values: Column) -> Column:
    return F.sum(F.when(condition, values).otherwise(0))


def classification_report(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute the confusion matrix, ``accuracy`` and ``auc`` of ``sentiment`` against ``label``.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting half.
    Instead of generating pairs, it uses cumulative counts of lower-scored negatives, computed
    within narrow score bins and then across bins, so no task has to sort a whole group.
    """
    score = F.col("sentiment")
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_positive = F.col("label") == POSITIVE
    by_score = scored.groupBy(
        *keys, F.floor(score * _N_SCORE_BINS).alias("band"), score
    ).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )

    score_window = Window.partitionBy(*keys, "band").orderBy(score)
    by_bin = (
        by_score.withColumn(
            "beaten", F.sum(negatives).over(score_window) - negatives / 2
        )
        .groupBy(*keys, "band")
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            _sum_if(score > NEUTRAL_SCORE, positives).alias("tp"),
            _sum_if(score > NEUTRAL_SCORE, negatives).alias("fp"),
            F.sum(positives * F.col("beaten")).alias("wins"),
        )
    )

    bin_window = Window.partitionBy(*keys).orderBy("band")
    lower_bin_negatives = (F.sum(negatives).over(bin_window) - negatives).cast("double")
    tp, fp = F.sum("tp"), F.sum("fp")
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    return (
        by_bin.withColumn("wins", F.col("wins") + positives * lower_bin_negatives)
        .groupBy(*keys)
        .agg(
            tp.alias("tp"),
            (n_positive - tp).alias("fn"),
            fp.alias("fp"),
            (n_negative - fp).alias("tn"),
            F.try_divide(tp + n_negative - fp, n_positive + n_negative).alias(
                "accuracy"
            ),
            F.try_divide(F.sum("wins"), n_positive.cast("double") * n_negative).alias(
                "auc"
            ),
        )
    )


def agreement_report(
    scored: DataFrame, first_column: str, second_column: str, *keys: str
) -> DataFrame:
    """Compare two score columns by polarity agreement and mean absolute difference.

    Rows missing either score are excluded. Neutral scores count as neither agreeing nor opposed.
    """
    first_score = F.col(first_column)
    second_score = F.col(second_column)
    agreement = F.signum(first_score - NEUTRAL_SCORE) * F.signum(
        second_score - NEUTRAL_SCORE
    )
    return (
        scored.groupBy(*keys)
        .agg(
            F.count(agreement).alias("n"),
            F.count_if(agreement > 0).alias("n_agree"),
            F.count_if(agreement < 0).alias("n_opposed"),
            F.avg(F.abs(first_score - second_score)).alias("mean_abs_diff"),
        )
        .filter(F.col("n") > 0)
    )
