"""Model-agnostic evaluation metrics for predictions and scores. Fraud is the positive class."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, try_divide, zeroifnull

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.ratios import percent, percent_or_zero
from tallyhouse.functions.reshape import stack
from tallyhouse.functions.segments import is_fraud, is_labelled
from tallyhouse.model.features import in_split
from tallyhouse.operators.fraud_rules import any_rule
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.operators.scores import filter_scored
from tallyhouse.schemas import UNSCORED

CONFUSION_MATRIX_CELLS = ("tn", "fp", "fn", "tp")
METRICS = ("accuracy_pct", "precision_pct", "recall_pct", "f1_pct")


@dataclass(frozen=True, eq=False)
class Confusion:
    """The four cells of a confusion matrix, as aggregate expressions."""

    tn: Column
    fp: Column
    fn: Column
    tp: Column

    @classmethod
    def count(
        cls, flagged: Column | None = None, among: Column | bool = True
    ) -> "Confusion":
        """Count rows matching ``among`` by label and ``flagged`` (default: stored prediction)."""
        if flagged is None:
            flagged = col("fraud_predicted") == 1
        labels = (~is_fraud(), is_fraud())
        predictions = (~flagged, flagged)
        return cls(
            *(
                count_if(label & pred & among)
                for label in labels
                for pred in predictions
            )
        )

    @property
    def rows(self) -> Column:
        return self.tn + self.fp + self.fn + self.tp

    @property
    def frauds(self) -> Column:
        return self.fn + self.tp

    @property
    def accuracy_pct(self) -> Column:
        return percent_or_zero(self.tn + self.tp, self.rows)

    @property
    def precision_pct(self) -> Column:
        return percent_or_zero(self.tp, self.tp + self.fp)

    @property
    def recall_pct(self) -> Column:
        return percent_or_zero(self.tp, self.frauds)

    @property
    def f1_pct(self) -> Column:
        return percent_or_zero(2 * self.tp, 2 * self.tp + self.fp + self.fn)

    def columns(self, *names: str) -> list[Column]:
        """Return the requested cells and metrics as columns aliased to their names."""
        return [getattr(self, name).alias(name) for name in names]


def filter_labelled_predictions(facts: DataFrame) -> DataFrame:
    """Return the fact rows that have both a prediction and a label."""
    return filter_scored(facts).filter(is_labelled())


def confusion_matrix(facts: DataFrame) -> DataFrame:
    """Return counts for all four label/prediction combinations, including zero counts."""
    matrix = Confusion.count()
    cells = {(0, 0): matrix.tn, (0, 1): matrix.fp, (1, 0): matrix.fn, (1, 1): matrix.tp}
    return filter_labelled_predictions(facts).agg(
        stack(
            {"actual": a, "predicted": p, "tx_count": count}
            for (a, p), count in cells.items()
        )
    )


def overall_metrics(facts: DataFrame) -> DataFrame:
    """Return one row with the accuracy, precision, recall and F1 of the stored predictions."""
    return filter_labelled_predictions(facts).agg(*Confusion.count().columns(*METRICS))


def metrics_by_month(facts: DataFrame) -> DataFrame:
    """Return the confusion matrix and metrics per month, plus a total with ``period = 'all'``."""
    monthly_df = (
        filter_labelled_predictions(facts)
        .groupBy(month_label(col("date_id")).alias("period"))
        .agg(*Confusion.count().columns(*CONFUSION_MATRIX_CELLS))
    )
    overall_df = monthly_df.agg(
        lit("all"), *(zeroifnull(F.sum(cell)) for cell in CONFUSION_MATRIX_CELLS)
    )
    return monthly_df.union(overall_df).select(
        "*", *Confusion(*map(col, CONFUSION_MATRIX_CELLS)).columns(*METRICS)
    )


def holdout_report(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the split sizes, test metrics and the rule-based baseline's F1.

    The baseline is evaluated on all rows, but only test rows need a prediction.
    """
    test = Confusion.count(among=in_split("test"))
    return predictions_df.agg(
        count_if(in_split("train")).alias("train_rows"),
        test.rows.alias("test_rows"),
        test.frauds.alias("test_frauds"),
        *test.columns(*CONFUSION_MATRIX_CELLS, *METRICS),
        Confusion.count(any_rule()).f1_pct.alias("rule_f1_pct"),
    )


def summarize_run(split_facts: DataFrame) -> DataFrame:
    """Summarize a fraud job's stored facts in one row: row counts, split sizes and test metrics."""
    train, test = (Confusion.count(among=in_split(name)) for name in ("train", "test"))
    return split_facts.agg(
        (train.rows + test.rows).alias("row_count"),
        percent(train.frauds + test.frauds, train.rows + test.rows).alias(
            "fraud_rate_pct"
        ),
        train.rows.alias("train_rows"),
        train.frauds.alias("train_frauds"),
        test.rows.alias("test_rows"),
        test.frauds.alias("test_frauds"),
        *test.columns(*CONFUSION_MATRIX_CELLS, *METRICS),
        count_if(col("fraud_predicted") != UNSCORED).alias("predictions_written"),
    )


def precision_recall_curve(
    labelled_df: DataFrame, score_col: str, target_recall_pct: int = 80
) -> DataFrame:
    """Compute precision and recall using each distinct score as a threshold.

    ``chosen`` marks the highest threshold whose recall exceeds the target.
    """
    counts_df = _cumulative_counts_by_score(labelled_df, score_col)
    total_frauds = col("all_frauds")
    tp = col("caught")

    def exceeds_target_recall(true_positives: Column) -> Column:
        return 100 * true_positives > target_recall_pct * total_frauds

    return counts_df.withColumn(
        "all_frauds", counts_df.agg(F.sum("frauds")).scalar()
    ).select(
        "threshold",
        "flagged",
        "caught",
        (100 * tp / col("flagged")).alias("precision_pct"),
        zeroifnull(try_divide(100 * tp, total_frauds)).alias("recall_pct"),
        (exceeds_target_recall(tp) & ~exceeds_target_recall(tp - col("frauds"))).alias(
            "chosen"
        ),
    )


def roc_auc(labelled_df: DataFrame, score_col: str) -> DataFrame:
    """Return one row with the exact ROC AUC.

    This is the probability that a fraud scores higher than a legitimate row, counting ties as half.
    """
    negatives = (col("size") - col("frauds")).cast("double")
    positives_above = col("caught") - col("frauds") / 2
    auc = try_divide(
        F.sum(negatives * positives_above), F.sum(negatives) * F.sum("frauds")
    )
    return _cumulative_counts_by_score(labelled_df, score_col).agg(auc.alias("roc_auc"))


def _cumulative_counts_by_score(labelled_df: DataFrame, score_col: str) -> DataFrame:
    """Count rows and frauds per distinct score, with cumulative counts at or above that score."""
    counts_df = labelled_df.groupBy(col(score_col).alias("threshold")).agg(
        F.count("*").alias("size"), count_if(is_fraud()).alias("frauds")
    )
    totals = {"flagged": col("size"), "caught": col("frauds")}
    return add_running_totals(counts_df, [], desc("threshold"), totals)
