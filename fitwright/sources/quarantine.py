"""Quarantine invalid records instead of failing the job or silently dropping them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.storage import materialize


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the records with no rejection ``reason``."""
    return validated_df.filter(F.col("reason").isNull())


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the records with a rejection ``reason``."""
    return validated_df.filter(F.col("reason").isNotNull())


@dataclass(frozen=True)
class QuarantineResult:
    """Checkpointed result of :func:`quarantine`. Using it does not reread or reparse the input."""

    staged: DataFrame

    @property
    def kept(self) -> DataFrame:
        """The selected columns of the valid records."""
        return filter_valid(self.staged).select("kept.*")

    def count(self) -> int:
        """Return the number of input records, including rejected ones."""
        return self.staged.count()


def quarantine(
    validated_df: DataFrame,
    path: str,
    audit_cols: Sequence[str],
    keep_cols: Sequence[str | Column],
) -> QuarantineResult:
    """Write the ``audit_cols`` and ``reason`` of rejected records to a new Parquet table.

    The returned result exposes the ``keep_cols`` of the valid records.
    """
    is_valid = F.col("reason").isNull()
    staged_df = materialize(
        validated_df.select(
            "reason",
            F.when(is_valid, F.struct(*keep_cols)).alias("kept"),
            F.when(~is_valid, F.struct(*audit_cols)).alias("evidence"),
        )
    )
    filter_rejected(staged_df).select("evidence.*", "reason").hint(
        "rebalance"
    ).write.parquet(path)
    return QuarantineResult(staged_df)
