"""Validation of annotated sentences: arrays of ``tokens``, each with a ``word`` and a ``tag``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.draws import in_training_split


def validate_annotations(sentences: DataFrame) -> DataFrame:
    """Add ``text``, ``is_training`` and a rejection ``reason`` (null for valid sentences).

    The train/test split is keyed on the text, so duplicate sentences fall in the same split.
    """

    def has_missing(field: str) -> Column:
        return F.exists(
            "tokens", lambda token: F.coalesce(token[field], F.lit("")) == ""
        )

    reason = (
        F.when(F.zeroifnull(F.array_size("tokens")) == 0, "no_tokens")
        .when(has_missing("word"), "missing_word")
        .when(has_missing("tag"), "missing_tag")
    )
    text = F.array_join("tokens.word", "")
    return sentences.withColumns(
        {"reason": reason, "text": text, "is_training": in_training_split(text)}
    )
