"""Supervised word segmentation, tagging and named entity recognition for text without spaces."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitwright.operators.analysis import Analyser
from fitwright.operators.frames import union_all
from fitwright.operators.lookup import lookup_join
from fitwright.operators.segmentation import Dictionary, deduplicate_gazetteer, segment
from fitwright.operators.word_pairs import (
    ENTITY_TYPES,
    count_bigrams,
    compute_bigram_statistics,
)
from fitwright.session import task_count
from fitwright.sources.sentences import validate_annotations
from fitwright.sources.tables import read_table, scan_table
from fitwright.storage import (
    materialize,
    new_output_path,
    record_findings,
    write_and_reload,
)

# The ``side`` value of the ground truth in a comparison. Predictions are numbered from 1.
_GROUND_TRUTH = 0


def sentence_analysis_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    places: bool = True,
    organizations: bool = True,
) -> DataFrame:
    """Train a model on the annotated corpus, save and reload it, and analyse the sentences.

    ``source`` is ``remark`` for the unspaced sentences and ``test`` for the held-out annotated
    ones. Precision and recall on the test set are written to ``<output>/findings.json``.
    """
    output = output or new_output_path(spark, "sentence-analysis")
    train_sentence_analyser(spark, folder, f"{output}/model", f"{output}/quarantine")
    test_df = _read_annotated_sentences(spark, folder, training=False)
    sources = {
        "remark": read_table(spark, folder, "unspaced_sentences"),
        "test": test_df,
    }
    texts = union_all(
        df.select(
            F.concat_ws(":", F.lit(source), "sentence_id").alias("sentence_id"), "text"
        )
        for source, df in sources.items()
    )
    analysed = Analyser.load(spark, f"{output}/model").analyse(
        texts, _enabled_entity_types(places, organizations)
    )
    key_parts = F.split("sentence_id", ":")
    keyed = analysed.withColumns(
        {"source": key_parts[0], "sentence_id": key_parts[1].cast("bigint")}
    )
    result = write_and_reload(
        keyed.select("source", "sentence_id", "words", "tags"), f"{output}/sentences"
    )

    is_entity = F.col("tag").isin(*ENTITY_TYPES)
    tokens = _compare_tokens(
        test_df, [result.filter("source = 'test'")], ["word", "tag"]
    )
    metrics = tokens.agg(
        *[
            F.struct(*_agreement_metrics(condition))
            for condition in (F.lit(True), is_entity)
        ]
    )
    record_findings(
        spark, output, metrics.toDF("all_tokens", "names").first().asDict(True)
    )
    return result


def train_sentence_analyser(
    spark: SparkSession, folder: str, model: str, quarantine: str
) -> None:
    """Fit the analyser on the training sentences and save it. Invalid sentences are quarantined."""
    validated = validate_annotations(scan_table(spark, folder, "tagged_sentences"))
    invalid = validated.filter("reason is not null").select(
        "sentence_id", "tokens", "reason"
    )
    invalid.write.parquet(quarantine)
    _fit(spark, folder).save(model)


def analyse_sentences(
    spark: SparkSession,
    folder: str,
    model: str,
    places: bool = True,
    organizations: bool = True,
) -> DataFrame:
    """Segment and tag every unspaced sentence with a saved model. No other table is read."""
    sentences = read_table(spark, folder, "unspaced_sentences")
    analysed = Analyser.load(spark, model).analyse(
        sentences, _enabled_entity_types(places, organizations)
    )
    return analysed.select("sentence_id", "words", "tags")


def segment_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bigram statistics for the training sentences.

    The first word of a sentence has the empty string as its previous word.
    """
    return compute_bigram_statistics(
        count_bigrams(
            _read_annotated_sentences(spark, folder, training=True), by_kind=False
        )
    )


def segment_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Segment every sentence with the bigram model and tag parts of speech."""
    sentences = read_table(spark, folder, "unspaced_sentences")
    analysed = _fit(spark, folder).analyse(sentences, kinds=())
    return analysed.selectExpr(
        "sentence_id", "words", "tags as parts_of_speech", "cost_micros"
    )


def recognize_unlisted_names(spark: SparkSession, folder: str) -> DataFrame:
    """Recognize places and organizations missing from the gazetteer by surface form and context."""
    analysed = _fit(spark, folder).analyse(
        read_table(spark, folder, "unspaced_sentences")
    )
    token = F.inline(F.arrays_zip("starts", "words", "tags", "is_name"))
    tokens = analysed.select(
        "sentence_id", token.alias("start", "name", "kind", "is_name")
    )
    entities = tokens.filter("is_name and sentence_id is not null").drop("is_name")
    gazetteer = deduplicate_gazetteer(scan_table(spark, folder, "gazetteer")).toDF(
        "name", "listed_as"
    )
    return (
        lookup_join(entities, gazetteer, ["name"])
        .filter("listed_as is null")
        .select(*entities.columns)
    )


def segmentation_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each segmenter by exact token matches on the held-out sentences."""
    test_df = materialize(_read_annotated_sentences(spark, folder, training=False))
    lexicon, gazetteer = (
        scan_table(spark, folder, name) for name in ("lexicon", "gazetteer")
    )
    segmentations = {
        "shortest_path": segment(test_df, Dictionary.build(lexicon)),
        "listed_names": segment(test_df, Dictionary.build(lexicon, gazetteer)),
        "in_context": _fit(spark, folder).analyse(test_df, kinds=()),
    }
    predictions = [
        df.withColumn("tags", F.array().cast("array<string>"))
        for df in segmentations.values()
    ]
    # With unique ids, all sides segment the same text per id, so comparing lengths is sufficient.
    ids_are_unique = (
        test_df.groupBy("sentence_id").count().filter("count > 1").isEmpty()
    )
    tokens = _compare_tokens(
        test_df, predictions, ["length" if ids_are_unique else "word"]
    )
    reports = [
        F.struct(
            F.lit(method).alias("method"),
            _count_tokens(F.col("start") == 0, _GROUND_TRUTH, side).alias(
                "n_sentences"
            ),
            *_agreement_metrics(F.lit(True), side),
        )
        for side, method in enumerate(segmentations, start=1)
    ]
    return tokens.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def _read_annotated_sentences(
    spark: SparkSession, folder: str, training: bool
) -> DataFrame:
    validated = validate_annotations(read_table(spark, folder, "tagged_sentences"))
    return validated.filter(F.isnull("reason") & (F.col("is_training") == training))


def _fit(spark: SparkSession, folder: str) -> Analyser:
    lookup_tables = (
        scan_table(spark, folder, name)
        for name in ("lexicon", "word_tags", "gazetteer")
    )
    return Analyser.fit(
        _read_annotated_sentences(spark, folder, training=True), *lookup_tables
    )


def _enabled_entity_types(places: bool, organizations: bool) -> list[str]:
    return [
        kind
        for kind, enabled in (("place", places), ("organization", organizations))
        if enabled
    ]


def _explode_tokens(sentences: DataFrame) -> DataFrame:
    """Explode to one row per ``word``, with its ``tag``, ``length`` and ``start`` offset."""
    end = F.sum("length").over(Window.partitionBy("sentence_id", "side").orderBy("at"))
    return sentences.select("*", F.posexplode("lengths").alias("at", "length")).select(
        "sentence_id",
        "side",
        (end - F.col("length")).cast("int").alias("start"),
        "length",
        F.get("words", F.col("at")).alias("word"),
        F.get("tags", F.col("at")).alias("tag"),
    )


def _compare_tokens(
    annotated: DataFrame, predictions: list[DataFrame], fields: list[str]
) -> DataFrame:
    """Return the tokens of every ``side``, with ``matches_<n>`` counting their matches on side n.

    Tokens match on sentence id, start offset and ``fields``. A null sentence id never matches.
    """
    ground_truth = annotated.selectExpr(
        "sentence_id", "tokens.word as words", "tokens.tag as tags"
    )
    sides = dict(enumerate([ground_truth, *predictions]))
    lengths = F.transform("words", F.length).alias("lengths")
    sentences = union_all(
        df.select("sentence_id", F.lit(side).alias("side"), lengths, "words", "tags")
        for side, df in sides.items()
    )
    # Repartition before exploding, so both token windows reuse this one shuffle. Scale the
    # partition count by the number of sides and window sorts to keep tasks small.
    n_partitions = 2 * len(sides) * task_count(annotated.sparkSession)
    tokens = _explode_tokens(sentences.repartition(n_partitions, "sentence_id"))
    match_window = Window.partitionBy("sentence_id", "start", *fields)
    match_counts = {
        f"matches_{side}": F.count(
            F.when(tokens.side == side, tokens.sentence_id)
        ).over(match_window)
        for side in sides
    }
    return tokens.withColumns(match_counts)


def _count_tokens(
    condition: Column, side: int, other_side: int, least: int = 1
) -> Column:
    """Count the tokens on ``side`` that satisfy ``condition``.

    Each token is weighted by its number of matches on ``other_side``, with a minimum of ``least``.
    """
    weight = F.greatest(f"matches_{other_side}", F.lit(least))
    return F.zeroifnull(F.sum(F.when(condition & (F.col("side") == side), weight)))


def _agreement_metrics(condition: Column, side: int = 1) -> list[Column]:
    n_true = _count_tokens(condition, _GROUND_TRUTH, side)
    n_predicted = _count_tokens(condition, side, _GROUND_TRUTH)
    n_correct = _count_tokens(condition, side, _GROUND_TRUTH, least=0)
    metrics = {
        "n_true": n_true,
        "n_found": n_predicted,
        "n_correct": n_correct,
        "precision": F.try_divide(n_correct, n_predicted),
        "recall": F.try_divide(n_correct, n_true),
        "f1": F.try_divide(2 * n_correct, n_true + n_predicted),
    }
    return [metric.alias(name) for name, metric in metrics.items()]
