"""News title classification and word similarity search."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitwright.functions.arrays import inline_rows
from fitwright.functions.draws import N_FOLDS, assign_fold, in_training_split
from fitwright.functions.text import hash_buckets, tokenize, trim_trailing_hyphen
from fitwright.operators.bayes import (
    COUNT_KEYS,
    NaiveBayes,
    TermStatistics,
    predict_with,
)
from fitwright.operators.categories import CategoryIndex
from fitwright.operators.curves import curve_areas
from fitwright.operators.frames import preview, create_local_df
from fitwright.operators.metrics import (
    confusion_counts,
    fill_missing_settings,
    multiclass_report,
)
from fitwright.operators.neighbours import exact_neighbours, find_nearest_neighbours
from fitwright.operators.tfidf import (
    N_BUCKETS,
    count_terms,
    compute_idf,
    merge_counts,
    term_frequencies,
    tfidf,
)
from fitwright.operators.word_vectors import train_word_vectors
from fitwright.sources.files import (
    read_text_lines,
    repartition_small_input,
    write_text_lines,
)
from fitwright.sources.news import validate_news, class_name
from fitwright.sources.quarantine import filter_valid, quarantine
from fitwright.sources.tables import read_table, scan_lines, scan_table
from fitwright.storage import (
    materialize,
    new_output_path,
    record_findings,
    write_and_reload,
)

log = logging.getLogger(__name__)

# Default values for the hyperparameter sweeps.
SMOOTHINGS = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0)
HASH_WIDTHS = (1_000, 10_000, 100_000, 1_048_576)

N_SYNONYMS = 10

_QUARANTINE_COLUMNS = ("line_id", "line")

# 2^16 HyperLogLog registers give a distinct count with a standard error of 0.4%.
_SKETCH_BITS = 16
_SKETCH_GROUPS = 1024


def text_buckets(text: str, n_buckets: int = N_BUCKETS) -> Column:
    """Tokenize the column named by ``text`` and hash the tokens into a ``buckets`` column."""
    return hash_buckets(tokenize(F.col(text)), n_buckets).alias("buckets")


def to_documents(articles: DataFrame) -> DataFrame:
    """Add ``buckets`` (hashed title tokens) and ``is_train`` (derived from the article key)."""
    return articles.select("*", _is_train(), text_buckets("title"))


def classify_titles(df: DataFrame, model: NaiveBayes) -> DataFrame:
    """Add ``prediction`` and ``class_name`` for each ``title``. Both are null for null titles."""
    documents = df.select("*", text_buckets("title", model.statistics.n_buckets))
    classified = model.predict(documents).drop("buckets", "score")
    return classified.withColumn("class_name", class_name(classified.prediction))


def find_synonyms(vectors: DataFrame, word: str, k: int = N_SYNONYMS) -> DataFrame:
    """Return the ``k`` words nearest to ``word``, ignoring case. Warn if out of vocabulary."""
    candidates = vectors.withColumnRenamed("word", "id")
    if candidates.filter(candidates.id == word.lower()).isEmpty():
        log.warning(
            "The word %r is not in the vocabulary, so it has no synonyms.", word.lower()
        )
    return find_nearest_neighbours(candidates, word.lower(), k).withColumnRenamed(
        "id", "word"
    )


def evaluate_news_classifier(
    lines: DataFrame,
    output: str,
    smoothings: Sequence[float] = SMOOTHINGS,
    title: str | None = None,
    synonyms_of: str | None = None,
) -> DataFrame:
    """Run the :func:`news_classification_job` steps on a DataFrame of ``line_id`` and ``line``."""
    columns = ["line_id", "label", _is_train(), text_buckets("title")]
    columns += [] if synonyms_of is None else ["title"]
    validated = quarantine(
        validate_news(repartition_small_input(lines)),
        f"{output}/quarantine",
        _QUARANTINE_COLUMNS,
        columns,
    )
    documents = validated.kept
    model = NaiveBayes(TermStatistics.of(documents, N_BUCKETS))
    predictions = _predict_held_out(documents, model).select(
        "line_id", "label", "prediction"
    )

    findings = {
        "n_lines": validated.count(),
        "first_line": next(
            (row.line for row in lines.orderBy("line_id").take(1)), None
        ),
        "predictions": preview(predictions.orderBy("line_id"), 10),
    }
    if title is not None:
        title_df = create_local_df(lines.sparkSession, [(title,)], "title string")
        findings["title_class"] = classify_titles(title_df, model).first().class_name
    if synonyms_of is not None:
        vectors = write_and_reload(
            _train_title_word_vectors(documents), f"{output}/word_vectors"
        )
        findings["synonyms"] = preview(find_synonyms(vectors, synonyms_of), N_SYNONYMS)
    record_findings(lines.sparkSession, output, findings)
    return _sweep_smoothing(documents, model.statistics, smoothings)


def news_classification_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    title: str | None = None,
    synonyms_of: str | None = None,
    smoothings: Sequence[float] = SMOOTHINGS,
) -> DataFrame:
    """Train the title classifier on raw news lines and return test metrics per smoothing value.

    ``location`` points to a directory of tables or to tab-separated text files. Lines with too
    few fields are written to ``<output>/quarantine``. The line count, the first line and ten
    predictions are logged and written to ``<output>/findings.json``. If requested, the findings
    also include the predicted class of ``title`` and the words nearest to ``synonyms_of``, based
    on word vectors trained on the same titles.
    """
    lines = scan_lines(spark, location, "news_lines")
    output = output or new_output_path(spark, "news-classification")
    return evaluate_news_classifier(lines, output, smoothings, title, synonyms_of)


def news_synonyms_job(
    spark: SparkSession, location: str, word: str = "STOCKS", output: str | None = None
) -> DataFrame:
    """Train word vectors on the titles in raw news lines and return the ten words nearest ``word``.

    The vectors are saved to ``<output>/word_vectors``, so querying other words needs no retraining.
    """
    articles = filter_valid(
        validate_news(
            repartition_small_input(scan_lines(spark, location, "news_lines"))
        )
    )
    output = output or new_output_path(spark, "news-synonyms")
    return find_synonyms(
        write_and_reload(_train_title_word_vectors(articles), f"{output}/word_vectors"),
        word,
    )


def headline_labelling_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a classifier, save it to ``<output>/model``, then reload it to label the feed."""
    model_path = f"{output or new_output_path(spark, 'headline-labelling')}/model"
    train_title_classifier(spark, folder, model_path)
    return label_headlines(spark, folder, model_path)


def train_title_classifier(
    spark: SparkSession, folder: str, model_path: str
) -> NaiveBayes:
    """Fit the classifier to ``news_lines`` and save it with its IDF weights."""
    model = NaiveBayes(
        TermStatistics.of(to_documents(_read_articles(spark, folder)), N_BUCKETS)
    )
    model.save(model_path)
    return model


def label_headlines(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Deduplicate and classify feed messages with a saved model, without reading ``news_lines``."""
    feed = scan_table(spark, folder, "headline_feed").select(
        "message_id", "article_id", "title"
    )
    return classify_titles(feed.distinct(), NaiveBayes.load(spark, model_path)).drop(
        "title"
    )


def clean_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Strip a single trailing hyphen, left by a truncated byline, from each feed title."""
    feed = scan_table(spark, folder, "headline_feed")
    return feed.select(
        "message_id", trim_trailing_hyphen(feed.title).alias("clean_title")
    )


def news_read_titles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the lines as text files, then read back each article's key, title and label.

    Lines with too few fields are written to ``<output>/quarantine``.
    """
    output = output or new_output_path(spark, "news-export")
    write_text_lines(read_table(spark, folder, "news_lines"), f"{output}/lines")
    validated = validate_news(read_text_lines(spark, f"{output}/lines"))
    columns = ["article_key", "title", "label"]
    return quarantine(
        validated, f"{output}/quarantine", _QUARANTINE_COLUMNS, columns
    ).kept


def news_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class distribution, overall and for the train and test splits."""
    articles = _read_articles(spark, folder).select("label", _is_train())
    counts = articles.groupBy(
        "label", class_name(articles.label).alias("class_name")
    ).agg(
        F.count("*").alias("n_articles"),
        F.count_if(articles.is_train).alias("n_train"),
        F.count_if(~articles.is_train).alias("n_test"),
    )
    return counts.withColumn("share", _share_within())


def news_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each article's story and publisher as contiguous indices, at any cardinality."""
    articles = materialize(
        _select_with_story_and_publisher(_read_articles(spark, folder), "line_id")
    )
    encoded = CategoryIndex.fit(articles, ["story", "publisher"]).encode(articles)
    return encoded.select("line_id", "story_idx", "publisher_idx")


def approx_dictionary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of tokens, stories and publishers, for sizing feature encodings."""
    articles = _select_with_story_and_publisher(
        _read_articles(spark, folder), tokenize(F.col("title")).alias("tokens")
    )
    unpivoted = articles.selectExpr(
        "stack(3, 'token', tokens, 'story', array(story), 'publisher', array(publisher))"
    ).toDF("feature", "items")
    values = unpivoted.select(
        "feature", F.explode_outer("items").alias("value")
    ).dropna()
    # Hash values first: the HLL sketch ignores empty strings, but the empty token must be counted.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), _SKETCH_BITS)
    # Aggregate in two stages: each input task produces a sketch, too many for one task to merge.
    groups = values.groupBy("feature", F.pmod(F.spark_partition_id(), _SKETCH_GROUPS))
    partial_sketches = groups.agg(
        F.count("*").alias("n_values"), sketch.alias("sketch")
    )
    sizes = partial_sketches.groupBy("feature").agg(
        F.sum("n_values").alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    )
    return fill_missing_settings(
        sizes, [("token",), ("story",), ("publisher",)], "feature string"
    )


def news_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Split each title into lowercase tokens, removing commas and apostrophes."""
    return _read_articles(spark, folder).select(
        "line_id", tokenize(F.col("title")).alias("tokens")
    )


def news_hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each title's term frequencies over 10,000 hash buckets."""
    return term_frequencies(
        _read_articles(spark, folder).select("line_id", text_buckets("title"))
    )


def news_idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the document frequency and IDF weight of each hash bucket."""
    counts = count_terms(_read_articles(spark, folder).select(text_buckets("title")))
    return compute_idf(materialize(counts), N_BUCKETS)


def news_tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled sparse TF-IDF vectors, with one row per bucket present in each title."""
    documents = _read_articles(spark, folder).select(
        "line_id", "label", text_buckets("title")
    )
    features = tfidf(documents, news_idf_weights(spark, folder), N_BUCKETS)
    return features.select("line_id", "bucket", "label", "weight")


def news_bayes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's log prior and term log probability for each class and bucket."""
    model = NaiveBayes(
        TermStatistics.of(to_documents(_read_articles(spark, folder)), N_BUCKETS)
    )
    return model.parameters().withColumnRenamed("n_documents", "n_articles").drop("idf")


def news_bayes_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and true class of each held-out title."""
    return _held_out_predictions(spark, folder).selectExpr(
        "line_id", "label", "prediction", "score", "label - prediction as difference"
    )


def news_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix. On the diagonal, the share columns are recall and precision."""
    counts = confusion_counts(_held_out_predictions(spark, folder))
    return counts.withColumnRenamed("n_rows", "n_articles").withColumns(
        {f"share_of_{name}": _share_within(name) for name in ("label", "prediction")}
    )


def news_report_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single classifier's test metrics by publisher, including the null group."""
    counts = confusion_counts(_held_out_predictions(spark, folder), ["publisher"])
    return multiclass_report(counts, ["publisher"])


def news_cross_validation(
    spark: SparkSession, folder: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Cross-validate the classifier, excluding each fold's test articles from its IDF and model.

    Terms are counted once per fold, and each model sums the counts from the other folds.
    """
    fold = assign_fold(F.col("article_key"), n_folds).alias("model")
    documents = materialize(
        _read_articles(spark, folder).select("label", fold, text_buckets("title"))
    )
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col("model")
    )
    train_counts = count_terms(documents, ["label", "model"]).withColumn(
        "model", F.explode(other_folds)
    )
    counts = merge_counts(
        train_counts.withColumn("is_train", F.lit(True)), ["model", *COUNT_KEYS]
    )
    predictions = predict_with(
        documents, _build_classifiers(counts, [N_BUCKETS] * n_folds)
    )

    report = multiclass_report(confusion_counts(predictions, ["model"]), ["model"])
    # The report has one row per fold, and every article is tested in exactly one fold.
    n_train = F.sum("n_test").over(Window.partitionBy()) - F.col("n_test")
    report = report.withColumn("n_train", n_train).filter("n_train > 0")
    return report.selectExpr(
        "model as fold", "n_train", "n_test", "n_correct", "accuracy"
    )


def news_sweep_hash_width(
    spark: SparkSession, folder: str, widths: Sequence[int] = HASH_WIDTHS
) -> DataFrame:
    """Report occupied buckets, buckets with collisions and accuracy for each hash width."""
    tokens = tokenize(F.col("title")).alias("tokens")
    articles = materialize(
        _read_articles(spark, folder).select("label", _is_train(), tokens)
    )
    schema = "model int, n_buckets int"
    width_grid = inline_rows(enumerate(widths), schema)

    vocabulary = articles.select(F.explode("tokens").alias("token")).distinct()
    bucket = hash_buckets(F.array("token"), F.col("n_buckets"))[0]
    occupancy = vocabulary.select("token", width_grid).groupBy("model", bucket).count()
    collisions = occupancy.groupBy("model").agg(
        F.count("*").alias("n_used"), F.count_if(F.col("count") > 1).alias("n_shared")
    )

    documents = articles.select("*", width_grid)
    documents = documents.withColumn(
        "buckets", hash_buckets(documents.tokens, documents.n_buckets)
    )
    models = _build_classifiers(count_terms(documents, ["model", *COUNT_KEYS]), widths)
    predictions = predict_with(documents.filter("not is_train").drop("tokens"), models)
    accuracy = multiclass_report(confusion_counts(predictions, ["model"]), ["model"])
    metrics = collisions.join(accuracy, "model", "full")
    report = fill_missing_settings(metrics, enumerate(widths), schema)
    return report.select(
        "n_buckets", "n_used", "n_shared", "n_test", "n_correct", "accuracy"
    )


def news_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Train 100-dimensional skip-gram vectors for words occurring at least five times in titles."""
    return _train_title_word_vectors(_read_articles(spark, folder))


def news_all_synonyms(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find the ten nearest neighbours of every word in the vocabulary.

    The result is written to ``<output>/synonyms`` and the vectors to ``<output>/word_vectors``.
    """
    output = output or new_output_path(spark, "news-synonyms")
    vectors = write_and_reload(
        news_word_vectors(spark, folder), f"{output}/word_vectors"
    )
    synonyms = exact_neighbours(vectors.withColumnRenamed("word", "id"), N_SYNONYMS)
    return write_and_reload(
        synonyms.toDF("word", "rank", "synonym", "similarity"), f"{output}/synonyms"
    )


def document_language_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each held-out document's language, using the same method as the title classifier."""
    df = read_table(spark, folder, "documents").filter(
        "text is not null and lang is not null"
    )
    is_train = in_training_split(df.doc_id).alias("is_train")
    documents = df.select(
        "doc_id", df.lang.alias("label"), is_train, text_buckets("text")
    )
    predictions = _predict_held_out(
        documents, NaiveBayes(TermStatistics.of(documents, N_BUCKETS))
    )
    return predictions.selectExpr(
        "doc_id", "label as lang", "prediction as predicted_lang"
    )


def _read_articles(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid(validate_news(read_table(spark, folder, "news_lines")))


def _is_train() -> Column:
    return in_training_split(F.col("article_key")).alias("is_train")


def _share_within(*partition_cols: str) -> Column:
    """Return each row's fraction of its group's ``n_articles``. Expects a few rows per class."""
    return F.col("n_articles") / F.sum("n_articles").over(
        Window.partitionBy(*partition_cols)
    )


def _select_with_story_and_publisher(
    articles: DataFrame, *columns: Column | str
) -> DataFrame:
    return articles.select(
        *columns, "story", F.nullif("publisher", F.lit("")).alias("publisher")
    )


def _train_title_word_vectors(articles: DataFrame) -> DataFrame:
    titles = articles.select("line_id", tokenize(articles.title))
    return train_word_vectors(titles.toDF("id", "tokens"))


def _build_classifiers(
    term_counts: DataFrame, widths: Sequence[int]
) -> list[NaiveBayes]:
    """Build one classifier for each ``model`` index in the term counts."""
    term_counts = materialize(term_counts)
    return [
        NaiveBayes(
            TermStatistics(
                term_counts.filter(term_counts.model == i).drop("model"), width
            )
        )
        for i, width in enumerate(widths)
    ]


def _predict_held_out(documents: DataFrame, model: NaiveBayes) -> DataFrame:
    return model.predict(documents.filter("not is_train")).filter(
        "prediction is not null"
    )


def _held_out_predictions(spark: SparkSession, folder: str) -> DataFrame:
    documents = to_documents(_read_articles(spark, folder))
    documents = documents.select("line_id", "publisher", "label", "is_train", "buckets")
    return _predict_held_out(
        documents, NaiveBayes(TermStatistics.of(documents, N_BUCKETS))
    )


def _sweep_smoothing(
    documents: DataFrame, statistics: TermStatistics, smoothings: Sequence[float]
) -> DataFrame:
    """Compute test metrics for each smoothing value.

    ``legacy_auc`` is kept for comparison with older reports. It is the ROC AUC with the true
    class index as the score and any prediction above 0.5 as the positive outcome, which says
    little about a multiclass model. Use ``accuracy`` instead.
    """
    schema = "model int, smoothing double"
    settings = list(enumerate(smoothings)) if statistics.n_classes else []
    test_df = documents.filter("not is_train").select(
        "label", "buckets", inline_rows(settings, schema)
    )
    predictions = predict_with(
        test_df, [NaiveBayes(statistics, alpha) for alpha in smoothings]
    )
    confusion = materialize(confusion_counts(predictions, ["model"]))

    positives = F.sum(F.when(confusion.prediction > 0.5, confusion.n_rows).otherwise(0))
    outcome_counts = confusion.groupBy("model", confusion.label.alias("score")).agg(
        positives.alias("positives"), (F.sum("n_rows") - positives).alias("negatives")
    )
    areas = curve_areas(outcome_counts, ["model"], bounded=True)
    legacy_auc = areas.select("model", areas.area_roc.alias("legacy_auc"))
    report = multiclass_report(confusion, ["model"]).join(legacy_auc, "model")
    return fill_missing_settings(report, settings, schema).drop("model")
