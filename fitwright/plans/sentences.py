"""Word segmentation, named entity tagging and feature extraction for unspaced text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.text import hash_buckets
from fitwright.operators.segmentation import Dictionary, segment
from fitwright.operators.tfidf import N_BUCKETS, count_terms, compute_idf, tfidf
from fitwright.sources.tables import read_table, scan_table
from fitwright.storage import materialize

N_PATHS = 3
NO_ENTITY_TAG = "none"


def segment_and_tag(
    sentences: DataFrame,
    lexicon: DataFrame,
    gazetteer: DataFrame,
    n_paths: int = N_PATHS,
    places: bool = True,
    organizations: bool = True,
) -> DataFrame:
    """Return each sentence's lowest-cost segmentations, with gazetteer entities as single tokens.

    ``tags`` holds the entity type of each token, or ``none`` for non-entities. The ``places`` and
    ``organizations`` flags control whether those entity types are tagged.
    """
    kind_flags = {"place": places, "organization": organizations}
    kind_filter = ~F.col("kind").isin(
        [kind for kind, enabled in kind_flags.items() if not enabled]
    )
    paths = segment(
        sentences, Dictionary.build(lexicon, gazetteer.filter(kind_filter)), n_paths
    )
    tags = F.transform(
        "kinds", lambda kind: F.coalesce(kind, F.lit(NO_ENTITY_TAG))
    ).alias("tags")
    return paths.select("sentence_id", "rank", "words", tags, "cost_micros")


def sentence_segmentation_job(
    spark: SparkSession,
    folder: str,
    n_paths: int = N_PATHS,
    places: bool = True,
    organizations: bool = True,
) -> DataFrame:
    """Read unspaced sentences and return their best segmentations with tagged entities."""
    return segment_and_tag(*_read_inputs(spark, folder), n_paths, places, organizations)


def segment_shortest_path(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each sentence along the lowest-cost path through its lexicon matches."""
    return segment_n_shortest(spark, folder, n_paths=1).drop("rank")


def segment_n_shortest(
    spark: SparkSession, folder: str, n_paths: int = N_PATHS
) -> DataFrame:
    """Return each sentence's N-best segmentations, ranked by cost, to handle ambiguous text."""
    sentences, lexicon, _ = _read_inputs(spark, folder)
    paths = segment(sentences, Dictionary.build(lexicon), n_paths)
    return paths.select("sentence_id", "rank", "words", "cost_micros")


def tag_places_and_orgs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every gazetteer match on word boundaries, with its offset and entity type."""
    sentences, lexicon, gazetteer = _read_inputs(spark, folder)
    paths = segment(sentences, Dictionary.build(lexicon, gazetteer))
    words = paths.select(
        "sentence_id", F.inline(F.arrays_zip("starts", "words", "kinds"))
    )
    return words.toDF("sentence_id", "start", "name", "kind").filter("kind is not null")


def segment_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count word frequencies, for refreshing the lexicon and finding unknown characters."""
    paths = segment_shortest_path(spark, folder).select(
        F.sort_array("words").alias("words")
    )
    tokens = paths.select(
        "words", F.posexplode_outer("words").alias("position", "word")
    )
    is_duplicate = tokens.word.eqNullSafe(F.get("words", tokens.position - 1))
    counts = tokens.groupBy("word").agg(
        F.count("*").alias("n_occurrences"),
        F.count_if(~is_duplicate).alias("n_sentences"),
    )
    lexicon = scan_table(spark, folder, "lexicon").selectExpr(
        "word", "freq > 0 as in_lexicon"
    )
    return counts.join(lexicon, "word", "left").fillna(False, ["in_lexicon"])


def segment_tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a sparse hashed TF-IDF vector from each sentence's segmented words."""
    buckets = hash_buckets(F.col("words"), N_BUCKETS).alias("buckets")
    documents = materialize(
        segment_shortest_path(spark, folder).select("sentence_id", buckets)
    )
    idf = compute_idf(materialize(count_terms(documents)), N_BUCKETS)
    return tfidf(documents, idf, N_BUCKETS).select(
        "sentence_id", "bucket", "tf", "weight"
    )


def _read_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    sentences = read_table(spark, folder, "unspaced_sentences")
    return (
        sentences,
        scan_table(spark, folder, "lexicon"),
        scan_table(spark, folder, "gazetteer"),
    )
