"""Jobs that run the corpus operators on Parquet tables. The output directory must not exist."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kithstar.llm import (
    alignment,
    boilerplate,
    chat,
    language,
    language_model,
    licenses,
    minhash,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    vector_index,
    whitening,
)
from kithstar.llm.columns import null_to_empty, pack_row, utf8_size
from kithstar.sources.scratch import materialize
from kithstar.sources.tables import write_table


def format_chats(
    spark: SparkSession, turns: str, output: str, role_tags: bool = False
) -> None:
    """Write conversations as training texts with loss spans."""
    template = chat.ROLE_TAGS_TEMPLATE if role_tags else chat.INSTRUCT_TEMPLATE
    chat.format_conversations(spark.read.parquet(turns), template).write.parquet(output)


def mix(
    spark: SparkSession,
    docs: str,
    output: str,
    weights: dict | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> None:
    """Write a shuffled mixture of sources, sampled by `weights` if given, else by `temperature`."""
    mixture = mixing.mix_sources(
        spark.read.parquet(docs), weights, temperature, epochs, seed
    )
    mixture.write.parquet(output)


def drop_boilerplate(
    spark: SparkSession,
    pages: str,
    output: str,
    site: str = "host",
    max_ratio: float = boilerplate.MAX_RATIO,
    count_copies_once: bool = False,
) -> None:
    """Remove lines that recur across a site and write the cleaned pages."""
    boilerplate.drop_boilerplate_lines(
        spark.read.parquet(pages),
        site,
        max_ratio=max_ratio,
        count_copies_once=count_copies_once,
    ).write.parquet(output)


def index_vectors(spark: SparkSession, vectors: str, output: str) -> None:
    """Build a nearest-neighbour index for later searches."""
    vector_index.write_index(
        vector_index.build_index(spark.read.parquet(vectors)), output
    )


def search(
    spark: SparkSession,
    index: str,
    queries: str,
    output: str,
    k: int = 20,
    recall: float = neighbours.RECALL,
) -> None:
    """Write each query's nearest neighbours in a saved index, excluding self-matches."""
    loaded_index = vector_index.read_index(spark, index)
    queries_df = spark.read.parquet(queries)
    neighbours.nearest_neighbours(
        loaded_index, queries_df, k, recall=recall
    ).write.parquet(output)


def fit_whitening(
    spark: SparkSession, vectors: str, output: str, components: int = 0
) -> None:
    """Fit and save a whitening model with the top principal components (0 keeps all of them)."""
    model = whitening.fit_whitening(spark.read.parquet(vectors), components or None)
    whitening.write_whitening(spark, model, output)


def whiten(
    spark: SparkSession,
    model: str,
    vectors: str,
    output: str,
    ridge: float = 0.0,
    keep_axes: bool = False,
) -> None:
    """Apply a saved whitening model and write the embeddings with their whitened vectors."""
    loaded_model = whitening.read_whitening(spark, model)
    vectors_df = spark.read.parquet(vectors)
    whitening.whiten(
        vectors_df, loaded_model, ridge=ridge, keep_axes=keep_axes
    ).write.parquet(output)


def align_tokens(
    spark: SparkSession,
    docs: str,
    output: str,
    vocabulary_a: str | None = None,
    vocabulary_b: str | None = None,
) -> None:
    """Align two tokenizations and write the aligned `documents` and `links` between token ids."""
    aligned = alignment.align_tokens(
        spark.read.parquet(docs), vocabulary_a, vocabulary_b
    )
    summaries = alignment.summarise_alignments(
        write_table(aligned, f"{output}/documents")
    )
    alignment.link_counts(summaries).write.parquet(f"{output}/links")


def pack(
    spark: SparkSession, docs: str, output: str, vocabulary: str | None = None
) -> None:
    """Write the token ids of the documents, packed into training sequences."""
    docs_df = spark.read.parquet(docs)
    placements = packing.pack_documents(docs_df, vocabulary=vocabulary)
    packing.fill_sequences(placements, docs_df, vocabulary).write.parquet(output)


def shard(spark: SparkSession, docs: str, output: str, shards: int = 24) -> None:
    """Write the documents to shards balanced by byte size, co-locating identical texts."""
    docs_df = spark.read.parquet(docs)
    with_sizes = docs_df.select(
        pack_row(docs_df, "shard", "slot"),
        "doc_id",
        utf8_size("text").alias("size"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )
    sharded = sharding.assign_shards(with_sizes, shards, "size", "text_hash")
    sharding.write_shards(sharded.select("row.*", "shard", "slot"), output)


def learn_languages(spark: SparkSession, docs: str, output: str) -> None:
    """Train a language identification model on the labelled documents and save it."""
    model = language_model.train_language_model(spark.read.parquet(docs))
    language_model.write_model(spark, model, output)


def identify_languages(spark: SparkSession, model: str, docs: str, output: str) -> None:
    """Write the documents with the language and spans predicted by a saved model."""
    loaded_model = language_model.read_model(spark, model)
    language.identify_languages(spark.read.parquet(docs), loaded_model).write.parquet(
        output
    )


def split_languages(spark: SparkSession, model: str, docs: str, output: str) -> None:
    """Split the documents at language boundaries and write the segments partitioned by language."""
    loaded_model = language_model.read_model(spark, model)
    segments = language.split_by_language(spark.read.parquet(docs), loaded_model)
    segments.write.parquet(output, partitionBy="lang_pred")


def scan_licenses(
    spark: SparkSession, docs: str, output: str, scope: str = "sentence"
) -> None:
    """Write the documents with the licenses that match a whole sentence, paragraph or text."""
    licenses.scan_licenses(spark.read.parquet(docs), scope=scope).write.parquet(output)


def deduplicate(
    spark: SparkSession, docs: str, output: str, radius: int = simhash.RADIUS
) -> None:
    """Drop exact and near duplicates using SimHash, writing one document per group."""
    simhash.drop_near_duplicates(spark.read.parquet(docs), radius=radius).write.parquet(
        output
    )


def group_similar(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = minhash.SHINGLE_WORDS,
    similarity: float = minhash.SIMILARITY_THRESHOLD,
) -> None:
    """Write each document's MinHash near-duplicate group and whether it is the one to keep."""
    groups = minhash.near_duplicate_groups(
        spark.read.parquet(docs), shingle_words, similarity
    )
    groups.write.parquet(output)


def drop_similar(
    spark: SparkSession,
    docs: str,
    output: str,
    earlier: str | None = None,
    shingle_words: int = minhash.SHINGLE_WORDS,
    similarity: float = minhash.SIMILARITY_THRESHOLD,
) -> None:
    """Write one document per MinHash near-duplicate group, skipping groups already in `earlier`."""
    docs_df = spark.read.parquet(docs)
    earlier_df = spark.read.parquet(earlier) if earlier else None
    deduped = minhash.drop_near_duplicates(
        docs_df, shingle_words, similarity, earlier=earlier_df
    )
    deduped.write.parquet(output)


def judge_quality(
    spark: SparkSession, docs: str, labels: str, output: str, max_risk: float = 0.05
) -> None:
    """Write calibrated quality `cutoffs`, their test-set `evaluation`, and flagged `documents`."""
    with_metrics = materialize(quality.add_quality_metrics(spark.read.parquet(docs)))
    holdout = quality.build_labelled_holdout(with_metrics, spark.read.parquet(labels))
    calibration_df, test_df = quality.split_holdout(holdout)
    thresholds = quality.calibrate_thresholds(calibration_df, "good", max_risk=max_risk)
    cutoffs = write_table(thresholds, f"{output}/cutoffs")
    quality.evaluate_thresholds(test_df, cutoffs, "good").write.parquet(
        f"{output}/evaluation"
    )
    flagged = quality.apply_thresholds(with_metrics, cutoffs)
    flagged.write.partitionBy("kept").parquet(f"{output}/documents")


JOBS = (
    format_chats,
    mix,
    drop_boilerplate,
    index_vectors,
    search,
    fit_whitening,
    whiten,
    align_tokens,
    pack,
    shard,
    learn_languages,
    identify_languages,
    split_languages,
    scan_licenses,
    deduplicate,
    group_similar,
    drop_similar,
    judge_quality,
)
