"""Predefined queries: each applies one corpus operator to a whole table in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.llm import (
    alignment,
    boilerplate,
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
    webpages,
    whitening,
)
from kithstar.llm.columns import null_to_empty, utf8_size
from kithstar.llm.tables import read_corpus_table
from kithstar.sources.scratch import materialize

MIXING_TEMPERATURE = 2.0
BOILERPLATE_STANDARD_ERRORS = 2.0
QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20
NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
NUM_FOLDS = 5
DEDUP_SHINGLE_WORDS = 3
DEDUP_JACCARD_THRESHOLD = 0.85
WHITENED_COMPONENTS = 4
QUANTIZATION_STEPS = 256


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled mixture that weights each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, temperature=MIXING_TEMPERATURE)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text and remove the lines that recur across its host."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        webpages.extract_host("url").alias("host"),
        webpages.extract_visible_text("html").alias("text"),
    )
    # The text is read twice, to count and to remove lines; materialize it to parse the HTML once.
    texts = materialize(pages)
    return boilerplate.drop_boilerplate_lines(
        texts, standard_errors=BOILERPLATE_STANDARD_ERRORS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(
        vector_index.build_index(embeddings), queries, NUM_NEIGHBOURS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in training sequences of 512 to 8192 tokens."""
    return packing.pack_documents(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards balanced by byte size, with identical texts in the same shard.

    `law` names the balancing criterion. `grown_shard` is null because balancing by bytes does not
    guarantee where a document goes when a shard is added.
    """
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (utf8_size("text") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )
    return sharding.assign_shards(
        materialize(records), NUM_SHARDS, "size", "text_hash"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and spans, with one of five folds held out of training.

    Documents with a null id are always held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.zeroifnull(F.crc32(F.col("doc_id").cast("string"))) % NUM_FOLDS == 0
    model = language_model.train_language_model(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(texts, model).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares, with the position and text of every notice."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs).select(
        "doc_id", "licenses", "terms", "findings"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and apply thresholds calibrated per language on `labels`."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    doc_metrics = materialize(quality.add_quality_metrics(docs).drop("text"))
    holdout = quality.build_labelled_holdout(
        doc_metrics, read_corpus_table(spark, data_dir, "labels")
    )
    calibration_set, _ = quality.split_holdout(holdout)
    thresholds = quality.calibrate_thresholds(calibration_set, "good")
    return quality.apply_thresholds(doc_metrics, thresholds).drop(
        "lang", "n_lines", "text_hash"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates with MinHash, at a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash.near_duplicate_groups(
        docs, DEDUP_SHINGLE_WORDS, DEDUP_JACCARD_THRESHOLD
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whitened scores on the top four principal components, fitted on distinct embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return whitening.component_scores(
        embeddings, WHITENED_COMPONENTS, QUANTIZATION_STEPS
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token alignment between two tokenizers and how common its links are."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return alignment.alignment_report(alignment.align_tokens(docs))
