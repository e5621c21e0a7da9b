"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir). Each output is checkpointed to Parquet and read back as the
next stage's input, so losing an executor recomputes at most one stage. All stages but the last
preserve their input columns, including extra ones, and empty input produces empty output.
Texts are never truncated; duplicate rows are processed like any others until deduplication.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.llm import boilerplate, language, language_model, mixing, packing, simhash
from kithstar.llm.columns import pack_row
from kithstar.llm.queries import MIXING_TEMPERATURE
from kithstar.llm.runs import PipelineRun
from kithstar.llm.tables import read_corpus_table
from kithstar.session import build_session
from kithstar.sources.scratch import save
from kithstar.sources.tables import table_path

# A source is broader than a website, so boilerplate appears in a smaller fraction of its documents.
BOILERPLATE_RATIO = 0.02


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and filter out unknown languages.

    Null texts and texts without letters are always dropped. A null `lang` is filled with the
    predicted language.
    """
    model = language_model.train_language_model(docs)
    filtered_docs = language.filter_by_language_score(
        docs.select(pack_row(docs), "text"), model
    )
    row_with_lang = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return filtered_docs.select(row_with_lang.alias("row")).select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across a source's documents and recompute `n_chars`.

    Exact duplicates count once, so a heavily duplicated text reaches deduplication intact. Every
    document is kept, even if all its lines are removed. Null sources are treated as one source.
    """
    packed_rows = docs.select(pack_row(docs, "text"), "source", "text")
    cleaned_docs = boilerplate.drop_boilerplate_lines(
        packed_rows, "source", max_ratio=BOILERPLATE_RATIO, count_copies_once=True
    )
    updated_docs = cleaned_docs.select("row.*", "text").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return updated_docs.select(pack_row(docs)).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each group of exact or near duplicates.

    Repeated rows count as duplicates, as do all texts without words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source's share is proportional to the square root of its size.

    Upsampled copies keep the original document id. Null sources are treated as one source.
    """
    packed_rows = docs.select(pack_row(docs), "doc_id", "source", "text")
    return mixing.mix_sources(packed_rows, temperature=MIXING_TEMPERATURE).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to a training sequence; a null or empty text takes one position.

    Sequences are numbered in random order, and upsampled copies never share a sequence.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, releasing each checkpoint once the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir), replacing=checkpoint)
        docs = checkpoint.frame
    return docs


def write_training_data(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write each stage's output to `output_dir`, followed by the `sequences` table of token ids.

    Rerunning with the same directories resumes after the last completed step.
    """
    pipeline_run = PipelineRun(spark, table_path(data_dir, "documents"), output_dir)
    tables = [read_corpus_table(spark, data_dir, "documents")]
    for name, stage in STAGES:
        tables.append(
            pipeline_run.step(name, partial(stage, spark, tables[-1], data_dir))
        )
    mixed_docs, placements = tables[-2:]
    return pipeline_run.step(
        "sequences", partial(packing.fill_sequences, placements, mixed_docs)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="where each step's table and receipt are kept"
    )
    options = parser.parse_args()
    write_training_data(build_session(), options.data_dir, options.output_dir)
