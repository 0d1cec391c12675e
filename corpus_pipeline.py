"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Each result is written
to shared storage as Parquet and read back, so losing an executor recomputes at most part of one stage. All stages but
the last return the document columns. Per-document decisions are joined back to the text to avoid moving the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from caudal.cli import main
from caudal.llm.boilerplate import remove_boilerplate
from caudal.llm.corpus import read_corpus
from caudal.llm.encoders import load_encoder
from caudal.llm.expressions import WORD_PATTERN
from caudal.llm.mixing import mix_sources
from caudal.llm.packing import pack_documents
from caudal.llm.quality import QualityRules, filter_quality
from caudal.llm.queries import TOKENIZER_FILE, TRAINING_MIX
from caudal.llm.similarity import drop_near_duplicates
from caudal.sources.storage import passing_scratch, replace_table, new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source, including null and empty documents.

    A null language or source forms its own group, thresholds are inclusive, and duplicate rows are evaluated
    individually. Text is never truncated, extra columns are dropped, and empty input returns an empty DataFrame.
    """
    return filter_quality(docs.select(DOCUMENT_COLUMNS))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. Reposted articles are left to the next stage.

    Documents that are null, have no words, or fall below the minimum word count after line removal are dropped. A null
    source forms its own group. Duplicate rows count once toward line frequencies and are all retained. Text is never
    truncated, extra columns are dropped, and empty input returns an empty DataFrame.
    """
    cleaned_df = remove_boilerplate(
        docs.select(DOCUMENT_COLUMNS), col("source"), spare_copies=True
    )
    text = col("text")
    min_words_pattern = rf"\A(?:\s*+{WORD_PATTERN}+){{{QualityRules.min_words}}}"
    has_enough_words = when(
        col("n_removed_lines") > 0, text.rlike(min_words_pattern)
    ).otherwise(text.rlike(WORD_PATTERN))
    with_length_df = cleaned_df.withColumn("n_chars", length(text).cast("long"))
    # A plain filter would be pushed down below the line removal, re-evaluating it for every predicate.
    return with_length_df.select(
        inline(when(has_enough_words, array(struct(*DOCUMENT_COLUMNS))))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using five-word shingles and a similarity of at least 0.8.

    Only one row is kept per id. Rows with a null id or no words are never treated as duplicates. Text is never
    truncated, extra columns are dropped, and empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, matches its target weight.

    Upsampled copies keep their id. Null and empty texts have size 0, and duplicate rows are sampled individually. Text
    is never truncated, extra columns are dropped, and empty input returns an empty DataFrame.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS), TRAINING_MIX)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicate, null and empty ones, and pack the token ids into sequences of 1,024.

    A long text is encoded in full within a single task and spans as many sequences as needed. Columns other than the
    id and the text are dropped, and empty input produces no sequences.
    """
    return pack_documents(docs, load_encoder(spark, TOKENIZER_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequences (empty if there is no input)."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with passing_scratch(spark):
            docs = replace_table(stage(spark, docs, sf_dir), output_path)
    return docs


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, deduplicate, mix and pack the documents in a data directory."""
    return run(spark, data_dir)


if __name__ == "__main__":
    main(jobs=[training_sequences])
