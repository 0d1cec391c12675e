"""Queries that run each operator with production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    crc32,
    inline,
    lit,
    regexp_extract,
    size,
    substring,
)

from caudal.llm.boilerplate import remove_boilerplate, html_to_text
from caudal.llm.chat import render_per_participant
from caudal.llm.corpus import read_corpus
from caudal.llm.encoders import load_encoder
from caudal.llm.fingerprints import fingerprint_documents
from caudal.llm.language_model import fit_language_model, score_documents
from caudal.llm.mixing import MixConfig, plan_mix
from caudal.llm.negatives import MiningConfig, mine_hard_negatives
from caudal.llm.packing import ID_BYTES, pack_documents
from caudal.llm.quality import evaluate_quality
from caudal.llm.recall import compute_edge_recall
from caudal.llm.semantic_duplicates import IndexSettings, cluster_embeddings
from caudal.llm.similarity import cluster_near_duplicates
from caudal.llm.spelling import SpellingRules, cluster_spelling_variants, extract_words
from caudal.llm.token_counts import count_tokens
from caudal.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host,
    classify_urls,
    extract_path,
)
from caudal.operators.combine import lookup
from caudal.sources.storage import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
ANCHOR_INTERVAL = 100
TRAINING_MIX = MixConfig(weights=(1, 2, 3), max_repeats=3)

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the rules for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "outlying"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    sequences = pack_documents(
        read_corpus(spark, data_dir), load_encoder(spark, tokenizer)
    )
    piece_token_ids = substring(
        "token_ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 over four-word shingles."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=4, threshold=0.85
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's Merkle tree, to be stored and compared against a later crawl."""
    return fingerprint_documents(read_corpus(spark, data_dir))


def boilerplate_free_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each crawled page and remove boilerplate lines repeated across its host."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", extract_host("url").alias("host"), html_to_text("html").alias("text")
    )
    return remove_boilerplate(materialize(texts), col("host"))


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated across each document's site, using ``source`` as the site."""
    cleaned = remove_boilerplate(read_corpus(spark, data_dir), col("source"))
    return cleaned.select("doc_id", "source", "text", "n_removed_lines")


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed a 512-token context window."""
    counts = count_tokens(read_corpus(spark, data_dir), load_encoder(spark, tokenizer))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Labels are joined on the document id at the end of the URL path. A page is ``bad`` if labelled toxic or low quality.
    """
    doc_id = regexp_extract(extract_path("url"), r"/(\d+)(\.\w+)?/?$", 1).try_cast(
        "long"
    )
    pages = read_corpus(spark, data_dir, "pages").withColumn("doc_id", doc_id)
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1))
    labels = (
        read_corpus(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("bad"))
    )
    return classify_urls(lookup(pages, labels, ["doc_id"]), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times each document appears in the training mix."""
    return plan_mix(read_corpus(spark, data_dir), TRAINING_MIX)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on an 80% split, and flag the held-out 20%."""
    docs = read_corpus(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = fit_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.totals.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    samples = render_per_participant(read_corpus(spark, data_dir, "conversations"))
    return samples.withColumn("n_messages", size("messages").cast("long")).drop(
        "messages"
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, *, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Map each word that meets ``rules.min_length`` to its canonical, much more frequent spelling."""
    return cluster_spelling_variants(
        extract_words(read_corpus(spark, data_dir), rules.min_length), rules
    )


def hard_negatives(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor_every: int = ANCHOR_INTERVAL,
    mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings for anchors whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        read_corpus(spark, data_dir, "embeddings"),
        col("vec_id") % anchor_every == 0,
        mining,
    )


def semantic_duplicate_classes(
    spark: SparkSession, data_dir: str, *, index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Cluster the embeddings within each label, connecting pairs with a cosine similarity of at least 0.93."""
    return cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"), settings=index
    )


def semantic_duplicate_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    audit_every: int = ANCHOR_INTERVAL,
    index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Measure the index's edge recall per label, on vectors whose id is a multiple of ``audit_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return compute_edge_recall(
        embeddings,
        cluster_embeddings(embeddings, settings=index),
        col("vec_id") % audit_every == 0,
    )
