"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    crc32,
    explode,
    format_string,
    inline,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    size,
    struct,
)

from aislerank.execution import checkpoint_columnar, new_scratch_path
from aislerank.llm import (
    chat,
    decontamination,
    hard_negatives,
    language_id,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    packing,
    prefix_trie,
    quality,
    recipe,
    segmentation,
    sharding,
    url_filter,
)
from aislerank.llm.batches import iter_sorted_groups

# Per-document storage overhead in a shard, in bytes.
_RECORD_OVERHEAD = 8

# Documents are hashed into five folds by ID. Each model holds out a different fold.
_NUM_FOLDS = 5
_TAGGER_FOLD = 0
_LANGUAGE_MODEL_FOLD = 1

_HTML_TAG_PATTERN = "<[^<>]*>"
_DIGESTS_PER_BATCH = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % _NUM_FOLDS).eqNullSafe(fold)


def build_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard if one more is added."""
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(content).cast("bigint") + _RECORD_OVERHEAD).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key("doc_id", recipe.SHARD_COUNT + 1)
    return sharding.assign_shards(manifest, recipe.SHARD_COUNT).withColumn(
        "grown_shard", new_shard
    )


def find_license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common license notices in each document."""
    return licenses.scan_licenses(
        read_table(spark, data_dir), licenses.load_default_templates(spark)
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a tagger trained on all but the held-out fold."""
    documents = read_table(spark, data_dir)
    is_held_out = _in_fold(_TAGGER_FOLD)
    tagger = language_id.fit_tagger(documents.where(~is_held_out))
    tagged = language_id.tag_languages(documents.select("doc_id", "text"), tagger)
    return tagged.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, write them to shared storage and read them back."""
    vocabulary = packing.Vocabulary.load(recipe.VOCABULARY_FILE)
    sequences = packing.pack_documents(read_table(spark, data_dir), vocabulary)
    return packing.write_packed(sequences, new_scratch_path(spark, "sequences"))


def build_training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document occurrence in the mixture with its leaf group, epoch and token counts."""
    documents = read_table(spark, data_dir)
    n_words = mixing.count_words().alias("n_words")
    sizes = checkpoint_columnar(documents.select("doc_id", "lang", "source", n_words))
    return mixing.mix_sources(sizes, recipe.MIXTURE, col("n_words")).select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens", "tokens_used"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicates.find_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute counts and digests from each transcript."""
    return chat.digest_transcripts(chat.format_conversations(turns))


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails on those alone, and the `kept` flag."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * n_words
    base_failed = ((n_words < quality.MIN_WORDS) | is_repetitive).alias("base_failed")
    texts = read_table(spark, data_dir).select("doc_id", "text")
    evaluated = quality.apply_cascade(texts, report=count_columns)
    return evaluated.select("doc_id", *count_columns, base_failed, "kept")


def flag_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and most similar item."""
    documents = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    closest = min_by("item_id", struct(-col("similarity"), "item_id"))
    contaminated = (
        decontamination.find_leaks(documents, benchmark, recipe.LEAK_SETTINGS)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n"),
            F.max("similarity").alias("best"),
            closest.alias("closest"),
        )
    )
    return (
        documents.select("doc_id")
        .join(contaminated, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "coalesce(best, 0) AS similarity",
            "closest AS item_id",
        )
    )


def compute_document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on all but the held-out fold."""
    documents = read_table(spark, data_dir)
    is_held_out = _in_fold(_LANGUAGE_MODEL_FOLD)
    model = language_model.fit_language_model(documents.where(~is_held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def find_shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes, each with a digest of the conversation IDs that end there."""
    trie = prefix_trie.build_prefix_trie(turns, conversations)
    return trie.nodes.join(
        _compute_id_digests(trie.ends), "node_id", "left"
    ).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "coalesce(digest, sha2('', 256)) AS ends_sha256",
    )


def _compute_id_digests(terminal_nodes: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the ascending, comma-separated conversation IDs for each `node_id`.

    Partial digests cannot be merged, so IDs are streamed through the hash rather than collected.
    """

    def hash_group(group: Iterator[pa.RecordBatch]) -> dict:
        hasher, separator = hashlib.sha256(), ""
        for batch in group:
            hasher.update(
                (separator + ",".join(map(str, batch["conv_id"].to_pylist()))).encode()
            )
            separator = ","
        return {"node_id": batch["node_id"][0].as_py(), "digest": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            map(hash_group, iter_sorted_groups(batches, "node_id")), _DIGESTS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(rows))

    non_null_ids = terminal_nodes.where("conv_id IS NOT NULL").repartition("node_id")
    sorted_ids = non_null_ids.sortWithinPartitions("node_id", "conv_id")
    return sorted_ids.mapInArrow(hash_partition, "node_id binary, digest string")


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives for each row whose ID is divisible by the anchor stride."""
    is_anchor = col("vec_id") % recipe.ANCHOR_STRIDE == 0
    return hard_negatives.mine_hard_negatives(embeddings, is_anchor)


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and matching rule, and whether the page is allowed.

    The lexicon is built from the page text and the blocked keywords. The classifier is trained on
    all URLs, using labels derived from those keywords.
    """
    pages = read_table(spark, data_dir, "pages")
    one_row = spark.range(1, numPartitions=1)
    texts = pages.select(regexp_replace("html", _HTML_TAG_PATTERN, " ").alias("text"))
    keywords = one_row.select(explode(lit(recipe.BLOCKED_KEYWORDS)).alias("text"))
    lexicon = segmentation.build_lexicon(texts.union(keywords))
    labelled = url_filter.label_by_keywords(pages, lexicon, recipe.BLOCKED_KEYWORDS)
    classifier = url_filter.fit_url_classifier(labelled, lexicon)
    rule_array = array([struct(*map(lit, rule)) for rule in recipe.URL_RULES])
    rules = one_row.select(inline(rule_array)).toDF("host", "path", "verdict")
    return url_filter.classify_urls(
        pages.select("page_id", "url"), rules, classifier
    ).drop("url")
