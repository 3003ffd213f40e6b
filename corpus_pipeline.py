"""Build a sharded training corpus from raw documents.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Each result is materialised to shared storage, so losing an executor recomputes at most part of one
stage. Stages compute their filters on narrow tables and apply them without shuffling the text; only
the final stage shuffles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from aislerank.execution import ScratchTable
from aislerank.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    recipe,
    sharding,
)
from aislerank.llm.frames import unwrap_struct, wrap_in_struct
from aislerank.llm.queries import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language, filling null `lang` values with the prediction.

    The tagger is trained on the labelled documents; if there are none, the input is returned
    unchanged. Texts that are null, empty or have no letters are dropped. Texts are never truncated,
    duplicate rows get the same result, and ties are broken by language name. Other columns pass
    through regardless of name, and empty input produces empty output.
    """
    tagger = language_id.fit_tagger(docs)
    if not tagger.languages:
        return docs
    tagged_df = language_id.tag_languages(
        wrap_in_struct(docs, text=col("text")), tagger
    )
    row_with_lang = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    confident_df = tagged_df.where(col("score") >= recipe.MIN_LANGUAGE_SCORE)
    return unwrap_struct(confident_df.withColumn("row", row_with_lang))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Null and empty texts form one cluster, and texts are never truncated. Duplicate rows are reduced
    to one, and a row with a null id is kept. Other columns pass through regardless of name, and
    empty input produces empty output.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Each row is scanned independently and in full, regardless of id, so duplicate rows get the same
    result. Null and empty texts are kept. Other columns pass through regardless of name, and empty
    input produces empty output.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark_df, recipe.LEAK_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents within the token budgets for their domain, language and source.

    A document that crosses a budget limit is kept in full if at least half of its tokens fit,
    regardless of length. A null language or source is treated as "unknown". Null and empty texts
    use no tokens and are kept if they are ordered before the budget runs out. Rows with duplicate
    or null ids each count against the budget. Other columns pass through regardless of name, and
    empty input produces empty output.
    """
    required_columns = {
        name: col(name) for name in ("doc_id", "text", "lang", "source")
    }
    mixed_df = mixing.mix_sources(
        wrap_in_struct(docs, **required_columns), recipe.STORED_MIXTURE
    )
    return unwrap_struct(mixed_df.where("2 * tokens_used >= n_tokens"))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and a `slot` within that shard.

    Assignment depends only on the id, so null, empty and long texts are all kept. Rows with
    duplicate or null ids share a shard and each get a slot. Existing `shard` and `slot` columns are
    overwritten, other columns pass through, and empty input produces empty output.
    """
    return sharding.assign_shards(docs, recipe.SHARD_COUNT)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each intermediate result is freed as soon as the next stage's output is materialised.
    """
    docs = read_table(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.free()
        docs = stage_output.frame
        previous_output = stage_output
    return docs
