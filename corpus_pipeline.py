"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output.

Filter stages return retained rows unchanged, including extra columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm import language_id, pii, quality, simhash
from outskirts.llm.queries import packing_layout
from outskirts.llm.tables import load_table, load_trusted_ids
from outskirts.plans.joins import unique_column_name
from outskirts.plans.scratch import releases_scratch, scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no best match among the language profiles.

    Profiles are fitted on the ``lang`` labels, but a null ``lang`` does not cause a row to be dropped. If no row is
    labelled, no profiles can be fitted and every document containing a letter is kept.
    """
    return language_id.filter_identified(docs, language_id.fit_language_profiles(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or dissimilar to the trusted documents in ``docs``."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, load_trusted_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest ID in each group.

    Exact duplicate rows are grouped together, as are documents with no words.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitize documents containing PII or terms that disclose it, and update their ``n_chars``."""
    spans_col = unique_column_name(docs, "spans")
    sanitized_col = unique_column_name(docs, "sanitized_text")
    n_chars = F.when(F.size(spans_col) > 0, F.length(sanitized_col)).otherwise(
        F.col("n_chars")
    )
    sanitized = pii.sanitize(docs, spans_column=spans_col, text_column=sanitized_col)
    return sanitized.withColumns(
        {"text": F.col(sanitized_col), "n_chars": n_chars}
    ).drop(spans_col, sanitized_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence. Null text contributes only its end token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", remove_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the packing layout.

    Each stage writes Parquet to a new directory named after it under ``output``; ``pii`` contains the final text.
    Without ``output``, results go to the shared scratch directory and each is deleted once the next is written.
    """
    return _materialize_stages(spark, sf_dir, len(STAGES), output)


@releases_scratch
def _materialize_stages(
    spark: SparkSession, sf_dir: str, n_stages: int, output: str | None
) -> DataFrame:
    """Materialize the first ``n_stages`` and return the result, releasing the previous stage's scratch table."""
    if not n_stages:
        return load_table(spark, sf_dir, "documents")
    docs = _materialize_stages(spark, sf_dir, n_stages - 1, output)
    name, stage = STAGES[n_stages - 1]
    stage_dir = f"{output}/{name}" if output else scratch_folder(spark, name)
    with scratch_scope(spark):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(stage_dir)
    return spark.read.schema(result.schema).parquet(stage_dir)
