"""Predefined corpus queries over the stored tables, each a function of ``(spark, sf_dir)``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm import (
    bpe,
    language_id,
    language_model,
    licenses,
    packing,
    pii,
    quality,
    search,
    simhash,
    warc,
)
from outskirts.llm.tables import load_table, load_trusted_ids
from outskirts.plans.scratch import releases_scratch, scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0

VECTOR_SCALE = 256
QUERY_ID_STEP = 50
NEIGHBORS = 5


@releases_scratch
def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's repetition statistics and assess its quality against the trusted documents."""
    docs = load_table(spark, sf_dir, "documents")
    model = quality.fit_quality_model(docs, load_trusted_ids(spark, sf_dir))
    return quality.assess_quality(docs, model).select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept", "log_ratio"
    )


@releases_scratch
def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and index them, verifying their digests."""
    files = warc.write_archives(
        load_table(spark, sf_dir, "pages"), scratch_folder(spark, "archives")
    )
    return warc.index_pages(warc.read_archives(files))


ARCHIVED_PAGES_SQL = f"""
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last_id FROM pages),
    records AS (
        SELECT *, strlen(payload) >= {warc.MIN_REVISIT_BYTES} AND page_id < last_id AS is_revisit FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last_id, NULL) AS refers_to
    FROM records"""


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = load_table(spark, sf_dir, "documents")
    return bpe.encode_texts(
        docs, bpe.resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's PII entities by kind, and list entity and revealing-term spans as ``kind:start:end``."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: Iterable[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.sanitize(
        load_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        F.sha2(format_spans(pii.PATTERNS), 256).alias("base_sha256"),
        format_spans(pii.SPAN_KINDS).alias("spans"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    return packing_layout(load_table(spark, sf_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's tokens with a checksum."""
    pieces = packing.tokenize_pieces(
        docs, bpe.resolve_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect license notices, returning one row per document and license."""
    return licenses.scan_licenses(load_table(spark, sf_dir, "documents"))


@releases_scratch
def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under language models trained on an 80% split."""
    docs = load_table(spark, sf_dir, "documents")
    held_out = _is_in_fold(1, of=5).alias("held_out")
    model = language_model.fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scored_docs = language_model.score_documents(docs, model)
    return scored_docs.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on a 75% split."""
    docs = load_table(spark, sf_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    profiles = language_id.fit_language_profiles(docs.filter("NOT held_out"))
    return language_id.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth id, find the five other embeddings with the highest inner product after quantization."""
    vector = search.quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = load_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, NEIGHBORS
    )


NEAREST_EMBEDDINGS_SQL = f"""
    WITH vectors AS (
        SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, v.vec_id,
               coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % {QUERY_ID_STEP} = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= {NEIGHBORS}"""


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a document to this fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
