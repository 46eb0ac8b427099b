"""Jobs that run the corpus operators on a directory of Parquet tables.

The directory holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    sha2,
    size,
    transform,
)

from fundlake.llm import (
    language,
    licenses,
    neighbours,
    pii,
    simhash,
    toxicity,
    url_filter,
)
from fundlake.llm.batches import make_text_udf
from fundlake.llm.bpe import BytePairTokenizer, decode_ids, encode_texts
from fundlake.llm.jaccard_join import jaccard_join
from fundlake.llm.packing import pack_documents
from fundlake.llm.pii_spans import STRICT_KINDS
from fundlake.llm.tokens import (
    ID_TYPE,
    WordTokenizer,
    unpack_ids,
    resolve_tokenizer_file,
)
from fundlake.llm.url_filter import ALLOW, BLOCK, Rule
from fundlake.session import written

END_OF_DOCUMENT = 1
QUERY_EVERY = 100

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the quarter of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens and checksum each piece's ids."""
    tokenizer = WordTokenizer(
        resolve_tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    )
    pieces = pack_documents(documents, tokenizer, END_OF_DOCUMENT)
    return pieces.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "ids"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the strict matches."""
    findings_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    strict_spans = F.filter("personal_data", lambda span: span["certain"])

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return findings_df.select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def _id_digests(ids: pa.Array) -> pa.Array:
    id_strings = unpack_ids(ids).to_lists().cast(pa.list_(pa.string()))
    joined = pc.binary_join(id_strings, ",").cast(pa.binary()).to_pylist()
    return pa.array([sha256(line).hexdigest() for line in joined], pa.string())


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    tokenizer = BytePairTokenizer(
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    encoded_df = encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_ids(encoded_df, tokenizer).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        make_text_udf(spark, _id_digests, "string", cheap=True)("ids").alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train_language_model(documents.where(~is_held_out()))
    return language.identify_languages(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
        "rejected",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the number of others within Hamming distance 3."""
    documents = simhash.with_fingerprints(read_table(spark, data_dir, "documents"))
    return simhash.with_neighbour_count(
        written(documents.select("doc_id", "fingerprint"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's path templates."""
    pages = read_table(spark, data_dir, "pages")
    seed_label = url_filter.seed_label(col("url"), col("html"), URL_RULES)
    classified_df = url_filter.classify_urls(
        pages, url_filter.learn_templates(pages, seed_label), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of those with an id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_EVERY == 0)
    neighbours_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors), queries
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, the supporting evidence, and all families detected."""
    documents = read_table(spark, data_dir, "documents")
    first_notice = get("license_notices", 0)
    return licenses.scan_licenses(
        documents, licenses.train_license_model(documents)
    ).select(
        "doc_id",
        "license",
        *(
            first_notice[name].alias(name)
            for name in ("paragraph", "probability", "template_share")
        ),
        array_join(array_distinct("license_notices.family"), ",").alias("families"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


JOBS = (
    packed_documents,
    similar_documents,
    personal_data,
    token_round_trip,
    document_languages,
    document_fingerprints,
    url_verdicts,
    nearest_vectors,
    document_licenses,
    document_toxicity,
)
