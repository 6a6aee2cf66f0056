"""The operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.decontaminate import find_benchmark
from itemflow.llm.jaccard import near_duplicates
from itemflow.llm.language import fit_language, predict_language
from itemflow.llm.language_model import fit_language_model, score_texts
from itemflow.llm.neighbours import nearest
from itemflow.llm.packing import pack_documents
from itemflow.llm.pii import BASE_KINDS, find_personal_data
from itemflow.llm.quality import COUNTS, fit_quality, judge_quality
from itemflow.llm.storage import read_corpus
from itemflow.llm.substrings import drop_repeated_bytes
from itemflow.llm.tokenize import read_tokenizer
from itemflow.llm.urls import fit_urls, judge_urls, match_rule, url_host, url_path
from itemflow.llm.vectors import is_finite
from itemflow.llm.warc import assemble_captures, read_records, write_captures
from itemflow.llm.whitening import fit_whitening, whiten, whole_steps
from itemflow.session import new_run_dir


def fold(parts: int) -> Column:
    """A fixed part, from 0 up, of each document by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind it."""
    documents = read_corpus(spark, data_dir)
    trees = fit_quality(documents, read_corpus(spark, data_dir, "labels"))
    judged = judge_quality(documents.select("doc_id", "text"), trees)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "score")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the four fifths of them that are not held out."""
    documents = read_corpus(spark, data_dir)
    model = fit_language(documents.where(fold(5) != 0).select("doc_id", "text", "lang"))
    judged = predict_language(documents.select("doc_id", "text"), model)
    return judged.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used by their URL; the model learns from the URLs that a rule decides."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    ruled = match_rule(url_host(F.col("url")), url_path(F.col("url")))
    model = fit_urls(pages.select("url", ruled["verdict"].alias("verdict")))
    return judge_urls(pages, model).select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    found = find_personal_data(read_corpus(spark, data_dir).select("doc_id", "text"))
    base = F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans")
    )


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and report how each page was stored."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    folder = new_run_dir(spark, "web_archives")
    write_captures(pages, folder)
    captures = assemble_captures(read_records(spark, folder, payloads=False))
    fields = F.col("metadata.fields")

    def page(name: str) -> Column:
        return F.try_element_at(fields, F.lit(name)).try_cast(dict(pages.dtypes)["page_id"])

    return captures.select(
        page("page-id").alias("page_id"),
        F.coalesce("response.payload_bytes", F.try_element_at(fields, F.lit("payload-length")).try_cast("long")).alias(
            "payload_bytes"
        ),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        page("refers-to-page").alias("refers_to"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, whole or edited."""
    found = find_benchmark(read_corpus(spark, data_dir).select("doc_id", "text"), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("overlaps"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is to a language model learnt from six sevenths of them."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    model, rare = fit_language_model(documents.where(fold(7) != 2))
    scored = score_texts(documents, model, rare)
    return scored.select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document goes in training sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, data_dir).select("doc_id", "text"), read_tokenizer(tokenizer))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(read_corpus(spark, data_dir).select("doc_id", "text"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of 200 bytes or more that also stands elsewhere."""
    cut = drop_repeated_bytes(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, with how well they fit."""
    embeddings = read_corpus(spark, data_dir, "embeddings").where(is_finite("embedding"))
    points = embeddings.select("vec_id", whole_steps("embedding").alias("x"))
    model = fit_whitening(points)
    variances = model.variances.tolist() if model else []
    shares = [v / model.total_variance if model.total_variance else None for v in variances]
    component = F.posexplode("whitened").alias("component", "whitened")
    return whiten(points, model).select("vec_id", "deviation", component).select(
        "vec_id",
        (F.col("component") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("component")).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
