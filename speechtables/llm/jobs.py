"""Jobs that apply each text operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.llm import (
    decontamination,
    impact_search,
    language_id,
    main_text,
    quality,
    repeated_passages,
    simhash,
    tokenization,
    toxicity,
    url_filter,
)
from speechtables.llm.corpus import in_fold, read_corpus_table
from speechtables.llm.url_filter import ALLOW, BLOCK, Rule

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def label_is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training for evaluation."""
    return in_fold(0, 5)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~label_is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from the labels of its nearest labelled neighbours."""
    docs = _texts(spark, data_dir)
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    return _select_predictions(quality.score_quality(docs, model), MIN_QUALITY)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.extract_main_text(pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    held_out = in_fold(2, 4)
    model = language_id.fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language_id.identify_languages(_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model trained on the rule-labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    weights = url_filter.fit_url_model(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, weights).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id",
        impact_search.quantize_embedding(F.col("embedding"), 256).alias("vector"),
    )
    return impact_search.search_top_k(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report removal counts and a hash of the remainder."""
    deduplicated = repeated_passages.remove_repeated_passages(
        _texts(spark, data_dir), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        (F.octet_length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_pieces(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Tokenise each document into piece ids with its four best segmentations, and check the decoding round trip."""
    encoded = tokenization.encode(
        _texts(spark, data_dir), tokenization.load_model(model_file), n_best=4
    )
    return encoded.drop("text").withColumn("n_pieces", F.size("ids").cast("bigint"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _texts(spark, data_dir), benchmark, window_words=10
    )
    item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, handling obfuscation by leetspeak, spacing and repetition."""
    docs = _texts(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir))
    return _select_predictions(toxicity.score_toxicity(docs, model), MIN_TOXICITY)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        _texts(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
