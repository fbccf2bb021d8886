"""Runnable jobs: each applies one corpus operator to a whole table in `data_dir`.

Jobs that train a model hold out one fold of the ids and flag it, so that accuracy can be evaluated
from the output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from forgepulse.functions.columns import named_columns
from forgepulse.llm import (
    decontamination,
    fill_in_middle,
    html_extraction,
    jaccard_join,
    language_id,
    lm_scoring,
    mixing,
    quality,
    repeated_spans,
    secret_scan,
    token_files,
    toxicity,
    whitening,
)
from forgepulse.llm.columns import in_fold
from forgepulse.llm.tables import read_table
from forgepulse.runtime import evaluate_once, materialize, scratch_path

# Mixing weights, assigned cyclically to the sources in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)

# Embeddings are quantized by rounding down to steps of 1/64, counted from this origin.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000

# The default tokenizer file, in the directory set by the TOKENIZER_DIR environment variable.
TOKENIZER = "byte_bpe_50k.json"


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remaining text."""
    deduplicated = repeated_spans.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        *named_columns(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    prediction_cols = named_columns(
        held_out=held_out, score="score", predicted="int(score >= 0.5)"
    )
    return scored.select("doc_id", *prediction_cols)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return lm_scoring.score_corpus(docs.withColumn("held_out", in_fold(7, 2)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = language_id.train_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest for fixed-format secrets.

    A span covers the full match, so for an assignment it includes the name before the value.
    """
    kind_order = lit([*secret_scan.SECRET_FORMATS, secret_scan.GENERIC_SECRET_KIND])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def to_match_span(secret: Column) -> Column:
        rank = array_position(kind_order, secret.kind)
        sort_fields = named_columns(start=secret.match_start, rank=rank, end=secret.end)
        return struct(*sort_fields, secret.kind.alias("kind"))

    def format_spans(secrets: Column) -> Column:
        matches = sort_array(transform(secrets, to_match_span))
        spans = transform(matches, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    counts = {
        f"n_{kind}": size(filter_by_kind(kind)).cast("bigint")
        for kind in secret_scan.SECRET_FORMATS
    }
    digest = sha2(format_spans(filter_by_kind(*secret_scan.SECRET_FORMATS)), 256)
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *named_columns(
            **counts, base_sha256=digest, spans=format_spans(col("secrets"))
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.train_extractor()
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, and whether it passes the base and full quality rule sets."""
    evaluated = quality.apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = lit([rule.measure for rule in quality.BASE_RULES])
    base_failed = arrays_overlap("failed_rules", base_rules).alias("base_failed")
    return evaluated.select(
        "doc_id", *[f"counts.{name}" for name in count_fields], base_failed, "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_overlaps(docs, items)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix the size of the corpus."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )
    return plan.selectExpr(*columns)


def whitened_embeddings(
    spark: SparkSession, data_dir: str, num_components: int = 16
) -> DataFrame:
    """Return each embedding's whitened components, fitted on the distinct quantized vectors."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    quantized = evaluate_once(
        embeddings, x=whitening.quantize("embedding", GRID_STEPS, GRID_ORIGIN)
    )
    vectors = quantized.filter("x IS NOT NULL").select("vec_id", "x")
    distinct = materialize(vectors.select("x").distinct())
    whitener = whitening.fit_whitener(distinct, num_components, "x")
    variance_ratios = lit((whitener.variances / whitener.total_variance).tolist()).cast(
        "array<double>"
    )
    with_deviation = vectors.withColumn(
        "deviation", whitening.exact_squared_deviation(distinct, whitener, "x")
    )
    components = whitening.whiten(with_deviation, whitener, "x").select(
        "*", posexplode("whitened")
    )
    return components.select(
        "vec_id",
        *named_columns(
            component="pos + 1",
            n=f"{whitener.count}L",
            deviation="deviation",
            whitened="col",
            explained=get(variance_ratios, "pos"),
            identity_error=lit(whitener.identity_error),
        ),
    )


def infilling_examples(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Report each document's fill-in-the-middle split, with digests of the output and restored text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    restored = fill_in_middle.restore_text(col("output"), col("form"))
    return fill_in_middle.fill_in_middle(docs, "line", seed).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        *named_columns(
            output_sha256="sha2(output, 256)", restored_sha256=sha2(restored, 256)
        ),
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str = "",
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as packed token ids, then read back each one's offset, length and checksum."""
    tokens_dir = f"{output_dir}/tokens" if output_dir else scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    docs = read_table(spark, data_dir, "documents")
    files = token_files.write_token_files(docs, tokens_dir, tokenizer_file, end_id)
    checksums = files.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")
    return files.with_starts(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
