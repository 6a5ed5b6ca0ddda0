"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the landed tables (``payments``, ``payment_feed``,
``payment_files``, ``vocab_state``, ``scaler_state``) from ``tables_dir`` and
returns its result as a DataFrame; jobs with stages write them to a fresh
folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.config import DEFAULT_ROLES
from payprep.operators import clean as cln
from payprep.operators import features as feat
from payprep.operators import drift, graph, history
from payprep.operators import profile as prof
from payprep.operators import reports as rep
from payprep.operators import sampling as smp
from payprep.operators.approx import approx_median_fill, amount_quantiles, top_merchants
from payprep.operators.rowid import assign_row_ids as _assign_row_ids
from payprep.plans import backtest, model
from payprep.plans import preprocess as pre
from payprep.session import new_run_dir
from payprep.sources import graph_files, landing
from payprep.sources.staging import stage_once as _stage_once
from payprep.sources.staging import staging_target
from payprep.sources.tables import read_table, table_path
from payprep.streaming import feed as fs

ROLES = DEFAULT_ROLES


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cln.clean(_payments(spark, tables_dir), ROLES)[0]


def _staged_features(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, list[str]]:
    """Cleaned, keyed and staged payments, encoded into the feature matrix."""
    out = new_run_dir(spark, job)
    cleaned, _ = pre.clean_and_stage(_payments(spark, tables_dir), out, ROLES, identifiers=())
    encoded, _, _ = feat.encode_and_scale(cleaned, ROLES)
    return feat.feature_matrix(encoded, ROLES)


# Profiles and class reports of the landed payments.


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.table_profile(_payments(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.distinct_counts(_payments(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_distinct_counts(_payments(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.null_profile(_payments(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.class_distribution(_payments(spark, tables_dir), ROLES.label)


def imbalance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.imbalance_ratio(_payments(spark, tables_dir), ROLES.label)


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.fraud_rate_by_category(_payments(spark, tables_dir))


def fraud_rate_by_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.fraud_rate_by_age_gender(_payments(spark, tables_dir))


def fraud_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.fraud_cube(_payments(spark, tables_dir))


def amount_stats_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.amount_stats_by_class(_payments(spark, tables_dir))


def daily_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.daily_class_counts(_payments(spark, tables_dir))


def amount_histogram_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.amount_histogram_by_class(_payments(spark, tables_dir))


def merchant_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.merchant_fraud_rates(_payments(spark, tables_dir))


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.customer_activity(_payments(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_quantiles(_payments(spark, tables_dir))


def approx_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_merchants(_payments(spark, tables_dir))


# Cleaning steps.


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assign_row_ids(_payments(spark, tables_dir), ROLES.key)


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report = cln.drop_constant_columns(_payments(spark, tables_dir), ROLES.constant_candidates)
    return report


def drop_null_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cln.drop_null_labels(_payments(spark, tables_dir), ROLES.label)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns filled with their modes; the fill values stay in the run folder."""
    filled, fills = cln.impute_mode(_payments(spark, tables_dir))
    _stage_once(fills.coalesce(1), f"{new_run_dir(spark, 'impute_mode')}/fills")
    return filled


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers filled with their medians; the fill values stay in the run folder."""
    filled, fills = cln.impute_median(_payments(spark, tables_dir), exclude=(ROLES.label,))
    _stage_once(fills.coalesce(1), f"{new_run_dir(spark, 'impute_median')}/fills")
    return filled


def approx_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report = approx_median_fill(_payments(spark, tables_dir), exclude=(ROLES.label,))
    return report


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned payments; the reports of cleaning stay in the run folder."""
    cleaned, report = cln.clean(_payments(spark, tables_dir), ROLES)
    pre.stage_clean_report(report, new_run_dir(spark, "clean_payments"))
    return cleaned


# Features.


def label_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.fit_vocabulary(_cleaned(spark, tables_dir), ROLES.categorical)


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, tables_dir)
    vocab, size = feat.materialize_small(feat.fit_vocabulary(cleaned, ROLES.categorical))
    return feat.encode(cleaned, vocab, ROLES.categorical, strict=True, vocab_size=size)


def scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.fit_scaler(_cleaned(spark, tables_dir), ROLES.numeric)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, tables_dir)
    return feat.scale(cleaned, feat.fit_scaler(cleaned, ROLES.numeric))


def encode_and_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "encode_and_scale")
    cleaned = _cleaned(spark, tables_dir)
    encoded, vocab, scaler = feat.encode_and_scale(cleaned, ROLES)
    _stage_once(vocab.coalesce(1), f"{out}/vocabulary")
    _stage_once(scaler.coalesce(1), f"{out}/scaler")
    return encoded


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded, _, _ = feat.encode_and_scale(_cleaned(spark, tables_dir), ROLES)
    return feat.feature_matrix(encoded, ROLES, keep_key=False)[0]


def _stored_state(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int, DataFrame]:
    vocab, size = feat.materialize_small(read_table(spark, tables_dir, "vocab_state"))
    return vocab, size, read_table(spark, tables_dir, "scaler_state")


def apply_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab, size, scaler = _stored_state(spark, tables_dir)
    feed = read_table(spark, tables_dir, "payment_feed")
    return feat.scale(feat.encode(feed, vocab, ROLES.categorical, True, size), scaler)


def invert_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab, size, scaler = _stored_state(spark, tables_dir)
    stats = {r["column_name"]: (r["mean"], r["scale"]) for r in scaler.collect()}
    feed = read_table(spark, tables_dir, "payment_feed").select(
        "event_id", *ROLES.categorical, *ROLES.numeric
    )
    encoded = feat.scale(feat.encode(feed, vocab, ROLES.categorical, True, size), stats)
    return feat.unscale(feat.decode(encoded, vocab, ROLES.categorical, size), stats)


# Resampling and splitting.


def oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = _staged_features(spark, tables_dir, "oversample")
    return smp.oversample(features, ROLES.label, [ROLES.key], ROLES.copy)


def undersample(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = _staged_features(spark, tables_dir, "undersample")
    return smp.undersample(features, ROLES.label, [ROLES.key])


def balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = _staged_features(spark, tables_dir, "balance")
    counts = smp.class_counts(features, ROLES.label)
    over = smp.balance(features, "oversample", ROLES.label, [ROLES.key], counts=counts)
    under = smp.balance(features, "undersample", ROLES.label, [ROLES.key], counts=counts)
    under = under.withColumn(ROLES.copy, F.lit(0).cast("long"))
    cols = over.columns
    return _int_copies(
        over.select(F.lit("oversample").alias("strategy"), *cols).unionByName(
            under.select(F.lit("undersample").alias("strategy"), *cols)
        )
    )


def _int_copies(rows: DataFrame) -> DataFrame:
    """Copy ids as integers, the type that readers of these tables expect; fails beyond 2^31 - 1."""
    copy = F.col(ROLES.copy)
    too_many = F.raise_error(F.lit("a class needs more copies than an integer can number")).cast("int")
    return rows.withColumn(ROLES.copy, F.when(copy < (1 << 31), copy.cast("int")).otherwise(too_many))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = _staged_features(spark, tables_dir, "stratified_split")
    return smp.stratified_split(features, ROLES.label, [ROLES.key])


def _preprocess(spark: SparkSession, tables_dir: str, strategy: str, job: str) -> pre.PreprocessResult:
    out = new_run_dir(spark, job)
    return pre.run_preprocessing(_payments(spark, tables_dir), out, strategy, ROLES)


def preprocess_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _int_copies(_preprocess(spark, tables_dir, "oversample", "preprocess_oversample").split)


def preprocess_undersample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _preprocess(spark, tables_dir, "undersample", "preprocess_undersample").split


def balance_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.balance_comparison(_cleaned(spark, tables_dir), ROLES.label)


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = _preprocess(spark, tables_dir, "oversample", "split_sizes")
    return rep.split_sizes(result.split)


def class_counts_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = _preprocess(spark, tables_dir, "oversample", "class_counts_by_split")
    return rep.class_counts_by_split(result.split, ROLES.label)


def train_test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = _preprocess(spark, tables_dir, "oversample", "train_test_overlap")
    return rep.train_test_overlap(result.split, ROLES.label, ROLES.key)


def split_then_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "split_then_fit")
    return _int_copies(pre.split_then_fit(_payments(spark, tables_dir), out, ROLES))


def stage_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged copy of payments; one copy serves until the source files change."""
    target = staging_target(spark, table_path(tables_dir, "payments"), "payments")
    return _stage_once(_payments(spark, tables_dir), target)


# Exported CSV files.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_files")


def csv_discover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.discover_csv(_lines(spark, tables_dir))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.normalize_headers(_lines(spark, tables_dir))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    landing.discover_csv(lines)
    return landing.parse_lines(lines, keep_path=False)


def cast_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.label_spellings(_lines(spark, tables_dir), ROLES.label)


def rows_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    files = landing.discover_csv(lines)
    counts = landing.rows_per_file(landing.parse_lines(lines), ROLES.label)
    return files.join(counts, "path", "left").select(
        "path",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_rows", "n_fraud", "n_null_label")],
        "min_step",
        "max_step",
    )


def ingest_and_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed export files, staged once; they are parsed anew only when they change."""
    lines = _lines(spark, tables_dir)
    landing.discover_csv(lines)
    parsed = landing.parse_lines(lines, keep_path=True)
    return _stage_once(parsed, staging_target(spark, table_path(tables_dir, "payment_files"), "parsed-files"))


def _loaded_and_cleaned(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, cln.CleanReport]:
    lines = _lines(spark, tables_dir)
    landing.discover_csv(lines)
    parsed = landing.parse_lines(lines, keep_path=False)
    return pre.clean_and_stage(parsed, out, ROLES)


def load_and_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned, _ = _loaded_and_cleaned(spark, tables_dir, new_run_dir(spark, "load_and_clean"))
    return cleaned.drop(ROLES.key)


def preprocess_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "preprocess_from_files")
    cleaned, report = _loaded_and_cleaned(spark, tables_dir, out)
    result = pre.run_preprocessing(None, out, "oversample", ROLES, cleaned=cleaned, clean_report=report)
    return _int_copies(result.split)


# The payment graph.


def customer_merchant_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.payment_edges(_payments(spark, tables_dir))


def _staged_edges(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    out = new_run_dir(spark, job)
    return _stage_once(customer_merchant_edges(spark, tables_dir), f"{out}/edges")


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.node_degrees(customer_merchant_edges(spark, tables_dir))


def payment_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(_staged_edges(spark, tables_dir, "payment_graph_pagerank"))


def payment_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(_staged_edges(spark, tables_dir, "payment_graph_components"))


def community_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.label_propagation(_staged_edges(spark, tables_dir, "community_detection"))


def node_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.random_projection_embeddings(_staged_edges(spark, tables_dir, "node_embeddings"))


def graph_features_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded, _, _ = feat.encode_and_scale(_cleaned(spark, tables_dir), ROLES)
    rows = encoded.select("customer", "merchant", *feat.feature_names(encoded, ROLES), ROLES.label)
    joined = graph.attach_node_features(rows)
    return joined.select(
        "customer", "merchant", *feat.feature_names(encoded, ROLES), ROLES.label,
        "customer_degree", "merchant_degree", "customer_n", "merchant_n",
    )


def graph_load_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment graph as files for bulk loading; returns the written nodes."""
    return graph_files.export_graph(_payments(spark, tables_dir), new_run_dir(spark, "graph_load_export"))[0]


# Features from the past.


def customer_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_velocity(_payments(spark, tables_dir))


def merchant_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rates of each payment's merchant and category, without its own label.

    The rates over all training rows, for new payments, stay in the run folder.
    """
    out = new_run_dir(spark, "merchant_risk_features")
    cleaned, _ = pre.clean_and_stage(_payments(spark, tables_dir), out, ROLES, identifiers=("merchant",))
    rows = cleaned.select(ROLES.key, "merchant", "category", ROLES.label)
    split = history.with_folds(smp.stratified_split(rows, ROLES.label, [ROLES.key]), ROLES.key)
    featured = split = _stage_once(split, f"{out}/split")
    for column in ("merchant", "category"):
        rates = _stage_once(history.fraud_rates(split, column, ROLES.label), f"{out}/{column}_rates")
        featured = history.attach_rate(featured, rates, column, f"{column}_rate")
    return featured


# Watching a model over time.


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each week of the feed has moved from the payments a model learns from."""
    return drift.feature_drift(_payments(spark, tables_dir), read_table(spark, tables_dir, "payment_feed"))


def out_of_time_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's payments scored by a model of the months before; metrics stay in the run folder."""
    return backtest.backtest(_payments(spark, tables_dir), new_run_dir(spark, "out_of_time_backtest"))


# Fraud models.


def _model_rows(spark: SparkSession, tables_dir: str, out: str, with_graph: bool) -> tuple[DataFrame, list[str]]:
    nodes = ("customer", "merchant") if with_graph else ()
    cleaned, _ = pre.clean_and_stage(_payments(spark, tables_dir), out, ROLES, identifiers=nodes)
    encoded, vocab, scaler = feat.encode_and_scale(cleaned, ROLES)
    names = feat.feature_names(encoded, ROLES)
    rows = encoded.select(ROLES.key, *nodes, *names, ROLES.label)
    if with_graph:
        rows = model.with_graph_features(rows)
        names = names + list(model.GRAPH_FEATURES)
    # Splitting, training and evaluation each read these rows; stage them once.
    return _stage_once(rows.select(ROLES.key, *names, ROLES.label), f"{out}/model_rows"), names


def fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "fraud_classifier")
    rows, names = _model_rows(spark, tables_dir, out, with_graph=False)
    trained = model.train_and_test(rows, names, ROLES, name="baseline", model_dir=f"{out}/model")
    _stage_once(trained.metrics.coalesce(1), f"{out}/metrics")
    return trained.scored_test


def graph_enhanced_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "graph_enhanced_classifier")
    rows, names = _model_rows(spark, tables_dir, out, with_graph=True)
    trained = model.train_and_test(rows, names, ROLES, name="graph_enhanced", model_dir=f"{out}/model")
    _stage_once(trained.metrics.coalesce(1), f"{out}/metrics")
    return trained.scored_test


def baseline_vs_graph_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models on the same held-out rows: AUC, precision and recall at 0.5."""
    out = new_run_dir(spark, "baseline_vs_graph_comparison")
    rows, names = _model_rows(spark, tables_dir, out, with_graph=True)
    base_names = [n for n in names if n not in model.GRAPH_FEATURES]
    base = model.train_and_test(rows, base_names, ROLES, name="baseline")
    enhanced = model.train_and_test(rows, names, ROLES, name="graph_enhanced")
    return base.metrics.unionByName(enhanced.metrics)


def stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_scoring")
    vocab, size, scaler = _stored_state(spark, tables_dir)
    stats = {r["column_name"]: (r["mean"], r["scale"]) for r in scaler.collect()}
    # Every payment is learned from, so none needs an id to be told apart.
    cleaned, _ = pre.clean_and_stage(_payments(spark, tables_dir), out, ROLES, with_row_ids=False, identifiers=())
    encoded = feat.scale(feat.encode(cleaned, vocab, ROLES.categorical, False, size), stats)
    names = feat.feature_names(encoded, ROLES)
    trained = model.train_full(model.fill_features(encoded, names), names, ROLES)
    trained.save(f"{out}/model")
    return fs.score_stream(
        _feed_stream(spark, tables_dir),
        model.load(f"{out}/model"),
        vocab,
        size,
        stats,
        names,
        f"{out}/scores",
        f"{out}/checkpoint",
        ROLES.categorical,
    )


# Streaming jobs over the feed; each runs over everything delivered so far.


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.read_feed(spark, table_path(tables_dir, "payment_feed"))


def stream_dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_dedup_deliveries")
    return fs.dedup_to_table(_feed_stream(spark, tables_dir), f"{out}/events", f"{out}/checkpoint")


def stream_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_class_distribution")
    return fs.class_distribution_stream(_feed_stream(spark, tables_dir), f"{out}/checkpoint")


def stream_daily_counts_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_daily_counts_late")
    return fs.daily_counts_with_late(_feed_stream(spark, tables_dir), f"{out}/checkpoint")


def stream_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_null_profile")
    return fs.null_profile_stream(_feed_stream(spark, tables_dir), f"{out}/checkpoint")


def stream_encode_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_encode_scale")
    return fs.encode_scale_stream(
        _feed_stream(spark, tables_dir),
        read_table(spark, tables_dir, "vocab_state"),
        read_table(spark, tables_dir, "scaler_state"),
        f"{out}/encoded",
        f"{out}/checkpoint",
        ROLES.categorical,
    )
