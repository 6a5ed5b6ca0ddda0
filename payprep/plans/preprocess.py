"""The preprocessing run: clean, encode and scale, balance, split.

Every stage that later stages read more than once is written to the run
folder and read back (see :func:`payprep.sources.staging.stage_once`), which
cuts the lineage: an executor lost late in the run costs the tasks of the
current stage, not a recomputation from the landed table. A rerun with the
same run folder reuses each complete stage and redoes only the rest, with the
same results, since every seeded choice is a hash of the row key.

Class counts are the only per-row statistic the driver needs; they are
computed once and reused for the balance comparison, for resampling and for
the split quotas, because resampling sizes are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.config import DEFAULT_ROLES, DEFAULT_SEED, DEFAULT_TEST_SIZE, Roles
from payprep.operators import features as feat
from payprep.operators import reports
from payprep.operators import sampling as smp
from payprep.operators.clean import CleanReport, clean
from payprep.operators.rowid import assign_row_ids
from payprep.sources import landing
from payprep.sources.staging import stage_once


@dataclass
class PreprocessResult:
    cleaned: DataFrame
    encoded: DataFrame
    vocabulary: DataFrame
    scaler: DataFrame
    features: DataFrame
    split: DataFrame
    feature_names: list[str]
    clean_report: CleanReport
    reports: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def clean_and_stage(
    payments: DataFrame,
    out_dir: str,
    roles: Roles = DEFAULT_ROLES,
    with_row_ids: bool = True,
    identifiers: tuple[str, ...] | None = None,
) -> tuple[DataFrame, CleanReport]:
    """Clean, give every cleaned row its id and stage the result; report alongside.

    Cleaning keeps one row per labelled source payment, so the id assigned to
    a cleaned row identifies its source payment; identical payments get
    distinct ids. Cleaning's statistics passes read the landed table directly,
    and the id assignment shuffles once, while the staged copy is written.

    Features and label are always staged. Of the other columns, a job can name
    the ``identifiers`` it reads; the rest is then neither moved nor written.
    """
    cleaned, report = clean(payments, roles)
    skipped = set() if identifiers is None else set(roles.identifiers) - set(identifiers)
    cols = [c for c in cleaned.columns if c not in skipped]
    keyed = assign_row_ids(cleaned, roles.key, cols) if with_row_ids else cleaned.select(cols)
    cleaned = stage_once(keyed, f"{out_dir}/cleaned")
    stage_clean_report(report, out_dir)
    return cleaned, report


def stage_clean_report(report: CleanReport, out_dir: str) -> DataFrame:
    """Write what cleaning saw and did: shape, gaps, dropped columns and fill values."""
    frames = {
        "table_profile": report.table_profile,
        "null_profile": report.null_profile,
        "dropped_columns": report.dropped_columns,
        "fills": report.fills,
    }
    return _stage_reports(out_dir, frames, "cleaning")


def _stage_reports(out_dir: str, frames: dict[str, DataFrame], name: str) -> DataFrame:
    """Write several small reports as one table of (report, position, row as JSON).

    One write job instead of one per report; each report keeps its own columns
    inside the JSON text.
    """
    parts = [
        frame.select(F.lit(key).alias("report"), F.to_json(F.struct(*frame.columns)).alias("row"))
        for key, frame in frames.items()
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return stage_once(combined.coalesce(1), f"{out_dir}/reports/{name}")


def run_preprocessing(
    payments: DataFrame,
    out_dir: str,
    strategy: str = "oversample",
    roles: Roles = DEFAULT_ROLES,
    seed: int = DEFAULT_SEED,
    test_size: float = DEFAULT_TEST_SIZE,
    cleaned: DataFrame | None = None,
    clean_report: CleanReport | None = None,
) -> PreprocessResult:
    """The whole default run over a landed payments table.

    Balancing happens before the split and statistics are fitted on all
    cleaned rows, so copies of one source row can land on both sides; the
    ``train_test_overlap`` report measures that. :func:`split_then_fit` is the
    leak-free order.
    """
    smp.check_strategy(strategy)
    if cleaned is None:
        cleaned, clean_report = clean_and_stage(payments, out_dir, roles)

    # Encoding uses the staged state, also where an earlier run has fitted it.
    vocab = stage_once(feat.fit_vocabulary(cleaned, roles.categorical).coalesce(1), f"{out_dir}/vocabulary")
    scaler = stage_once(feat.fit_scaler(cleaned, roles.numeric).coalesce(1), f"{out_dir}/scaler")
    codes, n_codes = feat.materialize_small(vocab)
    encoded = feat.scale(feat.encode(cleaned, codes, roles.categorical, strict=True, vocab_size=n_codes), scaler)
    features, names = feat.feature_matrix(encoded, roles)

    counts = smp.class_counts(cleaned, roles.label)
    over_counts, under_counts = reports.balanced_counts(counts)
    spark = cleaned.sparkSession
    report_frames = {
        "class_distribution": reports.class_distribution(cleaned, roles.label),
        "imbalance_ratio": reports.imbalance_ratio(cleaned, roles.label),
        "balance_comparison": reports.balance_rows(
            spark,
            [("Original", counts), ("Oversampled", over_counts), ("Undersampled", under_counts)],
        ),
    }

    if strategy == "oversample":
        balanced = smp.oversample(features, roles.label, [roles.key], roles.copy, seed, counts)
        keys = [roles.key, roles.copy]
        balanced_counts = over_counts
    else:
        balanced = smp.undersample(features, roles.label, [roles.key], seed, counts)
        keys = [roles.key]
        balanced_counts = under_counts
    split = smp.stratified_split(
        balanced, roles.label, keys, test_size, seed, counts=balanced_counts
    )
    split = stage_once(split, f"{out_dir}/split", partition_by=["split"])
    quotas, n_train, n_test = smp.split_quotas(balanced_counts, test_size)
    report_frames["split_sizes"] = spark.createDataFrame(
        [("train", n_train), ("test", n_test)], "split string, n_rows bigint"
    )
    _stage_reports(out_dir, report_frames, "balance")
    ordered = split.select(*[c for c in roles.extra_keys if c in split.columns], *keys, *names, roles.label, "split")
    return PreprocessResult(
        cleaned=cleaned,
        encoded=encoded,
        vocabulary=vocab,
        scaler=scaler,
        features=features,
        split=ordered,
        feature_names=names,
        clean_report=clean_report,
        reports=report_frames,
    )


def preprocess_folder(
    spark: SparkSession, folder: str, out_dir: str, strategy: str = "oversample", roles: Roles = DEFAULT_ROLES
) -> PreprocessResult:
    """The whole run over a folder of exported CSV files, from its path to the split.

    Lines that do not fit their file's header or types influence nothing; they
    are written to ``set_aside`` under ``out_dir`` as (path, line_no, line,
    reason). The staged ``cleaned`` table tells which line has which ``row_id``.
    """
    smp.check_strategy(strategy)
    lines = landing.read_lines(spark, folder, out_dir)
    landing.discover_csv(lines)
    parsed = stage_once(landing.parse_or_set_aside(lines), f"{out_dir}/parsed")
    stage_once(parsed.where("reason is not null").select("path", "line_no", "line", "reason"), f"{out_dir}/set_aside")
    roles = replace(roles, extra_keys=("path", "line_no"))
    cleaned, report = clean_and_stage(parsed.where("reason is null").drop("line", "reason"), out_dir, roles)
    return run_preprocessing(None, out_dir, strategy, roles, cleaned=cleaned.drop("line_no"), clean_report=report)


def split_then_fit(
    payments: DataFrame,
    out_dir: str,
    roles: Roles = DEFAULT_ROLES,
    seed: int = DEFAULT_SEED,
    test_size: float = DEFAULT_TEST_SIZE,
    cleaned: DataFrame | None = None,
) -> DataFrame:
    """Leak-free order: split first, fit state on training rows, apply it to
    both sides, oversample training rows only.

    A test category never seen in training fails the job.
    """
    if cleaned is None:
        cleaned, _ = clean_and_stage(payments, out_dir, roles, identifiers=())
    counts = smp.class_counts(cleaned, roles.label)
    rows, _ = feat.feature_matrix(cleaned, roles)
    split = smp.stratified_split(rows, roles.label, [roles.key], test_size, seed, counts=counts)
    split = stage_once(split, f"{out_dir}/first_split", partition_by=["split"])
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")

    vocab, size = feat.materialize_small(feat.fit_vocabulary(train, roles.categorical))
    scaler = feat.fit_scaler(train, roles.numeric)
    vocab = stage_once(vocab.coalesce(1), f"{out_dir}/vocabulary")
    scaler = stage_once(scaler.coalesce(1), f"{out_dir}/scaler")
    stats = {r["column_name"]: (r["mean"], r["scale"]) for r in scaler.collect()}

    def prepare(frame: DataFrame) -> DataFrame:
        encoded = feat.scale(feat.encode(frame, vocab, roles.categorical, True, size), stats)
        return feat.feature_matrix(encoded, roles)[0]

    train_x, test_x = prepare(train), prepare(test)
    quotas, _, _ = smp.split_quotas(counts, test_size)
    train_balanced = smp.oversample(train_x, roles.label, [roles.key], roles.copy, seed, quotas)
    test_rows = test_x.withColumn(roles.copy, F.lit(0).cast("long"))
    names = feat.feature_names(train_x, roles)
    cols = [roles.key, roles.copy, *names, roles.label]
    return train_balanced.select(*cols, F.lit("train").alias("split")).unionByName(
        test_rows.select(*cols, F.lit("test").alias("split"))
    )


def _oversampled_split_sql(cleaned_sql: str) -> str:
    # Class sizes after oversampling (all equal to the largest), the split's
    # test size ceil(0.2 * n) in doubles, and per-class training quotas by
    # floor plus largest remainder, ties to the lower label.
    return f"""
WITH c AS ({cleaned_sql}),
k AS (SELECT fraud, count(*) AS n_c FROM c GROUP BY fraud),
o AS (SELECT fraud, (SELECT max(n_c) FROM k) AS n_c FROM k),
t AS (SELECT sum(n_c) AS n, sum(n_c) - CAST(ceil(CAST(0.2 AS DOUBLE) * sum(n_c)) AS BIGINT) AS n_train FROM o),
q AS (SELECT o.fraud, o.n_c, (o.n_c * t.n_train) // t.n AS base, (o.n_c * t.n_train) % t.n AS rem,
             t.n, t.n_train FROM o, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, fraud) AS rk,
             n_train - sum(base) OVER () AS leftover FROM q)
SELECT fraud, n_c, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS n_train_c FROM r
"""


def split_sizes_sql(cleaned_sql: str) -> str:
    return f"""
WITH s AS ({_oversampled_split_sql(cleaned_sql)})
SELECT 'train' AS split, CAST(sum(n_train_c) AS BIGINT) AS n_rows FROM s
UNION ALL
SELECT 'test', CAST(sum(n_c - n_train_c) AS BIGINT) FROM s
"""


def class_counts_by_split_sql(cleaned_sql: str) -> str:
    return f"""
WITH s AS ({_oversampled_split_sql(cleaned_sql)})
SELECT 'train' AS split, CAST(fraud AS INTEGER) AS fraud, CAST(n_train_c AS BIGINT) AS n_rows FROM s
UNION ALL
SELECT 'test', CAST(fraud AS INTEGER), CAST(n_c - n_train_c AS BIGINT) FROM s
"""
