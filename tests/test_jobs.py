"""Jobs over the landed tables against independent calculations."""

from __future__ import annotations

import json
from collections import Counter
from statistics import median

import duckdb
import pytest
from conftest import duck, duck_rows, rows_of
from pyspark.sql import functions as F

from payprep import jobs
from payprep.operators.clean import CLEAN_PAYMENTS_SQL
from payprep.session import shared_dir

TEXTS = ("customer", "age", "gender", "zipcodeOri", "merchant", "zipMerchant", "category")


def landed(folder: str, table: str = "payments") -> list[dict]:
    return duck(folder).sql(f"SELECT * FROM {table}").to_arrow_table().to_pylist()


def staged(spark, job: str, name: str):
    """What the job's only run has left under ``name``."""
    return spark.read.parquet(f"{shared_dir(spark)}/payprep-runs/{job}/*/{name}/*")


def mode(values: list) -> str:
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v.encode()))


def test_impute_mode(spark, sf0001):
    rows = landed(sf0001)
    fills = {c: mode([r[c] for r in rows]) for c in TEXTS}
    expected = Counter(tuple(fills[c] if c in fills and v is None else str(v) for c, v in r.items()) for r in rows)
    got = jobs.impute_mode(spark, sf0001)
    assert Counter(tuple(v if c in fills else str(v) for c, v in zip(got.columns, r, strict=True)) for r in got.collect()) == expected
    gaps = {c: sum(r[c] is None for r in rows) for c in TEXTS}
    assert {r.column_name: (r.fill_value, r.n_filled) for r in staged(spark, "impute_mode", "fills").collect()} == {c: (fills[c], gaps[c]) for c in TEXTS if gaps[c]}


def test_impute_median(spark, sf0001):
    rows = landed(sf0001)
    present = {c: [float(r[c]) for r in rows if r[c] is not None and r[c] == r[c]] for c in ("step", "amount")}
    got = jobs.impute_median(spark, sf0001)
    assert dict(got.dtypes)["step"] == dict(got.dtypes)["amount"] == "double"
    for c, values in present.items():
        filled = [median(values)] * (len(rows) - len(values))
        assert sorted(r[c] for r in got.select(c).collect()) == sorted(values + filled)
    assert {r.column_name: float(r.fill_value) for r in staged(spark, "impute_median", "fills").collect()} == {c: median(v) for c, v in present.items()}


def test_clean_payments_leaves_its_reports(spark, sf0001):
    rows = landed(sf0001)
    assert jobs.clean_payments(spark, sf0001).count() == sum(r["fraud"] is not None for r in rows)
    reports: dict[str, list] = {}
    for r in staged(spark, "clean_payments", "reports/cleaning").collect():
        reports.setdefault(r.report, []).append(json.loads(r.row))
    labelled = [r for r in rows if r["fraud"] is not None]
    fills = {r["column_name"]: r["fill_value"] for r in reports["fills"]}
    assert fills["category"] == mode([r["category"] for r in labelled])
    assert float(fills["amount"]) == median([r["amount"] for r in labelled if r["amount"] is not None and r["amount"] == r["amount"]])
    assert {r["column_name"]: r["dropped"] for r in reports["dropped_columns"]} == {"zipcodeOri": True, "zipMerchant": False}


def parsed_files(folder: str) -> list[tuple]:
    """The export lines read by DuckDB's own CSV reader, every field as text."""
    con = duck(folder)
    lines = con.sql("SELECT line FROM payment_files WHERE path LIKE '%.csv' AND line_no > 1 AND line <> ''").fetchall()
    out = []
    for (line,) in lines:
        fields, quoted, field = [], False, ""
        for ch in line + ",":
            if ch == "," and not quoted:
                fields.append(field)
                field = ""
            else:
                quoted ^= ch == "'"
                field += ch
        texts = [f[1:-1].replace("''", "'") if f.startswith("'") else f for f in fields]
        out.append(tuple(None if t in ("", "NA", "NaN", "null", "N/A") else t for t in texts))
    return out


def test_load_and_clean_matches_sql(spark, sf0001):
    rows = [(a and int(a), *b, c and float(c), d and int(float(d))) for a, *b, c, d in parsed_files(sf0001)]
    con = duckdb.connect()
    con.execute("CREATE TABLE payments (step INT, customer TEXT, age TEXT, gender TEXT, zipcodeOri TEXT, merchant TEXT, zipMerchant TEXT, category TEXT, amount DOUBLE, fraud INT)")
    con.executemany("INSERT INTO payments VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?, ?)", rows)
    got = jobs.load_and_clean(spark, sf0001)
    expected = [c for c in ("step", *TEXTS[:3], "merchant", "zipMerchant", "category", "amount", "fraud") if c in got.columns]
    assert got.columns == expected and rows_of(got) == duck_rows(con, f"SELECT {', '.join(expected)} FROM ({CLEAN_PAYMENTS_SQL})")
    assert jobs.ingest_and_stage(spark, sf0001).count() == len(rows)


def check_split(rows: list, keys: int) -> None:
    assert len({r[:keys] for r in rows}) == len(rows)
    per_class = Counter(r.fraud for r in rows)
    tested = Counter(r.fraud for r in rows if r.split == "test")
    assert tested.total() == -(-len(rows) // 5)
    assert all(abs(tested[c] - n / 5) <= 1 for c, n in per_class.items())
    assert len(set(per_class.values())) == 1


def test_preprocessing_with_undersampling(spark, sf0001):
    rows = jobs.preprocess_undersample(spark, sf0001).collect()
    check_split(rows, 1)
    assert len(rows) == 2 * sum(r["fraud"] == 1 for r in landed(sf0001))


def test_preprocessing_from_export_lines(spark, sf0001):
    rows = jobs.preprocess_from_files(spark, sf0001).collect()
    check_split(rows, 2)
    labels = Counter(int(float(r[-1])) for r in parsed_files(sf0001) if r[-1] is not None)
    assert len(rows) == 2 * max(labels.values()) and sum(r.copy_id == 0 for r in rows) == labels.total()


def test_split_before_fitting_shares_no_payment(spark, sf001):
    rows = jobs.split_then_fit(spark, sf001).collect()
    train, test = ({r.row_id for r in rows if r.split == s} for s in ("train", "test"))
    labelled = sum(r["fraud"] is not None for r in landed(sf001))
    assert not train & test and len(test) == -(-labelled // 5) and len(train) == labelled - len(test)
    per_class = Counter(r.fraud for r in rows if r.split == "train")
    assert per_class[0] == per_class[1]
    amounts = [r.amount for r in rows if r.split == "train" and r.copy_id == 0]
    assert sum(amounts) / len(amounts) == pytest.approx(0, abs=1e-9)  # scaled by training rows alone


def test_overlap_of_training_and_test_rows(spark, sf0001):
    split = jobs.preprocess_oversample(spark, sf0001)
    train = {r.row_id for r in split.where("split = 'train'").select("row_id").collect()}
    tested = [(r.fraud, r.row_id in train) for r in split.where("split = 'test'").collect()]
    frauds = [seen for fraud, seen in tested if fraud]
    # The same rows are drawn in each run.
    assert tuple(jobs.train_test_overlap(spark, sf0001).first()) == (len(tested), len(frauds), sum(seen for _, seen in tested), sum(frauds))


def test_approximate_medians_are_near(spark, sf0001):
    report = {r[0]: r for r in jobs.approx_median_impute(spark, sf0001).collect()}
    for c in ("step", "amount"):
        values = sorted(r[c] for r in landed(sf0001) if r[c] is not None and r[c] == r[c])
        near = values[int(0.49 * len(values)) : int(0.51 * len(values)) + 1]
        assert any(isinstance(v, float) and near[0] <= v <= near[-1] for v in report[c])


def test_graph_model_ranks_fraud_first(spark, sf0001):
    scored = jobs.graph_enhanced_classifier(spark, sf0001)
    mean = {r.fraud: r.score for r in scored.groupBy("fraud").agg(F.avg("score").alias("score")).collect()}
    assert mean[1] > mean[0] + 0.3


@pytest.mark.parametrize(
    ("job", "identifiers"),
    [
        ("stream_scoring", set()),
        ("fraud_classifier", {"row_id"}),
        ("split_then_fit", {"row_id"}),
        ("balance", {"row_id"}),
        ("merchant_risk_features", {"row_id", "merchant"}),
    ],
)
def test_only_identifiers_that_a_job_reads_are_staged(spark, sf0001, tmp_path, monkeypatch, job, identifiers):
    monkeypatch.setattr(jobs, "new_run_dir", lambda *_: str(tmp_path))
    getattr(jobs, job)(spark, sf0001)
    cleaned = spark.read.parquet(f"{tmp_path}/cleaned/*")
    assert set(cleaned.columns) == {"age", "gender", "category", "amount", "fraud"} | identifiers
