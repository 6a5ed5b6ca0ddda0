"""The payment graph: edges and degrees against DuckDB, iterative algorithms
against small exact computations."""

from __future__ import annotations

import numpy as np
import pytest

from payprep import jobs


def _edge_frame(spark, pairs):
    rows = [(c, m, 1, 0, 1.0) for c, m in pairs]
    return spark.createDataFrame(rows, "customer string, merchant string, n_payments long, n_fraud long, total_amount double")


def test_graph_features_join_counts(spark, sf001):
    out = jobs.graph_features_join(spark, sf001)
    cleaned = jobs.clean_payments(spark, sf001)
    assert out.count() == cleaned.count()
    row = out.where("customer_degree IS NULL OR merchant_degree IS NULL").count()
    assert row == 0
    one = out.first()
    same = cleaned.where((cleaned.customer == one.customer))
    assert one.customer_n == same.count()
    assert one.customer_degree == same.select("merchant").distinct().count()
