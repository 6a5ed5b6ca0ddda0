"""Payments as node and relationship files for bulk loading into a graph database.

The files are CSV with one header each, in the form that bulk importers take:
node ids belong to a name space of their own (customers or merchants), and
relationships name the spaces they join. A missing value is an empty field and
an empty text is a quoted one, so both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.functions import nan_to_null
from payprep.sources.staging import stage_once

CSV = {
    "header": "true", "nullValue": "", "emptyValue": '""', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# A text may hold line breaks, so a file is read as a whole; files stay small instead.
WRITE = {**CSV, "maxRecordsPerFile": "1000000"}
# Spark's reader would take a quoted empty text for a missing one, so it gets another name until it is read.
EMPTY = "\x01empty\x01"
READ = {**CSV, "emptyValue": EMPTY, "multiLine": "true"}


class BrokenLinkError(ValueError):
    """A relationship has an end that is no written node."""


def nodes(payments: DataFrame, node: str, other: str, attributes: tuple[str, ...]) -> DataFrame:
    """(id, *attributes, n_payments) for each distinct value of column ``node``.

    An attribute is the node's most frequent value, ties to the smallest text.
    Payments are counted by node and attributes first, so a merchant with a
    large share of them is a few rows from then on.
    """
    linked = F.count_if(F.col(other).isNotNull()).alias("n_payments")
    kinds = payments.where(F.col(node).isNotNull()).groupBy(F.col(node).alias("id"), *attributes).agg(F.count(F.lit(1)).alias("n"), linked)
    found = kinds.groupBy("id").agg(F.sum("n_payments").alias("n_payments"))
    for attribute in attributes:
        values = kinds.where(F.col(attribute).isNotNull()).groupBy("id", attribute).agg(F.sum("n").alias("n"))
        usual = values.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("n"), attribute))[attribute].alias(attribute))
        found = found.join(usual, "id", "left")
    return found.select("id", *attributes, "n_payments")


def relationships(payments: DataFrame) -> DataFrame:
    """One row per payment with both ends, repeated payments included."""
    both = F.col("customer").isNotNull() & F.col("merchant").isNotNull()
    return payments.where(both).select("customer", "merchant", "step", "category", nan_to_null("amount").alias("amount"), "fraud")


HEADERS = {
    "customers": ("id:ID(Customer)", "age", "gender", "n_payments:long"),
    "merchants": ("id:ID(Merchant)", "category", "n_payments:long"),
    "payments": (":START_ID(Customer)", ":END_ID(Merchant)", "step:int", "category", "amount:double", "fraud:int"),
}


def _written(rows: DataFrame, name: str, out_dir: str) -> DataFrame:
    """Write ``rows`` with the header of ``name``; return what the files hold."""
    files = stage_once(rows.toDF(*HEADERS[name]), f"{out_dir}/{name}", "csv", write_options=WRITE, read_options=READ)
    read = files.toDF(*rows.columns)
    texts = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
    return read.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})


def export_graph(payments: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the graph of payments under ``out_dir``; return its nodes and relationships as read back.

    Nodes are (label, id, age, gender, category, n_payments). An id that is
    both a customer's and a merchant's makes two nodes. Fails if a written
    relationship has an end without a node.
    """
    customers = _written(nodes(payments, "customer", "merchant", ("age", "gender")), "customers", out_dir)
    merchants = _written(nodes(payments, "merchant", "customer", ("category",)), "merchants", out_dir)
    links = _written(relationships(payments), "payments", out_dir)
    for column, known in (("customer", customers), ("merchant", merchants)):
        lost = links.select(F.col(column).alias("id")).distinct().join(known, "id", "left_anti").first()
        if lost is not None:
            raise BrokenLinkError(f"{column} {lost['id']!r} has payments but no node")
    none = F.lit(None).cast("string")
    columns = ("label", "id", "age", "gender", "category", "n_payments")
    all_nodes = customers.withColumns({"label": F.lit("Customer"), "category": none}).select(*columns)
    return all_nodes.unionByName(merchants.withColumns({"label": F.lit("Merchant"), "age": none, "gender": none}).select(*columns)), links
