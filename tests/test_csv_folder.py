"""From a folder of CSV files to training and test rows."""

from __future__ import annotations

import json
from statistics import median

import pytest

from payprep.config import TRANSACTION_COLUMNS
from payprep.plans.preprocess import preprocess_folder

HEADER = ",".join(TRANSACTION_COLUMNS)


def write(root, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def payment(i: int) -> str:
    return f"{i % 9},'C{i}','{i % 5}','F','28007','M{i % 3}','2800{i % 2}','food',{i}.5,{int(i % 10 == 0)}"


# Made-up files: columns in another order, odd names, and lines that do not fit.
FILES = {
    "a/b 1+é%20.csv": "\n".join([HEADER, *map(payment, range(60)), "", "7,'C1'", "x" + payment(1), payment(2)]) + "\n",
    "turned.csv": "fraud, 'amount' ,category,zipMerchant,merchant,zipcodeOri,gender,age,customer,step\r\n"
    "1.0,12.5,'toys, ''x''','28007','M1','28007','F','2','C9',3\r\n1,1d,'food','28007','M1','28007','F','2','C9',3\r\n"
    "yes,1,'food','28007','M1','28007','F','2','C9',3\r\n1,1,'food','28007','M1','28007','F','2','C9',3.5\r\n1,NA,'food','28007','M1','28007','F','2','C9',NA",
    "notes.txt": "not,data\n",
    "header only.csv": HEADER,
}
SET_ASIDE = {
    ("a/b 1+é%20.csv", 63, "wrong number of fields"), ("a/b 1+é%20.csv", 64, "step is not a valid number"), ("turned.csv", 3, "amount is not a valid number"),
    ("turned.csv", 4, "fraud is not a valid number"), ("turned.csv", 5, "step is not a valid number"),
}


def test_folder_to_split(spark, tmp_path):
    out = tmp_path / "out"
    result = preprocess_folder(spark, write(tmp_path / "in", FILES), str(out))
    aside = spark.read.parquet(str(out / "set_aside" / "*")).collect()
    assert {(r.path, r.line_no, r.reason) for r in aside} == SET_ASIDE
    assert all(r.line == FILES[r.path].replace("\r\n", "\n").split("\n")[r.line_no - 1] for r in aside)

    rows = result.split.collect()
    assert result.split.columns == ["path", "row_id", "copy_id", "age", "gender", "category", "amount", "fraud", "split"]
    originals = {r.row_id: r for r in rows if r.copy_id == 0}
    # 60 payments, one repeated, and two good lines of the other file.
    assert len(originals) == 63 and len(rows) == 2 * sum(r.fraud == 0 for r in originals.values())
    assert len({(r.row_id, r.copy_id) for r in rows}) == len(rows)
    for r in rows:
        assert r[3:8] == originals[r.row_id][3:8] and r.path == originals[r.row_id].path
    n_test = sum(r.split == "test" for r in rows)
    assert n_test == -(-len(rows) // 5)
    cleaned = {(r.path, r.line_no): r for r in spark.read.parquet(str(out / "cleaned" / "*")).collect()}
    assert cleaned["turned.csv", 2].category == "toys, 'x'" and cleaned["turned.csv", 2].row_id in originals
    assert cleaned["turned.csv", 6].amount == median([*(i + 0.5 for i in range(60)), 2.5, 12.5])

    again = preprocess_folder(spark, str(tmp_path / "in"), str(tmp_path / "again"))
    assert sorted(again.split.collect()) == sorted(rows)


def test_unknown_strategy_fails_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="strategy"):
        preprocess_folder(spark, str(tmp_path / "missing"), str(tmp_path / "out"), "smote")
