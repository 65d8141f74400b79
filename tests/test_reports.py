"""Published reports: written in parts, read in every form, compared."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from equiscreen.plans import cascade
from equiscreen.sources import sinks

# Made-up predictions.
OLD = [{"stock_name": "A", "final_prediction": "UP", "step1_model": {"cv_accuracy": 0.7}},
       {"stock_name": "B", "final_prediction": "NOT_UP", "step1_model": {"cv_accuracy": "N/A"}},
       {"stock_name": "C", "final_prediction": None}, {"stock_name": "a", "final_prediction": "UP"}, {"company_name": "nobody"}]
NEW = [{"stock_name": "A", "final_prediction": "UP_FINAL_BUY", "step1_model": {"cv_accuracy": 0.8}, "latest_price": 12},
       {"stock_name": "B", "final_prediction": "NOT_UP"}, {"stock_name": "C", "final_prediction": "UP"},
       {"stock_name": "D", "final_prediction": "UP", "prediction_date": "2025-12-30"}]
CHANGES = {"A": "changed", "B": "same", "C": "changed", "D": "entered", "a": "left"}


def stored(tmp_path, name, document, indent=None):
    (tmp_path / name).write_text(json.dumps(document, indent=indent))
    return str(tmp_path / name)


@pytest.mark.parametrize("old_date,new_date", [(None, "2025-12-30"), ("2025-06-30T08:15:00", None), (None, None)])
def test_comparison_of_both_forms(spark, tmp_path, old_date, new_date):
    def document(rows, date):
        return {"execution_date": date, "parameters": {"horizon_days": 126}, "predictions": rows} if date else rows

    rows = cascade.comparison(spark, stored(tmp_path, "old.json", document(OLD, old_date), indent=2),
                              stored(tmp_path, "new.json", document(NEW, new_date))).collect()
    assert {r.ticker: r.change for r in rows} == CHANGES and len(rows) == len(CHANGES)
    days = [date and dt.date.fromisoformat(date[:10]) for date in (old_date, new_date)]
    assert {(r.previous_run, r.current_run) for r in rows} == {tuple(days)}
    a = next(r for r in rows if r.ticker == "A")
    assert (a.previous_status, a.current_status, a.previous_accuracy, a.current_accuracy) == ("UP", "UP_FINAL_BUY", 0.7, 0.8)


@pytest.mark.parametrize("document", [{"execution_date": "2025-06-30"}, {"predictions": None}, {"predictions": []}, [], {}])
def test_report_without_predictions_is_empty(spark, tmp_path, document):
    rows = cascade.comparison(spark, stored(tmp_path, "old.json", document), stored(tmp_path, "new.json", NEW)).collect()
    assert {r.change for r in rows} == {"entered"} and len(rows) == 4
    assert {r.previous_run for r in rows} == {dt.date(2025, 6, 30) if "execution_date" in document else None}


def test_documents_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(60).select(F.concat(F.lit("T"), "id").alias("ticker"), "id").coalesce(1)
    sinks.write_json(rows, str(tmp_path / "payloads"), ("ticker",))
    files = [p.name for p in (tmp_path / "payloads").glob("v*/ticker=*/*.json")]
    assert len(files) == 60 and len({name[:10] for name in files}) > 3
