"""Model queries against plain computations and against what they must keep."""

import datetime as dt
import os

import numpy as np

from marketlens.operators import logs
from marketlens.plans import metrics, warehouse


def test_funnel_percentages_are_those_of_the_day(spark, small):
    day = metrics.conversion_funnel(spark, small).where("visit_to_order IS NOT NULL AND order_to_pay IS NOT NULL").orderBy("dt").first()
    rows = metrics.funnel_percentages(spark, small, str(day.dt)).collect()
    values = sorted(v for r in rows for v in r if isinstance(v, float))
    assert len(rows) == 2 and np.allclose(values, sorted([100 * day.visit_to_order, 100 * day.order_to_pay]), atol=0.01)


def test_enriched_order_lines_keep_every_line(spark, small):
    lines = warehouse.order_detail_enriched(spark, small)
    skus = {r.sku_id: r for r in warehouse.sku_dimension(spark, small).collect()}
    rows = lines.collect()
    assert len(rows) == lines.select("detail_id").distinct().count() > 0
    for r in rows:
        sku = skus.get(r.sku_id)
        assert (r.spu_name, r.tm_name, r.category3_name) == ((sku.spu_name, sku.tm_name, sku.category3_name) if sku else (None,) * 3)


def test_rejected_access_lines_are_listed(spark):
    lines = spark.createDataFrame([(1, "1.2.3.4 1767225600000 /a"), (2, ""), (3, "cut off")], "line_id long, line string")
    assert [r.line_id for r in logs.parse_access_log(lines).collect()] == [1]
    assert sorted(r.line_id for r in logs.access_log_rejects(lines).collect()) == [2, 3]
    assert logs.parse_access_log(lines).first().ts == dt.datetime(2026, 1, 1)
