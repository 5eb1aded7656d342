"""Jobs on changing labels, against reference SQL and their laws."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dualclock.operators.label_replay import label_delay_distribution, replay_correction
from dualclock.operators.updates import merge_label_updates, quarantined_rows
from dualclock.plans import label_jobs
from dualclock.plans.reference_sql import LABEL_JOB_SQL
from dualclock.sources.tables import TXN_SCHEMA, write_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LABEL_JOB_SQL))
def test_matches_reference(spark, data_root, folder, name):
    folder = f"{data_root}/{folder}"
    assert_same(getattr(label_jobs, f"{name}_job")(spark, folder), duck(folder), LABEL_JOB_SQL[name])


def payment(i, made, known, score, merchant="m"):
    return (i, made, known, score, Decimal("10.00"), "ACCP", "00", "POS_CHIP", merchant, "0742", "card")


def test_merge_keeps_every_id_once(spark):
    """Repeated and shuffled rows change nothing; ids whose rows disagree are set aside with all their rows."""
    t = [dt.datetime(2024, 12, d, 12) for d in range(1, 9)]
    hist = [payment(1, t[0], None, None), payment(2, t[0], t[3], 0.5), payment(3, t[0], t[1], 1.0), payment(4, t[0], None, None), payment(5, t[0], t[1], float("nan"), merchant=None)]
    recent = [payment(1, t[0], t[2], -1.0), payment(2, t[0], t[3], 0.4), payment(3, t[0], t[5], None), payment(4, t[0], None, None, merchant="M"), payment(5, t[0], None, None, merchant=None)]
    results = []
    for copies in (1, 3):
        a, b = (random.Random(copies).sample(rows * copies, len(rows) * copies) for rows in (hist, recent))
        a, b = (spark.createDataFrame(rows, TXN_SCHEMA) for rows in (a, b))
        merged = merge_label_updates(a, b)
        results.append(sorted(tuple(r) for r in merged.where("not conflict").select("id", "fraud_sp", "fraud_classification_datetime").collect()))
        aside = quarantined_rows(a, b, merged.where("conflict"))
        assert {(r.id, r.source_table) for r in aside.collect()} == {(4, "hist"), (4, "recent")} and aside.count() == 2 * copies
    assert results[0] == results[1] == [(1, -1.0, t[2]), (2, 0.4, t[3]), (3, 1.0, t[1]), (5, None, t[1])]


def test_only_payments_with_several_rows_are_shuffled(spark):
    """The result is the same when too many ids repeat for a broadcast; rows without an id are merged as one payment."""
    t = dt.datetime(2024, 12, 1, 12)
    hist = spark.createDataFrame([payment(i, t, None, None) for i in (*range(20), None)], TXN_SCHEMA)
    recent = spark.createDataFrame([payment(i, t, t, 1.0, merchant=m) for i, m in ((3, "m"), (4, "M"), (None, "m"), (30, "m"))], TXN_SCHEMA)
    merged = merge_label_updates(hist, recent)
    single, found, _ = merged._jdf.queryExecution().executedPlan().toString().rpartition("LeftAnti")
    assert found and "Exchange hashpartitioning" not in single
    one, two = (sorted(map(str, m.collect())) for m in (merged, merge_label_updates(hist, recent, max_broadcast_rows=0)))
    assert one == two and len(one) == 22


def test_stored_tables_take_little_space(spark, tmp_path):
    """Ids and amounts of payments, which differ in nearly every row."""
    rows = spark.range(300_000).select(F.format_string("%012d", "id").alias("id"), (F.col("id") * 7919 % 1_000_003).alias("amount")).coalesce(1)
    rows.write.option("compression", "snappy").parquet(str(tmp_path / "plain"))
    write_table(rows, str(tmp_path / "stored"))
    plain, stored = (sum(f.stat().st_size for f in (tmp_path / name).glob("*.parquet")) for name in ("plain", "stored"))
    assert stored < 0.8 * plain


def fraud_rows(spark, rows):
    frame = spark.createDataFrame(rows, "id long, transaction_datetime timestamp_ntz, fraud_classification_datetime timestamp_ntz, fraud_sp double, response_status_cde string")
    return frame.withColumn("operation_amount", F.lit(10).cast("decimal(18,2)"))


def test_later_labels_change_only_the_final_amount(spark):
    start, rng = dt.datetime(2024, 1, 1), random.Random(1)
    rows = []
    for i in range(400):
        made = start + dt.timedelta(hours=rng.randrange(24 * 100))
        rows.append((i, made, made + dt.timedelta(hours=rng.randrange(24 * 60)), 1.0, "ACCP"))
    checkpoint = dt.date(2024, 3, 1)
    later = [r if r[2].date() <= checkpoint else (*r[:2], None, None, r[4]) for r in rows]
    one, two = (replay_correction(fraud_rows(spark, x), [checkpoint]).drop("final_amount") for x in (rows, later))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect())) and one.count() > 20


def test_delay_distribution_sees_through_the_cut(spark):
    """Delays from 0 to 39 days are equally likely; the last 40 days lack their slow labels."""
    end, rng = dt.date(2024, 6, 1), random.Random(2)
    rows = []
    for i in range(6000):
        made = dt.datetime.combine(end, dt.time(12)) - dt.timedelta(days=1 + int(60 * rng.random() ** 2))
        known = made + dt.timedelta(days=rng.randrange(40))
        rows.append((i, made, known, 1.0, "ACCP"))
    found = {r.delay_days: r for r in label_delay_distribution(fraud_rows(spark, rows), end).collect()}
    plain = sum(r.labelled for d, r in found.items() if d <= 9) / sum(r.labelled for r in found.values())
    assert abs(found[9].pct_labelled - 25) < 4 < 100 * plain - 25
    assert found[39].pct_labelled == 100
