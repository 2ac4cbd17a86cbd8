"""The incremental merge: resumable, idempotent, and equal to a full clean at the end."""

import datetime as dt
import time
import uuid

import pytest
from pyspark.sql import functions as F

from salescope.operators import prepare
from salescope.plans.incremental import batch_keys, read_clean, restart_point, run_incremental_clean
from salescope.sources import merged_keys
from salescope.sources.storage import hadoop_path, shared_root
from salescope.sources.tables import SalesTables
from tests import frames


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return SalesTables(spark, f"{data_root}/sf0.001")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resume_and_rerun_give_the_full_clean(spark, tables):
    state = f"{shared_root(spark)}/salescope-test/{uuid.uuid4().hex}"
    raw, rates = tables.txn_raw, tables.rates
    run_incremental_clean(spark, raw, rates, state, grain="year", max_batches=2)
    stopped_at = restart_point(spark, state)
    assert stopped_at is not None
    assert stopped_at < raw.agg(F.max("loaded_at")).first()[0]
    resumed = run_incremental_clean(spark, raw, rates, state, grain="year")
    full = prepare.clean_sales(raw, rates)
    assert same_rows(resumed, full)
    again = run_incremental_clean(spark, raw, rates, state, grain="year")
    assert same_rows(again, full)


def test_batch_boundaries_do_not_matter(spark, tables):
    raw, rates = tables.txn_raw, tables.rates
    root = f"{shared_root(spark)}/salescope-test/{uuid.uuid4().hex}"
    by_year = run_incremental_clean(spark, raw, rates, f"{root}/year", grain="year")
    by_quarter = run_incremental_clean(spark, raw, rates, f"{root}/quarter", grain="quarter")
    assert same_rows(by_year, by_quarter)


@pytest.fixture
def process_west_of_session(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def loaded(spark, *rows):
    """One valid sale per (customer, order day, load day), made up for the tests."""
    return frames.txn(spark, [(c, "P1", "M1", day, 1, "5.00", "INR", dt.datetime(*load, 0, 30))
                              for c, day, load in rows])


def new_state(spark):
    return f"{shared_root(spark)}/salescope-test/{uuid.uuid4().hex}"


@pytest.mark.parametrize("grain", ["day", "month", "quarter"])
def test_loads_survive_another_process_time_zone(spark, process_west_of_session, grain):
    day = dt.date(2020, 1, 4)
    raw = loaded(spark, ("C1", day, (2020, 1, 6)), ("C2", day, (2020, 3, 15)), ("C3", day, (2020, 4, 1)))
    result = run_incremental_clean(spark, raw, frames.rates(spark), new_state(spark), grain=grain)
    assert sorted(r.customer_code for r in result.collect()) == ["C1", "C2", "C3"]


@pytest.mark.parametrize("step", ["changes stored", "base half written"])
def test_a_stop_loses_nothing(spark, monkeypatch, step):
    """The batch after the first stops before its progress is recorded."""
    state, rates = new_state(spark), frames.rates(spark)
    one, two = dt.date(2020, 1, 4), dt.date(2020, 2, 5)
    first = [("C0", one, (2020, 1, 6)), ("C1", two, (2020, 1, 6))]
    run_incremental_clean(spark, loaded(spark, *first), rates, state)
    raw = loaded(spark, *first, ("C2", two, (2020, 2, 6)))

    def stop(_, table):
        if step == "base half written":
            left = loaded(spark, ("C9", one, (2020, 1, 6))).select(*merged_keys.KEYS.names)
            left.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/000002-part/base")
        raise InterruptedError
    with monkeypatch.context() as patch:
        patch.setattr(merged_keys, "_write_base", stop)
        with pytest.raises(InterruptedError):
            run_incremental_clean(spark, raw, rates, state)
    found = read_clean(spark, f"{state}/keys", rates)
    assert sorted(r.customer_code for r in found.collect()) == ["C0", "C1", "C2"]
    resumed = run_incremental_clean(spark, raw, rates, state)
    assert sorted(r.customer_code for r in resumed.collect()) == ["C0", "C1", "C2"]


def test_a_late_sale_rewrites_nothing(spark):
    """Only the new row is written; the smallest currency of a key still wins."""
    table, rates, day = new_state(spark), frames.rates(spark), dt.date(2020, 1, 4)
    def sale(customer, currency):
        return batch_keys(frames.txn(spark, [(customer, "P1", "M1", day, 1, "5.00", currency)]))
    many = batch_keys(loaded(spark, *((f"C{n}", day, (2020, 1, 6)) for n in range(50_000))))
    merged_keys.append_keys(many.unionByName(sale("C", "USD")), table)
    files = {row[0] for row in spark.read.parquet(f"{table}/*/base").select(F.input_file_name()).distinct().collect()}
    merged_keys.append_keys(sale("C", "INR"), table)
    merged_keys.append_keys(sale("late", "USD"), table)
    assert {row[0] for row in spark.read.parquet(f"{table}/*/base").select(F.input_file_name()).distinct().collect()} == files
    found = {r.customer_code: r for r in read_clean(spark, table, rates, [day]).collect()}
    assert len(found) == 50_002 and found["C"].sales_amount_inr == 5 and found["late"].sales_amount_inr == 375
    assert read_clean(spark, table, rates, [dt.date(2020, 1, 5)]).count() == 0
    # Merging at once gives the same rows, and leaves two folders behind: the first changes and this base.
    merged_keys.append_keys(sale("late", "USD"), table, merge_share=0)
    assert {r.customer_code: r for r in read_clean(spark, table, rates).collect()} == found
    assert len(merged_keys.superseded(spark, table)) == 2


def test_a_merge_writes_only_the_changed_months(spark):
    table, rates = new_state(spark), frames.rates(spark)
    january, february = dt.date(2020, 1, 4), dt.date(2020, 2, 4)
    def merge(*sales):
        merged_keys.append_keys(batch_keys(loaded(spark, *((c, day, (2020, 3, 1)) for c, day in sales))), table, merge_share=0)
    def months():
        root, fs = hadoop_path(spark, f"{table}/*/base/order_month=*")
        return [entry.getPath().getName() for entry in fs.globStatus(root)]
    merge(("C1", january), ("C2", february))
    merge(("C3", february), ("C2", february))
    assert sorted(months()) == ["order_month=2020-01-01", "order_month=2020-02-01", "order_month=2020-02-01"]
    assert sorted(r.customer_code for r in read_clean(spark, table, rates).collect()) == ["C1", "C2", "C3"]
    assert [r.customer_code for r in read_clean(spark, table, rates, [january]).collect()] == ["C1"]
    # The first changes as a whole, and of the first base the month that was merged again and later changes.
    unused = merged_keys.superseded(spark, table)
    assert len(unused) == 3 and sum(path.endswith("order_month=2020-02-01") for path in unused) == 1


def test_each_run_keeps_its_quarantine(spark):
    state, rates, day = new_state(spark), frames.rates(spark), dt.date(2020, 1, 4)
    rejected = lambda *loads: loaded(spark, *((None, day, load) for load in loads))
    run_incremental_clean(spark, rejected((2020, 1, 6)), rates, state, grain="quarter")
    run_incremental_clean(spark, rejected((2020, 1, 6), (2020, 2, 6)), rates, state, grain="quarter")
    assert spark.read.parquet(f"{state}/quarantine").count() == 2


def test_a_new_start_over_an_old_table_keeps_newer_rows(spark):
    """Batches may be merged again, in other sizes, as after a stream lost its checkpoint."""
    state, rates, day = new_state(spark), frames.rates(spark), dt.date(2020, 1, 4)
    one, two = loaded(spark, ("C1", day, (2020, 1, 6))), loaded(spark, ("C2", day, (2020, 1, 7)))
    for batch in (one, two, one, one.unionByName(two), one):
        merged_keys.append_keys(batch_keys(batch), state)
    assert sorted(r.customer_code for r in read_clean(spark, state, rates).collect()) == ["C1", "C2"]


def test_loads_in_a_skipped_midnight_hour(spark):
    """On 4 November 2018 the day began at 01:00 in Sao Paulo."""
    day, before = dt.date(2018, 11, 3), spark.conf.get("spark.sql.session.timeZone")
    raw = loaded(spark, ("C1", day, (2018, 11, 4))).unionByName(frames.txn(
        spark, [("C2", "P1", "M1", day, 1, "5.00", "INR", dt.datetime(2018, 11, 4, 9))]))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        found = run_incremental_clean(spark, raw, frames.rates(spark), new_state(spark), grain="day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(r.customer_code for r in found) == ["C1", "C2"]


def test_a_run_of_many_batches_writes_one_base(spark, monkeypatch):
    state, rates, written = new_state(spark), frames.rates(spark), []
    write_base = merged_keys._write_base
    monkeypatch.setattr(merged_keys, "_write_base", lambda *args: (written.append(args), write_base(*args)))
    raw = loaded(spark, *((f"C{day}", dt.date(2020, 1, 4), (2020, 1, day)) for day in (6, 7, 9)))
    found = run_incremental_clean(spark, raw, rates, state, grain="day")
    assert sorted(r.customer_code for r in found.collect()) == ["C6", "C7", "C9"]
    assert len(written) == 1
    # The rows set aside for the batches are gone, the recorded loads stay.
    assert spark.read.parquet(f"{state}/merged_loads").count() == 3
    root, fs = hadoop_path(spark, f"{state}/staging")
    assert not len(fs.listStatus(root))
