"""Payments loaded in parts: every usable one is stored once, and payers keep their ids.

The extra payment lines are made up for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans.payment_warehouse import LOADED_PAYMENTS_SQL, load_payments, payments_star_load
from quarry.plans.payments import PAYER, raw_payments
from quarry.session import scratch_path
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_two_loads_hold_all_usable_payments(spark, request, which):
    folder = request.getfixturevalue(which)
    loaded = payments_star_load(spark, folder)
    assert_same(loaded.drop("payer_id"), duck(folder), LOADED_PAYMENTS_SQL)
    ids = loaded.select("payer_id", "payer_key").distinct().collect()
    assert len({r.payer_id for r in ids}) == len({r.payer_key for r in ids}) == len(ids) > 1
    assert None not in {r.payer_id for r in ids}


def test_later_loads_keep_ids_and_skip_stored_payments(spark, small):
    def stored():
        return [sorted(map(tuple, spark.read.parquet(f"{path}/{t}").collect()), key=str) for t in ("payers", "facts")]

    raw, path = raw_payments(spark, small), scratch_path(spark, "test-warehouse")
    load_payments(raw, path)
    payers, facts = stored()
    load_payments(raw, path)
    assert stored() == [payers, facts]
    more = raw.withColumns({"record_id": F.concat(F.lit("new"), "record_id"), PAYER: F.concat(PAYER, F.lit(" Two"))})
    load_payments(more.unionByName(more).unionByName(raw), path)
    later_payers, later_facts = stored()
    assert set(payers) < set(later_payers) and set(facts) < set(later_facts)
    assert len(later_facts) == 2 * len(facts) and len({i for i, _ in later_payers}) == len(later_payers)


def test_an_interrupted_load_is_finished_by_the_next(spark, small):
    raw, path = raw_payments(spark, small), scratch_path(spark, "test-warehouse")
    load_payments(raw, path)
    payers = spark.read.parquet(f"{path}/payers")
    # A load that ends before it stores its payments leaves only payers behind.
    broken = scratch_path(spark, "test-warehouse")
    payers.write.parquet(f"{broken}/payers")
    load_payments(raw, broken)
    for table in ("payers", "facts"):
        first, second = (spark.read.parquet(f"{p}/{table}") for p in (path, broken))
        assert first.exceptAll(second).isEmpty() and first.count() == second.count()


def test_no_payments(spark, small):
    path = scratch_path(spark, "test-warehouse")
    load_payments(raw_payments(spark, small).limit(0), path)
    assert spark.read.parquet(f"{path}/facts").isEmpty() and spark.read.parquet(f"{path}/payers").isEmpty()
