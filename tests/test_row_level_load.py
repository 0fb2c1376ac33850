"""Loads through a row-level writer."""

import os
from collections import Counter

import pytest

from ledgerline.jobs import loads
from ledgerline.jobs.common import zone_for
from ledgerline.sources.zone import shared_work_dir
from tests.helpers import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_rows_give_the_target_of_a_full_rewrite(spark, data_root, folder):
    data_dir, work_dir = os.path.join(data_root, folder), shared_work_dir(spark, "t")
    handed = loads.row_level_load(spark, data_dir, work_dir=work_dir).collect()
    full = loads.cdc_incremental_load(spark, data_dir, "agreement")
    zone = zone_for(spark, data_dir, work_dir=work_dir)
    assert rows_of(zone.target("agreement").select(*full.columns).collect()) == rows_of(full.collect())
    # A target can hold a key in several rows; each of them is changed and handed over.
    stored = Counter((r["agreement_id"], r["tenant_id"]) for r in spark.read.parquet(f"{data_dir}/agreement_import.parquet").collect())
    for r in handed:
        known = r["agreement_id"] is not None and (r["agreement_id"], r["tenant_id"]) in stored
        assert r["action"] == ("insert" if not known else "delete" if r["is_deleted"] else "update")
    times = Counter((r["agreement_id"], r["tenant_id"]) for r in handed if r["agreement_id"] is not None)
    assert all(n == max(1, stored[key]) for key, n in times.items())
    assert loads.row_level_load(spark, data_dir, work_dir=work_dir).count() == 0


def test_failed_writer_is_logged_and_keeps_the_checkpoint(spark, sf_small):
    zone = zone_for(spark, sf_small, "t")
    before = zone.last_checkpoint("agreement")

    def refuse(rows, version):
        raise OSError("target is locked")

    with pytest.raises(OSError):
        loads.row_level_load(spark, sf_small, writer=refuse, work_dir=zone.work_dir)
    assert zone.last_checkpoint("agreement") == before
    assert zone.run_log().where("value = 'FAILED' AND record_attributes LIKE '%target is locked%'").count() == 1
