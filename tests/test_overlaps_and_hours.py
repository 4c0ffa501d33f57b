"""Suppliers that share devices, and upload hours, against plain Python over the given tables."""

from collections import defaultdict

import pytest

from geosieve import jobs
from geosieve.operators.gate import normalize_pings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_devices_of_several_suppliers(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    days = defaultdict(list)
    for r in normalize_pings(jobs.read_pings(spark, d)).collect():
        if r.datetime is not None and r.supply_id is not None:
            days[r.id, r.datetime.date()].append(r.supply_id)
    want = {(*key, len(set(s)), tuple(sorted(set(s))), len(s)) for key, s in days.items() if len(set(s)) > 1}
    found = [(r.id, r.day, r.suppliers, tuple(r.supply_ids), r.reports) for r in jobs.supplier_overlap_devices(spark, d).collect()]
    assert want and set(found) == want and len(found) == len(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upload_hours(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    uploaded = {(r.bucket, r.key): r.last_modified for r in spark.read.parquet(f"{d}/listing.parquet").orderBy("last_modified").collect()}
    want = defaultdict(lambda: [0, 0])
    for r in jobs.attribute_deliveries(spark, d).collect():
        hour = want[r.vendor_id, uploaded[r.bucket, r.key].hour]
        hour[0] += 1
        hour[1] += r.size_bytes or 0
    found = {(r.vendor_id, r.upload_hour): [r.total_files, r.total_size] for r in jobs.vendor_delivery_hours(spark, d).collect()}
    assert found == want
