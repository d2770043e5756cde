from collections import Counter, defaultdict

import pytest

from kursbook.operators import income
from kursbook.operators.history import VERSION_SCHEMA, stage_snapshot
from kursbook.plans import rates
from kursbook.plans.complete_uploads import CompleteUploadLoad, load_complete_workbooks
from kursbook.sources.tables import read_table
from tests.helpers import rows_of

UNTIL = 3


def held_back(ledger, manifest):
    """(batch, taxpayer) pairs with a workbook that was not announced or did not arrive as announced."""
    arrived = Counter((r.batch_id, r.taxpayer_id, r.source_file) for r in ledger)
    announced = {}
    for r in sorted(manifest, key=lambda r: (r.sent_at, r.upload_id)):
        announced[r.batch_id, r.taxpayer_id, r.source_file] = r.row_count
    return {book[:2] for book in set(arrived) | set(announced) if announced.get(book) != arrived[book]}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_only_complete_uploads_count(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    ledger = read_table(spark, data_dir, "income_book")
    rows = ledger.collect()
    held = held_back(rows, read_table(spark, data_dir, "upload_manifest").collect())
    assert held

    staged, still_open = defaultdict(list), {}
    for r in stage_snapshot(ledger).collect():
        if (r.batch_id, r.taxpayer_id) not in held:
            staged[r.batch_id].append(r)
    for batch in sorted(b for b in staged if b <= UNTIL):
        kept = {k: r for k, r in still_open.items() if (batch, r.taxpayer_id) in held}
        # A row with the same content key leaves the older version, and its further decimals, in place.
        old = {r.version_key: r for r in still_open.values()}
        still_open = kept | {r.natural_key: old.get(r.version_key, r) for r in staged[batch]}
    versions = [tuple(r["entry_id" if f == "history_id" else f] for f in VERSION_SCHEMA.names) for r in still_open.values()]
    facts = income.build_facts(spark.createDataFrame(versions, VERSION_SCHEMA), rates.refresh_daily_rates(spark, data_dir))
    latest = {}
    for r in rows:
        if r.batch_id <= UNTIL and (r.batch_id, r.taxpayer_id) not in held:
            latest[r.taxpayer_id] = max(r.batch_id, latest.get(r.taxpayer_id, 0))
    totals = income.quarterly_income(facts).select("taxpayer_id", "year", "quarter", "income_rub")
    assert rows_of(load_complete_workbooks(spark, data_dir)) == sorted(((*r, latest[r[0]]) for r in rows_of(totals)), key=repr)


def test_held_back_workbooks_are_kept_aside_with_their_state(spark, sf_small, tmp_path):
    ledger, manifest = (read_table(spark, sf_small, name) for name in ("income_book", "upload_manifest"))
    load = CompleteUploadLoad(spark, str(tmp_path), ledger, manifest)
    first = min(r.batch_id for r in load.states.select("batch_id").distinct().collect())
    assert load.apply(first) and not load.apply(first)
    held = {t for b, t in held_back(ledger.collect(), manifest.collect()) if b == first}
    assert {r.taxpayer_id for r in spark.read.parquet(f"{tmp_path}/held_back").collect()} == held
