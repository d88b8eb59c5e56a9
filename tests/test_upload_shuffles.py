"""Tests that loading uploads shuffles by message ID only when duplicate deliveries are possible."""

import pytest

from coldaisle import Estate, Store
from coldaisle.inventory import merge
from coldaisle.inventory.entities import OWNERS
from coldaisle.inventory.load import load_uploads
from tests.builders import landing_file
from tests.support import get_executed_plan, collect_values

# Synthetic data with a duplicate owner key, a blank row and a row without a key.
OWNERS_CSV = "owner_key,name,owner_type,contact_email\nops,Old,team,\n,,,\nops,New,team,\n,Nobody,team,\n"


@pytest.mark.parametrize(("file_ids", "is_shuffled"), [((1, 2), False), ((1, 1), True)])
def test_shuffles_only_for_duplicate_file_ids(
    spark, folder, store_dir, monkeypatch, file_ids, is_shuffled
):
    plans = []
    original_materialize = merge.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(merge, "materialize", materialize_spy)
    folder.add(
        landing_files=[
            landing_file(file_id, "inventory", "owners.csv", OWNERS_CSV)
            for file_id in file_ids
        ]
    )
    inventory_merge = load_uploads(Estate(spark, folder.path), Store(spark, store_dir))
    assert collect_values(
        inventory_merge.table(OWNERS), "owner_key", "name", "applied"
    ) == [("ops", "New", 2)]
    assert collect_values(
        inventory_merge.run_progress.read(), "rows_processed", "rows_rejected"
    ) == [(2, 1)]
    rejected_df = inventory_merge.rejected_rows.read().selectExpr(
        "error_message", "data.name", "last_position.row_number"
    )
    assert collect_values(rejected_df, *rejected_df.columns) == [
        ("owner_key is required", "Nobody", 4)
    ]
    assert ["hashpartitioning(message_id" in plan for plan in plans] == [is_shuffled]
