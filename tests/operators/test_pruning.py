import pytest

from ledgermill.operators import pruning
from ledgermill.operators.frames import literal_table
from tests.support import assert_rows, rows_of


@pytest.mark.parametrize(("kind", "key_of"), [("bigint", int), ("string", str)])
def test_bitmap_false_positives_do_not_change_join_results(
    spark, as_if_large, monkeypatch, kind, key_of
):
    monkeypatch.setattr(pruning, "BITMAP_WORDS", 1)
    keys = [None, *map(key_of, range(-200, 200))]
    lookup_keys = [None, *map(key_of, (-1, 63, 70))]
    df, lookup_df = (
        literal_table(spark, zip(values), f"key {kind}")
        for values in (keys, lookup_keys)
    )

    candidate_rows, pruned_rows = map(
        rows_of, pruning.split_by_keys(df, lookup_df, ["key"])
    )
    assert set(zip(lookup_keys)) < set(candidate_rows) and len(candidate_rows) < 50
    assert_rows(df, candidate_rows + pruned_rows)
    assert_rows(
        pruning.anti_join_by_keys(df, lookup_df, ["key"]),
        zip(set(keys) - set(lookup_keys)),
    )
    assert_rows(pruning.semi_join_by_key(df, lookup_df, "key"), zip(lookup_keys[1:]))
