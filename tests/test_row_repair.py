"""Test missing-field position prediction on synthetic rows with a model too large to broadcast."""

import re

from beamledger.learning.row_repair import predict, train


def test_large_model_join_does_not_shuffle_full_row_per_feature(cramped, capsys):
    complete_rows = [
        ["Arland", f"Town {n}", f"Clinic {n}", "Maker", f"M-{n}", "18"]
        for n in range(12)
    ]
    model = train(
        cramped.createDataFrame(
            [(tokens,) for tokens in complete_rows], "tokens array<string>"
        )
    )
    # Rows are still distinguished by their tokens when the other columns are identical or null.
    expected = [
        (n // 6 or None, row[: n % 6] + row[n % 6 + 1 :], n % 6 + 1)
        for n, row in enumerate(complete_rows)
    ]
    predictions_df = predict(
        cramped.createDataFrame(
            [row[:2] for row in expected], "page int, tokens array<string>"
        ),
        model,
    )
    predictions_df.explain()
    assert not re.search(
        r"Exchange hashpartitioning\((feature|.*tokens)#", capsys.readouterr().out
    )
    assert sorted(map(tuple, predictions_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
