"""The result model beats predicting the training shares, and its probabilities are proper."""

import os

import pytest

from knightshift.operators import outcomes as O
from knightshift.plans.game_reports import games_of
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_beats_class_shares(spark, folder):
    games = games_of(spark, os.path.join(data_root(), folder))
    predicted = O.result_model(games)
    rows = predicted.collect()
    test_games = O.decided(games).where("utc_date >= '2024.10.01'").count()
    assert len(rows) == test_games == len({r["site"] for r in rows})
    for r in rows:
        assert all(0 <= r[c] <= 1 for c in ("p_white", "p_draw", "p_black"))
        assert abs(r["p_white"] + r["p_draw"] + r["p_black"] - 1) < 1e-9
    model_loss = O.log_loss(predicted, games)
    baseline = O.log_loss(O.class_shares(games), games)
    assert model_loss < baseline, (model_loss, baseline)
