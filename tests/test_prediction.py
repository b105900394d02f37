"""The up/down model: rows, probabilities and held-out accuracy against the majority label."""

from __future__ import annotations

from coinflux.jobs.replay import up_down_next_10m
from coinflux.plans.analysis import STORED_TICKS_SQL
from tests.conftest import duck_views

LABELS_SQL = f"""WITH {STORED_TICKS_SQL},
t AS (SELECT *, ts + INTERVAL '600 seconds' AS ahead FROM ticks),
lab AS (SELECT t.coin_name, t.ts, t.ahead, f.price_usd > t.price_usd AS up
        FROM t ASOF LEFT JOIN ticks f ON t.coin_name = f.coin_name AND t.ahead >= f.ts),
span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM ticks),
cut AS (SELECT lo + (hi - lo) * 0.8 AS c FROM span),
last AS (SELECT coin_name, max(ts) AS last_ts FROM ticks GROUP BY coin_name)
SELECT lab.coin_name, lab.ts, lab.up,
       CASE WHEN lab.ts < cut.c AND lab.ahead < cut.c THEN 'train'
            WHEN lab.ts >= cut.c AND last.last_ts >= lab.ahead THEN 'test' END AS part
FROM lab, cut, last WHERE last.coin_name = lab.coin_name"""


def test_up_down_beats_majority(spark, sf001):
    got = {(r.coin_name, r.timestamp): r for r in up_down_next_10m(spark, sf001).collect()}
    rows = duck_views(sf001).sql(LABELS_SQL).fetchall()
    train = [up for _, _, up, part in rows if part == "train"]
    test = {(c, ts.replace(tzinfo=None)): up for c, ts, up, part in rows if part == "test"}
    assert set(got) == set(test)
    majority = sum(train) * 2 >= len(train)
    for r in got.values():
        assert 0.0 <= r.prob_up <= 1.0 and r.predicted_up == (r.prob_up >= 0.5)
    model_acc = sum(got[k].predicted_up == up for k, up in test.items()) / len(test)
    base_acc = sum(majority == up for up in test.values()) / len(test)
    assert model_acc >= base_acc, (model_acc, base_acc)
