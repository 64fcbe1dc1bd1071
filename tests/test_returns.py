"""Returns against a pile of single units."""

import datetime as dt
import random
from collections import defaultdict

from rebuy.operators.returns import net_purchases
from rebuy.sources.tables import LINE_COLUMNS

SCHEMA = ", ".join(f"{name} {kind}" for name, kind in LINE_COLUMNS)


def test_returns_undo_the_latest_units(spark):
    # Purchases and returns made up for the test, several of them at one time.
    rng = random.Random(4)
    start = dt.datetime(2011, 1, 1)
    rows = []
    for _ in range(1500):
        back = rng.random() < 0.45
        rows.append((("C" if back else "") + str(rng.randrange(99)), rng.choice(["1a", "1A", "2"]), None,
                     rng.randint(1, 9) * (-1 if back else 1), start + dt.timedelta(minutes=rng.randrange(60)),
                     rng.choice([1.5, 2.0]), rng.choice([1, 2, 3, None]), "France"))
    moves = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for invoice, code, _, quantity, ts, price, customer, _ in rows:
        if customer:
            moves[customer, code.upper(), price][ts][quantity < 0] += abs(quantity)
    expected = {}
    for key, times in moves.items():
        pile = []
        for ts in sorted(times):
            bought, back = times[ts]
            pile += [ts] * bought
            del pile[max(0, len(pile) - back):]
        for ts, (bought, _) in times.items():
            if bought:
                expected[*key, ts] = (bought, bought - pile.count(ts), pile.count(ts) * key[2])
    found = net_purchases(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == expected
    assert len(found) == len(expected)
