"""Reversals against a plain version that keeps a stack of open postings."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from ledgerwise.operators.reversals import reversal_pairs
from ledgerwise.schemas import FT_POSTING_F
from tests.golden import d, m


def plain_pairs(postings: list[tuple]) -> Counter:
    def negative(p):
        known = [x for x in p[3:] if x is not None]
        return min(known, default=0) < 0 and max(known) <= 0

    stacks, found = defaultdict(list), Counter()
    for p in sorted(postings, key=lambda p: (p[0], negative(p))):
        key = (p[1], p[2], *(None if x is None else abs(x) if negative(p) else x for x in p[3:]))
        if negative(p):
            found[(*p, stacks[key].pop() if stacks[key] else None)] += 1
        else:
            stacks[key].append(p[0])
    return found


def test_reversals_cancel_the_latest_open_posting(spark):
    pick = random.Random(6)
    amounts = [m("5"), m("-5"), m("5"), m("-5"), m("0"), None, m("7.5")]
    names = [f.name for f in FT_POSTING_F.fields]
    postings = [
        (d(f"2018-01-{pick.randint(1, 9):02}"), pick.choice([1, 2, None]), pick.choice([1, 3]), pick.choice(amounts), pick.choice(amounts))
        for _ in range(1500)
    ]
    table = spark.createDataFrame(postings, "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    assert set(table.columns) == set(names)
    found = reversal_pairs(table).collect()
    assert Counter(map(tuple, found)) == plain_pairs(postings)
    assert reversal_pairs(table.limit(0)).count() == 0
