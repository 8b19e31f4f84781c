"""Money moved between funds against a walk over every pair of legs."""

import calendar
from collections import defaultdict

import pytest

from tidemark.plans import switches
from tidemark.sources.tables import Tables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_flows_match_a_walk_over_all_pairs_of_legs(spark, data_dir, sf):
    legs = Tables(spark, f"{data_dir}/{sf}").fund_transactions.where("transaction_sub_type_code = '40A' AND group_name = 'Switches' AND net_amount != 0")
    by_switch = defaultdict(list)
    for leg in set(legs.collect()):
        by_switch[leg.policy_id, leg.policy_transaction_number].append(leg)
    amounts, seen, total = defaultdict(float), defaultdict(set), 0.0
    for switch, own in by_switch.items():
        outs, ins = [x for x in own if x.net_amount < 0], [x for x in own if x.net_amount > 0]
        left, entered = -float(sum(x.net_amount for x in outs)), float(sum(x.net_amount for x in ins))
        total += min(left, entered)
        for a in outs:
            for b in ins:
                day = b.price_date
                key = day.replace(day=calendar.monthrange(day.year, day.month)[1]), a.fund_id, b.fund_id
                amounts[key] += min(left, entered) * -float(a.net_amount) / left * float(b.net_amount) / entered
                seen[key].add(switch)
    found = {(r.month_end, r.from_fund_id, r.to_fund_id): (r.amount, r.switches) for r in switches.switch_fund_flows(spark, f"{data_dir}/{sf}").collect()}
    assert found.keys() == amounts.keys() and len(found) > 10
    for key, (amount, n) in found.items():
        assert amount == pytest.approx(amounts[key]) and n == len(seen[key])
    assert sum(amount for amount, _ in found.values()) == pytest.approx(total)
