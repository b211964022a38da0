"""Validation of tables whose keys are dealt into many tasks."""

from collections import Counter

from parasol.functions import joins
from parasol.sources.validation import validate_tables
from tiny import claim, policy, rider, utc, write_tables, zone


def test_large_tables_take_more_tasks_and_give_the_same_violations(spark, monkeypatch):
    riders = [rider(i, phone="9000000001" if i < 3 else None) for i in range(1, 40)]  # made up for the test
    tb = write_tables(spark, zones=[zone(1)], riders=riders, policies=[policy(i, i) for i in range(1, 42)],
                      claims=[claim(i, 1, utc(2024, 2, 11), policy_id=i) for i in range(40, 44)])

    def found():
        return Counter(map(tuple, validate_tables(tb).collect()))

    whole = found()
    assert whole[("riders", "1", "unique", "phone")] == whole[("policies", "41", "foreign_key", "user_id")] == 1
    assert whole[("claims", "43", "foreign_key", "policy_id")] == 1
    monkeypatch.setattr(joins, "BYTES_PER_TASK", 512)
    few, many = joins.tasks_for(tb.claims), joins.tasks_for(tb.claims, tb.policies, tb.riders)
    assert 1 < few < many
    plan = validate_tables(tb)._jdf.queryExecution().executedPlan().toString()
    assert f", {joins.tasks_for(tb.claims, tb.policies)}), REPARTITION_BY_NUM" in plan
    assert found() == whole
