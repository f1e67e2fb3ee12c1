"""A stored report updated in steps equals one built afresh, and only changed loans are rewritten.

The loan book and all changes to it are made up for the tests.
"""

import pytest

from loanbook.operators.report import delinquency_report
from loanbook.plans import incremental
from tests import golden as G


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def runs(spark, folder):
    return {(r["applyid"], r["applycd"]): r["run"] for r in incremental.stored_report(spark, G.AS_OF, folder).collect()}


def test_each_change_rewrites_only_its_loans(spark, scratch_dir):
    def update(**changed):
        tables = G.tables(spark, **changed)
        count = incremental.update_report(tables, G.AS_OF, scratch_dir)
        stored = incremental.stored_report(spark, G.AS_OF, scratch_dir)
        assert rows(stored.drop("run")) == rows(delinquency_report(tables, G.AS_OF))
        return count

    assert update() > 0
    first = dict.fromkeys([(1, "A1"), (2, "A2"), (3, "A3"), (9, "A9"), (20, "P20"), (23, "P23")], 1)
    assert runs(spark, scratch_dir) == first
    assert update() == 0 and update(schedule=G.SCHEDULE[::-1]) == 0 and runs(spark, scratch_dir) == first

    paid = [(*c[:6], "2020-03-14 10:00:00", c[7]) if c[0] == 9 else c for c in G.SCHEDULE]
    assert update(schedule=paid) == 1
    assert runs(spark, scratch_dir) == first | {(9, "A9"): 2}

    # Loan 2 closes, loan 4 opens again, the partner corrects loan 20, and A3 is repeated as another code.
    apps = [a for a in G.APPLICATIONS if a[0] not in (2, 4)] + [(4, "A4", 4, None, G.D), (3, "B3", 6, None, G.D)]
    summary = [(20, 61, 6, 2, 1), *G.PARTNER_SUMMARY[1:]]
    assert update(schedule=paid, applications=apps, partner_summary=summary) == 4
    third = {(1, "A1"): 1, (3, "A3"): 1, (3, "B3"): 3, (4, "A4"): 3, (9, "A9"): 2, (20, "P20"): 3, (23, "P23"): 1}
    assert runs(spark, scratch_dir) == third

    assert update(schedule=paid, applications=apps, partner_summary=summary, exclusions=[*G.EXCLUSIONS, ("P23", "made up", None)]) == 1
    assert (23, "P23") not in runs(spark, scratch_dir)
    assert update(schedule=[*paid, G.SCHEDULE[3]], applications=apps, partner_summary=summary) == 2  # a repeated charge counts
    assert runs(spark, scratch_dir) == third | {(23, "P23"): 5, (1, "A1"): 5}


def test_a_stopped_run_is_done_over(spark, scratch_dir, monkeypatch):
    incremental.update_report(G.tables(spark), G.AS_OF, scratch_dir)
    paid = [(*c[:6], "2020-03-14 10:00:00", c[7]) if c[0] == 9 else c for c in G.SCHEDULE]
    before = rows(incremental.stored_report(spark, G.AS_OF, scratch_dir))
    with monkeypatch.context() as stop:
        stop.setattr(type(spark), "range", lambda *_: 1 / 0)  # all is written but the run's mark
        with pytest.raises(ZeroDivisionError):
            incremental.update_report(G.tables(spark, schedule=paid), G.AS_OF, scratch_dir)
    assert rows(incremental.stored_report(spark, G.AS_OF, scratch_dir)) == before
    tables = G.tables(spark, schedule=paid)
    assert incremental.update_report(tables, G.AS_OF, scratch_dir) == 1
    assert rows(incremental.stored_report(spark, G.AS_OF, scratch_dir).drop("run")) == rows(delinquency_report(tables, G.AS_OF))
